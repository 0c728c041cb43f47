"""Operators for futures contracts and the continuous series built from them.

Raw prices are only grouped by contract and day or by product and day. Operations over a product's
history use a fixed number of rows per date, so their size is bounded by the number of trading days.
"""
