"""Models fitted to operator outputs: regression, forecasting, clustering and similarity search.

Windows and groups by symbol or product hold one row per bucket or date, never raw ticks or prices.
"""
