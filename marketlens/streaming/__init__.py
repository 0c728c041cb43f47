"""Structured Streaming jobs that incrementally update stored tables.

Market data corrections can arrive arbitrarily late, so these jobs use no watermark and never drop
late data. The stored table serves as the state, and each micro-batch reads and rewrites only the
affected partitions. Each job takes streaming DataFrames from any source and returns the started
query.
"""
