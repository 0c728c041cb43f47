"""Readers and writers for Parquet inputs, vendor CSV files and output tables."""
