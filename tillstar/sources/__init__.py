"""Readers for Parquet tables, CSV extracts and workbooks."""
