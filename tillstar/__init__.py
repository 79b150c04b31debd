"""Retail order analytics on Spark: ingestion, cleaning, a star-schema warehouse and reports."""
