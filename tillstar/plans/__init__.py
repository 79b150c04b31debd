"""End-to-end jobs that read files and load a warehouse, clean a table or write reports."""
