"""Exploratory analyses of cleaned order lines.

Cleaning caps sales and profit outliers, so totals differ from the warehouse reports.
"""
