"""Structured Streaming jobs for incoming order lines.

Lines and their duplicates can arrive arbitrarily late, so the jobs use no watermarks. Results are
independent of micro-batch boundaries and job restarts.
"""
