"""Data profiling and cleaning. NaN is treated as missing and normalized to null."""
