"""Domain-independent DataFrame operators that stay parallel regardless of data skew."""
