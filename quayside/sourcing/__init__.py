"""Supplier comparisons by product, and volume reallocation plans."""
