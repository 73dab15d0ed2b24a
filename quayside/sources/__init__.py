"""Schemas, readers and output directories for published results."""
