"""Transformations from raw submissions to one clean, priced row per purchase order."""
