"""Supplier measures, the weighted risk score and the reports built on them."""
