"""Forecasting, risk and clustering models trained on historical orders."""
