"""The effective-dated tariff schedule and duty reviews."""
