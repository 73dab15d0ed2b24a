"""Scorecard snapshot storage, change detection and alerting."""
