"""Supplier risk, landed cost and tariff analytics for procurement data, on Spark."""

from quayside.settings import AlertLimits, RiskModel, Settings

__all__ = ["AlertLimits", "RiskModel", "Settings"]
