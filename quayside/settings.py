"""Configurable business rules and their defaults."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any

WEIGHT_TOLERANCE = 1e-6
DOMESTIC_COUNTRY = "United States"


@dataclass(frozen=True)
class RiskModel:
    """Weights for the four risk penalties and score thresholds for the tiers.

    A lead-time standard deviation of ``volatility_cap_days`` or more gets the maximum volatility
    penalty.
    """

    on_time_weight: float = 0.30
    volatility_weight: float = 0.20
    tariff_weight: float = 0.25
    defect_weight: float = 0.25
    volatility_cap_days: float = 20.0
    yellow_from: float = 15.0
    red_from: float = 30.0

    def __post_init__(self) -> None:
        total = sum(self.weights.values())
        if not abs(total - 1.0) <= WEIGHT_TOLERANCE:
            raise ValueError(f"the four weights must sum to 1.0, not {total}")
        if not self.volatility_cap_days > 0:
            raise ValueError("volatility_cap_days must be positive")
        if not self.yellow_from <= self.red_from:
            raise ValueError("yellow_from must not lie above red_from")

    @property
    def weights(self) -> dict[str, float]:
        """The weight of each risk component, keyed by component name."""
        return {
            "on_time": self.on_time_weight,
            "lead_time_volatility": self.volatility_weight,
            "tariff_exposure": self.tariff_weight,
            "defect_rate": self.defect_weight,
        }


@dataclass(frozen=True)
class AlertLimits:
    """Minimum changes between two snapshots that trigger an alert; None disables a rule."""

    score_rise: float | None = 5.0
    on_time_drop: float | None = 0.05
    defect_rise: float | None = 0.02
    exposure_rise: float | None = 0.05


@dataclass(frozen=True)
class Settings:
    """Configuration for the scorecard job.

    The exposure alert is disabled by default because a single tariff change would trigger it for
    every supplier in a country. ``strict_dates`` fails the job on a malformed order or promised
    date instead of parsing it as null. ``single_line_exports`` lists the inputs with no multiline
    fields, which skips the quote check on their files.

    ``compress_outputs`` controls whether the dashboard export and the two scenario files are
    gzipped. If None, they are gzipped once the loaded orders reach about a million rows, the row
    limit of a spreadsheet.
    """

    risk: RiskModel = RiskModel()
    alerts: AlertLimits = AlertLimits(exposure_rise=None)
    domestic_country: str = DOMESTIC_COUNTRY
    strict_dates: bool = False
    single_line_exports: Collection[str] = ()
    compress_outputs: bool | None = None

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a nested mapping, such as parsed JSON."""
        nested_settings = {
            "risk": RiskModel(**config.get("risk", {})),
            "alerts": AlertLimits(**{**vars(cls.alerts), **config.get("alerts", {})}),
        }
        return cls(**{**config, **nested_settings})

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON string."""
        return cls.from_mapping(json.loads(text))

    def to_json(self) -> str:
        """Serialize the settings to a JSON string readable by ``from_json``."""
        return json.dumps(asdict(self), indent=2, default=sorted)
