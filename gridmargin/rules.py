"""Default regulatory and market parameters for the assessments."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

# Share of a constraint's capacity that must be available for cross-zonal trade.
TARGET_RATIO = 0.7

# Only physical lines and transformers are assessed.
BRANCH = "BRANCH"

HOME_OPERATOR = "TSO_DK"
HOME_ZONES = ("DK1", "DK2")

# For each home zone, the zones whose prices must be equal for it to count as converged.
HOME_PRICE_GROUPS = {"DK1": ("DK1", "DK2"), "DK2": ("DK1", "DK2", "SE4")}

MARKET_TIME_ZONE = "Europe/Copenhagen"

# The day-ahead market switched from hourly to quarter-hourly prices at this timestamp.
QUARTER_HOURLY_FROM = datetime(2025, 10, 1, tzinfo=UTC)

Zones = str | Iterable[str] | None


def parse_zones(zones: Zones) -> list[str] | None:
    """Return trimmed zone codes from an iterable or comma-separated string. None means all zones."""
    if zones is None:
        return None
    if isinstance(zones, str):
        return [zone.strip() for zone in zones.split(",") if zone.strip()]
    return [zone.strip() for zone in zones]


@dataclass(frozen=True)
class Bands:
    """Score bands defined as half-open intervals [low, high) between consecutive edges."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or not all(low < high for low, high in self.ranges):
            raise ValueError(
                f"band edges must be two or more increasing numbers: {self.edges}"
            )
        if len(self.labels) != len(self.ranges):
            raise ValueError(
                f"{len(self.ranges)} bands need as many labels: {self.labels}"
            )

    @property
    def ranges(self) -> list[tuple[float, float]]:
        return list(pairwise(self.edges))


# Bands of margin available for cross-zonal trade (MACZT) used in monitoring reports.
MARGIN_BANDS = Bands(
    edges=(-math.inf, 0.2, 0.5, 0.7, math.inf),
    labels=("MACZT < 20%", "20% ≤ MACZT < 50%", "50% ≤ MACZT < 70%", "MACZT ≥ 70%"),
)


@dataclass(frozen=True)
class Interconnector:
    """The identifiers and column names used in an interconnector's exports.

    `forecast_name` identifies the row containing the link's forecast flow. The two PTDF columns
    give the flow on a constraint per MW injected in the connected zone and at the link's hub.
    `zones` lists the codes to match in constraint names.
    """

    forecast_name: str
    zone_ptdf: str
    hub_ptdf: str
    zones: Sequence[str]


HOME_LINK = Interconnector(
    "DK1_GB_EXP", zone_ptdf="dk1", hub_ptdf="dk1_vl", zones=HOME_ZONES
)

# Hubs with PTDF columns in the home link's exports.
HOME_HUBS = ("DK1", "DK1_VL", "DK2", "SE4", "NO2")
