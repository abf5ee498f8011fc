"""Column names shared by the library, and the check that an input has the ones it needs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

TIME_COL = "date_time_utc"
ZONE_COL = "bidding_zone"
NAME_COL = "cnec_name"

ZONE_MTU_KEY = [ZONE_COL, TIME_COL]
CONSTRAINT_KEY = [ZONE_COL, NAME_COL]
CONSTRAINT_MTU_KEY = [ZONE_COL, NAME_COL, TIME_COL]


@dataclass(frozen=True)
class MarginColumns:
    """Where the scoring methods find their inputs. Results always carry the standard names."""

    time: str = TIME_COL
    zone: str = ZONE_COL
    name: str = NAME_COL
    ratio: str = "ratio"
    ram: str = "ram"
    aac: str = "aac"
    shadow_price: str = "shadow_price"
    order: str = "row_id"


@dataclass(frozen=True)
class PriceColumns:
    """Where price cleaning finds its inputs. Results always carry the standard names."""

    time: str = TIME_COL
    zone: str = "map_code"
    price: str = "price"
    update_time: str = "update_time_utc"
    sequence: str = "sequence_no"
    order: str = "row_id"


MARGIN_COLUMNS = MarginColumns()
PRICE_COLUMNS = PriceColumns()


class MissingColumnsError(KeyError):
    """Inputs lack required columns. `missing` lists them by input."""

    def __init__(self, missing: Mapping[str, list[str]]):
        super().__init__(dict(missing))
        self.missing = dict(missing)

    def __str__(self) -> str:
        parts = (
            f"{label}: {', '.join(names)}" for label, names in self.missing.items()
        )
        return f"required columns are missing from {'; '.join(parts)}"


def require_inputs(inputs: Mapping[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Check several labelled inputs at once, naming every missing column of each. Runs no job."""
    missing = {}
    for label, (frame, required) in inputs.items():
        absent = [name for name in dict.fromkeys(required) if name not in frame.columns]
        if absent:
            missing[label] = absent
    if missing:
        raise MissingColumnsError(missing)


def require_columns(frame: DataFrame, required: Iterable[str], label: str) -> None:
    """Check one input, naming every missing column. Runs no job."""
    require_inputs({label: (frame, required)})
