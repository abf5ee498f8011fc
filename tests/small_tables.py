"""Build test datasets from inline rows. Times are hour offsets from the start of 2025."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward_tables import get_table_schema
from tests.builders import hour
from tests.comparison import TABLES

Row = tuple[str, dict]


def constraint_row(
    hour_offset: float, name: str | None, ram: float, zone: str = "DK1", **overrides
) -> Row:
    """Build a constraint row rated 100 MW, so that `ram` is its margin in percent."""
    defaults = {
        "tso": "TSO_DK",
        "cnec_type": "BRANCH",
        "fmax": 100,
        "aac": 0,
        "non_redundant": True,
    }
    values = {
        "date_time_utc": hour(hour_offset),
        "cnec_name": name,
        "ram": ram,
        "bidding_zone_from": zone,
    }
    return "fb_domain", defaults | values | overrides


def revision_row(issued_hour: float, change_type: str, constraint: Row) -> Row:
    return "domain_revisions", constraint[1] | {
        "issued_at": hour(issued_hour),
        "change_type": change_type,
    }


def price_row(hour_offset: float, zone: str | None, price: object, **overrides) -> Row:
    """Build a raw spot price row."""
    values = {
        "date_time_utc": str(hour(hour_offset)),
        "map_code": zone,
        "price": str(price),
    }
    return "spot_prices", values | overrides


def export_row(
    hour_offset: float, name: str | None, ram: float, ptdf: float = 0, **overrides
) -> Row:
    """Build a link export constraint row rated 100 MW; `ptdf` is its sensitivity to the link."""
    values = {
        "datetime_utc": str(hour(hour_offset)),
        "critical_branch_name": name,
        "ram": ram,
        "dk1": ptdf,
    }
    return "link_domain", {"fmax": 100, "dk1_vl": 0} | values | overrides


def forecast_row(hour_offset: float, flow_mw: float | None) -> Row:
    return export_row(hour_offset, "DK1_GB_EXP", 0, fref=flow_mw)


def zone_group_rows(zone: str, *members: str) -> list[Row]:
    return [
        ("zone_groups", {"assessed_zone": zone, "member_zone": code})
        for code in members
    ]


def target_row(start_hour: float, end_hour: float, min_ratio: float) -> Row:
    period = {"valid_from": hour(start_hour), "valid_to": hour(end_hour)}
    return "zone_targets", {"bidding_zone": "DK1", "min_ratio": min_ratio} | period


def file_line_rows(table: str, *lines: str) -> list[Row]:
    numbered_lines = enumerate(lines, start=1)
    rows = (
        {"file_path": "a.csv", "line_no": n, "line_text": text}
        for n, text in numbered_lines
    )
    return [(table, row) for row in rows]


def write_tables(data_dir: Path, rows: list[Row]) -> str:
    """Write each table to Parquet, assigning row IDs from 1 in input order."""
    for table in TABLES:
        table_rows = (values for name, values in rows if name == table)
        records = [
            {"row_id": row_id, "revision_id": row_id, "file_name": "a"} | values
            for row_id, values in enumerate(table_rows, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, get_table_schema(table)),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)
