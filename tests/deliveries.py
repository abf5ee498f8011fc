"""Export test tables as raw input files in their source formats."""

import csv
from pathlib import Path

import pyarrow.parquet as pq

from gridmargin.jobs.assessments import InputSources
from gridmargin.sources.delimited import TextFormat
from gridmargin.sources.links import LINK_FORMAT
from gridmargin.sources.prices import PRICE_FORMAT
from tests.brute_force import group_rows


def write_lines(table_path: str, output_dir: Path, line_end: str = "\n") -> str:
    """Reconstruct the source files in `output_dir` from a table of file lines."""
    lines = pq.read_table(table_path).sort_by("line_no").to_pylist()
    for (path,), rows in group_rows(lines, "file_path").items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(
            "".join(row["line_text"] + line_end for row in rows).encode()
        )
    return str(output_dir)


def write_deliveries(data_dir: str, output_dir: Path) -> InputSources:
    """Write constraints as Parquet (camelCase columns) and prices and exports as text, without IDs."""
    source_dirs = {
        name: output_dir / name for name in ("constraints", "prices", "link_exports")
    }
    for path in source_dirs.values():
        path.mkdir()

    domain = pq.read_table(f"{data_dir}/fb_domain.parquet").drop_columns(
        ["row_id", "file_name"]
    )
    domain = domain.rename_columns(
        [_to_camel_case(name) for name in domain.column_names]
    )
    midpoint = len(domain) // 2
    pq.write_table(domain[:midpoint], source_dirs["constraints"] / "first.parquet")
    pq.write_table(domain[midpoint:], source_dirs["constraints"] / "second.parquet")

    prices = (
        pq.read_table(f"{data_dir}/spot_prices.parquet").sort_by("row_id").to_pylist()
    )
    midpoint = len(prices) // 2
    _write_text(source_dirs["prices"] / "first.csv", prices[:midpoint], PRICE_FORMAT)
    _write_text(source_dirs["prices"] / "second.csv", prices[midpoint:], PRICE_FORMAT)

    exports = pq.read_table(f"{data_dir}/link_domain.parquet").to_pylist()
    for (name,), rows in group_rows(exports, "file_name").items():
        _write_text(source_dirs["link_exports"] / name, rows, LINK_FORMAT)
    return InputSources(**{name: str(path) for name, path in source_dirs.items()})


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


def _write_text(path: Path, rows: list[dict], text_format: TextFormat) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter=text_format.separator)
        writer.writerow(text_format.columns.values())
        writer.writerows([row[name] for name in text_format.columns] for row in rows)
