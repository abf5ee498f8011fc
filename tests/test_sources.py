"""Tests for reading source files from disk. All contents, valid or malformed, are synthetic."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmargin.jobs import loading
from gridmargin.operators.prices import clean_prices, diagnose_time_parsing
from gridmargin.plans.tables import Tables
from gridmargin.schema import MissingColumnsError
from gridmargin.sources.constraints import read_constraints
from gridmargin.sources.delimited import TextFiles, TextFormat
from gridmargin.sources.links import LINK_FORMAT, read_link_exports
from gridmargin.sources.prices import PRICE_FORMAT, read_prices
from gridmargin.storage.results import ResultFolder
from tests.builders import create_df, hour
from tests.comparison import assert_same_rows, collect_dicts, collect_tuples
from tests.deliveries import write_lines

PRICE_HEADER = "DateTime(UTC)\tMapCode\tPrice[Currency/MWh]"


@pytest.mark.parametrize("read", [read_constraints, read_prices, read_link_exports])
def test_reader_raises_when_no_data_files_exist(spark, tmp_path, read):
    (tmp_path / "note.txt").write_text("Files land here.")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            read(spark, str(path))


def test_parquet_files_with_schema_drift_are_unioned_by_name(spark, tmp_path):
    input_dir = tmp_path / "week [1] {a}"
    (input_dir / "old").mkdir(parents=True)
    (input_dir / "note.txt").write_text("Files land here.")
    columns_by_file = {
        "a.parquet": {
            "dateTimeUtc": pa.array([hour(0)], pa.timestamp("ns")),
            "ram": [1],
        },
        "b b.parquet": {
            "ram": [2.5],
            "date_time_utc": [hour(1)],
            "ptdf.DK1": [0.5],
            "tag": [7],
        },
        "c[1].parquet": {
            "dateTimeUtc": ["2025-01-01T03:00+01:00"],
            "ram": ["3"],
            "tag": ["x"],
        },
        "d.parquet": {
            "dateTimeUtc": pa.array([hour(3), None], pa.timestamp("ms", "Asia/Tokyo")),
            "ram": [math.nan, 5.0],
            "shadowPrice": [None, None],
            "tag": [None, None],
        },
        "e.parquet": {"ram": pa.array([], pa.float64())},
        "old/a.parquet": {"ram": [99]},
    }
    for file_name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), input_dir / file_name)

    loaded_df = loading.load_constraints(
        spark.newSession(), str(input_dir), str(tmp_path / "out")
    )
    assert collect_tuples(
        loaded_df, "file_name", "date_time_utc", "ram", "`ptdf.DK1`", "tag"
    ) == [
        ("a.parquet", hour(0), 1.0, None, None),
        ("b b.parquet", hour(1), 2.5, 0.5, "7"),
        ("c[1].parquet", hour(2), 3.0, None, "x"),
        ("d.parquet", None, 5.0, None, None),
        ("d.parquet", hour(3), None, None, None),
    ]
    assert collect_tuples(ResultFolder(spark, tmp_path / "out").read("files")) == [
        ("a.parquet", 1, 2),
        ("b b.parquet", 1, 4),
        ("c[1].parquet", 1, 3),
        ("d.parquet", 2, 4),
        ("e.parquet", 0, 1),
    ]


def test_column_name_variants_are_merged_when_types_match(spark, tmp_path):
    pq.write_table(
        pa.table({"cnecName": ["B", "A"], "ram": [1.0, 2.0]}), tmp_path / "1.parquet"
    )
    pq.write_table(pa.table({"cnec_name": ["C"], "aac": [3.0]}), tmp_path / "2.parquet")
    df = read_constraints(spark, str(tmp_path)).orderBy("row_id")
    assert [
        (row["cnec_name"], row["ram"], row["aac"]) for row in collect_dicts(df)
    ] == [
        ("B", 1.0, None),
        ("A", 2.0, None),
        ("C", None, 3.0),
    ]


@pytest.mark.parametrize(
    ("table", "text_format", "line_end"),
    [("spot_file_lines", PRICE_FORMAT, "\n"), ("link_file_lines", LINK_FORMAT, "\r\n")],
)
def test_from_path_matches_from_lines_across_input_splits(
    spark, awkward_data, tmp_path, table, text_format, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    tables = Tables(spark, awkward_data)
    input_dir = write_lines(tables.path(table), tmp_path, line_end)
    files = TextFiles.from_path(session, input_dir, text_format)
    expected_df = TextFiles.from_lines(tables.read(table), text_format).rows()
    assert files.lines.select("split").distinct().count() > 1
    assert_same_rows(files.renumbered().rows(), expected_df)
    sorted_rows = [
        collect_dicts(df.orderBy("row_id").drop("row_id"))
        for df in (files.rows(), expected_df)
    ]
    assert sorted_rows[0] == sorted_rows[1]


@pytest.mark.parametrize("n_files", [1, 300])
def test_parquet_loading_is_independent_of_file_count(spark, tmp_path, n_files):
    nested = pa.array([{"at": hour(0)}], pa.struct([("at", pa.timestamp("ns"))]))
    for number in range(n_files):
        pq.write_table(
            pa.table({"ram": [1.0], "audit": nested}), tmp_path / f"{number}.parquet"
        )
    loaded_df = read_constraints(spark.newSession(), str(tmp_path))
    assert (
        collect_tuples(loaded_df, "ram", "audit.at")
        == [(1.0, 1_735_689_600 * 10**9)] * n_files
    )


def test_hidden_files_are_read_with_original_names(spark, tmp_path):
    stems = [".c", "_b", "a"]
    for i, stem in enumerate(stems):
        (tmp_path / f"{stem}.csv").write_text(f"{PRICE_HEADER}\n{hour(0)}\tDK1\t{i}")
        pq.write_table(pa.table({"ram": [i]}), tmp_path / f"{stem}.parquet")
    prices = collect_tuples(read_prices(spark, str(tmp_path)), "file_name", "price")
    assert prices == [(f"{stem}.csv", str(i)) for i, stem in enumerate(stems)]
    constraints = collect_tuples(
        read_constraints(spark, str(tmp_path)), "file_name", "ram"
    )
    assert constraints == [(f"{stem}.parquet", i) for i, stem in enumerate(stems)]


def test_only_first_line_is_header_and_no_scratch_data_is_written(
    spark, tmp_path, new_scratch
):
    (tmp_path / "a.csv").write_text(f"{PRICE_HEADER}\n{PRICE_HEADER}\n\t\t\n")
    (tmp_path / "b.csv").write_text(f"\n{PRICE_HEADER}\n")
    (tmp_path / "c.csv").touch()
    assert collect_tuples(
        read_prices(spark, str(tmp_path)), "row_id.*", "map_code"
    ) == [
        ("a.csv", 2, "MapCode"),
        ("a.csv", 3, None),
        ("b.csv", 2, None),
    ]
    assert not new_scratch()


def test_extra_columns_are_kept_when_requested(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "MapCode\tCurrency\tPRICE\t\ta.b\nDK1\tEUR\t1\t2\t3"
    )
    (tmp_path / "b.csv").write_text("currency\tMapCode\ndkk\tDK2")
    assert read_prices(spark, str(tmp_path)).columns == [
        "row_id",
        "file_name",
        "map_code",
    ]
    df = read_prices(spark, str(tmp_path), further_columns=True).drop(
        "row_id", "file_name"
    )
    assert df.columns == ["map_code", "Currency", "PRICE_2", "a.b", "currency_2"]
    assert collect_tuples(df) == [
        ("DK1", "EUR", "1", "3", None),
        ("DK2", None, None, None, "dkk"),
    ]


def test_fallback_time_layouts_are_opt_in_and_tried_in_order(spark, tmp_path):
    layouts = ["YYYY/MM/DD hh:mm", "MM/DD/YYYY hh:mm", "DD/MM/YYYY hh:mm", "DD.MM.YYYY"]
    cases = [
        ("2025-01-31T01:00+01:00", 0, datetime(2025, 1, 31)),
        (" 2025/01/31 23:59\xa0", 1, datetime(2025, 1, 31, 23, 59)),
        ("01/10/2025 00:00", 2, datetime(2025, 1, 10)),
        ("13/10/2025 00:00", 3, datetime(2025, 10, 13)),
        ("29.02.2024", 4, datetime(2024, 2, 29)),
    ]
    cases += [
        (text, None, None)
        for text in ("29.02.2025", "2025/01/31 24:00", "1/10/2025 00:00")
    ]
    (tmp_path / "a.csv").write_text(
        PRICE_HEADER + "".join(f"\n{t}\tDK1\t1" for t, *_ in cases)
    )
    parsed_df = diagnose_time_parsing(read_prices(spark, str(tmp_path)), layouts)
    assert collect_tuples(
        parsed_df, "time_text", "layout_no", "date_time_utc"
    ) == sorted(cases)
    assert clean_prices(read_prices(spark, str(tmp_path))).count() == 1
    assert clean_prices(read_prices(spark, str(tmp_path), layouts)).count() == 5
    with pytest.raises(ValueError, match="hh:mm"):
        read_prices(spark, str(tmp_path), ["hh:mm"])


def test_parses_quoted_fields_and_duplicate_headers(spark):
    lines = [
        'b,"a",b',
        '"x, ""y""",1,2',
        'say "hi",""',
        '"cut, off',
        "",
        ",,",
        f'"{"z" * 50_000}"',
    ]
    lines_df = create_df(
        spark,
        "file_path string, line_no long, line_text string",
        [("f.csv", line_no, line) for line_no, line in enumerate(lines, start=1)],
    )
    df = TextFiles.from_lines(
        lines_df, TextFormat(",", {"a": "a", "b": "b", "c": "c"})
    ).rows()
    assert collect_tuples(df, "row_id.position", "a", "b", "c") == [
        (2, "1", 'x, "y"', None),
        (3, None, 'say "hi"', None),
        (4, None, "cut, off", None),
        (6, None, None, None),
        (7, None, "z" * 50_000, None),
    ]


def test_reads_single_file_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(
        f"{PRICE_HEADER}\n{hour(0)}\tDK1\t2,5\n{hour(0)}\tDK1\t1", "utf-8-sig"
    )
    cleaned_df = clean_prices(read_prices(spark, str(path)))
    assert collect_tuples(cleaned_df.drop("row_id")) == [("DK1", hour(0), 2.5)]


def test_raises_when_required_column_is_missing_from_all_files(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("MapCode\tCost\nDK1\t2")
    with pytest.raises(MissingColumnsError, match="prices: date_time_utc, price"):
        clean_prices(read_prices(spark, str(tmp_path)))


def test_load_prices_preserves_source_order_and_reports_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        PRICE_HEADER + "".join(f"\n\t\t{n}" for n in range(12))
    )
    (tmp_path / "b.csv").write_text("Price[Currency/MWh]\n12\n\n13\n")
    (tmp_path / "c.csv").write_text(f"{PRICE_HEADER}\tCurrency\n")
    output_dir = str(tmp_path / "out")
    loaded_df = loading.load_prices(
        TextFiles.from_path(spark, str(tmp_path), PRICE_FORMAT), output_dir
    )
    assert [row["price"] for row in collect_dicts(loaded_df.orderBy("row_id"))] == list(
        range(14)
    )
    report_df = ResultFolder(spark, output_dir).read("files")
    assert collect_tuples(report_df) == [
        ("a.csv", 12, 3),
        ("b.csv", 2, 1),
        ("c.csv", 0, 4),
    ]
