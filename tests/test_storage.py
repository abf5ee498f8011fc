"""Tests for result folders, versioned tables and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmargin.storage import versioned
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import (
    materialize,
    materialize_unless_scan,
    get_shared_folder,
    temporary_copies,
)
from gridmargin.storage.versioned import VersionedTable
from tests.builders import SCORES_SCHEMA, create_df, hour
from tests.comparison import collect_tuples

FIRST_WEEK, LATER_WEEK = hour(0), hour(24 * 14)
STORED_ROWS = [("X", FIRST_WEEK, 0.1), ("X", LATER_WEEK, 0.2), ("Y", LATER_WEEK, 0.3)]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    versioned_table.append(create_df(spark, SCORES_SCHEMA, STORED_ROWS), batch=0)
    return versioned_table


@pytest.fixture
def failing_rows(table):
    return table.read().filter(F.assert_true(F.col("score") < 0.25).isNull())


def read_reopened_table(table) -> list[tuple]:
    return collect_tuples(VersionedTable(table.spark, table.path).read())


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_temporary_copies_cleans_up_only_data_materialized_in_scope(spark, new_scratch):
    existing_df = materialize(spark.range(3))
    with temporary_copies(spark):
        results = ResultFolder(spark)
        results.write("ids", materialize(existing_df))
        assert len(new_scratch()) == 3
    assert len(new_scratch()) == 2
    assert collect_tuples(results.read("ids")) == collect_tuples(existing_df)


def test_materializes_aggregations_but_not_scans(table):
    scan_df = table.read().filter("score > 0")
    agg_df = table.read().groupBy("score").count()
    assert materialize_unless_scan(scan_df) is scan_df
    assert not set(materialize_unless_scan(agg_df).inputFiles()) & set(
        scan_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_result_write_is_atomic_and_never_overwrites(
    spark, tmp_path, table, failing_rows
):
    results = ResultFolder(spark, str(tmp_path / "out"))
    with pytest.raises(PySparkException):
        results.write("scores", failing_rows)
    assert not results.has("scores")

    results.write("scores", table.read())
    with pytest.raises(FileExistsError):
        results.write("scores", table.read().filter("false"))
    assert collect_tuples(results.finish("scores", lambda: failing_rows)) == STORED_ROWS


def test_result_without_success_marker_is_incomplete(spark, tmp_path, table):
    results = ResultFolder(spark, str(tmp_path))
    # Simulate partial output left by a non-atomic rename that copies one file at a time.
    (tmp_path / "scores").mkdir()
    (tmp_path / "scores" / "part-00000.parquet").write_text("half a table")
    assert not results.has("scores")
    assert collect_tuples(results.finish("scores", table.read)) == STORED_ROWS
    assert [path.read_text() for path in tmp_path.glob("_unfinished-*/*")] == [
        "half a table"
    ]
    with pytest.raises(FileExistsError):
        results.write("table", table.read())


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(table.periods[:1]).inputFiles()
    keys_df = create_df(
        spark, SCORES_SCHEMA, [(zone, LATER_WEEK, None) for zone in "YZ"]
    ).drop("score")
    table.upsert(
        create_df(spark, SCORES_SCHEMA, [("Z", LATER_WEEK, 0.9)]),
        keys_df,
        table.periods_of(keys_df),
    )

    assert read_reopened_table(table) == [*STORED_ROWS[:2], ("Z", LATER_WEEK, 0.9)]
    assert table.read(table.periods[:1]).inputFiles() == unaffected_files
    assert [path.rpartition("=")[2] for path in table.superseded_folders()] == [
        "2025-01-13"
    ]


def test_append_is_idempotent_per_batch_id(spark, table):
    VersionedTable(spark, table.path).append(
        create_df(spark, SCORES_SCHEMA, STORED_ROWS), batch=0
    )
    assert read_reopened_table(table) == STORED_ROWS


def test_manifest_size_does_not_grow_with_batch_count(table):
    for batch_id in range(1, 5):
        table.replace(table.periods, table.read(), batch_id)
    assert table.has_batch(2) and not table.has_batch(5)
    assert (
        len(
            {
                path.stat().st_size
                for path in Path(table.path, "versions").glob("*.json")
            }
        )
        == 1
    )


def test_compaction_excludes_latest_append(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PERIOD", 2)
    new_rows = [("Z", FIRST_WEEK, float(i)) for i in range(4)]
    for batch_id, row in enumerate(new_rows, start=1):
        table.append(create_df(spark, SCORES_SCHEMA, [row]), batch_id)
        assert collect_tuples(table.read_newest()) == [row]
    assert read_reopened_table(table) == STORED_ROWS + new_rows
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_failed_write_preserves_previous_version(table, failing_rows):
    with pytest.raises(PySparkException):
        table.replace(table.periods, failing_rows)
    assert read_reopened_table(table) == STORED_ROWS


def test_deleting_all_rows_preserves_schema(table):
    original_dtypes = table.read().dtypes
    table.replace(table.periods, table.read().filter("score > 1"))
    assert (read_reopened_table(table), table.read().dtypes) == ([], original_dtypes)


def test_write_from_stale_snapshot_is_rejected(spark, table):
    VersionedTable(spark, table.path).append(table.read())
    with pytest.raises(FileExistsError):
        table.append(table.read())
