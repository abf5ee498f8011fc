"""Load source files into typed Parquet tables.

Each job also writes a `files` table with the row and column counts of each source file.
"""

from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, nan_to_null, parse_number
from gridmargin.operators.frames import quoted_col, explode_structs, make_struct
from gridmargin.operators.prices import parse_prices
from gridmargin.operators.skew import lookup_join
from gridmargin.sources.constraints import read_constraints_from_footers
from gridmargin.sources.delimited import TextFiles
from gridmargin.sources.footers import read_footers
from gridmargin.sources.links import with_link_numbers, with_link_times
from gridmargin.storage import files
from gridmargin.storage.results import ResultFolder


def load_constraints(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    time_layouts: Sequence[str] = (),
) -> DataFrame:
    """Load a folder's Parquet files into the `constraints` table, converting NaN to null."""
    footers = read_footers(spark, folder)
    source_df = read_constraints_from_footers(spark, footers, time_layouts)
    double_cols = [name for name, dtype in source_df.dtypes if dtype == "double"]
    cleaned_cols = {name: nan_to_null(quoted_col(name)) for name in double_cols}
    results = ResultFolder(spark, output)
    table = results.write("constraints", source_df.withColumns(cleaned_cols))

    file_stats = {
        "file_name": [files.name_of(footer.path) for footer in footers],
        "n_rows": [footer.n_rows for footer in footers],
        "n_columns": [footer.n_columns for footer in footers],
    }
    results.write("files", spark.createDataFrame(pa.table(file_stats)))
    return table


def load_prices(
    delivery: TextFiles, output: str | None = None, time_layouts: Sequence[str] = ()
) -> DataFrame:
    """Parse price files into the `prices` table, whose `row_id` sorts in source order."""
    prices = parse_prices(delivery.require_files().rows(), time_layouts=time_layouts)
    return _load_table("prices", prices, delivery, output)


def load_link_exports(
    delivery: TextFiles, output: str | None = None, time_layouts: Sequence[str] = ()
) -> DataFrame:
    """Parse interconnector exports into the `link_exports` table."""
    exports = with_link_times(with_link_numbers(delivery.rows()), time_layouts)
    return _load_table("link_exports", exports, delivery, output)


def load_with_extra_columns(
    prices: TextFiles, exports: TextFiles, output: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load both sources with all their columns into `prices` and `link_exports` under `output`.

    For each source, returns the values no assessment reads, as both text and numbers. The results
    are in long format: one row per source line and extra column in that file's header.
    """
    results = ResultFolder(prices.lines.sparkSession, output)

    def load_and_extract_extras(
        name: str, parse: Callable, delivery: TextFiles
    ) -> DataFrame:
        with_extras = delivery.renumbered().with_further_columns()
        table = _load_table(
            name, parse(with_extras.rows()), with_extras, results.path_of(name)
        )
        standard_cols = delivery.text_format.columns.keys() - {"resolution_code"}
        return _extract_extra_values(table, with_extras, standard_cols)

    price_extras = load_and_extract_extras("prices", parse_prices, prices)
    return price_extras, load_and_extract_extras(
        "link_exports", with_link_numbers, exports
    )


def _extract_extra_values(
    df: DataFrame, delivery: TextFiles, standard_cols: Collection[str]
) -> DataFrame:
    value_structs = [
        make_struct(column_name=header, value_text=quoted_col(name))
        for name, header in delivery.text_format.columns.items()
        if name not in standard_cols
    ]
    null_string = F.lit(None).cast("string")
    value_structs = value_structs or [
        make_struct(column_name=null_string, value_text=null_string)
    ]
    unpivoted = df.select(
        F.col("file_name").alias("file_path"),
        F.col("row_id.position").alias("line_no"),
        explode_structs(value_structs),
    )
    header_names = delivery.headers().select(
        "file_path", F.explode("names").alias("column_name")
    )
    matched = lookup_join(
        unpivoted, header_names, ["file_path", "column_name"], "left_semi", "line_no"
    )
    return matched.withColumn(
        "value_number", canonical(parse_number(F.col("value_text")))
    )


def _load_table(
    name: str, df: DataFrame, delivery: TextFiles, output: str | None
) -> DataFrame:
    results = ResultFolder(df.sparkSession, output)
    table = results.write(name, df)
    column_counts = delivery.headers().select(
        F.col("file_path").alias("file_name"), F.size("names").alias("n_columns")
    )
    row_counts = table.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    results.write(
        "files", row_counts.join(column_counts, "file_name", "full").fillna(0)
    )
    return table
