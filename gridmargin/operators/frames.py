"""General-purpose DataFrame and column helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, since source column names may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from named expressions and literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that explodes a fixed list of structs into rows."""
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which repeats
    string parsing. Emitting the values from a generator blocks this predicate pushdown.
    """
    if not columns:
        return df
    computed = df.withColumn("_computed", F.explode(F.array(make_struct(**columns))))
    fields = {name: F.col("_computed")[name] for name in columns}
    return computed.withColumns(fields).drop("_computed")
