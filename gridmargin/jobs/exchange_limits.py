"""Compute hub-to-hub exchange limits from the sensitivities (PTDFs) in interconnector exports."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.numbers import canonical, parse_number
from gridmargin.functions.text import trimmed
from gridmargin.functions.times import parse_time
from gridmargin.operators.frames import (
    explode_structs,
    make_struct,
    with_columns_evaluated_once,
)
from gridmargin.operators.names import aggregate_with_name_count
from gridmargin.rules import HOME_HUBS, HOME_LINK, TARGET_RATIO, Interconnector
from gridmargin.schema import NAME_COL, TIME_COL
from gridmargin.sources.delimited import TextFiles
from gridmargin.storage.results import ResultFolder


def exchange_limits(
    export_files: TextFiles,
    output: str | None = None,
    hubs: Sequence[str] = HOME_HUBS,
    target_ratio: float = TARGET_RATIO,
    time_layouts: Sequence[str] = (),
    link: Interconnector = HOME_LINK,
) -> DataFrame:
    """Write and return the `exchange_limits` table, with one row per MTU and ordered pair of hubs.

    An exchange loads each constraint by the difference between its PTDFs for the two hubs, and is
    limited by the constraint whose margin is exhausted first. `exchange_at_target_mw` is the limit
    that would apply if every constraint offered at least `target_ratio` of its capacity.
    """
    ptdf_cols = {hub: f"ptdf_{index}" for index, hub in enumerate(hubs)}
    if len(ptdf_cols) < 2:
        raise ValueError("an exchange needs two different hubs")
    columns = {
        **export_files.text_format.columns,
        **{name: hub for hub, name in ptdf_cols.items()},
    }
    df = replace(
        export_files, text_format=replace(export_files.text_format, columns=columns)
    ).rows()
    parsed_cols = {
        name: parse_number(F.col(name)) for name in ("fmax", "ram", *ptdf_cols.values())
    }
    parsed_cols[TIME_COL] = parse_time(F.col("datetime_utc"), time_layouts)
    df = with_columns_evaluated_once(df, parsed_cols)

    exchanges = [
        make_struct(
            from_hub=source,
            to_hub=sink,
            load=F.col(ptdf_cols[source]) - F.col(ptdf_cols[sink]),
        )
        for source, sink in permutations(ptdf_cols, 2)
    ]
    loads = (
        df.withColumnRenamed("critical_branch_name", NAME_COL)
        .dropna(subset=[TIME_COL, "ram"])
        .filter((F.col("fmax") > 0) & (trimmed(NAME_COL) != link.forecast_name))
        .select(TIME_COL, NAME_COL, "fmax", "ram", explode_structs(exchanges))
        .filter(F.col("load") > 0)
    )
    limit = canonical(F.try_divide("ram", "load"))
    limit_at_target = F.try_divide(
        F.greatest("ram", target_ratio * F.col("fmax")), "load"
    )
    limits = aggregate_with_name_count(
        loads,
        ["from_hub", "to_hub"],
        tightest=F.min(
            make_struct(max_exchange_mw=limit, limiting_cnec=F.col(NAME_COL))
        ),
        exchange_at_target_mw=F.min(canonical(limit_at_target)),
    ).select(
        TIME_COL, "from_hub", "to_hub", "n_cnecs", "tightest.*", "exchange_at_target_mw"
    )
    return ResultFolder(df.sparkSession, output).write("exchange_limits", limits)
