"""Streaming job that computes link margins from interconnector exports."""

from pyspark.sql import DataFrame

from gridmargin.operators.link import (
    EXPORT_PERIOD,
    select_assessable_constraints,
    join_forecast_flows,
    select_forecasts,
    get_required_link_columns,
)
from gridmargin.schema import NAME_COL, TIME_COL, ZONE_MTU_KEY
from gridmargin.streaming.base import StreamingJob


class LinkMargins(StreamingJob):
    """Join constraints to forecasts for the same period, emitting each pair once both arrive."""

    NEEDS = {"link_exports": get_required_link_columns()}

    def process(self, batch: int, link_exports: DataFrame) -> None:
        # Rows only join within an export file, so bucket both tables by file name instead of zone.
        constraints = self.table("constraints", key="file_name")
        flows = self.table("forecasts", key="file_name")
        columns = [
            "row_id",
            *EXPORT_PERIOD,
            *ZONE_MTU_KEY,
            NAME_COL,
            "fmax",
            "ram",
            "link_ptdf",
        ]
        constraints.append_as_read(
            select_assessable_constraints(link_exports).select(columns), batch
        )
        # Drop forecasts with unparseable timestamps: their raw text matches no assessable constraint.
        flows.append(
            select_forecasts(link_exports, keep=[TIME_COL]).dropna(subset=TIME_COL),
            batch,
        )

        known_flows = flows.read(constraints.newest_periods).drop(TIME_COL)
        pairs = join_forecast_flows(constraints.read_newest(), known_flows, "inner")
        earlier_constraints = constraints.read_earlier(flows.newest_periods)
        if earlier_constraints.inputFiles():
            new_flows = flows.read_newest().drop(TIME_COL)
            pairs = pairs.unionByName(
                join_forecast_flows(earlier_constraints, new_flows, "inner")
            )
        self.table("result", key="row_id").append(
            pairs.select(
                "row_id",
                "forecast_row_id",
                *ZONE_MTU_KEY,
                NAME_COL,
                "mncc",
                "ratio_with_mncc"
            ),
            batch,
        )
