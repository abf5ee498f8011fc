"""Access to a data folder, where each table is a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridmargin.operators.convergence import (
    GROUP_INPUTS,
    find_converged_periods,
    build_membership_lookup,
)
from gridmargin.operators.margins import compute_valid_margins
from gridmargin.operators.prices import PRICE_INPUTS, clean_prices
from gridmargin.operators.scoring import score_by_min_ratio
from gridmargin.schema import require_inputs
from gridmargin.sources.constraints import read_constraints
from gridmargin.sources.delimited import TextFiles, TextFormat, read_lines_table
from gridmargin.sources.links import LINK_FORMAT, read_link_exports
from gridmargin.sources.prices import PRICE_FORMAT, read_prices
from gridmargin.storage import files


@dataclass(frozen=True)
class Tables:
    """The source tables in a data folder and the derived views used by most analyses."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(files.literal(self.path(table)))

    @cached_property
    def constraints(self) -> DataFrame:
        return read_constraints(self.spark, self.path("fb_domain"))

    @cached_property
    def delivered_prices(self) -> DataFrame:
        return read_prices(self.spark, self.path("spot_prices"))

    @cached_property
    def link_exports(self) -> DataFrame:
        return read_link_exports(self.spark, self.path("link_domain"))

    @cached_property
    def price_files(self) -> TextFiles:
        """Price files awaiting ingestion, read from their table of raw lines."""
        return self.text_files("spot_file_lines", PRICE_FORMAT)

    @cached_property
    def link_files(self) -> TextFiles:
        """Interconnector exports awaiting ingestion, read from their table of raw lines."""
        return self.text_files("link_file_lines", LINK_FORMAT)

    @cached_property
    def zone_groups(self) -> DataFrame:
        return self.read("zone_groups")

    @cached_property
    def margins(self) -> DataFrame:
        """All operators' constraint rows with complete, finite values, plus their margin ratio."""
        return compute_valid_margins(self.constraints)

    @cached_property
    def scores(self) -> DataFrame:
        """The minimum margin ratio per zone and MTU."""
        return score_by_min_ratio(self.margins)

    @cached_property
    def prices(self) -> DataFrame:
        """Deduplicated prices, keeping the first valid price per zone and timestamp."""
        return clean_prices(self.delivered_prices)

    @cached_property
    def members(self) -> DataFrame:
        """The price group membership lookup table, for joining to prices."""
        return build_membership_lookup(
            self.zone_groups, self.delivered_prices.select("map_code")
        )

    @cached_property
    def converged(self) -> DataFrame:
        """The timestamps at which prices converged within each zone's group."""
        require_inputs(
            {
                "prices": (self.delivered_prices, PRICE_INPUTS),
                "zone groups": (self.zone_groups, GROUP_INPUTS),
            }
        )
        return find_converged_periods(self.prices, self.members)

    def text_files(self, table: str, text_format: TextFormat) -> TextFiles:
        return TextFiles.from_lines(
            read_lines_table(self.spark, self.path(table)), text_format
        )
