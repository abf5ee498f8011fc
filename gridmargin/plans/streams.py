"""Streaming jobs that process all available files in a data folder and then stop.

Rerun a job with the same `output` to incrementally process files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from gridmargin.plans.tables import Tables
from gridmargin.streaming.binding import BindingEpisodes, BreachAlerts
from gridmargin.streaming.convergence import PriceConvergence, UnconvergedScores
from gridmargin.streaming.feeds import Feed, constraint_feed, link_feed, price_feed
from gridmargin.streaming.link import LinkMargins
from gridmargin.streaming.scores import DailyCompliance, MtuScores


def stream_mtu_scores(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Update each zone's worst-constraint and share scores as constraint files arrive."""
    return MtuScores(spark, output).catch_up(_create_constraint_feed(spark, data))


def stream_daily_compliance(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute daily compliance per zone, separating out rows published after a two-day cut-off."""
    return DailyCompliance(spark, output).catch_up(_create_constraint_feed(spark, data))


def stream_breach_alerts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Emit exactly one alert each time a binding constraint is below the target."""
    return BreachAlerts(spark, output).catch_up(_create_constraint_feed(spark, data))


def stream_binding_episodes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Track the time intervals during which each constraint remains binding."""
    return BindingEpisodes(spark, output).catch_up(_create_constraint_feed(spark, data))


def stream_price_convergence(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Update each zone's convergence status as prices and corrections arrive."""
    job = PriceConvergence(spark, Tables(spark, data).zone_groups, output)
    return job.catch_up(_create_price_feed(spark, data))


def stream_unconverged_scores(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Score MTUs from the constraint and price feeds, retracting a score once prices converge."""
    job = UnconvergedScores(spark, Tables(spark, data).zone_groups, output)
    return job.catch_up(
        _create_constraint_feed(spark, data), _create_price_feed(spark, data)
    )


def stream_link_margin(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Join streaming constraint rows to the link's forecast flow, regardless of arrival order."""
    feed = link_feed(spark, Tables(spark, data).path("link_domain"))
    return LinkMargins(spark, output).catch_up(feed)


def _create_constraint_feed(spark: SparkSession, data: str) -> Feed:
    return constraint_feed(spark, Tables(spark, data).path("fb_domain"))


def _create_price_feed(spark: SparkSession, data: str) -> Feed:
    return price_feed(spark, Tables(spark, data).path("spot_prices"))
