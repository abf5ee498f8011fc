"""Statistical and ML queries: confidence intervals, forecasts and explanatory analyses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.times import timestamp_literal
from gridmargin.functions.verdicts import is_binding
from gridmargin.models.binding import BindingModel
from gridmargin.models.bootstrap import bootstrap_rate_intervals
from gridmargin.models.explanation import build_mtu_conditions, rank_conditions
from gridmargin.models.forecast import forecast_day_ahead
from gridmargin.models.profiles import cluster_profiles, build_daily_profiles
from gridmargin.plans.tables import Tables
from gridmargin.schema import TIME_COL

# Default train/test cutoff. Models train on earlier MTUs and predict on the rest.
TRAIN_BEFORE = datetime(2025, 10, 1, tzinfo=UTC)


def bootstrap_compliance_interval(spark: SparkSession, data: str) -> DataFrame:
    """Return each zone's compliance rate with a 95% bootstrap confidence interval.

    The interval accounts for dependence within a day.
    """
    return bootstrap_rate_intervals(Tables(spark, data).scores)


def predict_binding(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a model, then predict binding probabilities from `train_before` onward."""
    margins = Tables(spark, data).margins
    is_training = F.col(TIME_COL) < timestamp_literal(train_before)
    model = BindingModel.train(margins.filter(is_training), output)
    predictions = model.predict(margins.filter(~is_training))
    return predictions.select("row_id", is_binding().alias("is_binding"), "p_binding")


def forecast_worst_margin(
    spark: SparkSession, data: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return day-ahead forecasts and actual values of each zone's worst-constraint margin."""
    return forecast_day_ahead(Tables(spark, data).scores, train_before)


def cluster_daily_profiles(spark: SparkSession, data: str) -> DataFrame:
    """Group each zone's daily worst-constraint margin profiles into six clusters."""
    return cluster_profiles(build_daily_profiles(Tables(spark, data).scores))


def explain_noncompliance(spark: SparkSession, data: str) -> DataFrame:
    """Rank deratings, outages, time, price and link flow by how well they explain noncompliance."""
    tables = Tables(spark, data)
    return rank_conditions(
        build_mtu_conditions(tables.constraints, tables.prices, tables.link_exports)
    )
