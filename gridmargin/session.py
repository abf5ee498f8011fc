"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Inputs are highly compressed, so even a few megabytes benefit from multiple partitions.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("gridmargin").config(
        map=SPARK_CONF | dict(extra_conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
