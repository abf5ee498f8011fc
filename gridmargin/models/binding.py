"""Predict whether a constraint will be binding, using only data available at publication."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmargin.functions.numbers import clamp
from gridmargin.functions.verdicts import is_binding
from gridmargin.operators.skew import lookup_join
from gridmargin.schema import CONSTRAINT_KEY
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import materialize

# A row's stratum (`situation`) combines its redundancy flag (false, true, null) and 5% margin bin.
_REDUNDANCY_STATES = 3
_MARGIN_BINS = 21

# Pseudo-counts: the number of rows, or expected bindings, at which data and prior weigh equally.
_STRATUM_PRIOR_WEIGHT = 10.0
_CONSTRAINT_PRIOR_WEIGHT = 10.0


@dataclass(frozen=True)
class BindingModel:
    """An empirical Bayes model: the stratum's binding rate times a per-constraint factor.

    The factor is the ratio of a constraint's observed bindings to those expected from its strata.
    Both parts are shrunk towards a coarser estimate to handle rare and unseen cases.
    """

    situations: DataFrame
    constraints: DataFrame

    @classmethod
    def train(cls, margins: DataFrame, folder: str | None = None) -> Self:
        """Fit the model in one pass over `margins` and save it to `folder`."""
        counts = materialize(
            margins.groupBy(*CONSTRAINT_KEY, _stratum_id().alias("situation")).agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_binding()).alias("n_binding"),
            )
        )
        model_folder = ResultFolder(margins.sparkSession, folder)
        stratum_rates = model_folder.write(
            "situations", _estimate_stratum_rates(counts)
        )
        observed = F.sum("n_binding")
        expected = F.sum(F.col("n_rows") * F.col("rate"))
        factor = (observed + _CONSTRAINT_PRIOR_WEIGHT) / (
            expected + _CONSTRAINT_PRIOR_WEIGHT
        )
        factors = (
            _with_stratum_rate(counts, stratum_rates)
            .groupBy(CONSTRAINT_KEY)
            .agg(factor.alias("factor"))
        )
        return cls(stratum_rates, model_folder.write("constraints", factors))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that `train` saved to `folder`."""
        model_folder = ResultFolder(spark, folder)
        return cls(model_folder.read("situations"), model_folder.read("constraints"))

    def predict(self, margins: DataFrame) -> DataFrame:
        """Add the binding probability `p_binding` to every row. Shadow prices are not used."""
        with_rates = _with_stratum_rate(
            margins.withColumn("situation", _stratum_id()), self.situations
        )
        probability = F.col("rate") * F.coalesce("factor", F.lit(1.0))
        return lookup_join(with_rates, self.constraints, CONSTRAINT_KEY, "left").select(
            *margins.columns, clamp(probability).alias("p_binding")
        )


def _stratum_id() -> Column:
    redundancy = F.coalesce(
        F.col("non_redundant").cast("int"), F.lit(_REDUNDANCY_STATES - 1)
    )
    return redundancy * _MARGIN_BINS + F.floor(clamp("ratio") * (_MARGIN_BINS - 1))


def _with_stratum_rate(df: DataFrame, stratum_rates: DataFrame) -> DataFrame:
    """Broadcast join the stratum rates. There are always 63 strata, so no size check is needed."""
    return df.join(F.broadcast(stratum_rates), "situation")


def _estimate_stratum_rates(counts: DataFrame) -> DataFrame:
    """Estimate each possible stratum's binding rate, shrunk towards its redundancy state's rate."""
    all_strata = counts.sparkSession.range(
        0, _REDUNDANCY_STATES * _MARGIN_BINS, numPartitions=1
    )
    totals = (
        counts.unionByName(all_strata.toDF("situation"), allowMissingColumns=True)
        .fillna(0)
        .groupBy("situation")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_binding").alias("n_binding"))
    )
    state_window = Window.partitionBy(F.floor(F.col("situation") / _MARGIN_BINS))
    state_rate = (F.sum("n_binding").over(state_window) + 1) / (
        F.sum("n_rows").over(state_window) + 2
    )
    rate = (F.col("n_binding") + _STRATUM_PRIOR_WEIGHT * state_rate) / (
        F.col("n_rows") + _STRATUM_PRIOR_WEIGHT
    )
    return totals.select("situation", rate.alias("rate"))
