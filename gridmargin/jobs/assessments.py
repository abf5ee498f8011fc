"""The eight compliance assessments for an operator's zones, from input files to stored reports."""

import warnings
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.analyses.audits import summarize_deliveries
from gridmargin.operators import convergence, reports, scoring
from gridmargin.operators.frames import union_all
from gridmargin.operators.link import (
    build_weighted_pairs,
    get_required_link_columns,
    get_time_column,
)
from gridmargin.operators.margins import (
    MARGIN_INPUTS,
    credit_non_binding,
    select_keyed_branches,
    filter_zones,
    non_redundant,
    compute_scoped_margins,
    filter_to_scope,
)
from gridmargin.operators.prices import PRICE_INPUTS, clean_prices
from gridmargin.rules import (
    HOME_LINK,
    HOME_OPERATOR,
    HOME_PRICE_GROUPS,
    HOME_ZONES,
    TARGET_RATIO,
    Interconnector,
    Zones,
    parse_zones,
)
from gridmargin.schema import (
    NAME_COL,
    TIME_COL,
    ZONE_COL,
    require_columns,
    require_inputs,
)
from gridmargin.sources.constraints import read_constraints
from gridmargin.sources.links import read_link_exports
from gridmargin.sources.prices import read_prices
from gridmargin.storage import files
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import materialize, temporary_copies


@dataclass(frozen=True)
class InputSources:
    """Input paths. Each assessment reads only the inputs it needs.

    `time_layouts` lists timestamp formats to try, in order, in addition to the defaults.
    """

    constraints: str | None = None
    prices: str | None = None
    link_exports: str | None = None
    time_layouts: Sequence[str] = ()


@dataclass(frozen=True)
class Criteria:
    """The scope of an assessment and the compliance rules to apply."""

    operator: str = HOME_OPERATOR
    zones: Zones = HOME_ZONES
    threshold: float = TARGET_RATIO
    price_groups: Mapping[str, Sequence[str]] = field(
        default_factory=HOME_PRICE_GROUPS.copy
    )
    link: Interconnector = HOME_LINK


HOME_CRITERIA = Criteria()


@dataclass(frozen=True)
class _AssessmentRun:
    """The validated inputs of a run, with a scoring method for each assessment."""

    inputs: Mapping[str, DataFrame]
    criteria: Criteria
    results: ResultFolder

    def sharing_scans(self) -> Self:
        """Return a copy of this run with shared inputs materialized to avoid recomputing them."""
        columns = ["row_id", *MARGIN_INPUTS, "tso", "shadow_price", "non_redundant"]
        branches = filter_zones(
            select_keyed_branches(self.inputs["constraints"]), self.criteria.zones
        )
        in_scope = filter_to_scope(branches, self.criteria.operator).select(columns)
        shared_inputs = {
            "constraints": self.results.finish(
                "assessed_constraints", lambda: in_scope
            ),
            "link_pairs": self.results.finish("assessed_link_rows", self._link_pairs),
        }
        return replace(self, inputs={**self.inputs, **shared_inputs})

    def worst_constraint(self) -> DataFrame:
        return self._worst(self._margins())

    def compliant_share(self) -> DataFrame:
        return self._share(self._margins())

    def weighted_share(self) -> DataFrame:
        return scoring.weighted_share(
            self._margins(), self.criteria.zones, self.criteria.threshold
        )

    def binding_worst(self) -> DataFrame:
        # Most credited rows tie at 1.0. Dropping `row_id` breaks ties by smallest name, not load order.
        return self._worst(
            credit_non_binding(self._margins(), self.criteria.zones).drop("row_id")
        )

    def binding_share(self) -> DataFrame:
        return self._share(credit_non_binding(self._margins(), self.criteria.zones))

    def unconverged(self) -> DataFrame:
        converged = self.results.finish("converged_mtus", self._converged)
        scores = self._worst(non_redundant(self._margins()))
        return convergence.exclude_converged_scores(scores, converged)

    def link_with_mncc(self) -> DataFrame:
        return self._link_share(self._link_pairs(), "ratio_with_mncc")

    def link_without_mncc(self) -> DataFrame:
        return self._link_share(self._link_pairs(with_flow=False), "ratio_without_mncc")

    def _margins(self) -> DataFrame:
        return compute_scoped_margins(
            self.inputs["constraints"], self.criteria.operator
        )

    def _worst(self, margins: DataFrame) -> DataFrame:
        worst = scoring.worst_constraint(margins, self.criteria.zones)
        return worst.drop(NAME_COL).withColumnRenamed("ratio", "score")

    def _share(self, margins: DataFrame, copies: str | None = None) -> DataFrame:
        zones = self.criteria.zones
        threshold = self.criteria.threshold
        return scoring.compliant_share(margins, zones, threshold, copies=copies)

    def _link_pairs(self, with_flow: bool = True) -> DataFrame:
        if "link_pairs" in self.inputs:
            return self.inputs["link_pairs"]
        pairs = build_weighted_pairs(
            self.inputs["link_exports"], self.criteria.link, with_flow
        )
        return pairs.select(
            ZONE_COL,
            TIME_COL,
            NAME_COL,
            "copies",
            "ratio_with_mncc",
            "ratio_without_mncc",
        )

    def _link_share(self, pairs: DataFrame, ratio_col: str) -> DataFrame:
        return self._share(pairs.withColumnRenamed(ratio_col, "ratio"), copies="copies")

    def _converged(self) -> DataFrame:
        groups = self.criteria.price_groups
        members = sorted({member for group in groups.values() for member in group})
        prices = clean_prices(self.inputs["prices"], members)
        return convergence.find_converged_periods(
            prices,
            convergence.build_membership_lookup_from_mapping(
                prices.sparkSession, groups
            ),
        )


@dataclass(frozen=True)
class _Assessment:
    """An assessment's scoring function, inputs and additional required constraint columns."""

    score: Callable[[_AssessmentRun], DataFrame]
    reads: tuple[str, ...] = ("constraints",)
    also_required: tuple[str, ...] = ()


ASSESSMENTS = {
    "assess_worst_constraint": _Assessment(_AssessmentRun.worst_constraint),
    "assess_compliant_share": _Assessment(_AssessmentRun.compliant_share),
    "assess_weighted_share": _Assessment(_AssessmentRun.weighted_share),
    "assess_binding_worst": _Assessment(
        _AssessmentRun.binding_worst, also_required=("shadow_price",)
    ),
    "assess_binding_share": _Assessment(
        _AssessmentRun.binding_share, also_required=("shadow_price",)
    ),
    "assess_unconverged": _Assessment(
        _AssessmentRun.unconverged,
        reads=("constraints", "prices"),
        also_required=("non_redundant",),
    ),
    "assess_link_with_mncc": _Assessment(
        _AssessmentRun.link_with_mncc, reads=("link_exports",)
    ),
    "assess_link_without_mncc": _Assessment(
        _AssessmentRun.link_without_mncc, reads=("link_exports",)
    ),
}


def run_assessment(
    spark: SparkSession,
    name: str,
    sources: InputSources,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Run one of `ASSESSMENTS` and return the compliance rate and band shares for each zone.

    Writes `scores` and `report` to `output`, plus `converged_mtus` if the assessment uses prices.
    An interrupted run can be resumed with the same arguments.
    """
    run = _prepare_run(spark, [name], sources, output, criteria)
    with temporary_copies(spark):
        scores = run.results.finish("scores", lambda: ASSESSMENTS[name].score(run))
    return run.results.finish(
        "report", lambda: reports.build_zone_report(scores, criteria.threshold)
    )


def run_all_assessments(
    spark: SparkSession,
    sources: InputSources,
    output: str | None = None,
    criteria: Criteria = HOME_CRITERIA,
) -> DataFrame:
    """Run all assessments and return the compliance rate per assessment and zone.

    Writes the assessed rows, `scores/<assessment>`, `converged_mtus`, the combined `rates` and
    `bands`, and `inputs` (a summary of the files and rows read). Nothing is written unless all
    inputs pass validation. A rerun with the same arguments computes only the missing tables.
    """
    base_run = _prepare_run(spark, ASSESSMENTS, sources, output, criteria)
    with temporary_copies(spark):
        run = base_run.sharing_scans()
    results = run.results
    zones = run.criteria.zones
    threshold = run.criteria.threshold

    def materialize_scores(name: str) -> DataFrame:
        scores = results.finish(f"scores/{name}", lambda: ASSESSMENTS[name].score(run))
        return scores.withColumn("assessment", F.lit(name))

    # Run concurrently so one assessment's scan can use cores left idle by another's final stage.
    with ThreadPoolExecutor(len(ASSESSMENTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(materialize_scores), name)
            for name in ASSESSMENTS
        ]
        results.finish("inputs", lambda: _summarize_inputs(base_run.inputs))
        scores = union_all(future.result() for future in futures)

    group_cols = ["assessment"]
    results.finish(
        "bands",
        lambda: reports.compute_band_distribution(
            scores, zones, threshold, by=group_cols
        ),
    )
    return results.finish(
        "rates",
        lambda: reports.compute_compliance_rate(scores, threshold, by=group_cols),
    )


def assess_each_export(
    exports: DataFrame, output: str | None = None, criteria: Criteria = HOME_CRITERIA
) -> DataFrame:
    """Assess each export file separately, with and without the link's margin.

    Writes `scores` and `report` to `output`, and returns the rate per file, variant and zone.
    """
    require_columns(exports, get_required_link_columns(criteria.link), "link exports")
    variants = {"ratio_with_mncc": "with_mncc", "ratio_without_mncc": "without_mncc"}
    id_cols = ["file_name", ZONE_COL, TIME_COL, NAME_COL, "copies"]
    # The exports are scanned for both forecasts and constraints; materialize them to parse only once.
    margins = (
        build_weighted_pairs(materialize(exports), criteria.link)
        .withColumnsRenamed(variants)
        .unpivot(id_cols, list(variants.values()), "variant", "ratio")
    )
    group_cols = ["file_name", "variant"]
    threshold = criteria.threshold
    results = ResultFolder(exports.sparkSession, output)
    shares = scoring.compliant_share(
        margins, criteria.zones, threshold, by=group_cols, copies="copies"
    )
    scores = results.write("scores", shares)
    return results.write(
        "report", reports.compute_compliance_rate(scores, threshold, by=group_cols)
    )


def _prepare_run(
    spark: SparkSession,
    names: Collection[str],
    sources: InputSources,
    output: str | None,
    criteria: Criteria,
) -> _AssessmentRun:
    """Read and validate all inputs of the named assessments before claiming the output folder."""
    readers = {
        "constraints": read_constraints,
        "prices": read_prices,
        "link_exports": partial(read_link_exports, link=criteria.link),
    }
    assessments = [ASSESSMENTS[name] for name in names]
    required_inputs = [
        kind for kind in readers if any(kind in spec.reads for spec in assessments)
    ]
    if missing_inputs := [
        kind for kind in required_inputs if not getattr(sources, kind)
    ]:
        raise ValueError(f"no location was given for: {', '.join(missing_inputs)}")
    inputs = {
        kind: readers[kind](
            spark, getattr(sources, kind), time_layouts=sources.time_layouts
        )
        for kind in required_inputs
    }

    extra_cols = [column for spec in assessments for column in spec.also_required]
    required_cols = {
        "constraints": [*MARGIN_INPUTS, "tso", *extra_cols],
        "prices": PRICE_INPUTS,
        "link_exports": get_required_link_columns(criteria.link),
    }
    require_inputs({kind: (df, required_cols[kind]) for kind, df in inputs.items()})

    criteria = replace(criteria, zones=parse_zones(criteria.zones))
    ungrouped_zones = [
        zone for zone in criteria.zones or () if zone not in criteria.price_groups
    ]
    if ungrouped_zones and "prices" in required_inputs:
        warnings.warn(
            f"no price group for {', '.join(ungrouped_zones)}: no period counts as converged there",
            stacklevel=3,
        )
    results = ResultFolder(spark, output)
    input_metadata = {
        kind: files.fingerprint(spark, getattr(sources, kind))
        for kind in required_inputs
    }
    if sources.time_layouts:
        input_metadata["time_layouts"] = list(sources.time_layouts)
    results.claim(
        {"assessments": list(names), "inputs": input_metadata, **asdict(criteria)}
    )
    return _AssessmentRun(inputs, criteria, results)


def _summarize_inputs(inputs: Mapping[str, DataFrame]) -> DataFrame:
    return summarize_deliveries(
        {kind: (df, get_time_column(df)) for kind, df in inputs.items()}
    )
