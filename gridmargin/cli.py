"""Command-line interface for `gridmargin`."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridmargin.jobs import loading
from gridmargin.jobs.assessments import (
    ASSESSMENTS,
    Criteria,
    InputSources,
    assess_each_export,
    run_all_assessments,
    run_assessment,
)
from gridmargin.jobs.backfill import ScoreHistory
from gridmargin.jobs.exchange_limits import exchange_limits
from gridmargin.operators import convergence
from gridmargin.operators.prices import clean_prices
from gridmargin.operators.reports import sort_for_display
from gridmargin.plans.catalog import QUERIES
from gridmargin.rules import (
    HOME_HUBS,
    HOME_OPERATOR,
    HOME_ZONES,
    TARGET_RATIO,
    parse_zones,
)
from gridmargin.schema import MissingColumnsError
from gridmargin.session import build_session
from gridmargin.sources.constraints import read_constraints
from gridmargin.sources.delimited import TextFiles
from gridmargin.sources.links import LINK_FORMAT, read_link_exports
from gridmargin.sources.prices import PRICE_FORMAT, read_prices
from gridmargin.storage.results import ResultFolder
from gridmargin.storage.scratch import temporary_copies


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        spark = build_session(args.master)
        with temporary_copies(spark):
            sort_for_display(args.run(spark, args)).show(args.rows, truncate=60)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnsError,
        ValueError,
    ) as error:
        print(f"gridmargin: {error}", file=sys.stderr)
        return 2
    return 0


def _assess(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one assessment, or all eight. Repeat the command to finish a run that was stopped."""
    sources = InputSources(
        args.constraints, args.prices, args.link_exports, args.time_layouts
    )
    criteria = _build_criteria(args)
    if args.groups:
        groups = convergence.collect_group_members(
            spark.read.parquet(args.groups), parse_zones(args.zones)
        )
        criteria = replace(criteria, price_groups=groups)
    if args.only:
        return run_assessment(spark, args.only, sources, args.output, criteria)
    return run_all_assessments(spark, sources, args.output, criteria)


def _assess_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assess each interconnector export on its own, with and without the link's margin."""
    exports = read_link_exports(spark, args.path, time_layouts=args.time_layouts)
    return assess_each_export(exports, args.output, _build_criteria(args))


def _run_exchange_limits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find how much each two hubs could trade per period, as published and at the target."""
    source_files = TextFiles.from_path(spark, args.path, LINK_FORMAT)
    hubs = parse_zones(args.hubs)
    return exchange_limits(
        source_files, args.output, hubs, args.threshold, args.time_layouts
    )


def _converged(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the periods in which each zone's group had one price."""
    if args.groups:
        members = convergence.build_membership_lookup(spark.read.parquet(args.groups))
    else:
        members = convergence.build_membership_lookup_from_mapping(spark)
    prices = clean_prices(read_prices(spark, args.path, args.time_layouts))
    converged = convergence.find_converged_periods(prices, members)
    return ResultFolder(spark, args.output).write("converged_mtus", converged)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a delivery into a typed table, and report the files that were read."""
    if args.kind == "constraints":
        loading.load_constraints(spark, args.path, args.output, args.time_layouts)
    else:
        loader, text_format = {
            "prices": (loading.load_prices, PRICE_FORMAT),
            "link-exports": (loading.load_link_exports, LINK_FORMAT),
        }[args.kind]
        source_files = TextFiles.from_path(spark, args.path, text_format)
        if args.further_columns:
            source_files = source_files.with_further_columns()
        loader(source_files, args.output, args.time_layouts)
    return ResultFolder(spark, args.output).read("files")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the score history month by month, skipping the months that are finished."""
    history = ScoreHistory(spark, args.output)
    constraints = read_constraints(spark, args.path, args.time_layouts)
    history.backfill(constraints, args.first, args.last, args.redo)
    return history.summary()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    query = QUERIES[args.name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, args.data, output=args.output)
    return ResultFolder(spark, args.output).write(args.name, query(spark, args.data))


def _build_criteria(args: argparse.Namespace) -> Criteria:
    return Criteria(args.operator, args.zones, args.threshold)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridmargin")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler, with_criteria: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        if with_criteria:
            subparser.add_argument("--operator", default=HOME_OPERATOR)
            subparser.add_argument(
                "--zones", default=",".join(HOME_ZONES), help="comma-separated"
            )
            subparser.add_argument("--threshold", type=float, default=TARGET_RATIO)
        return subparser

    assess = add_command("assess", _assess, with_criteria=True)
    assess.add_argument("--constraints", help="folder of Parquet files")
    assess.add_argument("--prices", help="folder of tab-separated files")
    assess.add_argument(
        "--link-exports", help="comma-separated file, or a folder of them"
    )
    assess.add_argument(
        "--groups", help="Parquet table of price groups; default: home zones"
    )
    assess.add_argument("--only", choices=ASSESSMENTS)

    exports = add_command("assess-exports", _assess_exports, with_criteria=True)
    exports.add_argument("path", help="comma-separated file, or a folder of them")

    limits = add_command("exchange-limits", _run_exchange_limits)
    limits.add_argument("path", help="comma-separated file, or a folder of them")
    limits.add_argument("--hubs", default=",".join(HOME_HUBS), help="comma-separated")
    limits.add_argument("--threshold", type=float, default=TARGET_RATIO)

    converged = add_command("converged", _converged)
    converged.add_argument("path", help="folder of tab-separated price files")
    converged.add_argument(
        "--groups", help="Parquet table of price groups; default: home zones"
    )

    load = add_command("load", _load)
    load.add_argument("kind", choices=("constraints", "prices", "link-exports"))
    load.add_argument("path", help="file or folder")
    load.add_argument(
        "--further-columns", action="store_true", help="keep unknown text columns"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("path", help="folder of Parquet files")
    backfill.add_argument("--first", type=_parse_month, metavar="YYYY-MM")
    backfill.add_argument("--last", type=_parse_month, metavar="YYYY-MM")
    backfill.add_argument(
        "--redo", action="store_true", help="replace finished months too"
    )

    for command_parser in (assess, exports, limits, converged, load, backfill):
        command_parser.add_argument(
            "--time-layout",
            action="append",
            default=[],
            dest="time_layouts",
            metavar="LAYOUT",
            help="a further way in which times are written, such as 'DD.MM.YYYY hh:mm'; repeatable",
        )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `gridmargin list`"
    )
    query.add_argument("data", help="folder with one Parquet table per input")
    return parser
