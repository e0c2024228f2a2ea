"""The command line: `python -m ratewright <command>`. A scheduler can rely on its exit status."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewright.audits.parity import parity_summary
from ratewright.catalog import REPORTS
from ratewright.jobs import build, exhibits, landing, rebuild, refresh
from ratewright.plans.book import Book
from ratewright.session import build_session
from ratewright.settings import (
    parse_source_groups,
    parse_lookups,
    read_settings,
    parse_study,
)
from ratewright.sources.schemas import SchemaError
from ratewright.sources.scratch import materialize
from ratewright.sources.tables import read_table, write_table
from ratewright.streaming.runner import Pace
from ratewright.study import STUDY, Study

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
STUDY_OPTIONS = ("valuation_date", "first_quarter", "loss_basis", "coverages")


def _show(frame: DataFrame) -> None:
    frame.show(MAX_DISPLAY_ROWS, truncate=40)


def _resolve_study(arguments: argparse.Namespace) -> Study:
    """The standard study, or that of the report asked for, changed by the settings file and the switches."""
    own = (
        inspect.signature(REPORTS[arguments.name]).parameters.get("study")
        if "name" in arguments
        else None
    )
    switches = {name: getattr(arguments, name) for name in STUDY_OPTIONS}
    return parse_study(
        read_settings(arguments.config), own.default if own else STUDY, **switches
    )


def _resolve_source_groups(
    arguments: argparse.Namespace, study: Study
) -> list[landing.SourceGroup]:
    return parse_source_groups(
        read_settings(arguments.config),
        study,
        policy=arguments.policy_source,
        claims=arguments.claims_source,
    )


def _load_book(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> Book:
    return Book(
        spark,
        arguments.landing,
        study,
        lookups=[lookup.read(spark) for lookup in arguments.lookups],
    )


def _report_check_results(spark: SparkSession, output: str, results: DataFrame) -> int:
    """Show the check results and what breaks each failed check of severity error; 1 if there is any."""
    _show(results)
    failed = results.filter("severity = 'error' AND NOT passed").collect()
    for check in failed:
        log.error(
            "%s fails %s %d times", check.table_name, check.check_name, check.failures
        )
        _show(exhibits.failing_rows(spark, output, check.table_name, check.check_name))
    return int(bool(failed))


def land_command(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> int:
    """Copy source tables into the landing folder."""
    _show(
        landing.describe_landed(
            landing.land(
                spark,
                _resolve_source_groups(arguments, study),
                arguments.landing,
                study,
                arguments.only,
            )
        )
    )
    return 0


def build_command(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> int:
    """Store every model and both exhibits, or rebuild only some from the stored ones; then check the exhibits."""
    book = _load_book(spark, arguments, study)
    output = arguments.output
    only = arguments.only
    stored = rebuild.rebuild(book, output, only) if only else build.build(book, output)
    _show(build.describe_models(spark, stored))
    if stored.keys().isdisjoint(exhibits.EXHIBITS):
        return 0
    return _report_check_results(
        spark, output, read_table(spark, output, build.CHECK_RESULTS)
    )


def check_command(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> int:
    """Check the stored exhibits."""
    results = exhibits.exhibit_checks(spark, arguments.landing, study, arguments.output)
    return _report_check_results(
        spark, arguments.output, materialize(results, "checks")
    )


def refresh_command(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> int:
    """Land, build the exhibits and check them, taking up a refresh that stopped early."""
    groups = _resolve_source_groups(arguments, study)
    folders = (arguments.landing, arguments.output)
    _show(
        refresh.refresh(
            spark, groups, *folders, study, arguments.retry_seconds, arguments.lookups
        )
    )
    return _report_check_results(
        spark,
        arguments.output,
        read_table(spark, arguments.output, build.CHECK_RESULTS),
    )


def parity_command(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> int:
    """Compare both exhibits with those of another system."""
    legacy = {
        name: read_table(spark, arguments.legacy, name) for name in exhibits.EXHIBITS
    }
    differences = materialize(
        parity_summary(_load_book(spark, arguments, study).folded(), legacy), "parity"
    )
    _show(differences)
    return int(not differences.isEmpty())


def report_command(
    spark: SparkSession, arguments: argparse.Namespace, study: Study
) -> int:
    """Run one report, merge or stream by name; show its first rows, and store all if there is an output folder."""
    report = REPORTS[arguments.name]
    pace = Pace(interval=arguments.every)
    offered = {
        "study": study,
        "output": arguments.output,
        "pace": pace,
        "lookups": arguments.lookups,
    }
    accepted = inspect.signature(report).parameters
    rows = report(
        spark,
        arguments.landing,
        **{name: value for name, value in offered.items() if name in accepted},
    )
    _show(
        write_table(rows, arguments.output, arguments.name)
        if arguments.output
        else rows
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--landing", required=True, help="folder of the landed tables")
    common.add_argument(
        "--config", help="TOML file with the study, the table map and lookups"
    )
    common.add_argument(
        "--valuation-date",
        type=date.fromisoformat,
        help="first day that is not yet earned",
    )
    common.add_argument("--first-quarter", type=int, help="year * 100 + quarter")
    common.add_argument("--loss-basis", choices=["incurred", "paid"])
    common.add_argument(
        "--coverages", nargs="+", help="coverages of the quarterly tables"
    )

    sources = argparse.ArgumentParser(add_help=False)
    sources.add_argument(
        "--policy-source", help="folder or JDBC address of the policy warehouse"
    )
    sources.add_argument(
        "--claims-source", help="folder or JDBC address of the claims system"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="folder of the stored results")

    parser = argparse.ArgumentParser(
        prog="ratewright", description="Exposure, premium and loss-ratio jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.removesuffix("_command"),
            help=run.__doc__,
            parents=[common, *parents],
        )
        subparser.set_defaults(run=run)
        return subparser

    command(land_command, sources).add_argument(
        "--only", nargs="+", default=(), help="logical table names"
    )
    command(build_command, output).add_argument(
        "--only", nargs="+", default=(), help=", ".join(rebuild.INPUTS)
    )
    command(check_command, output)
    command(refresh_command, sources, output).add_argument(
        "--retry-seconds", type=float, default=300.0
    )
    command(parity_command).add_argument(
        "--legacy", required=True, help="folder with the other system's exhibits"
    )
    report = command(report_command)
    report.add_argument(
        "name", choices=list(REPORTS), metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--output",
        help="folder for the result and for any tables and progress that the report keeps",
    )
    report.add_argument(
        "--every", help="keep a stream running with this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The status is 1 if a check failed, a source was refused or nothing could be landed."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    try:
        study, arguments.lookups = _resolve_study(arguments), parse_lookups(
            read_settings(arguments.config)
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    try:
        return arguments.run(build_session(), arguments, study)
    except (landing.NothingToLand, rebuild.CannotRebuild, SchemaError) as error:
        log.error("%s", error)
        return 1
