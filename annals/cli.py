"""Command-line interface. Run ``python -m annals``, or pass ``annals/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from annals import __version__
from annals.entities import entity_names
from annals.plans import in_place
from annals.plans.commands import Command, RefusedCommand, parse_command, run_command
from annals.plans.exports import export_target
from annals.plans.loads import (
    daily_commands,
    daily_load,
    first_load_commands,
    full_load,
    missing_commands,
    tidy_histories,
)
from annals.plans.source_loads import load_from_source, orders_for
from annals.runs import RunOutcome
from annals.session import build_session, working_scope
from annals.sinks.database import Database
from annals.sinks.history import PERIODS
from annals.sinks.mirror import Mirror
from annals.sinks.target import Target
from annals.sources.remote import RateLimitedUpstream
from annals.sources.tables import LandingZone

_OPTIONS_HELP = "JSON file of further JDBC options, such as user and password"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="annals", description="Keep a versioned mirror of the subsidy register."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    subparsers.add_parser("list", help="print entity names").add_argument(
        "--kind", choices=["full", "dated"], default="full"
    )

    common_parser = argparse.ArgumentParser(add_help=False)
    target_group = common_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target", help="folder of the mirror")
    target_group.add_argument(
        "--url",
        help="JDBC address of a database that holds the mirror, which is changed in place",
    )
    common_parser.add_argument("--options", type=Path, help=_OPTIONS_HELP)
    common_parser.add_argument(
        "--period",
        choices=list(PERIODS),
        default="auto",
        help="how current rows are split",
    )
    common_parser.add_argument(
        "--day", type=date.fromisoformat, help="act as on this UTC day, not as today"
    )
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder of the landed tables, or one that a fetch has filled"
    )
    source_group.add_argument(
        "--fetcher",
        metavar="MODULE:FUNCTION",
        help="fetch each extract with this function",
    )

    subparsers.add_parser(
        "full-load", parents=[common_parser], help="fill a fresh target"
    )
    subparsers.add_parser(
        "daily-load", parents=[common_parser], help="run the pass that is due"
    )
    sync_parser = subparsers.add_parser(
        "sync", parents=[common_parser], help="sync one entity"
    )
    sync_parser.add_argument("entity")
    sync_parser.add_argument("--window", help="daily, weekly, monthly or annual")
    sync_parser.add_argument("--since", help="first day of a backfill")
    sync_parser.add_argument(
        "--until", help="last day of a backfill; by default yesterday"
    )

    report_parser = subparsers.add_parser(
        "run", help="run an audit, report, stream or model"
    )
    report_parser.add_argument(
        "name", help="the job's module and function, such as audits.run_log.run_status"
    )
    report_parser.add_argument(
        "--data", required=True, help="folder of the tables, which may be a target"
    )
    report_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job; commas part a list",
    )

    subparsers.add_parser(
        "tidy", help="merge the small files of all histories"
    ).add_argument("--target", required=True)
    export_parser = subparsers.add_parser(
        "export", help="deliver all histories and control tables to a SQL database"
    )
    export_parser.add_argument("--target", required=True, help="folder of the mirror")
    export_parser.add_argument(
        "--url", required=True, help="the database's JDBC address"
    )
    export_parser.add_argument("--options", type=Path, help=_OPTIONS_HELP)
    export_parser.add_argument(
        "--verify",
        action="store_true",
        help="compare all rows, not just what changed in the mirror",
    )
    return parser


def _format_outcome(outcome: RunOutcome) -> str:
    counts = outcome.counters and " ".join(
        f"{name}={count}" for name, count in outcome.counters._asdict().items()
    )
    return f"{outcome.run.entity} {outcome.run.run_type} {outcome.status}: {counts or outcome.error}"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_job_argument(annotation: str, text: str) -> Any:
    """Parse a command-line value according to the job parameter's type annotation."""
    type_name = annotation.removesuffix(" | None")
    if type_name.startswith("Sequence["):
        return [
            _parse_job_argument(type_name.removeprefix("Sequence[")[:-1], part)
            for part in text.split(",")
            if part
        ]
    converters = {
        "str": str,
        "int": int,
        "float": float,
        "Decimal": Decimal,
        "date": date.fromisoformat,
    }
    return (
        _parse_timestamp(text)
        if type_name == "datetime"
        else converters[type_name](text)
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    try:
        job = pkgutil.resolve_name(f"annals.{args.name}")
        inspect.signature(job).bind(spark=spark, data_dir=args.data)
    except (AttributeError, TypeError, ValueError) as exc:
        raise RefusedCommand(f"there is no job {args.name}") from exc
    job_kwargs = {}
    for setting in args.set:
        name, _, text = setting.partition("=")
        try:
            job_kwargs[name] = _parse_job_argument(
                inspect.signature(job).parameters[name].annotation, text
            )
        except (KeyError, ValueError, ArithmeticError) as exc:
            raise RefusedCommand(f"{args.name} does not take {setting}") from exc
    result = job(spark, args.data, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> int:
    tidy_histories(Target.existing(spark, args.target))
    return 0


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        spark,
        args.url,
        **(
            json.loads(args.options.read_text(encoding="utf-8")) if args.options else {}
        ),
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> int:
    for table_name, row_count in export_target(
        Target.existing(spark, args.target), _build_database(spark, args), args.verify
    ).items():
        print(f"{table_name}: {row_count} rows written")
    return 0


def _fetched(
    spark: SparkSession,
    commands: Sequence[Command],
    day: date,
    args: argparse.Namespace,
) -> list[RunOutcome]:
    """Fetch and sync. Initial loads run once and daily loads once a day, so both resume; an ad hoc sync always runs."""
    load_id = {"full-load": "first", "daily-load": day, "sync": datetime.now(UTC)}[
        args.job
    ]
    source = RateLimitedUpstream(pkgutil.resolve_name(args.fetcher))
    fetch_requests = orders_for(commands, day, str(load_id))
    is_daily = args.job == "daily-load"
    if args.url:
        return in_place.sync_fetched(
            Mirror(_build_database(spark, args)),
            source,
            fetch_requests,
            stop_at_failure=is_daily,
        )
    target = Target(spark, args.target, args.period)
    outcomes = load_from_source(
        target, source, fetch_requests, stop_at_failure=is_daily
    )
    tidy_histories(target, only_untidy=True)
    return outcomes


def _sync_from_landing(
    spark: SparkSession,
    commands: Sequence[Command],
    day: date,
    args: argparse.Namespace,
) -> list[RunOutcome]:
    landing = LandingZone(spark, args.landing)
    if args.url:
        runs = [
            run
            for run in landing.runs(day=day)
            if any(command.matches(run) for command in commands)
        ]
        return in_place.sync_landed(
            Mirror(_build_database(spark, args)),
            landing,
            runs,
            args.job == "daily-load",
        )
    target = Target(spark, args.target, args.period)
    if args.job == "sync":
        return run_command(target, landing, commands[0], day)
    return (full_load if args.job == "full-load" else daily_load)(target, landing, day)


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> int:
    day = args.day or datetime.now(UTC).date()
    if args.job == "sync":
        commands = [
            parse_command(spark, args.entity, day, args.window, args.since, args.until)
        ]
    else:
        commands = (
            first_load_commands(day)
            if args.job == "full-load"
            else daily_commands(spark, day)
        )

    outcomes = (_fetched if args.fetcher else _sync_from_landing)(
        spark, commands, day, args
    )
    for outcome in outcomes:
        print(_format_outcome(outcome))
    missing = missing_commands(commands, outcomes)
    for command in missing:
        print(f"not done: {command}")
    return 1 if missing else 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if any of its commands has no successful run, and 2 if the job is rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        print(*entity_names(args.kind), sep="\n")
        return 0
    try:
        handler = {
            "run": _run_report,
            "tidy": _run_maintenance,
            "export": _run_export,
        }.get(args.job, _run_sync)
        spark = SparkSession.getActiveSession() or build_session()
        with working_scope(spark):
            return handler(spark, args)
    except RefusedCommand as exc:
        parser.error(str(exc))
