"""Command-line interface. Run ``python -m tallyloom <command> --help`` for details on each job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.operators.checks import ForeignKeyCheck, suites_from_config
from tallyloom.plans.onboarding.catalog import publish_project
from tallyloom.plans.onboarding.jobs import count_model_rows, run_project
from tallyloom.plans.onboarding.sources import OnboardingSources
from tallyloom.plans.quality.monitors import WARN_AFTER, freshness
from tallyloom.plans.quality.store import ValidationStore
from tallyloom.plans.quality.suites import load_suites
from tallyloom.plans.web.jobs import (
    DEFAULT_SETTINGS,
    WebSettings,
    run_model,
    table_totals,
)
from tallyloom.session import create_session
from tallyloom.sources.raw import read_source, stream_source
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import Table
from tallyloom.streaming import (
    closed_sessions,
    interest,
    onboarding,
    page_view_time,
    web,
)
from tallyloom.streaming.replay import RunningQueries, await_queries

_DOMAINS = ("onboarding", "web", "identity", "attribution", "quality", "patterns")
_QUERY_MODULES = (
    *[f"tallyloom.plans.{domain}.queries" for domain in _DOMAINS],
    "tallyloom.streaming.queries",
)

_EVENT_STREAM_JOBS = {
    "identity_map": web.maintain_identity_map,
    "sessions": web.maintain_sessions,
    "closed_sessions": closed_sessions.append_closed_sessions,
    "channel_traffic": web.maintain_channel_traffic,
    "event_validation": web.load_validated,
}
_STREAM_JOB_NAMES = (
    *_EVENT_STREAM_JOBS,
    "page_view_time",
    "onboarding_mart",
    "first_interest",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if data quality checks failed."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    return options.run(spark or create_session(), options) or 0


def _run_onboarding(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the onboarding dimensions and update the mart."""
    working_hours = (options.open_hour, options.close_hour)
    lookback = timedelta(hours=options.lookback_hours)
    published = run_project(
        spark,
        options.source,
        options.target,
        *working_hours,
        lookback,
        options.full_refresh,
    )
    count_model_rows(published).show(truncate=False)
    key_tests_df = Table(spark, f"{options.target}/key_tests").read()
    key_tests_df.show(truncate=False)
    return int(options.strict and not key_tests_df.filter("NOT passed").isEmpty())


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the onboarding project from one catalog schema into another, for analysts to query by name."""
    working_hours = WorkingHours(options.open_hour, options.close_hour)
    published = publish_project(
        spark,
        options.source,
        options.target,
        working_hours,
        options.as_of,
        options.full_refresh,
    )
    count_model_rows(published).show(truncate=False)


def _run_freshness(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report how long ago each onboarding source was last loaded."""
    sources = OnboardingSources.read(spark, options.source).tables()
    freshness_df = freshness(
        sources, options.as_of, timedelta(hours=options.warn_after_hours)
    )
    freshness_df.show(truncate=False)
    return int(options.strict and not freshness_df.filter("status = 'warn'").isEmpty())


def _run_web(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish page views, sessions, users and daily channels."""
    bot_markers = DEFAULT_SETTINGS.bot_markers
    if options.bot_list:
        bot_markers = tuple(
            line for line in options.bot_list.read_text().splitlines() if line
        )
    settings = WebSettings(
        timedelta(minutes=options.timeout_minutes), options.engaged_when, bot_markers
    )
    lookback = timedelta(hours=options.lookback_hours)
    table_totals(
        run_model(
            spark,
            options.source,
            options.target,
            settings,
            options.incremental,
            lookback,
        )
    ).show()


def _run_validation(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run validation suites on raw or catalog tables and store the results."""
    suites = (
        suites_from_config(json.loads(options.suites.read_text()))
        if options.suites
        else load_suites("nightly")
    )
    parent_tables = [
        check.parent
        for suite in suites
        for check in suite.checks
        if isinstance(check, ForeignKeyCheck)
    ]
    table_names = {*[suite.table for suite in suites], *parent_tables}
    batches = {
        name: (
            read_source(spark, options.source, name)
            if name in SCHEMAS
            else spark.table(name)
        )
        for name in table_names
    }
    results_df = ValidationStore(spark, options.target).run(
        batches, suites, options.run_name, options.run_time
    )
    results_df.orderBy("passed", "severity", "table_name", "check_name").show(
        1_000, truncate=False
    )
    return int(not results_df.filter("severity = 'failure' AND NOT passed").isEmpty())


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from new files in the source directory."""
    await_queries(_start_stream(spark, options))


def _start_stream(spark: SparkSession, options: argparse.Namespace) -> RunningQueries:
    def read_stream(table: str) -> DataFrame:
        return stream_source(
            spark, options.source, table, maxBytesPerTrigger=str(options.batch_bytes)
        )

    sink_options = {"target": options.target, "every": options.every}
    if options.job == "onboarding_mart":
        return onboarding.maintain_mart(
            read_stream("onboarding_applications"), options.source, **sink_options
        )
    if options.job == "page_view_time":
        return page_view_time.maintain_page_view_time(
            read_stream("web_events"), read_stream("web_page_context"), **sink_options
        )
    if options.job == "first_interest":
        streams = read_stream("crm_contacts"), read_stream("support_conversations")
        tags_df = read_source(spark, options.source, "conversation_tags")
        return interest.maintain_first_interest(*streams, tags_df, **sink_options)
    return _EVENT_STREAM_JOBS[options.job](read_stream("web_events"), **sink_options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query and either show its first rows or save the result as a table."""
    query = discover_queries()[options.name]
    if not options.target:
        query(spark, options.source).show()
    elif "target" in inspect.signature(query).parameters:
        query(spark, options.source, target=options.target)
    else:
        Table(spark, options.target).replace(query(spark, options.source))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Analytics models as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str,
        handler: Callable,
        source_help: str = "folder of the raw tables, or catalog:<schema>",
        target_help: str | None = "folder to publish into",
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.add_argument("--source", required=True, help=source_help)
        if target_help:
            command_parser.add_argument("--target", required=True, help=target_help)
        command_parser.set_defaults(run=handler)
        return command_parser

    def add_mart_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--open-hour", type=int, default=DEFAULT_WORKING_HOURS.open_hour
        )
        subparser.add_argument(
            "--close-hour", type=int, default=DEFAULT_WORKING_HOURS.close_hour
        )
        subparser.add_argument(
            "--full-refresh",
            action="store_true",
            help="rebuild the mart instead of upserting it",
        )

    lookback_kwargs = {
        "type": float,
        "default": 0,
        "help": "take rows again from this long before the last run's mark",
    }
    timestamp_kwargs = {
        "type": datetime.fromisoformat,
        "help": "now by default; UTC unless it has a zone",
    }

    subparser = add_command(
        "publish",
        _publish,
        source_help="schema of the raw tables",
        target_help="schema to publish into",
    )
    add_mart_options(subparser)
    subparser.add_argument("--as-of", **timestamp_kwargs)

    subparser = add_command("freshness", _run_freshness, target_help=None)
    subparser.add_argument("--as-of", **timestamp_kwargs)
    subparser.add_argument(
        "--warn-after-hours", type=float, default=WARN_AFTER / timedelta(hours=1)
    )
    subparser.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a source is stale"
    )

    subparser = add_command("onboarding", _run_onboarding)
    add_mart_options(subparser)
    subparser.add_argument("--lookback-hours", **lookback_kwargs)
    subparser.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a key test fails"
    )

    subparser = add_command("web", _run_web)
    subparser.add_argument(
        "--timeout-minutes",
        type=float,
        default=DEFAULT_SETTINGS.timeout / timedelta(minutes=1),
    )
    subparser.add_argument(
        "--engaged-when",
        default=DEFAULT_SETTINGS.engaged_when,
        help="SQL condition on a session",
    )
    subparser.add_argument(
        "--bot-list",
        type=Path,
        help="file with one text per line that marks a bot's user agent",
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="remodel only the devices with new rows",
    )
    subparser.add_argument("--lookback-hours", **lookback_kwargs)

    subparser = add_command("validate", _run_validation)
    subparser.add_argument(
        "--suites", type=Path, help="JSON file of suites; the nightly suites by default"
    )
    subparser.add_argument("--run-name", default="nightly")
    subparser.add_argument("--run-time", **timestamp_kwargs)

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=_STREAM_JOB_NAMES)
    subparser.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    subparser.add_argument(
        "--batch-bytes",
        type=int,
        default=100 * 2**30,
        help="input size of a micro-batch",
    )

    subparser = add_command("query", _run_query, target_help=None)
    subparser.add_argument("--target", help="folder to store the result in")
    subparser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name from the list command",
    )
    return parser
