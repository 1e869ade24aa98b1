"""Entry points that run the data quality jobs against a source directory."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from tallyloom.operators import checks
from tallyloom.operators.joins import union_all
from tallyloom.operators.profile import compute_approx_profile, compute_exact_profile
from tallyloom.operators.typed_load import (
    REJECT_REASON_COLUMN,
    TypedColumn,
    split_valid_and_rejected,
    cast_columns,
)
from tallyloom.plans.onboarding.changes import with_change_time
from tallyloom.plans.onboarding.models import mart
from tallyloom.plans.onboarding.sources import CHANGE_LOG_TABLE, OnboardingSources
from tallyloom.plans.quality import monitors
from tallyloom.plans.quality.store import ValidationStore
from tallyloom.plans.quality.suites import load_suites
from tallyloom.plans.web.jobs import read_tracking
from tallyloom.session import run_concurrently
from tallyloom.sources.batches import (
    EXPORT_OPTIONS,
    read_catalog_batch,
    preview,
    read_export,
    write_export,
)
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Table

# End of the reporting period. To check as of the current time, pass None or use the CLI.
AS_OF = datetime(2020, 12, 1)

CONTACT_COLUMNS = (
    TypedColumn("email", StringType(), required=True),
    TypedColumn("signup_date", DateType(), required=True, date_format="MM/dd/yyyy"),
    TypedColumn("staff_count", IntegerType()),
)


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Warn about onboarding sources that were last loaded more than six hours before ``as_of``."""
    return monitors.freshness(OnboardingSources.read(spark, source_dir).tables(), as_of)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late-arriving application changes and web events to help size lookback windows and watermarks."""
    changes = with_change_time(read_source(spark, source_dir, CHANGE_LOG_TABLE)).select(
        "change_time", "loaded_at"
    )
    events = read_source(spark, source_dir, "web_events").select(
        "derived_tstamp", "collector_tstamp"
    )
    return monitors.count_late_arrivals(
        {CHANGE_LOG_TABLE: changes, "web_events": events}
    )


def page_context_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily counts of events that do not map to exactly one page view, to detect tracker outages."""
    return monitors.context_coverage(*read_tracking(spark, source_dir))


def validation_suite_run(
    spark: SparkSession, source_dir: str, run_time: datetime | None = AS_OF
) -> DataFrame:
    """Run the nightly failure and warning suites on the onboarding sources and store the results."""
    store = ValidationStore(spark, new_scratch_path(spark, "validation"))
    results = store.run(
        OnboardingSources.read(spark, source_dir).tables(),
        load_suites("nightly"),
        "nightly",
        run_time,
    )
    return results.drop("expected", "observed")


def mart_reconciliation_suite(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime | None = AS_OF,
    earlier_runs: Sequence[datetime] = (datetime(2020, 10, 1),),
) -> DataFrame:
    """Validate sources at ``earlier_runs`` and ``run_time``, then reconcile the mart with the latest stored metrics."""
    store = ValidationStore(spark, new_scratch_path(spark, "validation"))
    sources = OnboardingSources.read(spark, source_dir)
    for cutoff in earlier_runs:
        store.run(
            sources.loaded_before(cutoff).tables(),
            load_suites("source_metrics"),
            "sources",
            cutoff,
        )
    store.run(sources.tables(), load_suites("source_metrics"), "sources", run_time)
    results = store.run(
        {"onboarding_mart": mart(sources)},
        load_suites("mart_reconciliation"),
        "mart",
        run_time,
    )
    return results.select("check_name", "expected", "observed", "passed")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each daily load and report the pass rate and latest result of each check."""
    store = ValidationStore(spark, new_scratch_path(spark, "validation"))
    batches = OnboardingSources.read(spark, source_dir).tables()
    store.run_per_day(batches, load_suites("daily_loads"), "daily_loads", "loaded_at")
    return store.report.read()


def validate_file_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the support conversations as CSV, JSON and Parquet, and validate each export."""
    conversations = read_source(spark, source_dir, "support_conversations")
    output_dir = new_scratch_path(spark, "exports")
    paths = {
        file_format: f"{output_dir}/{file_format}" for file_format in EXPORT_OPTIONS
    }
    run_concurrently(
        spark,
        *[
            partial(write_export, conversations, path, fmt)
            for fmt, path in paths.items()
        ],
    )
    batches = {
        fmt: read_export(spark, path, fmt, conversations.schema)
        for fmt, path in paths.items()
    }
    return _validate_batches(batches, "support_export", "file_format")


def validate_query_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate web events read by table name, by schema-qualified name and by SQL query."""
    events = read_source(spark, source_dir, "web_events")
    view_name = f"web_events_{uuid4().hex}"
    events.createTempView(view_name)
    events.createGlobalTempView(view_name)
    try:
        batches = {
            "table": read_catalog_batch(spark, view_name),
            "qualified_table": read_catalog_batch(
                spark, view_name, spark.conf.get("spark.sql.globalTempDatabase")
            ),
            "query": read_catalog_batch(
                spark,
                query=f"SELECT * FROM {view_name} WHERE event_name = 'transaction'",
            ),
        }
    finally:
        spark.catalog.dropTempView(view_name)
        spark.catalog.dropGlobalTempView(view_name)
    return _validate_batches(batches, "web_events", "batch_name")


def stored_metric_check(
    spark: SparkSession, source_dir: str, tolerance_percent: float = 5
) -> DataFrame:
    """Check daily page context volume against the stored daily event volume."""
    store = ValidationStore(spark, new_scratch_path(spark, "validation"))
    events = read_source(spark, source_dir, "web_events")
    store.record_metric(
        "web_events",
        "events",
        monitors.count_distinct_by_day(events, "collector_tstamp", "event_id"),
    )

    linked_context = read_source(spark, source_dir, "web_page_context").filter(
        F.col("page_view_id").isNotNull()
    )
    observed = monitors.count_distinct_by_day(linked_context, "root_tstamp", "root_id")
    expected = store.metric("web_events", "events")
    return checks.compare_with_expected(
        observed, expected, ["batch_date"], tolerance_percent
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the five onboarding sources."""
    tables = OnboardingSources.read(spark, source_dir).tables()
    return union_all(
        compute_exact_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the wide event table in a single pass, using approximate distinct counts."""
    return compute_approx_profile(read_source(spark, source_dir, "web_events"))


def typed_contact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load exported contacts into a typed table and a reject table, and return each row's load status."""
    columns = ["contact_id", *[column.name for column in CONTACT_COLUMNS]]
    valid_df, invalid_df = split_valid_and_rejected(
        read_source(spark, source_dir, "crm_contacts").select(*columns), CONTACT_COLUMNS
    )
    output_dir = new_scratch_path(spark, "contacts")
    accepted_df, rejected_df = run_concurrently(
        spark,
        partial(Table(spark, f"{output_dir}/accepted").replace, valid_df),
        partial(Table(spark, f"{output_dir}/rejected").replace, invalid_df),
    )
    results = accepted_df.unionByName(
        cast_columns(rejected_df, CONTACT_COLUMNS), allowMissingColumns=True
    )
    return results.select(
        *columns,
        F.col(REJECT_REASON_COLUMN).isNull().alias("accepted"),
        REJECT_REASON_COLUMN,
    )


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in the change log."""
    return checks.find_duplicate_keys(
        read_source(spark, source_dir, CHANGE_LOG_TABLE),
        ["application_id", "modified_at"],
    )


def session_index_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sessions whose page view count differs from their maximum page number."""
    return monitors.find_page_view_count_mismatches(
        read_source(spark, source_dir, "web_events")
    )


def batch_preview(spark: SparkSession, source_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` events by collector timestamp."""
    events = read_source(spark, source_dir, "web_events")
    projected_events = events.select(
        "event_id", "event_name", "collector_tstamp", "domain_userid"
    )
    return preview(projected_events, ["collector_tstamp", "event_id"], size)


def _validate_batches(
    batches: Mapping[str, DataFrame], suites_name: str, batch_name_col: str
) -> DataFrame:
    """Run the same suites on each batch, returning the batch name in ``batch_name_col``."""
    suites = [
        replace(suite, table=name)
        for suite in load_suites(suites_name)
        for name in batches
    ]
    return (
        checks.validate(batches, suites)
        .withColumnRenamed("table_name", batch_name_col)
        .drop("severity")
    )
