"""Entry points that run the onboarding jobs and reports against a source directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.operators.increments import filter_since_watermark
from tallyloom.plans.onboarding import jobs, models, reports
from tallyloom.plans.onboarding.changes import (
    is_onboarded,
    build_milestones,
    stage_changes,
    with_change_time,
)
from tallyloom.plans.onboarding.sources import CHANGE_LOG_TABLE, OnboardingSources
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Table


def onboarding_mart(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build, test and store the mart: one row per application."""
    table = Table(spark, target or new_scratch_path(spark, "onboarding_mart"))
    return jobs.publish_mart(
        table, models.mart(OnboardingSources.read(spark, source_dir))
    )


def onboarding_project_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole project, rerun it against the same target, and count each model's rows."""
    target = new_scratch_path(spark, "onboarding")
    jobs.run_project(spark, source_dir, target)
    return jobs.count_model_rows(jobs.run_project(spark, source_dir, target))


def onboarding_mart_incremental(
    spark: SparkSession,
    source_dir: str,
    runs: tuple[datetime | None, ...] = (
        datetime(2020, 6, 1),
        datetime(2020, 10, 1),
        None,
        None,
    ),
) -> DataFrame:
    """Backfill the mart incrementally. Each run reads the rows loaded before its cutoff, or all rows for None."""
    sources = OnboardingSources.read(spark, source_dir)
    table = Table(
        spark, new_scratch_path(spark, "onboarding_mart"), jobs.MART_PARTITION_COLUMN
    )
    for cutoff in runs:
        jobs.update_mart(table, sources.loaded_before(cutoff) if cutoff else sources)
    return table.read()


def onboarding_key_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the primary keys of the four dimensions and the built mart."""
    sources = OnboardingSources.read(spark, source_dir)
    return jobs.run_key_tests({**sources.tables(), jobs.MART: models.mart(sources)})


def application_changes_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the change log, with a surrogate key, as the view ``stg__onboarding_applications``."""
    stage_changes(
        read_source(spark, source_dir, CHANGE_LOG_TABLE)
    ).createOrReplaceTempView("stg__onboarding_applications")
    return spark.table("stg__onboarding_applications")


def business_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the business hours from the project's start to a month after the latest load."""
    return models.business_calendar(read_source(spark, source_dir, CHANGE_LOG_TABLE))


def application_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each change with its sequence number, milestones, and elapsed and business-time durations."""
    return models.application_events(OnboardingSources.read(spark, source_dir))


def application_business_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each application's business time to apply, to its latest change and to completion."""
    return models.business_metrics(OnboardingSources.read(spark, source_dir))


def application_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each application's current state and milestone timestamps, using only the change log."""
    return build_milestones(
        read_source(spark, source_dir, CHANGE_LOG_TABLE)
    ).withColumn("onboarded", is_onboarded())


def onboarding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report volumes and average business-time durations by month, region and risk level."""
    return reports.monthly_report(
        models.mart(OnboardingSources.read(spark, source_dir))
    )


def monthly_onboarded_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count applications and onboarded merchants per application month."""
    return reports.monthly_onboarded(read_source(spark, source_dir, CHANGE_LOG_TABLE))


def applications_with_month_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each application with the count of completed applications created in the same month."""
    return reports.with_month_total(
        read_source(spark, source_dir, CHANGE_LOG_TABLE),
        read_source(spark, source_dir, "dim_merchant"),
    )


def business_start_times(
    spark: SparkSession, source_dir: str, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Return the timestamp from which business time is counted for each application."""
    return reports.clock_starts(read_source(spark, source_dir, CHANGE_LOG_TABLE), hours)


def business_time_in_status(
    spark: SparkSession,
    source_dir: str,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    units: tuple[str, ...] = ("hour", "day"),
) -> DataFrame:
    """Compute the business hours and days between consecutive changes."""
    return reports.time_in_status(
        read_source(spark, source_dir, CHANGE_LOG_TABLE), hours, units
    )


def business_time_with_holidays(
    spark: SparkSession, source_dir: str, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Compute business time to review and to completion, excluding holidays in the applicant's country."""
    source_dfs = [
        read_source(spark, source_dir, name)
        for name in (CHANGE_LOG_TABLE, "dim_country", "public_holidays")
    ]
    return reports.waits_without_holidays(*source_dfs, hours)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the count and average duration of each status transition, including reopenings."""
    return reports.transitions(read_source(spark, source_dir, CHANGE_LOG_TABLE))


def calendar_range_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range join each application to the business calendar hours in which it awaited its first review."""
    change_log_df = read_source(spark, source_dir, CHANGE_LOG_TABLE)
    return reports.waits_on_calendar(
        change_log_df,
        models.business_calendar(change_log_df).select("date_hour", "business_date"),
    )


def review_wait_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the business hours and dates during which each application awaited its first review."""
    return reports.wait_slots(read_source(spark, source_dir, CHANGE_LOG_TABLE))


def review_backlog_by_hour(
    spark: SparkSession,
    source_dir: str,
    start: datetime = models.PROJECT_START,
    end: datetime = datetime(2020, 12, 1),
) -> DataFrame:
    """Count open applications and applications awaiting review in each business hour."""
    return reports.backlog_by_hour(
        read_source(spark, source_dir, CHANGE_LOG_TABLE), start, end
    )


def merchant_name_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the application history table, then refresh it with each merchant's current name."""
    table = Table(spark, new_scratch_path(spark, "application_history"))
    jobs.store_name_history(table, read_source(spark, source_dir, CHANGE_LOG_TABLE))
    return jobs.refresh_merchant_names(
        table, read_source(spark, source_dir, "dim_merchant")
    )


def high_water_mark_changes(
    spark: SparkSession,
    source_dir: str,
    earlier_run: datetime = datetime(2020, 10, 1),
    lookback: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Write the changes loaded before ``earlier_run``, then select the next batch by watermark and ``lookback``."""
    sources = OnboardingSources.read(spark, source_dir)
    target_df = Table(spark, new_scratch_path(spark, "loaded_changes")).replace(
        sources.loaded_before(earlier_run).log
    )
    incremental_df = with_change_time(
        filter_since_watermark(
            sources.log, target_df, ["modified_at", "created_at"], lookback
        )
    )
    return incremental_df.select(
        "application_id", "status", "change_time", "loaded_at", "in_lookback"
    )


def country_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each distinct country value in the change log to the country dimension, flagging unmatched values."""
    return reports.audit_country_matches(
        read_source(spark, source_dir, CHANGE_LOG_TABLE),
        read_source(spark, source_dir, "dim_country"),
    )


def lead_source_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the conversion funnel from opportunity through application, review and onboarding."""
    return reports.lead_funnel(
        read_source(spark, source_dir, CHANGE_LOG_TABLE),
        read_source(spark, source_dir, "dim_opportunity"),
    )


def reviewer_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report workload and business hours to first review for each final reviewer."""
    return reports.turnaround(
        read_source(spark, source_dir, CHANGE_LOG_TABLE),
        read_source(spark, source_dir, "dim_user"),
    )
