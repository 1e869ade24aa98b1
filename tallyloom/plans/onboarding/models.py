"""Transform-layer models and the onboarding mart."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.functions.clock import (
    DAY,
    HOUR,
    count_unit_boundaries,
    truncate_to_date,
    truncate_to_month,
    timestamp_literal,
)
from tallyloom.functions.columns import null_to_zero
from tallyloom.operators.calendar import build_time_spine
from tallyloom.operators.ordered import position
from tallyloom.plans.onboarding.changes import (
    change_key,
    build_milestones,
    ordered_changes,
)
from tallyloom.plans.onboarding.dimensions import (
    with_country,
    with_merchant,
    with_opportunity,
    with_reviewer_name,
)
from tallyloom.plans.onboarding.sources import OnboardingSources

# The first day of the onboarding calendar.
PROJECT_START = datetime(2019, 11, 1)


def business_calendar(
    change_log_df: DataFrame,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    start: datetime = PROJECT_START,
) -> DataFrame:
    """Return one row per business hour from ``start`` to one month after the change log's latest load date."""
    calendar_end = F.add_months(truncate_to_date(F.max("loaded_at")), 1).cast(
        "timestamp_ntz"
    )
    spine_df = build_time_spine(
        change_log_df.agg(calendar_end.alias("end")),
        HOUR,
        timestamp_literal(start),
        "end",
        "date_hour",
    )
    return spine_df.filter(hours.is_open("date_hour")).select(
        "date_hour",
        truncate_to_date("date_hour").alias("business_date"),
        (F.weekday(truncate_to_date("date_hour")) + 1).alias("iso_weekday"),
        F.hour("date_hour").alias("hour_of_day"),
    )


def application_events(
    sources: OnboardingSources, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Return each distinct change with its sequence number and durations computed from that row's values."""
    changes_df = ordered_changes(sources.log).extend(progress=position()).rows()
    return _with_dimension_times(changes_df, sources).select(
        "application_id",
        "progress",
        change_key().alias("pk"),
        "status",
        "opportunity_id",
        "merchant_account_id",
        "line_of_business",
        "country",
        "final_reviewer_id",
        F.col("created_at").alias("application_created_at"),
        "modified_at",
        "opportunity_created_at",
        F.col("merchant_created_at").alias("application_complete_at"),
        _days_to_onboard(),
        hours.days_between("created_at", "merchant_created_at").alias(
            "business_days_to_onboard"
        ),
        _hours_to_application(),
        _business_hours_to_application(hours).alias(
            "opportunity_created_to_application_biz_hours"
        ),
        count_unit_boundaries(HOUR, "created_at", "modified_at").alias(
            "application_created_to_modified_hours"
        ),
        hours.hours_between("created_at", "modified_at").alias(
            "application_created_to_modified_biz_hours"
        ),
    )


def business_metrics(
    sources: OnboardingSources, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Return three business-time durations per application, each the maximum across its changes."""
    durations = {
        "opportunity_created_to_application_biz_hours": _business_hours_to_application(
            hours
        ),
        "application_created_to_modified_biz_hours": hours.hours_between(
            "created_at", "modified_at"
        ),
        "application_created_to_complete_biz_days": hours.days_between(
            "created_at", "merchant_created_at"
        ),
    }
    # A later end time never shortens a duration, so pre-aggregate to the latest modified_at before the joins.
    aggregated_df = sources.log.groupBy(
        "application_id", "opportunity_id", "merchant_account_id", "created_at"
    ).agg(F.max("modified_at").alias("modified_at"))
    return (
        _with_dimension_times(aggregated_df, sources)
        .groupBy("application_id")
        .agg(
            *[
                null_to_zero(F.max(duration)).alias(name)
                for name, duration in durations.items()
            ]
        )
    )


def mart(
    sources: OnboardingSources,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    **aggregates: Column
) -> DataFrame:
    """Return one row per application with its status, risk, geography, owners and durations.

    The change log is aggregated to application grain before joining dimensions or computing durations.
    ``aggregates`` are evaluated over each application's changes and appended as extra columns.
    """
    applications_df = build_milestones(sources.log, **aggregates)
    applications_df = with_opportunity(
        applications_df, sources.dim_opportunity, "sales_rep", "lead_source_bucket"
    )
    applications_df = with_merchant(
        applications_df, sources.dim_merchant, "merchant_name"
    )
    applications_df = with_reviewer_name(
        with_country(applications_df, sources.dim_country), sources.dim_user
    )
    return applications_df.select(
        "application_id",
        truncate_to_date("created_at").alias("application_created_at"),
        truncate_to_month("created_at").alias("application_created_month"),
        F.col("status").alias("current_status"),
        "risk_level",
        "merchant_account_id",
        "merchant_name",
        "country_full_name",
        "region",
        F.col("sales_rep").alias("sales_rep_name"),
        "lead_source_bucket",
        "final_reviewer_name",
        _hours_to_application(),
        F.nullifzero(_business_hours_to_application(hours)).alias(
            "opportunity_created_to_application_biz_hours"
        ),
        count_unit_boundaries(HOUR, "created_at", "second_change_at").alias(
            "application_to_initial_review_hours"
        ),
        hours.hours_between("created_at", "second_change_at").alias(
            "application_to_modified_biz_hours"
        ),
        _days_to_onboard(),
        F.nullifzero(hours.days_between("created_at", "merchant_created_at")).alias(
            "business_days_to_onboard"
        ),
        hours.hours_between("created_at", "reviewed_at").alias(
            "biz_hours_to_initial_review"
        ),
        hours.days_between("created_at", "completed_at").alias(
            "biz_days_to_first_completed"
        ),
        "last_modified_at",
        *aggregates,
    )


def _with_dimension_times(df: DataFrame, sources: OnboardingSources) -> DataFrame:
    return with_merchant(
        with_opportunity(df, sources.dim_opportunity), sources.dim_merchant
    )


def _hours_to_application() -> Column:
    elapsed_hours = count_unit_boundaries(HOUR, "opportunity_created_at", "created_at")
    return elapsed_hours.alias("opportunity_created_to_application_hours")


def _business_hours_to_application(hours: WorkingHours) -> Column:
    """Count business hours from opportunity to application, rolling after-hours applications to the next opening."""
    return hours.hours_to_rolled("opportunity_created_at", "created_at")


def _days_to_onboard() -> Column:
    return count_unit_boundaries(DAY, "created_at", "merchant_created_at").alias(
        "days_to_onboard"
    )
