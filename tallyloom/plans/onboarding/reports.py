"""Onboarding reports: volumes, sales funnel, reviewer workload and wait times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.functions.clock import (
    HOUR,
    count_unit_boundaries,
    truncate_time,
    truncate_to_month,
    timestamp_literal,
)
from tallyloom.functions.columns import null_to_zero, sum_columns
from tallyloom.operators.calendar import join_calendar, build_time_spine
from tallyloom.operators.distributions import compute_percentiles
from tallyloom.operators.joins import join_one_to_one, join_lookup
from tallyloom.operators.ordered import lead_value, position, lag_value, running_max
from tallyloom.plans.onboarding.changes import (
    CLOSED_STATUSES,
    COMPLETED,
    IN_REVIEW,
    get_application_state,
    first_status_time,
    is_onboarded,
    ordered_changes,
)
from tallyloom.plans.onboarding.dimensions import (
    is_country_name,
    with_country,
    with_merchant,
    with_reviewer_name,
)


def monthly_report(mart: DataFrame) -> DataFrame:
    """Aggregate volumes and average business time by application month, region and risk level."""
    return mart.groupBy("application_created_month", "region", "risk_level").agg(
        *_volume_aggregates(),
        F.avg("biz_hours_to_initial_review").alias("avg_hours_to_initial_review"),
        F.avg("biz_days_to_first_completed").alias("avg_days_to_onboard"),
    )


def monthly_onboarded(change_log: DataFrame) -> DataFrame:
    """Count applications, onboarded applications and distinct merchants by application month."""
    return (
        _application_months(change_log)
        .groupBy("application_created_month")
        .agg(*_volume_aggregates())
    )


def with_month_total(change_log: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each application with the count of completed applications created in the same month.

    Totals are aggregated and joined back because a window would shuffle each month to a single task.
    """
    applications = with_merchant(_application_months(change_log), merchants).select(
        "application_id",
        "application_created_month",
        F.col("merchant_created_at").isNotNull().alias("completed"),
    )
    monthly_totals = applications.groupBy("application_created_month").agg(
        F.count_if("completed").alias("total_merchants_onboarded_in_month")
    )
    return join_lookup(applications, monthly_totals, "application_created_month")


def clock_starts(
    change_log: DataFrame, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Roll each distinct ``created_at`` of an application forward to business hours."""
    return (
        change_log.select("application_id", "created_at")
        .distinct()
        .withColumns(
            {
                "business_start": hours.roll_forward("created_at"),
                "rolled": ~hours.is_open("created_at"),
            }
        )
    )


def time_in_status(
    change_log: DataFrame,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    units: tuple[str, ...] = ("hour", "day"),
) -> DataFrame:
    """Compute the time between consecutive changes, as elapsed hours and as business time in each of ``units``."""
    intervals = (
        ordered_changes(change_log)
        .extend(progress=position(), left_at=lead_value("change_time"))
        .rows()
    )
    return intervals.select(
        "application_id",
        "progress",
        "status",
        F.col("change_time").alias("entered_at"),
        "left_at",
        *[
            hours.between(unit, "change_time", "left_at").alias(f"business_{unit}s")
            for unit in units
        ],
        count_unit_boundaries(HOUR, "change_time", "left_at").alias("elapsed_hours"),
    )


def transitions(
    change_log: DataFrame, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Count status transitions and average the business hours spent in the previous status.

    Duration is measured from when the status was entered. Updates that keep the same status do not reset it.
    """
    is_status_change = ~F.col("status").eqNullSafe(F.col("from_status"))
    status_changes = (
        ordered_changes(change_log)
        .extend(from_status=lag_value("status"))
        .extend(
            in_status_since=running_max(F.when(is_status_change, F.col("change_time")))
        )
        .extend(entered_at=lag_value("in_status_since"))
        .rows()
        .filter(F.col("status") != F.col("from_status"))
    )
    return status_changes.groupBy(
        "from_status", F.col("status").alias("to_status")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("application_id").alias("applications"),
        F.avg(hours.hours_between("entered_at", "change_time")).alias(
            "avg_business_hours"
        ),
    )


def waits_without_holidays(
    change_log: DataFrame,
    countries: DataFrame,
    holidays: DataFrame,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
) -> DataFrame:
    """Compute each application's business hours and days to review and completion, excluding its country's holidays.

    Holidays are collected into one small array per country to avoid joining applications to a daily or hourly calendar.
    """
    holiday_slots = holidays.groupBy("country_key").agg(
        F.collect_set(hours.holiday_slot("holiday_date")).alias("days_off")
    )
    end_times = {
        "initial_review": first_status_time(IN_REVIEW),
        "first_completed": first_status_time(COMPLETED),
    }
    applications = with_country(
        get_application_state(change_log, "created_at", "country", **end_times),
        countries,
    )
    slot_cols = {
        "start": hours.first_slot("created_at"),
        **{name: hours.slot_after(name) for name in end_times},
    }
    holiday_adjusted = join_lookup(
        applications.withColumns(slot_cols), holiday_slots, "country_key"
    ).withColumns(
        {name: hours.without_holidays(F.col(name), "days_off") for name in slot_cols}
    )
    units = {"hours": hours.hours_in, "days": hours.days_in}
    wait_cols = [
        units[unit](F.col("start"), F.col(end)).alias(f"biz_{unit}_to_{end}")
        for end in end_times
        for unit in units
    ]
    return holiday_adjusted.select("application_id", "country_key", *wait_cols)


def waits_on_calendar(change_log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per application and calendar ``date_hour`` spent waiting for the first review.

    An application that was never reviewed, or matches no calendar hour, keeps a single row with nulls.
    """
    wait_intervals = get_application_state(
        change_log,
        waiting_from=truncate_time(HOUR, F.min("created_at")),
        reviewed_at=first_status_time(IN_REVIEW),
    )
    return join_calendar(
        wait_intervals, "waiting_from", "reviewed_at", calendar, "date_hour"
    )


def wait_slots(
    change_log: DataFrame, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """List the business hours and dates each application spent waiting for its first review.

    The arrays are generated from the interval bounds after the only shuffle.
    """
    wait_intervals = get_application_state(
        change_log,
        first=hours.first_slot(F.min("created_at")),
        last=hours.slot_after(first_status_time(IN_REVIEW)) - 1,
    )
    bounds = F.col("first"), F.col("last")
    return wait_intervals.select(
        "application_id",
        hours.slot_starts(*bounds).alias("slots"),
        hours.slot_dates(*bounds).alias("business_dates"),
    ).withColumns(
        {
            "slot_count": F.size("slots").cast("long"),
            "day_count": F.size("business_dates").cast("long"),
        }
    )


def backlog_by_hour(
    change_log: DataFrame,
    start: datetime,
    end: datetime,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
) -> DataFrame:
    """Count open applications and those awaiting review for each business hour of a period.

    To avoid a range join, each application emits +1 at the first slot of an interval and -1 after
    its last slot. A cumulative sum of these deltas over the calendar gives the counts.
    """
    intervals = get_application_state(
        change_log,
        begins=hours.first_slot(
            F.greatest(F.min("created_at"), timestamp_literal(start))
        ),
        open_applications=hours.slot_after(first_status_time(*CLOSED_STATUSES)),
        awaiting_review=hours.slot_after(
            first_status_time(IN_REVIEW, *CLOSED_STATUSES)
        ),
    )
    count_cols = ("open_applications", "awaiting_review")

    def make_delta(slot: Column, increments: tuple[int, int]) -> Column:
        return F.struct(
            slot.alias("slot"),
            *[F.lit(value).alias(name) for name, value in zip(count_cols, increments)],
        )

    def clamp_end(end_col: str) -> Column:
        return F.when(F.col(end_col).isNotNull(), F.greatest("begins", end_col))

    deltas = F.array(
        make_delta(F.col("begins"), (1, 1)),
        make_delta(clamp_end(count_cols[0]), (-1, 0)),
        make_delta(clamp_end(count_cols[1]), (0, -1)),
    )
    deltas_by_slot = (
        intervals.select(F.inline(deltas)).groupBy("slot").agg(*sum_columns(count_cols))
    )

    single_row_df = change_log.sparkSession.range(1, numPartitions=1)
    calendar = (
        build_time_spine(
            single_row_df,
            HOUR,
            timestamp_literal(start),
            timestamp_literal(end),
            "date_hour",
        )
        .filter(hours.is_open("date_hour"))
        .withColumn("slot", hours.first_slot("date_hour"))
    )
    # An unpartitioned window is safe here: it has one row per business hour, regardless of change log size.
    cumulative_window = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(deltas_by_slot, "slot", "left").select(
        "date_hour",
        *[
            null_to_zero(F.sum(name).over(cumulative_window)).alias(name)
            for name in count_cols
        ],
    )


def audit_country_matches(change_log: DataFrame, countries: DataFrame) -> DataFrame:
    """List each raw country value in the change log with its matched country and application count."""
    country_counts = change_log.groupBy("country").agg(
        F.count_distinct("application_id").alias("applications")
    )
    matched_by = F.when(F.col("country_key").isNull(), "none").when(
        is_country_name("country"), "name"
    )
    return with_country(country_counts, countries).select(
        "country",
        matched_by.otherwise("code").alias("matched_by"),
        "country_key",
        "country_full_name",
        "region",
        "risk_level",
        "applications",
    )


def lead_funnel(change_log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count opportunities that reached application, review and onboarding, by lead source and sales rep."""
    applications = get_application_state(
        change_log,
        "opportunity_id",
        reviewed=F.bool_or(F.col("status") == IN_REVIEW),
        onboarded=F.bool_or(is_onboarded()),
    )
    stage_flags = applications.groupBy("opportunity_id").agg(
        F.bool_or("reviewed").alias("reviewed"),
        F.bool_or("onboarded").alias("onboarded"),
    )
    leads = opportunities.select(
        "opportunity_id", "lead_source_bucket", "sales_rep"
    ).dropDuplicates(["opportunity_id"])
    return (
        join_one_to_one(leads, stage_flags, "opportunity_id", "left")
        .groupBy("lead_source_bucket", "sales_rep")
        .agg(
            F.count("*").alias("opportunities"),
            F.count("reviewed").alias("applied"),
            F.count_if("reviewed").alias("reviewed"),
            F.count_if("onboarded").alias("onboarded"),
        )
        .withColumn("onboarding_rate", F.col("onboarded") / F.col("opportunities"))
    )


def turnaround(
    change_log: DataFrame, users: DataFrame, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> DataFrame:
    """Compute application counts and the median and p90 business hours to first review for each final reviewer."""
    wait_times = (
        get_application_state(
            change_log,
            "final_reviewer_id",
            "created_at",
            reviewed_at=first_status_time(IN_REVIEW),
        )
        .filter(F.col("final_reviewer_id").isNotNull())
        .select(
            "final_reviewer_id",
            hours.hours_between("created_at", "reviewed_at").alias("wait"),
        )
    )
    stats = compute_percentiles(
        wait_times,
        ["final_reviewer_id"],
        "wait",
        {"median_biz_hours": 50, "p90_biz_hours": 90},
    )
    return with_reviewer_name(stats, users).select(
        "final_reviewer_id",
        "final_reviewer_name",
        F.col("row_count").alias("applications"),
        F.col("value_count").alias("reviewed"),
        "median_biz_hours",
        "p90_biz_hours",
    )


def _application_months(change_log: DataFrame) -> DataFrame:
    applications = get_application_state(
        change_log, "created_at", "merchant_account_id"
    )
    return applications.withColumn(
        "application_created_month", truncate_to_month("created_at")
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("applications"),
        F.count_if(is_onboarded()).alias("onboarded_applications"),
        F.count_distinct("merchant_account_id").alias("onboarded_merchants"),
    ]
