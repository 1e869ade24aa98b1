"""View definitions for the staging and transform layers, in SQL because a catalog can only persist views as SQL text.

These mirror :mod:`tallyloom.plans.onboarding.models` and use the same business-hour slot numbering.
"""

from tallyloom.functions.business_time import WORKDAYS_PER_WEEK, WorkingHours
from tallyloom.functions.clock import ORIGIN
from tallyloom.plans.onboarding.changes import CHANGE_ORDER
from tallyloom.plans.onboarding.models import PROJECT_START
from tallyloom.plans.onboarding.sources import DIMENSION_KEYS, CHANGE_LOG_TABLE
from tallyloom.sources.raw import declared_columns


def view_definitions(
    source_schema: str, target_schema: str, hours: WorkingHours
) -> dict[str, str]:
    """Return the SQL query for each view, keyed by view name in dependency order."""
    source_queries = {
        name: f"SELECT {', '.join(declared_columns(name))} FROM {source_schema}.{name}"
        for name in (*DIMENSION_KEYS, CHANGE_LOG_TABLE)
    }
    key_parts = [
        f"coalesce(octet_length(string({name})) || ':' || string({name}), '-')"
        for name in ("application_id", "modified_at")
    ]
    changes_view = f"{target_schema}.stg__{CHANGE_LOG_TABLE}"
    return {
        **{f"stg__{name}": source_queries[name] for name in DIMENSION_KEYS},
        f"stg__{CHANGE_LOG_TABLE}": f"SELECT md5({' || '.join(key_parts)}) AS pk, * FROM ({source_queries[CHANGE_LOG_TABLE]})",
        "stg__business_calendar": _calendar_sql(changes_view, hours),
        f"tr__{CHANGE_LOG_TABLE}": _events_sql(changes_view, target_schema, hours),
        "tr__business_calendar_calcs": _business_metrics_sql(
            f"{target_schema}.tr__{CHANGE_LOG_TABLE}"
        ),
    }


def _calendar_sql(changes_view: str, hours: WorkingHours) -> str:
    start_date = f"DATE '{PROJECT_START.date()}'"
    return f"""
    SELECT timestampadd(HOUR, hour_of_day, CAST(business_date AS TIMESTAMP_NTZ)) AS date_hour, business_date,
           weekday(business_date) + 1 AS iso_weekday, hour_of_day
    FROM (SELECT date_diff(add_months(CAST(max(loaded_at) AS DATE), 1), {start_date}) AS days FROM {changes_view})
    LATERAL VIEW explode(if(days > 0, transform(sequence(0, days - 1), n -> date_add({start_date}, n)), NULL))
        AS business_date
    LATERAL VIEW explode(sequence({hours.open_hour}, {hours.close_hour - 1})) AS hour_of_day
    WHERE weekday(business_date) < {WORKDAYS_PER_WEEK}
    """


def _events_sql(changes_view: str, schema: str, hours: WorkingHours) -> str:
    slots_per_day = hours.slots_per_day
    slots_per_week = WORKDAYS_PER_WEEK * hours.slots_per_day

    def to_hour_index(timestamp_col: str) -> str:
        return f"({timestamp_col} - TIMESTAMP_NTZ '{ORIGIN}') DIV INTERVAL 1 HOUR"

    def count_slots_before(hour_index: str) -> str:
        intraday_slots = f"least(greatest(({hour_index}) % 24 - {hours.open_hour}, 0), {slots_per_day})"
        return f"({hour_index}) DIV 168 * {slots_per_week} + least(({hour_index}) % 168 DIV 24 * {slots_per_day} + {intraday_slots}, {slots_per_week})"

    return f"""
    WITH changes AS (
        SELECT *, bigint(row_number() OVER (PARTITION BY application_id ORDER BY {", ".join(CHANGE_ORDER)})) AS progress
        FROM (SELECT DISTINCT *, coalesce(modified_at, created_at) AS change_time FROM {changes_view})
    ), timed AS (
        SELECT c.*, o.created_at AS opportunity_created_at, m.merchant_created_at AS application_complete_at,
               {to_hour_index("o.created_at")} AS offered, {to_hour_index("c.created_at")} AS applied,
               {to_hour_index("c.modified_at")} AS modified, {to_hour_index("m.merchant_created_at")} AS onboarded
        FROM changes c
        LEFT JOIN (SELECT DISTINCT opportunity_id, created_at FROM {schema}.stg__dim_opportunity) o
            ON o.opportunity_id = c.opportunity_id
        LEFT JOIN (SELECT DISTINCT merchant_account_id, merchant_created_at FROM {schema}.stg__dim_merchant) m
            ON m.merchant_account_id = c.merchant_account_id
    ), slots AS (
        SELECT *, {count_slots_before("offered")} AS at_offer, {count_slots_before("applied")} AS at_start,
               {count_slots_before("modified + 1")} AS after_change, {count_slots_before("onboarded + 1")} AS after_end
        FROM timed
    )
    SELECT application_id, progress, pk, status, opportunity_id, merchant_account_id, line_of_business, country,
           final_reviewer_id, created_at AS application_created_at, modified_at, opportunity_created_at,
           application_complete_at,
           onboarded DIV 24 - applied DIV 24 AS days_to_onboard,
           if(after_end <= at_start, 0, (after_end - 1) DIV {slots_per_day} - at_start DIV {slots_per_day} + 1)
               AS business_days_to_onboard,
           applied - offered AS opportunity_created_to_application_hours,
           if(at_start < at_offer, 0, at_start + 1 - at_offer) AS opportunity_created_to_application_biz_hours,
           modified - applied AS application_created_to_modified_hours,
           if(after_change < at_start, 0, after_change - at_start) AS application_created_to_modified_biz_hours
    FROM slots
    """


def _business_metrics_sql(events_view: str) -> str:
    return f"""
    SELECT application_id,
           zeroifnull(max(opportunity_created_to_application_biz_hours))
               AS opportunity_created_to_application_biz_hours,
           zeroifnull(max(application_created_to_modified_biz_hours)) AS application_created_to_modified_biz_hours,
           zeroifnull(max(business_days_to_onboard)) AS application_created_to_complete_biz_days
    FROM {events_view} GROUP BY application_id
    """
