"""DuckDB SQL reference implementations of the onboarding queries.

Business time is computed by enumerating every hour in an interval, which keeps these queries
independent of the library's arithmetic.
"""


def _business_slots_sql(start: str, end: str) -> str:
    hourly_series = f"generate_series(date_trunc('hour', {start}), date_trunc('hour', {end}), INTERVAL 1 HOUR)"
    return f"list_filter({hourly_series}, lambda h: isodow(h) <= 5 AND hour(h) BETWEEN 9 AND 17)"


def _business_dates_sql(start: str, end: str) -> str:
    return f"list_sort(list_distinct(list_transform({_business_slots_sql(start, end)}, lambda s: s::DATE)))"


def _business_hours_sql(start: str, end: str) -> str:
    return f"len({_business_slots_sql(start, end)})"


def _business_days_sql(start: str, end: str) -> str:
    return f"len({_business_dates_sql(start, end)})"


def _roll_forward_sql(timestamp: str) -> str:
    return _business_slots_sql(timestamp, f"{timestamp} + INTERVAL 4 DAY") + "[1]"


_CHANGES = """
SELECT *, coalesce(modified_at, created_at) AS change_time,
       row_number() OVER (
           PARTITION BY application_id
           ORDER BY coalesce(modified_at, created_at), modified_at NULLS FIRST, status,
                    opportunity_id NULLS FIRST, merchant_account_id NULLS FIRST, merchant_name NULLS FIRST,
                    line_of_business NULLS FIRST, country NULLS FIRST, final_reviewer_id NULLS FIRST,
                    created_at, loaded_at) AS progress
FROM (SELECT DISTINCT * FROM onboarding_applications)
"""

_APPLICATIONS = f"""
SELECT application_id,
       arg_max(COLUMNS(['status', 'opportunity_id', 'merchant_account_id', 'merchant_name', 'country',
                        'final_reviewer_id', 'created_at']), progress),
       max(modified_at) FILTER (progress = 2) AS second_change_at,
       min(change_time) FILTER (status = 'in_progress') AS reviewed_at,
       min(change_time) FILTER (status = 'completed') AS completed_at,
       max(change_time) AS last_modified_at
FROM ({_CHANGES}) GROUP BY application_id
"""

_COUNTRY_JOIN = """
LEFT JOIN LATERAL (
    SELECT * FROM dim_country
    WHERE a.country = if(length(a.country) > 3, country_iso_name, country_iso3_code)
    ORDER BY country_key LIMIT 1) c ON true
"""

_MERCHANT_JOIN = "LEFT JOIN (SELECT DISTINCT * FROM dim_merchant) m ON m.merchant_account_id = a.merchant_account_id"

_OPPORTUNITY_JOIN = "LEFT JOIN (SELECT DISTINCT * FROM dim_opportunity) o ON o.opportunity_id = a.opportunity_id"

ONBOARDING_MART = f"""
SELECT a.application_id, a.created_at::DATE AS application_created_at,
       date_trunc('month', a.created_at)::DATE AS application_created_month,
       a.status AS current_status, c.risk_level, a.merchant_account_id, m.merchant_name,
       c.country_iso_name AS country_full_name, c.region, o.sales_rep AS sales_rep_name,
       o.lead_source_bucket, u.user_name AS final_reviewer_name,
       date_diff('hour', o.created_at, a.created_at) AS opportunity_created_to_application_hours,
       nullif({_business_hours_sql("o.created_at", _roll_forward_sql("a.created_at"))}, 0) AS opportunity_created_to_application_biz_hours,
       date_diff('hour', a.created_at, second_change_at) AS application_to_initial_review_hours,
       {_business_hours_sql("a.created_at", "second_change_at")} AS application_to_modified_biz_hours,
       date_diff('day', a.created_at, merchant_created_at) AS days_to_onboard,
       nullif({_business_days_sql("a.created_at", "merchant_created_at")}, 0) AS business_days_to_onboard,
       {_business_hours_sql("a.created_at", "reviewed_at")} AS biz_hours_to_initial_review,
       {_business_days_sql("a.created_at", "completed_at")} AS biz_days_to_first_completed,
       last_modified_at
FROM ({_APPLICATIONS}) a {_OPPORTUNITY_JOIN} {_MERCHANT_JOIN} {_COUNTRY_JOIN}
LEFT JOIN dim_user u ON u.user_id = a.final_reviewer_id
"""

BUSINESS_CALENDAR = f"""
SELECT date_hour, date_hour::DATE AS business_date, isodow(date_hour)::INT AS iso_weekday,
       hour(date_hour)::INT AS hour_of_day
FROM (SELECT unnest({_business_slots_sql("TIMESTAMP '2019-11-01'", "today + INTERVAL 1 MONTH")}) AS date_hour
      FROM (SELECT max(loaded_at)::DATE AS today FROM onboarding_applications))
"""

_DIMENSION_KEYS = {
    "dim_country": "country_key",
    "dim_merchant": "merchant_account_id",
    "dim_opportunity": "opportunity_id",
    "dim_user": "user_id",
}

_APPLICATION_IDS = "(SELECT DISTINCT application_id FROM onboarding_applications)"

MODEL_SIZES = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{materialized}' AS materialized, count(*) AS row_count FROM {relation}"
    for model, materialized, relation in [
        *[
            (f"stg__{name}", "view", name)
            for name in (*_DIMENSION_KEYS, "onboarding_applications")
        ],
        ("stg__business_calendar", "view", f"({BUSINESS_CALENDAR})"),
        ("tr__onboarding_applications", "view", f"({_CHANGES})"),
        ("tr__business_calendar_calcs", "view", _APPLICATION_IDS),
        *[(name, "table", name) for name in _DIMENSION_KEYS],
        ("onboarding_applications", "incremental", _APPLICATION_IDS),
    ]
)

KEY_TESTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{test_name}' AS test_name, '{key}' AS column_name,
               (SELECT count(*) FROM {relation}) AS rows_checked, count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT {key} FROM {relation} {failure_clause})"""
    for model, relation, key in [
        *[(name, name, key) for name, key in _DIMENSION_KEYS.items()],
        ("onboarding_applications", _APPLICATION_IDS, "application_id"),
    ]
    for test_name, failure_clause in [
        ("unique", f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"),
        ("not_null", f"WHERE {key} IS NULL"),
    ]
)

_CHANGE_KEY = """md5(strlen(application_id::VARCHAR) || ':' || application_id
    || coalesce(strlen(modified_at::VARCHAR) || ':' || modified_at, '-'))"""

STAGED_CHANGES = f"SELECT {_CHANGE_KEY} AS pk, * FROM onboarding_applications"

APPLICATION_EVENTS = f"""
SELECT application_id, progress, {_CHANGE_KEY} AS pk, status, a.opportunity_id, a.merchant_account_id,
       line_of_business, country, final_reviewer_id, a.created_at AS application_created_at, modified_at,
       o.created_at AS opportunity_created_at, merchant_created_at AS application_complete_at,
       date_diff('day', a.created_at, merchant_created_at) AS days_to_onboard,
       {_business_days_sql("a.created_at", "merchant_created_at")} AS business_days_to_onboard,
       date_diff('hour', o.created_at, a.created_at) AS opportunity_created_to_application_hours,
       {_business_hours_sql("o.created_at", _roll_forward_sql("a.created_at"))} AS opportunity_created_to_application_biz_hours,
       date_diff('hour', a.created_at, modified_at) AS application_created_to_modified_hours,
       {_business_hours_sql("a.created_at", "modified_at")} AS application_created_to_modified_biz_hours
FROM ({_CHANGES}) a {_OPPORTUNITY_JOIN} {_MERCHANT_JOIN}
"""

BUSINESS_METRICS = f"""
SELECT application_id,
       coalesce(max(opportunity_created_to_application_biz_hours), 0) AS opportunity_created_to_application_biz_hours,
       coalesce(max(application_created_to_modified_biz_hours), 0) AS application_created_to_modified_biz_hours,
       coalesce(max(business_days_to_onboard), 0) AS application_created_to_complete_biz_days
FROM ({APPLICATION_EVENTS}) GROUP BY application_id
"""

ONBOARDING_REPORT = f"""
SELECT application_created_month, region, risk_level, count(*) AS applications,
       count(merchant_account_id) AS onboarded_applications,
       count(DISTINCT merchant_account_id) AS onboarded_merchants,
       avg(biz_hours_to_initial_review) AS avg_hours_to_initial_review,
       avg(biz_days_to_first_completed) AS avg_days_to_onboard
FROM ({ONBOARDING_MART}) GROUP BY ALL
"""

MONTHLY_ONBOARDED_MERCHANTS = f"""
SELECT date_trunc('month', created_at)::DATE AS application_created_month, count(*) AS applications,
       count(merchant_account_id) AS onboarded_applications,
       count(DISTINCT merchant_account_id) AS onboarded_merchants
FROM ({_APPLICATIONS}) GROUP BY ALL
"""

APPLICATIONS_WITH_MONTH_TOTAL = f"""
SELECT application_id, date_trunc('month', created_at)::DATE AS application_created_month,
       merchant_created_at IS NOT NULL AS completed,
       count(merchant_created_at) OVER (PARTITION BY date_trunc('month', created_at))
           AS total_merchants_onboarded_in_month
FROM ({_APPLICATIONS}) a {_MERCHANT_JOIN}
"""

BUSINESS_START_TIMES = f"""
SELECT application_id, created_at, {_roll_forward_sql("created_at")} AS business_start,
       business_start > created_at AS rolled
FROM (SELECT DISTINCT application_id, created_at FROM onboarding_applications)
"""

BUSINESS_TIME_IN_STATUS = f"""
SELECT *, {_business_hours_sql("entered_at", "left_at")} AS business_hours, {_business_days_sql("entered_at", "left_at")} AS business_days,
       date_diff('hour', entered_at, left_at) AS elapsed_hours
FROM (SELECT application_id, progress, status, change_time AS entered_at,
             lead(change_time) OVER (PARTITION BY application_id ORDER BY progress) AS left_at
      FROM ({_CHANGES}))
"""

_SPANS = f"""
SELECT application_id, min(created_at) AS started_at,
       min(change_time) FILTER (status = 'in_progress') AS reviewed_at,
       min(change_time) FILTER (status IN ('completed', 'rejected', 'withdrawn')) AS closed_at
FROM ({_CHANGES}) GROUP BY application_id
"""

REVIEW_WAIT_SLOTS = f"""
SELECT *, len(slots) AS slot_count, len(business_dates) AS day_count
FROM (SELECT application_id, coalesce({_business_slots_sql("started_at", "reviewed_at")}, []) AS slots,
             coalesce({_business_dates_sql("started_at", "reviewed_at")}, []) AS business_dates
      FROM ({_SPANS}))
"""

REVIEW_BACKLOG_BY_HOUR = f"""
SELECT date_hour,
       count(application_id) FILTER (coalesce(date_hour <= closed_at, true)) AS open_applications,
       count(application_id) FILTER (coalesce(date_hour <= least(reviewed_at, closed_at), true)) AS awaiting_review
FROM (SELECT unnest({_business_slots_sql("TIMESTAMP '2019-11-01'", "TIMESTAMP '2020-12-01'")}) AS date_hour)
LEFT JOIN ({_SPANS}) ON date_trunc('hour', started_at) <= date_hour
GROUP BY date_hour
"""

REFRESHED_MERCHANT_NAMES = f"""
SELECT application_id, a.merchant_account_id, a.merchant_name AS name_at_application, m.merchant_name,
       coalesce(a.merchant_name <> m.merchant_name, false) AS renamed
FROM ({_APPLICATIONS}) a {_MERCHANT_JOIN}
"""

HIGH_WATER_MARK_CHANGES = """
SELECT application_id, status, change_time, loaded_at, coalesce(change_time < mark, false) AS in_lookback
FROM (SELECT *, coalesce(modified_at, created_at) AS change_time,
             max(coalesce(modified_at, created_at)) FILTER (loaded_at < DATE '2020-10-01') OVER () AS mark
      FROM onboarding_applications)
WHERE mark IS NULL OR change_time >= mark - INTERVAL 72 HOUR
"""

COUNTRY_MATCH_AUDIT = f"""
SELECT country, CASE WHEN country_key IS NULL THEN 'none' WHEN length(country) > 3 THEN 'name' ELSE 'code' END
           AS matched_by,
       country_key, country_iso_name AS country_full_name, region, risk_level, applications
FROM (SELECT country, count(DISTINCT application_id) AS applications FROM onboarding_applications GROUP BY ALL) a
{_COUNTRY_JOIN}
"""

LEAD_SOURCE_FUNNEL = f"""
SELECT lead_source_bucket, sales_rep, count(DISTINCT o.opportunity_id) AS opportunities,
       count(DISTINCT a.opportunity_id) AS applied,
       count(DISTINCT a.opportunity_id) FILTER (reviewed_at IS NOT NULL) AS reviewed,
       count(DISTINCT a.opportunity_id) FILTER (merchant_account_id IS NOT NULL) AS onboarded,
       onboarded / opportunities AS onboarding_rate
FROM dim_opportunity o LEFT JOIN ({_APPLICATIONS}) a ON a.opportunity_id = o.opportunity_id
GROUP BY lead_source_bucket, sales_rep
"""

REVIEWER_TURNAROUND = f"""
SELECT final_reviewer_id, user_name AS final_reviewer_name, count(*) AS applications, count(wait) AS reviewed,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_biz_hours,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 9 + 9) // 10] AS p90_biz_hours
FROM (SELECT final_reviewer_id, {_business_hours_sql("created_at", "reviewed_at")} AS wait FROM ({_APPLICATIONS}))
LEFT JOIN dim_user ON user_id = final_reviewer_id
WHERE final_reviewer_id IS NOT NULL GROUP BY final_reviewer_id, user_name
"""

APPLICATION_MILESTONES = f"""
SELECT * EXCLUDE (merchant_name), merchant_account_id IS NOT NULL AS onboarded FROM ({_APPLICATIONS})
"""

STATUS_TRANSITIONS = f"""
SELECT status AS from_status, to_status, count(*) AS transitions, count(DISTINCT application_id) AS applications,
       avg({_business_hours_sql("change_time", "left_at")}) AS avg_business_hours
FROM (SELECT *, lead(status) OVER story AS to_status, lead(change_time) OVER story AS left_at
      FROM (FROM ({_CHANGES})
            QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY application_id ORDER BY progress))
      WINDOW story AS (PARTITION BY application_id ORDER BY progress))
WHERE to_status IS NOT NULL GROUP BY status, to_status
"""

WAITS_WITHOUT_HOLIDAYS = f"""
SELECT application_id, country_key,
       len(to_review) AS biz_hours_to_initial_review, len(list_distinct(to_review)) AS biz_days_to_initial_review,
       len(to_end) AS biz_hours_to_first_completed, len(list_distinct(to_end)) AS biz_days_to_first_completed
FROM (SELECT *,
             [s::DATE FOR s IN {_business_slots_sql("created_at", "reviewed_at")} IF NOT list_contains(off, s::DATE)] AS to_review,
             [s::DATE FOR s IN {_business_slots_sql("created_at", "completed_at")} IF NOT list_contains(off, s::DATE)] AS to_end
      FROM (SELECT a.*, c.country_key,
                   ARRAY(SELECT holiday_date FROM public_holidays h WHERE h.country_key = c.country_key) AS off
            FROM ({_APPLICATIONS}) a {_COUNTRY_JOIN}))
"""

WAITS_ON_CALENDAR = f"""
SELECT application_id, date_trunc('hour', started_at) AS waiting_from, reviewed_at, date_hour, business_date
FROM ({_SPANS}) LEFT JOIN ({BUSINESS_CALENDAR}) ON date_hour BETWEEN date_trunc('hour', started_at) AND reviewed_at
"""
