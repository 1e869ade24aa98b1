"""DuckDB SQL equivalents of the data quality queries."""

from tallyloom.plans.onboarding.duckdb_sql import ONBOARDING_MART

_ONBOARDING_TABLES = (
    "onboarding_applications",
    "dim_opportunity",
    "dim_merchant",
    "dim_country",
    "dim_user",
)


def _row_checks_sql(
    checks: list[tuple[str, str, str, str]], passthrough_expr: str = "NULL"
) -> str:
    """Build SQL that evaluates every row once per (batch, relation, check name, failure condition) tuple."""
    return " UNION ALL ".join(
        f"""SELECT '{batch}' AS batch, '{check_name}' AS check_name, {passthrough_expr} AS carried,
                   coalesce({failure_condition}, false) AS fails FROM {relation}"""
        for batch, relation, check_name, failure_condition in checks
    )


def _check_results_sql(checks: list[tuple[str, str, str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{check[0]}' AS batch, '{check[2]}' AS check_name, count(*) AS rows_checked,
                   count(*) FILTER (fails) AS failing_rows, failing_rows = 0 AS passed
            FROM ({_row_checks_sql([check])})"""
        for check in checks
    )


def _is_duplicate_sql(key: str) -> str:
    return f"count(*) OVER (PARTITION BY {key}) > 1"


SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_name, max(loaded_at) AS max_loaded_at,
               (epoch_us(TIMESTAMP '2020-12-01') - epoch_us(max(loaded_at))) / 1e6 AS age_s,
               if(age_s <= 21600, 'pass', 'warn') AS status
        FROM {table}""" for table in _ONBOARDING_TABLES
)

_NIGHTLY_CHECKS = {
    "onboarding_applications": {
        "key_not_null": "application_id IS NULL",
        "key_unique": _is_duplicate_sql("application_id, modified_at"),
        "status_known": "status NOT IN ('new', 'in_progress', 'on_hold', 'completed', 'rejected', 'withdrawn')",
        "time_order": "modified_at < created_at",
        "opportunity_not_null": "opportunity_id IS NULL",
        "opportunity_exists": """opportunity_id IS NOT NULL
            AND opportunity_id NOT IN (SELECT opportunity_id FROM dim_opportunity)""",
        "merchant_exists": """merchant_account_id IS NOT NULL
            AND merchant_account_id NOT IN (SELECT merchant_account_id FROM dim_merchant)""",
    },
    "dim_opportunity": {
        "key_not_null": "opportunity_id IS NULL",
        "key_unique": _is_duplicate_sql("opportunity_id"),
    },
    "dim_merchant": {
        "key_not_null": "merchant_account_id IS NULL",
        "key_unique": _is_duplicate_sql("merchant_account_id"),
    },
}

_DAILY_CHECKS = {
    "onboarding_applications": {
        "country_not_null": "country IS NULL",
        "time_order": "modified_at < created_at",
    },
    "dim_opportunity": {
        "sales_rep_not_null": "sales_rep IS NULL",
        "key_unique": _is_duplicate_sql("loaded_at::DATE, opportunity_id"),
    },
    "dim_merchant": {
        "merchant_name_not_null": "merchant_name IS NULL",
        "key_unique": _is_duplicate_sql("loaded_at::DATE, merchant_account_id"),
    },
}

_EXPORT_CHECKS = {
    "id_unique": _is_duplicate_sql("id"),
    "email_not_null": "email IS NULL",
    "subject_not_empty": "length(subject) = 0",
    "subject_length": "length(subject) > 200",
    "subject_one_line": "position(chr(10) IN subject) > 0",
}

_EVENT_CHECKS = {
    "event_id_unique": _is_duplicate_sql("event_id"),
    "device_not_null": "domain_userid IS NULL",
    "time_order": "collector_tstamp < derived_tstamp",
}

_EVENT_BATCHES = {
    "table": "web_events",
    "qualified_table": "web_events",
    "query": "(FROM web_events WHERE event_name = 'transaction')",
}


def _expand_table_checks(
    checks: dict[str, dict[str, str]],
) -> list[tuple[str, str, str, str]]:
    return [
        (table, table, *check)
        for table, conditions in checks.items()
        for check in conditions.items()
    ]


def _expand_batch_checks(
    batches: dict[str, str], checks: dict[str, str]
) -> list[tuple[str, str, str, str]]:
    return [(*batch, *check) for batch in batches.items() for check in checks.items()]


NIGHTLY_RESULTS = f"""
SELECT batch AS table_name, check_name, 'nightly' AS run_name, TIMESTAMP '2020-12-01' AS run_time,
       if(check_name LIKE 'key%', 'failure', 'warning') AS severity, rows_checked, failing_rows, passed
FROM ({_check_results_sql(_expand_table_checks(_NIGHTLY_CHECKS))})
"""

QUALITY_REPORT = f"""
SELECT batch AS table_name, check_name, count(*) AS runs, count(*) FILTER (failing = 0) AS passed_runs,
       passed_runs / runs AS pass_rate, sum(failing)::BIGINT AS failing_rows,
       max(run_date) AS latest_run_date, arg_max(failing = 0, run_date) AS latest_passed
FROM (SELECT batch, check_name, carried AS run_date, count(*) FILTER (fails) AS failing
      FROM ({_row_checks_sql(_expand_table_checks(_DAILY_CHECKS), "loaded_at::DATE")}) GROUP BY ALL)
GROUP BY batch, check_name
"""

_EXPORTS = dict.fromkeys(("csv", "json", "parquet"), "support_conversations")

FILE_BATCH_RESULTS = f"SELECT * RENAME (batch AS file_format) FROM ({_check_results_sql(_expand_batch_checks(_EXPORTS, _EXPORT_CHECKS))})"

QUERY_BATCH_RESULTS = f"""
SELECT * RENAME (batch AS batch_name) FROM ({_check_results_sql(_expand_batch_checks(_EVENT_BATCHES, _EVENT_CHECKS))})
"""

DAILY_VOLUME_CHECK = """
SELECT batch_date, expected, coalesce(linked, 0) AS observed,
       coalesce(20 * abs(observed - expected) <= expected, false) AS passed
FROM (SELECT collector_tstamp::DATE AS batch_date, count(DISTINCT event_id) AS expected FROM web_events GROUP BY ALL)
FULL JOIN (SELECT root_tstamp::DATE AS batch_date, count(DISTINCT root_id) AS linked
           FROM web_page_context WHERE page_view_id IS NOT NULL GROUP BY ALL) USING (batch_date)
"""


def _cast_to_string_sql(expr: str) -> str:
    formatted_timestamp = (
        f"strftime(try_cast({expr}::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')"
    )
    return f"if(typeof({expr}) = 'TIMESTAMP', {formatted_timestamp}, {expr}::VARCHAR)"


COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, unnest(value)
        FROM (UNPIVOT (SELECT struct_pack(
                  row_count := count(*), null_count := count(*) - count(COLUMNS(*)),
                  distinct_count := count(DISTINCT COLUMNS(*)),
                  min_value := {_cast_to_string_sql("min(COLUMNS(*))")}, max_value := {_cast_to_string_sql("max(COLUMNS(*))")})
              FROM {table}) ON COLUMNS(*))""" for table in _ONBOARDING_TABLES
)

TYPED_CONTACTS = """
SELECT contact_id, address AS email, day AS signup_date, staff AS staff_count,
       reason IS NULL AS accepted, reason AS first_bad_column
FROM (SELECT contact_id, nullif(trim(email, ' '), '') AS address,
             trim(signup_date, ' ') AS day_text, trim(staff_count, ' ') AS staff_text,
             if(regexp_full_match(day_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND day_text NOT LIKE '%/0000',
                try_strptime(day_text, '%m/%d/%Y')::DATE, NULL) AS day,
             if(regexp_full_match(staff_text, '[+-]?[0-9]+'), try_cast(staff_text AS INT), NULL) AS staff,
             CASE WHEN address IS NULL THEN 'email' WHEN day IS NULL THEN 'signup_date'
                  WHEN staff IS NULL AND staff_text <> '' THEN 'staff_count' END AS reason
      FROM crm_contacts)
"""

DUPLICATE_KEYS = """
SELECT application_id, modified_at, count(*) AS row_count, count(DISTINCT change) AS distinct_rows,
       distinct_rows > 1 AS conflicting
FROM onboarding_applications change GROUP BY application_id, modified_at HAVING count(*) > 1
"""

MISCOUNTED_VISITS = """
SELECT domain_sessionid, count(DISTINCT event_id) AS page_views, max(visit_page_number) AS max_page_number
FROM web_events WHERE event_name = 'page_view' AND domain_sessionid IS NOT NULL
GROUP BY domain_sessionid HAVING page_views IS DISTINCT FROM max_page_number
"""

BATCH_PREVIEW = """
SELECT (row_number() OVER (ORDER BY collector_tstamp, event_id))::INT AS row_position,
       event_id, event_name, collector_tstamp, domain_userid
FROM web_events QUALIFY row_position <= 5
"""

LATE_ARRIVALS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_name, count(*) AS row_count, {hours} AS allowed_hours,
               count(*) FILTER ({arrival_time} > {event_time} + INTERVAL {hours} HOUR) AS late_rows,
               late_rows / nullif(row_count, 0) AS late_share
        FROM {table}"""
    for table, event_time, arrival_time in [
        ("onboarding_applications", "coalesce(modified_at, created_at)", "loaded_at"),
        ("web_events", "derived_tstamp", "collector_tstamp"),
    ]
    for hours in (1, 6, 24, 72, 720)
)

CONTEXT_COVERAGE = """
SELECT collector_date, count(*) AS events, count(*) FILTER (ids = 1) AS linked,
       count(*) FILTER (ids > 1) AS ambiguous, count(*) FILTER (ids = 0) AS unlinked, linked / events AS linked_share
FROM (SELECT event_id, collector_tstamp::DATE AS collector_date, count(DISTINCT page_view_id) AS ids
      FROM web_events LEFT JOIN web_page_context ON root_id = event_id GROUP BY ALL)
GROUP BY collector_date
"""

MART_RECONCILIATION = f"""
WITH mart AS ({ONBOARDING_MART}), log AS (
    SELECT count(DISTINCT application_id) AS applications,
           count(DISTINCT application_id) FILTER (status = 'completed') AS completed,
           count(DISTINCT application_id) FILTER (country IS NOT NULL) AS located
    FROM onboarding_applications
), checks(check_name, expected, observed) AS (
    SELECT 'all_applications', (SELECT applications FROM log), count(*) FROM mart UNION ALL
    SELECT 'onboarded_count', (SELECT completed FROM log), count(merchant_account_id) FROM mart UNION ALL
    SELECT 'countries_resolved', (SELECT located FROM log), count(country_full_name) FROM mart UNION ALL
    SELECT 'merchants_known', (SELECT count(DISTINCT merchant_account_id) FROM dim_merchant),
           count(DISTINCT merchant_account_id) FROM mart UNION ALL
    SELECT 'reviewers_known', NULL, count(DISTINCT final_reviewer_name) FROM mart
)
SELECT *, CASE check_name WHEN 'all_applications' THEN observed = expected
                          WHEN 'onboarded_count' THEN abs(observed - expected) * 20 <= expected
                          WHEN 'countries_resolved' THEN observed >= expected
                          WHEN 'merchants_known' THEN observed <= expected ELSE false END AS passed
FROM checks
"""
