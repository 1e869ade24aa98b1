"""Every query with a fixed result returns exactly what its DuckDB SQL does."""

from concurrent.futures import ThreadPoolExecutor

from tallyloom.plans.attribution import duckdb_sql as attribution_sql
from tallyloom.plans.attribution import queries as attribution
from tallyloom.plans.identity import duckdb_sql as identity_sql
from tallyloom.plans.identity import queries as identity
from tallyloom.plans.onboarding import duckdb_sql as onboarding_sql
from tallyloom.plans.onboarding import queries as onboarding
from tallyloom.plans.patterns import duckdb_sql as patterns_sql
from tallyloom.plans.patterns import queries as patterns
from tallyloom.plans.quality import duckdb_sql as quality_sql
from tallyloom.plans.quality import queries as quality
from tallyloom.plans.web import duckdb_sql as web_sql
from tallyloom.plans.web import queries as web
from tallyloom.streaming import duckdb_sql as streaming_sql
from tallyloom.streaming import queries as streaming
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    onboarding.onboarding_mart: onboarding_sql.ONBOARDING_MART,
    onboarding.onboarding_project_run: onboarding_sql.MODEL_SIZES,
    onboarding.onboarding_mart_incremental: onboarding_sql.ONBOARDING_MART,
    onboarding.onboarding_key_tests: onboarding_sql.KEY_TESTS,
    onboarding.application_changes_staged: onboarding_sql.STAGED_CHANGES,
    onboarding.business_calendar: onboarding_sql.BUSINESS_CALENDAR,
    onboarding.application_events: onboarding_sql.APPLICATION_EVENTS,
    onboarding.application_business_metrics: onboarding_sql.BUSINESS_METRICS,
    onboarding.application_milestones: onboarding_sql.APPLICATION_MILESTONES,
    onboarding.onboarding_report: onboarding_sql.ONBOARDING_REPORT,
    onboarding.monthly_onboarded_merchants: onboarding_sql.MONTHLY_ONBOARDED_MERCHANTS,
    onboarding.applications_with_month_total: onboarding_sql.APPLICATIONS_WITH_MONTH_TOTAL,
    onboarding.business_start_times: onboarding_sql.BUSINESS_START_TIMES,
    onboarding.business_time_in_status: onboarding_sql.BUSINESS_TIME_IN_STATUS,
    onboarding.business_time_with_holidays: onboarding_sql.WAITS_WITHOUT_HOLIDAYS,
    onboarding.status_transitions: onboarding_sql.STATUS_TRANSITIONS,
    onboarding.calendar_range_join: onboarding_sql.WAITS_ON_CALENDAR,
    onboarding.review_wait_slots: onboarding_sql.REVIEW_WAIT_SLOTS,
    onboarding.review_backlog_by_hour: onboarding_sql.REVIEW_BACKLOG_BY_HOUR,
    onboarding.merchant_name_refresh: onboarding_sql.REFRESHED_MERCHANT_NAMES,
    onboarding.high_water_mark_changes: onboarding_sql.HIGH_WATER_MARK_CHANGES,
    onboarding.country_match_audit: onboarding_sql.COUNTRY_MATCH_AUDIT,
    onboarding.lead_source_funnel: onboarding_sql.LEAD_SOURCE_FUNNEL,
    onboarding.reviewer_turnaround: onboarding_sql.REVIEWER_TURNAROUND,
    web.web_page_views: web_sql.PAGE_VIEWS,
    web.web_sessions: web_sql.SESSIONS,
    web.web_users: web_sql.USERS,
    web.channels_daily: web_sql.CHANNELS_DAILY,
    web.mapped_channels_daily: web_sql.MAPPED_CHANNELS_DAILY,
    web.default_channel_grouping: web_sql.STANDARD_CHANNEL_GROUPS,
    web.page_flow: web_sql.PAGE_STEPS,
    web.user_retention_cohorts: web_sql.WEEKLY_RETENTION,
    web.campaign_performance: web_sql.CAMPAIGN_PERFORMANCE,
    web.content_performance: web_sql.CONTENT_PERFORMANCE,
    web.web_model_run: web_sql.TABLE_TOTALS,
    web.web_model_incremental: web_sql.SESSIONS,
    web.page_view_index: web_sql.PAGE_VIEW_INDEX,
    web.engagement_rule_comparison: web_sql.ENGAGEMENT_RULE_COMPARISON,
    web.interactions_flat_table: web_sql.FLAT_INTERACTIONS,
    web.page_view_events: web_sql.PAGE_VIEW_EVENTS,
    web.page_view_time: web_sql.PAGE_VIEW_TIME,
    web.page_view_scroll_depth: web_sql.SCROLL_DEPTH,
    web.bot_event_flags: web_sql.BOT_FLAGS,
    web.bot_pattern_filter: web_sql.EVENTS_WITHOUT_BOTS,
    web.referrer_fields: web_sql.REFERRER_FIELDS,
    web.channel_assignment: web_sql.CHANNEL_ASSIGNMENT,
    web.events_standard_names: web_sql.STANDARD_NAMES,
    web.link_click_stats: web_sql.LINK_CLICK_STATS,
    web.form_interactions: web_sql.FORM_INTERACTIONS,
    web.social_interactions: web_sql.SOCIAL_INTERACTIONS,
    web.sessionize_events: web_sql.EVENT_SESSIONS,
    web.event_gaps: web_sql.EVENT_GAPS,
    web.page_view_gaps: web_sql.PAGE_VIEW_GAPS,
    web.session_timeout_comparison: web_sql.TIMEOUT_COMPARISON,
    web.content_conversion_correlation: web_sql.CONVERSION_CORRELATION,
    identity.stitch_users_by_device: identity_sql.USERS_BY_DEVICE,
    identity.stitch_users_by_ip: identity_sql.USERS_BY_ADDRESS,
    identity.identity_map_incremental: identity_sql.IDENTITY_MAP,
    attribution.first_touch_attribution: attribution_sql.FIRST_TOUCH,
    attribution.last_touch_attribution: attribution_sql.LAST_TOUCH,
    attribution.linear_attribution: attribution_sql.LINEAR_CREDIT,
    attribution.time_decay_attribution: attribution_sql.TIME_DECAY_CREDIT,
    attribution.attribution_model_comparison: attribution_sql.MODEL_COMPARISON,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.page_context_audit: quality_sql.CONTEXT_COVERAGE,
    quality.validation_suite_run: quality_sql.NIGHTLY_RESULTS,
    quality.mart_reconciliation_suite: quality_sql.MART_RECONCILIATION,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.validate_file_batches: quality_sql.FILE_BATCH_RESULTS,
    quality.validate_query_batches: quality_sql.QUERY_BATCH_RESULTS,
    quality.stored_metric_check: quality_sql.DAILY_VOLUME_CHECK,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.typed_contact_load: quality_sql.TYPED_CONTACTS,
    quality.repeated_keys: quality_sql.DUPLICATE_KEYS,
    quality.session_index_check: quality_sql.MISCOUNTED_VISITS,
    quality.batch_preview: quality_sql.BATCH_PREVIEW,
    patterns.first_interest: patterns_sql.FIRST_INTEREST,
    patterns.sensor_event_type_counts: patterns_sql.SENSOR_EVENT_TYPE_COUNTS,
    patterns.mobile_session_share: patterns_sql.MOBILE_SESSION_SHARE,
    patterns.consecutive_numbers: patterns_sql.CONSECUTIVE_NUMBERS,
    patterns.sensor_type_runs: patterns_sql.SENSOR_TYPE_RUNS,
    patterns.rolling_distinct_types: patterns_sql.ROLLING_DISTINCT_TYPES,
    streaming.stream_onboarding_mart: onboarding_sql.ONBOARDING_MART,
    streaming.stream_identity_map: identity_sql.IDENTITY_MAP,
    streaming.stream_sessions: streaming_sql.VISITOR_SESSIONS,
    streaming.stream_closed_sessions: streaming_sql.CLOSED_SESSIONS,
    streaming.stream_page_view_time: streaming_sql.MATCHED_PAGE_VIEW_TIME,
    streaming.stream_channel_traffic: streaming_sql.CHANNEL_TRAFFIC,
    streaming.stream_first_interest: patterns_sql.FIRST_INTEREST,
    streaming.stream_event_validation: streaming_sql.EVENT_OUTCOMES,
}


def test_queries_match_their_sql(spark, source_dir, subtests):
    def compare(query, sql):
        assert_same_rows(query(spark, source_dir), run_sql(source_dir, sql))

    # On tables this small a query mostly waits for planning, so several run at a time.
    with ThreadPoolExecutor(8) as pool:
        outcomes = {
            query.__name__: pool.submit(compare, query, sql)
            for query, sql in REFERENCE_SQL.items()
        }
    for name, outcome in outcomes.items():
        with subtests.test(name):
            outcome.result()
