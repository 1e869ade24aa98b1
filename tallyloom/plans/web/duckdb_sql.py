"""DuckDB SQL implementations of the web models, using standard window functions and joins."""

from tallyloom.plans.identity.duckdb_sql import STITCHED_EVENTS
from tallyloom.plans.web.bots import BOT_MARKERS, BOT_PATTERN
from tallyloom.plans.web.events import ACQUISITION_COLUMNS, MARKETING_COLUMNS

_EVENTS = "(SELECT DISTINCT * FROM web_events)"
_ACQUISITION = ", ".join(ACQUISITION_COLUMNS)
_IS_BOT = (
    "coalesce("
    + " OR ".join(f"contains(useragent, '{marker}')" for marker in BOT_MARKERS)
    + ", false)"
)

REFERER_MEDIUM = "if(refr_medium = 'unknown', 'other', coalesce(refr_medium, 'direct'))"
IS_LANDING = "event_name = 'page_view' AND refr_medium IS DISTINCT FROM 'internal'"
HEARTBEAT = "time_bucket(INTERVAL 10 SECOND, derived_tstamp)"

_LINKED_EVENTS = f"""
SELECT * FROM {_EVENTS}
JOIN (SELECT root_id AS event_id, any_value(page_view_id) AS page_view_id
      FROM web_page_context GROUP BY root_id HAVING count(DISTINCT page_view_id) = 1) USING (event_id)
"""

PAGE_VIEW_EVENTS = f"SELECT event_id, page_view_id, event_name, derived_tstamp, domain_userid FROM ({_LINKED_EVENTS})"

PAGE_VIEW_TIME = f"""
SELECT page_view_id, min(derived_tstamp) AS min_tstamp, max(derived_tstamp) AS max_tstamp,
       10 * count(DISTINCT {HEARTBEAT}) FILTER (event_name = 'page_ping') AS time_engaged_in_s
FROM ({_LINKED_EVENTS}) GROUP BY page_view_id
"""

SCROLL_DEPTH = f"""
SELECT *, if(doc_height > 0 AND viewport_height > 0,
             least((max_scroll_y::DOUBLE + viewport_height) / doc_height, 1), NULL) AS scroll_depth
FROM (SELECT page_view_id, max(doc_height) AS doc_height, max(viewport_height) AS viewport_height,
             coalesce(max(scroll_y) FILTER (scroll_y > 0), 0) AS max_scroll_y
      FROM ({_LINKED_EVENTS}) GROUP BY page_view_id)
"""

PAGE_VIEWS = f"""
SELECT page_view_id, domain_userid, user_id,
       if(domain_userid IS NULL, user_id,
          coalesce(arg_max(user_id, (min_tstamp, page_view_id)) OVER (PARTITION BY domain_userid), domain_userid))
           AS attributed_user_id,
       min_tstamp AS page_view_start, max_tstamp AS page_view_end, time_engaged_in_s,
       time_engaged_in_s = 0 AS bounced, time_engaged_in_s >= 30 AS engaged, scroll_depth,
       page_urlhost, page_urlpath, os_timezone, referer_url, {REFERER_MEDIUM} AS referer_medium,
       refr_source AS referer_source, refr_term AS referer_term, {", ".join(MARKETING_COLUMNS)}
FROM (SELECT * FROM ({_LINKED_EVENTS}) WHERE event_name = 'page_view'
      QUALIFY row_number() OVER (PARTITION BY page_view_id ORDER BY derived_tstamp, event_id) = 1)
JOIN ({PAGE_VIEW_TIME}) USING (page_view_id)
JOIN ({SCROLL_DEPTH}) USING (page_view_id)
WHERE page_view_id NOT IN (SELECT page_view_id FROM ({_LINKED_EVENTS}) WHERE {_IS_BOT})
"""


def _with_session_index(
    relation: str, time_col: str, tiebreaker_col: str, timeout_minutes: int = 30
) -> str:
    window_spec = f"PARTITION BY domain_userid ORDER BY {time_col}, {tiebreaker_col}"
    return f"""
    SELECT * EXCLUDE (opens), (sum(opens::INT) OVER ({window_spec}))::BIGINT AS session_index
    FROM (SELECT *, coalesce({time_col} > lag({time_col}) OVER ({window_spec}) + INTERVAL {timeout_minutes} MINUTE, true) AS opens
          FROM {relation} WHERE domain_userid IS NOT NULL)
    """


_SESSION_VIEWS = _with_session_index(
    f"({PAGE_VIEWS})", "page_view_start", "page_view_id"
)

PAGE_VIEW_INDEX = f"""
SELECT page_view_id, domain_userid, page_view_start, session_index,
       row_number() OVER (PARTITION BY domain_userid ORDER BY page_view_start, page_view_id) AS page_view_index,
       row_number() OVER (PARTITION BY domain_userid, session_index ORDER BY page_view_start, page_view_id)
           AS page_view_in_session_index
FROM ({_SESSION_VIEWS})
"""

SESSIONS = f"""
SELECT domain_userid, session_index, attributed_user_id, page_view_start AS session_start, session_end,
       timezone(coalesce(zones.name, 'UTC'), timezone('UTC', page_view_start)) AS session_local_time,
       page_views, engaged_page_views, bounced_page_views, engaged_s AS time_engaged_in_s,
       engaged_page_views >= 1 OR (page_views >= 3 AND engaged_s >= 60) AS user_engaged,
       page_views = 1 AND bounced AS user_bounced, {_ACQUISITION}
FROM (SELECT *, max(page_view_end) OVER visit AS session_end, count(*) OVER visit AS page_views,
             count(*) FILTER (engaged) OVER visit AS engaged_page_views,
             count(*) FILTER (bounced) OVER visit AS bounced_page_views,
             (sum(time_engaged_in_s) OVER visit)::BIGINT AS engaged_s
      FROM ({_SESSION_VIEWS})
      WINDOW visit AS (PARTITION BY domain_userid, session_index)
      QUALIFY row_number() OVER (visit ORDER BY page_view_start, page_view_id) = 1)
LEFT JOIN (SELECT name FROM pg_timezone_names()) zones ON zones.name = os_timezone
"""

USERS = f"""
SELECT attributed_user_id, count(DISTINCT domain_userid) OVER person AS devices, count(*) OVER person AS sessions,
       (sum(page_views) OVER person)::BIGINT AS page_views,
       (sum(time_engaged_in_s) OVER person)::BIGINT AS time_engaged_in_s,
       session_start AS first_session_start, max(session_end) OVER person AS last_session_end, {_ACQUISITION}
FROM ({SESSIONS})
WINDOW person AS (PARTITION BY attributed_user_id)
QUALIFY row_number() OVER (person ORDER BY session_start, domain_userid) = 1
"""


def _with_url_parts(query: str) -> str:
    """Return SQL that adds the ``referer_url`` components to ``query``, parsing the URL from right to left."""
    return f"""
    SELECT * EXCLUDE (unhashed, address, scheme, rest, authority, sound),
           if(sound, nullif(scheme, ''), NULL) AS referer_url_scheme,
           if(sound, nullif(split_part(authority, ':', 1), ''), NULL) AS referer_url_host,
           if(sound, try_cast(split_part(authority, ':', 2) AS INT), NULL) AS referer_url_port,
           if(sound, nullif(rest[length(authority) + 1:], ''), NULL) AS referer_url_path,
           if(sound, nullif(unhashed[length(address) + 2:], ''), NULL) AS referer_url_query,
           if(sound, nullif(referer_url[length(unhashed) + 2:], ''), NULL) AS referer_url_fragment
    FROM (SELECT *, split_part(referer_url, '#', 1) AS unhashed, split_part(unhashed, '?', 1) AS address,
                 split_part(address, '://', 1) AS scheme, address[length(scheme) + 4:] AS rest,
                 split_part(rest, '/', 1) AS authority,
                 contains(address, '://') AND NOT regexp_matches(scheme, '[:/]')
                     AND regexp_full_match(authority, '[^:]*(:[0-9]{{1,5}})?') AS sound
          FROM ({query}))
    """


_REACH_AND_ENGAGEMENT = """
count(DISTINCT domain_userid) AS users, count(DISTINCT attributed_user_id) AS attributed_user,
count(*) FILTER (user_engaged) AS users_engaged, count(*) FILTER (user_bounced) AS users_bounced,
sum(COLUMNS(['time_engaged_in_s', 'engaged_page_views', 'bounced_page_views']))::BIGINT
"""

CHANNELS_DAILY = _with_url_parts(
    f"""SELECT session_local_time::DATE AS local_time__date, {_ACQUISITION}, {_REACH_AND_ENGAGEMENT}
        FROM ({SESSIONS}) GROUP BY ALL"""
)

_PUBLISHED_QUERIES = {
    "page_views": PAGE_VIEWS,
    "sessions": SESSIONS,
    "users": USERS,
    "channels": CHANNELS_DAILY,
}

TABLE_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               coalesce(sum(time_engaged_in_s), 0)::BIGINT AS time_engaged_in_s FROM ({query})"""
    for name, query in _PUBLISHED_QUERIES.items()
)

CAMPAIGN_PERFORMANCE = f"""
SELECT session_local_time::DATE AS local_time__date, marketing_campaign, marketing_medium, marketing_source,
       marketing_term, marketing_content, marketing_network, count(*) AS sessions, {_REACH_AND_ENGAGEMENT}
FROM ({SESSIONS}) WHERE length(marketing_campaign) > 0 GROUP BY ALL
"""

CONTENT_PERFORMANCE = f"""
SELECT page_urlhost, page_urlpath, count(*) AS page_views, count(DISTINCT attributed_user_id) AS users,
       sum(time_engaged_in_s)::BIGINT AS time_engaged_in_s, count(*) FILTER (engaged) AS engaged_page_views,
       count(*) FILTER (bounced) AS bounced_page_views, avg(scroll_depth) AS avg_scroll_depth,
       count(*) FILTER (converted) AS converted_page_views, avg(converted::INT) AS conversion_rate
FROM (SELECT *, EXISTS (FROM web_events e WHERE e.event_name = 'transaction' AND e.domain_userid = v.domain_userid
                                                AND e.derived_tstamp >= v.page_view_start) AS converted
      FROM ({PAGE_VIEWS}) v)
GROUP BY page_urlhost, page_urlpath
"""

ENGAGEMENT_RULE_COMPARISON = f"""
SELECT rule_name, referer_medium, count(*) AS sessions, count(*) FILTER (met) AS engaged_sessions,
       engaged_sessions / sessions AS engaged_share
FROM (SELECT referer_medium, unnest(['default', 'multi_page', 'paid_reader']) AS rule_name,
             unnest([user_engaged, page_views >= 2, marketing_medium = 'cpc' AND time_engaged_in_s >= 1]) AS met
      FROM ({SESSIONS}))
GROUP BY rule_name, referer_medium
"""

FLAT_INTERACTIONS = f"""
SELECT event_id, event_name, derived_tstamp, target_url, form_id, social_network, social_action, page_view_id,
       v.domain_userid, attributed_user_id, page_view_start, time_engaged_in_s, v.page_urlhost, v.page_urlpath,
       referer_medium, v.marketing_campaign
FROM ({_LINKED_EVENTS}) JOIN ({PAGE_VIEWS}) v USING (page_view_id)
WHERE event_name IN ('link_click', 'change_form', 'submit_form', 'social_interaction')
"""

BOT_FLAGS = f"SELECT event_id, useragent, {_IS_BOT} AS is_bot FROM {_EVENTS}"

EVENTS_WITHOUT_BOTS = f"""
SELECT event_id, event_name, derived_tstamp, domain_userid, useragent
FROM web_events WHERE useragent IS NULL OR NOT regexp_matches(useragent, '{BOT_PATTERN}')
"""

_REFERRED_VIEWS = f"""
SELECT event_id, {REFERER_MEDIUM} AS referer_medium, referer_url FROM {_EVENTS} WHERE event_name = 'page_view'
"""

REFERRER_FIELDS = (
    f"SELECT * EXCLUDE (referer_url) FROM ({_with_url_parts(_REFERRED_VIEWS)})"
)


def _normalize_text_sql(expr: str) -> str:
    return f"translate(trim({expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _with_mapped_channel(query: str, key: str) -> str:
    host_expr = "regexp_split_to_array(referer_url[strpos(referer_url, '://') + 3:], '[:/?#]')[1]"
    return f"""
    SELECT * REPLACE (coalesce(channel, referer_medium) AS channel)
    FROM (SELECT *, {_normalize_text_sql("marketing_medium")} AS medium,
                 if(contains(referer_url, '://'), {_normalize_text_sql(host_expr)}, NULL) AS host FROM ({query}))
    LEFT JOIN (SELECT *, {_normalize_text_sql("match_value")} AS wanted FROM channel_mapping WHERE channel IS NOT NULL)
           ON wanted = CASE match_field WHEN 'marketing_medium' THEN medium WHEN 'referer_host' THEN host END
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY match_field = 'referer_host', rule_id) = 1
    """


_LANDINGS = (
    f"SELECT *, {REFERER_MEDIUM} AS referer_medium FROM {_EVENTS} WHERE {IS_LANDING}"
)

CHANNEL_ASSIGNMENT = f"SELECT event_id, channel, rule_id FROM ({_with_mapped_channel(_LANDINGS, 'event_id')})"

MAPPED_CHANNELS_DAILY = f"""
SELECT session_local_time::DATE AS local_time__date, channel, count(*) AS sessions, {_REACH_AND_ENGAGEMENT}
FROM ({_with_mapped_channel(SESSIONS, "domain_userid, session_index")}) GROUP BY ALL
"""

STANDARD_NAMES = """
SELECT * RENAME (domain_userid AS domain_user_id, domain_sessionid AS domain_session_id, tr_orderid AS txn_order_id,
                 tr_total AS txn_total, tr_paid AS txn_paid, ti_orderid AS item_order_id, ti_sku AS item_sku,
                 ti_price AS item_price, ti_quantity AS item_quantity)
FROM web_events
"""

LINK_CLICK_STATS = f"""
SELECT page_urlhost, page_urlpath, target_url, count(*) AS click_count, count(DISTINCT attributed_user_id) AS users,
       min(derived_tstamp) AS first_click_at, max(derived_tstamp) AS last_click_at
FROM ({STITCHED_EVENTS}) WHERE event_name = 'link_click' GROUP BY ALL
"""

FORM_INTERACTIONS = f"""
SELECT page_view_id, form_id, first(attributed_user_id ORDER BY derived_tstamp, event_id) AS attributed_user_id,
       count(*) FILTER (event_name = 'change_form') AS edits,
       count(DISTINCT form_field) FILTER (event_name = 'change_form') AS fields_edited,
       count(*) FILTER (event_name = 'submit_form') AS submissions, submissions > 0 AS submitted,
       min(derived_tstamp) AS first_at, max(derived_tstamp) AS last_at
FROM ({STITCHED_EVENTS}) JOIN (SELECT event_id, page_view_id FROM ({_LINKED_EVENTS})) USING (event_id)
WHERE event_name IN ('change_form', 'submit_form') GROUP BY page_view_id, form_id
"""

SOCIAL_INTERACTIONS = f"""
SELECT social_network, social_action, target_url, count(*) AS interactions, count(DISTINCT attributed_user_id) AS users
FROM ({STITCHED_EVENTS}) WHERE event_name = 'social_interaction' GROUP BY ALL
"""

EVENTS_IN_SESSIONS = _with_session_index(_EVENTS, "derived_tstamp", "event_id")

EVENT_SESSIONS = f"""
SELECT event_id, domain_userid, derived_tstamp, session_index,
       min(derived_tstamp) OVER (PARTITION BY domain_userid, session_index) AS session_start
FROM ({EVENTS_IN_SESSIONS})
"""


def _seconds_since_previous(time_col: str) -> str:
    epoch_seconds = f"epoch(date_trunc('second', {time_col}))::BIGINT"
    return f"if(domain_userid IS NULL, NULL, {epoch_seconds} - lag({epoch_seconds}) OVER history)"


EVENT_GAPS = f"""
SELECT event_id, domain_userid, if(domain_userid IS NULL, NULL, lag(event_id) OVER history) AS previous_event_id,
       {_seconds_since_previous("derived_tstamp")} AS gap_s
FROM {_EVENTS} WINDOW history AS (PARTITION BY domain_userid ORDER BY derived_tstamp, event_id)
"""

PAGE_VIEW_GAPS = f"""
SELECT page_view_id, domain_userid, derived_tstamp AS min_tstamp,
       {_seconds_since_previous("derived_tstamp")} AS time_between_page_view_in_s
FROM (SELECT * FROM ({_LINKED_EVENTS}) WHERE event_name = 'page_view'
      QUALIFY row_number() OVER (PARTITION BY page_view_id ORDER BY derived_tstamp, event_id) = 1)
WINDOW history AS (PARTITION BY domain_userid ORDER BY derived_tstamp, page_view_id)
"""

_DEVICE_VIEWS = (
    f"(FROM {_EVENTS} WHERE event_name = 'page_view' AND domain_userid IS NOT NULL)"
)

GAPS_BY_DEVICE_TYPE = f"""
SELECT dvce_type, {_seconds_since_previous("derived_tstamp")} AS gap_s
FROM {_DEVICE_VIEWS} WINDOW history AS (PARTITION BY domain_userid ORDER BY derived_tstamp, event_id)
QUALIFY gap_s IS NOT NULL
"""

TIMEOUT_COMPARISON = " UNION ALL ".join(
    f"""SELECT {minutes} AS timeout_minutes, count(*) AS sessions, count(*) FILTER (n = 1) AS single_view_sessions,
               avg(n) AS avg_page_views, avg(duration) AS avg_duration_s
        FROM (SELECT count(*) AS n, epoch(max(derived_tstamp) - min(derived_tstamp)) AS duration
              FROM ({_with_session_index(_DEVICE_VIEWS, "derived_tstamp", "event_id", minutes)})
              GROUP BY domain_userid, session_index)"""
    for minutes in (5, 15, 30, 60, 120)
)

CONVERSION_CORRELATION = f"""
WITH visitors AS (
         SELECT domain_userid, bool_or(event_name = 'transaction')::INT AS converted
         FROM web_events WHERE domain_userid IS NOT NULL GROUP BY ALL HAVING bool_or(event_name = 'page_view')),
     viewed AS (SELECT DISTINCT domain_userid, page_urlhost, page_urlpath FROM {_DEVICE_VIEWS})
SELECT page_urlhost, page_urlpath, viewers, converted_viewers, converted_viewers / viewers / nullif(rate, 0) AS lift,
       (converted_viewers / total - seen * rate) / nullif(sqrt(seen * (1 - seen) * rate * (1 - rate)), 0) AS correlation
FROM (SELECT page_urlhost, page_urlpath, count(*) AS viewers, sum(converted)::BIGINT AS converted_viewers,
             (SELECT count(*) FROM visitors) AS total, (SELECT avg(converted) FROM visitors) AS rate,
             count(*) / (SELECT count(*) FROM visitors) AS seen
      FROM viewed JOIN visitors USING (domain_userid) GROUP BY page_urlhost, page_urlpath)
"""

STANDARD_CHANNEL_GROUPS = f"""
SELECT domain_userid, session_index, session_start, referer_medium, marketing_medium,
       CASE WHEN tag IN ('cpc', 'ppc', 'paidsearch') THEN 'Paid Search'
            WHEN tag IN ('display', 'cpm', 'banner') THEN 'Display'
            WHEN tag IN ('cpv', 'cpa', 'cpp', 'content-text') THEN 'Other Advertising'
            WHEN tag = 'affiliate' THEN 'Affiliates' WHEN tag = 'email' THEN 'Email'
            WHEN tag = 'organic' THEN 'Organic Search' WHEN tag = 'referral' THEN 'Referral'
            WHEN tag SIMILAR TO 'sm|social([- ](network|media))?' THEN 'Social' WHEN tag <> '' THEN 'Other'
            WHEN referer_medium IN ('direct', 'internal') THEN 'Direct'
            WHEN referer_medium = 'search' THEN 'Organic Search' WHEN referer_medium = 'social' THEN 'Social'
            WHEN referer_medium = 'email' THEN 'Email' ELSE 'Referral' END AS channel
FROM (SELECT *,
             translate(trim(marketing_medium, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
      FROM ({SESSIONS}))
"""

PAGE_STEPS = f"""
WITH views AS (
    SELECT *, lag(page_view_id) OVER visit IS NULL AS enters, lead(page_view_id) OVER visit IS NULL AS leaves,
           lead(page_urlhost) OVER visit AS next_host, lead(page_urlpath) OVER visit AS next_path
    FROM ({_SESSION_VIEWS})
    WINDOW visit AS (PARTITION BY domain_userid, session_index ORDER BY page_view_start, page_view_id)
), steps(device, session_index, step_type, from_urlhost, from_urlpath, to_urlhost, to_urlpath) AS (
    SELECT domain_userid, session_index, if(leaves, 'exit', 'move'), page_urlhost, page_urlpath, next_host, next_path
    FROM views
    UNION ALL
    SELECT domain_userid, session_index, 'entry', NULL, NULL, page_urlhost, page_urlpath FROM views WHERE enters
)
SELECT *, step_count / sum(step_count) OVER (PARTITION BY step_type = 'entry', from_urlhost, from_urlpath) AS step_share
FROM (SELECT step_type, from_urlhost, from_urlpath, to_urlhost, to_urlpath, count(*) AS step_count,
             count(DISTINCT (device, session_index)) AS sessions
      FROM steps GROUP BY ALL)
"""

WEEKLY_RETENTION = f"""
WITH cohorts AS (
    SELECT attributed_user_id, referer_medium, date_trunc('week', first_session_start)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY date_trunc('week', first_session_start), referer_medium) AS cohort_users
    FROM ({USERS})
)
SELECT *, active_users / cohort_users AS retention_rate
FROM (SELECT cohort_week, cohorts.referer_medium, ((session_start::DATE - cohort_week) // 7)::INT AS week_number,
             cohort_users, count(DISTINCT attributed_user_id) AS active_users, count(*) AS sessions
      FROM cohorts JOIN ({SESSIONS}) USING (attributed_user_id) GROUP BY ALL)
"""
