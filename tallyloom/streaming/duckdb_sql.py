"""DuckDB reference queries that compute the streaming jobs' expected final output from the full tables."""

from tallyloom.plans.web.duckdb_sql import (
    EVENTS_IN_SESSIONS,
    HEARTBEAT,
    IS_LANDING,
    REFERER_MEDIUM,
)
from tallyloom.plans.web.events import KNOWN_EVENTS

VISITOR_SESSIONS = f"""
SELECT domain_userid, min(derived_tstamp) AS session_start, max(derived_tstamp) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_name = 'page_view') AS page_views
FROM ({EVENTS_IN_SESSIONS}) GROUP BY domain_userid, session_index
"""

CLOSED_SESSIONS = f"""
WITH timely AS (FROM web_events WHERE abs(epoch_us(derived_tstamp) - epoch_us(collector_tstamp)) < 3600000000)
FROM (WITH web_events AS (FROM timely) {VISITOR_SESSIONS})
WHERE session_end + INTERVAL 150 MINUTE <= (SELECT max(derived_tstamp) FROM timely WHERE domain_userid IS NOT NULL)
"""

MATCHED_PAGE_VIEW_TIME = f"""
SELECT page_view_id, count(DISTINCT event_id) AS event_count, min(derived_tstamp) AS min_tstamp,
       max(derived_tstamp) AS max_tstamp,
       10 * count(DISTINCT {HEARTBEAT}) FILTER (event_name = 'page_ping') AS time_engaged_in_s
FROM web_events JOIN web_page_context
  ON root_id = event_id
 AND root_tstamp BETWEEN collector_tstamp - INTERVAL 1 HOUR AND collector_tstamp + INTERVAL 1 HOUR
WHERE page_view_id IS NOT NULL GROUP BY page_view_id
"""

EVENT_OUTCOMES = f"""
SELECT collector_tstamp::DATE AS collector_date,
       CASE WHEN event_name NOT IN {KNOWN_EVENTS} THEN 'unknown_event' WHEN domain_userid IS NULL THEN 'no_device'
            WHEN derived_tstamp > collector_tstamp THEN 'clock_ahead' ELSE 'accepted' END AS outcome,
       count(DISTINCT event_id) AS event_count
FROM web_events GROUP BY ALL
"""

CHANNEL_TRAFFIC = f"""
SELECT derived_tstamp::DATE AS event_date, coalesce(marketing_medium, {REFERER_MEDIUM}) AS channel,
       count(DISTINCT event_id) AS landings, count(DISTINCT domain_userid) AS visitors
FROM web_events WHERE {IS_LANDING} GROUP BY ALL
"""
