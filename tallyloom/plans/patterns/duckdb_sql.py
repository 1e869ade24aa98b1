"""DuckDB SQL equivalents of the query patterns."""

FIRST_INTEREST = """
SELECT email, min(moment) AS expressed_interest_at
FROM (SELECT email, epoch_ms(interest_ms) AS moment FROM crm_contacts
      WHERE interest_ms BETWEEN epoch_ms(TIMESTAMP '0001-01-01') AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
      UNION ALL
      SELECT email, created_at FROM support_conversations
      WHERE id IN (SELECT conversation_id FROM conversation_tags WHERE tag = 'lookbooks-interest'))
GROUP BY email
"""

SENSOR_EVENT_TYPE_COUNTS = """
SELECT sensor_id, count(*) AS num_of_event_types
FROM (SELECT DISTINCT sensor_id, event_type FROM sensor_events) GROUP BY sensor_id ORDER BY sensor_id
"""

MOBILE_SESSION_SHARE = """
SELECT user_id, count(DISTINCT domain_sessionid) AS total_sessions,
       count(DISTINCT domain_sessionid) FILTER (dvce_type = 'mobile') AS mobile_sessions,
       mobile_sessions / total_sessions AS pc_of_sessions_on_mobile
FROM web_events WHERE user_id IS NOT NULL AND domain_sessionid IS NOT NULL GROUP BY user_id
"""

CONSECUTIVE_NUMBERS = """
SELECT DISTINCT event_type AS num FROM sensor_events WINDOW sequence AS (ORDER BY reading_id)
QUALIFY event_type = lag(event_type) OVER sequence AND event_type = lag(event_type, 2) OVER sequence
"""

SENSOR_TYPE_RUNS = """
SELECT sensor_id, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id, event_type,
       count(*) AS run_length
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id)
              - row_number() OVER (PARTITION BY sensor_id, event_type ORDER BY reading_id) AS island
      FROM sensor_events)
GROUP BY sensor_id, event_type, island HAVING count(*) >= 3
"""

ROLLING_DISTINCT_TYPES = """
SELECT reading_id, array_to_string(types, ',') AS distinct_types, len(types)::INT AS distinct_count
FROM (SELECT reading_id,
             list_sort(list_distinct(list(event_type) OVER (ORDER BY reading_id ROWS 2 PRECEDING))) AS types
      FROM sensor_events)
"""
