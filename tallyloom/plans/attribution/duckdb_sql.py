"""DuckDB reference SQL for rule-based attribution, joining each conversion to its touches."""

from tallyloom.plans.identity.duckdb_sql import STITCHED_EVENTS
from tallyloom.plans.web.duckdb_sql import IS_LANDING, REFERER_MEDIUM

TOUCHES = f"""
SELECT attributed_user_id, domain_userid, event_id AS touch_event_id, derived_tstamp AS touched_at,
       coalesce(marketing_medium, {REFERER_MEDIUM}) AS touch_channel
FROM ({STITCHED_EVENTS}) WHERE domain_userid IS NOT NULL AND {IS_LANDING}
"""

CONVERSIONS = f"""
SELECT attributed_user_id, domain_userid, event_id AS conversion_event_id, derived_tstamp AS converted_at,
       if(isfinite(tr_total), tr_total, 0) AS total
FROM ({STITCHED_EVENTS}) WHERE domain_userid IS NOT NULL AND event_name = 'transaction'
"""


def _build_single_touch_sql(sort_direction: str) -> str:
    return f"""
    SELECT conversion_event_id, c.attributed_user_id, converted_at, touch_event_id, touched_at,
           coalesce(touch_channel, 'unattributed') AS channel
    FROM ({CONVERSIONS}) c
    LEFT JOIN ({TOUCHES}) t ON t.attributed_user_id = c.attributed_user_id AND touched_at <= converted_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY conversion_event_id ORDER BY touched_at {sort_direction}, touch_event_id {sort_direction})
    """


FIRST_TOUCH = _build_single_touch_sql("ASC")

LAST_TOUCH = _build_single_touch_sql("DESC")

_CREDITED_PAIRS = f"""
SELECT conversion_event_id, touch_event_id, total, coalesce(touch_channel, 'unattributed') AS channel,
       (row_number() OVER (sale ORDER BY touched_at, touch_event_id) = 1)::DOUBLE AS first_touch,
       (row_number() OVER (sale ORDER BY touched_at DESC, touch_event_id DESC) = 1)::DOUBLE AS last_touch,
       1 / count(*) OVER sale AS linear,
       coalesce(weight / sum(weight) OVER sale, 1) AS time_decay
FROM (SELECT *, pow(0.5, (epoch_us(converted_at) - epoch_us(touched_at)) / (7 * 86400e6)) AS weight
      FROM ({CONVERSIONS}) c
      LEFT JOIN ({TOUCHES}) t ON t.attributed_user_id = c.attributed_user_id
                             AND touched_at BETWEEN converted_at - INTERVAL 30 DAY AND converted_at)
WINDOW sale AS (PARTITION BY conversion_event_id)
"""

LINEAR_CREDIT = f"""
SELECT conversion_event_id, channel, count(touch_event_id) AS touches, sum(linear) AS credit
FROM ({_CREDITED_PAIRS}) GROUP BY ALL
"""

TIME_DECAY_CREDIT = f"""
SELECT conversion_event_id, channel, count(touch_event_id) AS touches, sum(time_decay) AS credit
FROM ({_CREDITED_PAIRS}) GROUP BY ALL
"""

MODEL_COMPARISON = f"""
SELECT model, channel, sum(credit) AS conversions, sum(credit * total) AS revenue
FROM (UNPIVOT ({_CREDITED_PAIRS}) ON first_touch, last_touch, linear, time_decay INTO NAME model VALUE credit)
GROUP BY model, channel HAVING sum(credit) > 0
"""
