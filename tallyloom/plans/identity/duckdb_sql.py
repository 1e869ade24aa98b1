"""DuckDB reference SQL for identity stitching, using windows over each device's full history."""


def _build_last_user_sql(key: str) -> str:
    return f"if({key} IS NULL, NULL, arg_max(user_id, (collector_tstamp, event_id)) OVER (PARTITION BY {key}))"


STITCHED_EVENTS = f"""
SELECT *, if(domain_userid IS NULL, user_id, coalesce({_build_last_user_sql("domain_userid")}, domain_userid))
           AS attributed_user_id
FROM (SELECT DISTINCT * FROM web_events)
"""

USERS_BY_DEVICE = f"SELECT event_id, domain_userid, user_id, attributed_user_id FROM ({STITCHED_EVENTS})"

USERS_BY_ADDRESS = f"""
SELECT event_id, coalesce(by_device, user_id, by_address, domain_userid) AS attributed_user_id,
       CASE WHEN by_device IS NOT NULL THEN 'device' WHEN user_id IS NOT NULL THEN 'own'
            WHEN by_address IS NOT NULL THEN 'ip' ELSE 'none' END AS matched_by
FROM (SELECT *, {_build_last_user_sql("domain_userid")} AS by_device, {_build_last_user_sql("user_ipaddress")} AS by_address
      FROM (SELECT DISTINCT * FROM web_events))
"""

IDENTITY_MAP = """
SELECT domain_userid, user_id, collector_tstamp AS identified_at, event_id
FROM web_events WHERE domain_userid IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain_userid ORDER BY collector_tstamp DESC, event_id DESC) = 1
"""
