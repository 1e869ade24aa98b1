"""Identity stitching: assigning a device's events, including anonymous ones, to its last known user.

The latest user is computed by aggregation and joined back. A window over each device's history
would give the same result, but would sort all events of a skewed key (a shared cookie) in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.plans.web.events import DEVICE_ID, ATTRIBUTED_USER_ID, deduplicate_events
from tallyloom.sources.layout import DEFAULT_BUCKETS
from tallyloom.sources.tables import Table, partition_by_hash

IP_ADDRESS_COLUMN = "user_ipaddress"

_LOGIN_ORDER = ("identified_at", "event_id")


def get_latest_user_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest non-null ``user_id`` for each non-null ``key``, with that row's ``order_cols``."""
    return (
        df.filter(F.col(key).isNotNull() & F.col("user_id").isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*order_cols, "user_id")).alias("latest"))
        .select(key, *[f"latest.{name}" for name in ("user_id", *order_cols)])
    )


def identity_map(events: DataFrame, key: str = DEVICE_ID) -> DataFrame:
    """Return the latest user per device (or IP address), with the identifying event's arrival time and ID."""
    return get_latest_user_per_key(
        events.withColumnRenamed("collector_tstamp", "identified_at"), key, _LOGIN_ORDER
    )


def get_identity_map_table(
    spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the identity map table at ``path``. A new table is hash-partitioned by device into ``num_buckets``."""
    return Table(spark, path, partition_by_hash(DEVICE_ID, num_buckets))


def upsert_identity_map(table: Table, events: DataFrame) -> None:
    """Upsert a batch of events into a stored identity map, updating only the buckets of the batch's devices.

    The latest login is kept regardless of its batch, so the upsert is idempotent and order-independent.
    """
    logins = events.select(
        DEVICE_ID,
        "user_id",
        F.col("collector_tstamp").alias("identified_at"),
        "event_id",
    )
    table.merge(logins.dropna(subset=[DEVICE_ID, "user_id"]), identity_map)


def with_attributed_user(
    df: DataFrame, identities: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``attributed_user_id``: the device's user, else the device, else the row's own user.

    Any ``further`` columns of ``identities`` come along in the same join.
    """
    joined_df = _lookup_user(df, identities, DEVICE_ID, "device_user", *extra_cols)
    return joined_df.withColumn(
        ATTRIBUTED_USER_ID, F.coalesce("device_user", DEVICE_ID, "user_id")
    ).drop("device_user")


def stitch_by_device(events: DataFrame) -> DataFrame:
    """Attribute each event to its device's latest user, even if the event has a different ``user_id``."""
    return with_attributed_user(
        deduplicate_events(events, DEVICE_ID, "user_id"), identity_map(events)
    )


def stitch_by_ip_address(events: DataFrame) -> DataFrame:
    """Resolve each event's user in priority order: by device, by its own ``user_id``, then by IP address."""
    df = deduplicate_events(events, DEVICE_ID, IP_ADDRESS_COLUMN, "user_id")
    df = _lookup_user(df, identity_map(events, DEVICE_ID), DEVICE_ID, "device_user")
    df = _lookup_user(
        df, identity_map(events, IP_ADDRESS_COLUMN), IP_ADDRESS_COLUMN, "address_user"
    )
    user_col_by_match_type = {
        "device": "device_user",
        "own": "user_id",
        "ip": "address_user",
    }
    match_type_exprs = [
        F.when(F.col(user_col).isNotNull(), match_type)
        for match_type, user_col in user_col_by_match_type.items()
    ]
    return df.select(
        "event_id",
        F.coalesce(*user_col_by_match_type.values(), DEVICE_ID).alias(
            ATTRIBUTED_USER_ID
        ),
        F.coalesce(*match_type_exprs, F.lit("none")).alias("matched_by"),
    )


def _lookup_user(
    df: DataFrame, identities: DataFrame, key: str, output_col: str, *extra_cols: str
) -> DataFrame:
    return join_lookup(
        df, identities.select(key, F.col("user_id").alias(output_col), *extra_cols), key
    )
