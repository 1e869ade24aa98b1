"""User journeys: the touches and conversions of each stitched user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ordered import OrderedRows, order_within_keys
from tallyloom.plans.identity.stitching import identity_map, with_attributed_user
from tallyloom.plans.web.events import (
    DEVICE_ID,
    TRANSACTION,
    ATTRIBUTED_USER_ID,
    deduplicate_events,
    has_device,
    is_landing,
    landing_channel,
    has_event_name,
)
from tallyloom.sources.scratch import materialize

UNATTRIBUTED = "unattributed"


def journey_steps(events: DataFrame, conversion_event: str = TRANSACTION) -> DataFrame:
    """Materialize one row per touch (landing event) and per conversion, across all of a user's devices.

    Columns: ``attributed_user_id``, ``time``, ``event_id``, ``is_conversion``, the ``channel`` of
    a touch, and the ``revenue`` of a conversion (0 if the total is null or not finite).
    """
    transaction_total = F.col("tr_total")
    is_conversion = has_event_name(conversion_event)
    journey_events = deduplicate_events(
        events.filter(has_device() & (is_landing() | is_conversion)),
        DEVICE_ID,
        "user_id",
        F.col("derived_tstamp").alias("time"),
        F.when(is_landing(), landing_channel()).alias("channel"),
        F.when(
            is_conversion,
            F.when(
                F.abs(transaction_total) < float("inf"), transaction_total
            ).otherwise(0.0),
        ).alias("revenue"),
    )
    # When the conversion event is a page view, a landing is both a touch and a conversion.
    conversion_flags = F.array(
        F.when(F.col("channel").isNotNull(), False),
        F.when(F.col("revenue").isNotNull(), True),
    )
    steps = (
        with_attributed_user(journey_events, identity_map(events))
        .select(
            ATTRIBUTED_USER_ID,
            "time",
            "event_id",
            F.explode(conversion_flags).alias("is_conversion"),
            "channel",
            "revenue",
        )
        .filter(F.col("is_conversion").isNotNull())
        .withColumn("channel", F.when(~F.col("is_conversion"), F.col("channel")))
    )
    return materialize(steps, "journey_steps")


def order_journey_steps(steps: DataFrame) -> OrderedRows:
    """Order each user's steps by time. Touches sort before conversions with the same timestamp."""
    return order_within_keys(
        steps, [ATTRIBUTED_USER_ID], ["time", "is_conversion", "event_id"]
    )
