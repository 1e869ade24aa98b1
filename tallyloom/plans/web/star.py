"""Star schema for page views and interactions: a narrow fact table with page and channel dimensions.

Surrogate keys are hashes of the attributes, so they need no dimension lookup and are stable across reruns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.keys import surrogate_key
from tallyloom.operators.checks import require_key
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.web.events import (
    DEVICE_ID,
    INTERACTION_EVENTS,
    PAGE_COLUMNS,
    PAGE_VIEW,
    deduplicate_events,
    has_event_name,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.tables import Table

FACT_TABLE = "fact_events"

# Each dimension's key and attributes.
DIMENSIONS = {
    "dim_page": ("page_key", PAGE_COLUMNS),
    "dim_channel": (
        "channel_key",
        (
            "refr_medium",
            "refr_source",
            "marketing_medium",
            "marketing_source",
            "marketing_campaign",
        ),
    ),
}


def publish_star(events: DataFrame, target: str) -> None:
    """Overwrite all three tables. Facts are written last, so they are never published without their dimensions."""
    spark = events.sparkSession
    fact_events = events.filter(has_event_name(PAGE_VIEW, *INTERACTION_EVENTS))

    def publish_dimension(name: str) -> None:
        key, attributes = DIMENSIONS[name]
        dimension = (
            fact_events.select(*attributes)
            .distinct()
            .select(surrogate_key(*attributes).alias(key), "*")
        )
        Table(spark, f"{target}/{name}").replace(
            dimension, audit=partial(require_key, key=key)
        )

    run_concurrently(spark, *[partial(publish_dimension, name) for name in DIMENSIONS])
    keys = [
        surrogate_key(*attributes).alias(key) for key, attributes in DIMENSIONS.values()
    ]
    Table(spark, f"{target}/{FACT_TABLE}").replace(
        deduplicate_events(
            fact_events, "event_name", "derived_tstamp", DEVICE_ID, *keys
        )
    )


def read_star(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table and join it to both dimensions."""
    facts = Table(spark, f"{target}/{FACT_TABLE}").read()
    for name, (key, _) in DIMENSIONS.items():
        facts = join_lookup(facts, Table(spark, f"{target}/{name}").read(), key)
    return facts
