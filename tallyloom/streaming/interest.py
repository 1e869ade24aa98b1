"""Incrementally maintain the list of interested customers from form submissions and support conversations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.patterns.interest import (
    INTEREST_TAG,
    earliest_interest,
    get_interest_events,
)
from tallyloom.sources.layout import DEFAULT_BUCKETS
from tallyloom.sources.tables import Table, partition_by_hash
from tallyloom.streaming.runner import start


def maintain_first_interest(
    contacts: DataFrame,
    conversations: DataFrame,
    tags: DataFrame,
    target: str,
    tag: str = INTEREST_TAG,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``<target>/first_interest``. Each batch rewrites the buckets that its emails hash to."""
    table = Table(
        tags.sparkSession,
        f"{target}/first_interest",
        partition_by_hash("email", buckets),
    )
    interest_events_df = get_interest_events(contacts, conversations, tags, tag)
    return start(
        interest_events_df,
        lambda batch_df, _: table.merge(batch_df, earliest_interest),
        target,
        every,
    )
