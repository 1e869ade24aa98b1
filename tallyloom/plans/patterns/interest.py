"""Identify who expressed interest in a feature and when they first did."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import from_epoch_millis

# Tag applied to support conversations that show interest in the new feature.
INTEREST_TAG = "lookbooks-interest"


def get_interest_events(
    contacts: DataFrame,
    conversations: DataFrame,
    tags: DataFrame,
    tag: str = INTEREST_TAG,
) -> DataFrame:
    """Return ``email`` and ``expressed_interest_at`` for each form submission and tagged conversation.

    Both ``contacts`` and ``conversations`` may be streaming DataFrames.
    """
    form_events = contacts.select(
        "email", from_epoch_millis("interest_ms").alias("expressed_interest_at")
    )
    tagged_ids = (
        tags.filter(F.col("tag") == tag)
        .select(F.col("conversation_id").alias("id"))
        .distinct()
    )
    support_events = conversations.join(tagged_ids, "id", "left_semi").select(
        "email", F.col("created_at").alias("expressed_interest_at")
    )
    return form_events.filter(F.col("expressed_interest_at").isNotNull()).unionByName(
        support_events
    )


def earliest_interest(expressions: DataFrame) -> DataFrame:
    """Return the earliest interest timestamp per email. Emails are not normalized, and nulls form one group."""
    return expressions.groupBy("email").agg(
        F.min("expressed_interest_at").alias("expressed_interest_at")
    )
