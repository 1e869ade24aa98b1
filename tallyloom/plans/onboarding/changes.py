"""Ordering and aggregation of the application change log into per-application state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import last_non_null
from tallyloom.functions.keys import surrogate_key
from tallyloom.operators.ordered import OrderedRows, order_within_keys, position

# The statuses that start a review, complete onboarding, and close an application with any outcome.
IN_REVIEW = "in_progress"
COMPLETED = "completed"
CLOSED_STATUSES = ("completed", "rejected", "withdrawn")

# Changes are ordered by time. The other columns are tie-breakers that make the order deterministic
# regardless of how the rows are stored.
CHANGE_ORDER = (
    "change_time",
    "modified_at",
    "status",
    "opportunity_id",
    "merchant_account_id",
    "merchant_name",
    "line_of_business",
    "country",
    "final_reviewer_id",
    "created_at",
    "loaded_at",
)

# Change log columns that the mart exposes or uses as join keys.
MART_ATTRIBUTES = (
    "status",
    "opportunity_id",
    "merchant_account_id",
    "country",
    "final_reviewer_id",
    "created_at",
)


def change_key() -> Column:
    """Return a hash of the change log's natural key. Conflicting changes share the same hash."""
    return surrogate_key("application_id", "modified_at")


def stage_changes(change_log_df: DataFrame) -> DataFrame:
    """Add the surrogate key ``pk`` to every row of the change log."""
    return change_log_df.select(change_key().alias("pk"), "*")


def with_change_time(change_log_df: DataFrame) -> DataFrame:
    """Add ``change_time``, falling back to ``created_at`` for creation rows, which have no ``modified_at``."""
    return change_log_df.withColumn(
        "change_time", F.coalesce("modified_at", "created_at")
    )


def ordered_changes(change_log_df: DataFrame) -> OrderedRows:
    """Deduplicate and order the changes within each application."""
    changes_df = with_change_time(change_log_df).select("application_id", *CHANGE_ORDER)
    return order_within_keys(
        changes_df, ["application_id"], CHANGE_ORDER, distinct=True
    )


def first_status_time(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest time an application had one of ``statuses``."""
    return F.min(F.when(F.col("status").isin(*statuses), F.col("change_time")))


def get_application_state(
    change_log_df: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return one row per application with the last non-null value of ``columns``, and any ``aggregates``.

    Nulls are ignored because a later change may omit an optional value that still applies.
    """
    sort_key = F.struct(*CHANGE_ORDER)
    return (
        with_change_time(change_log_df)
        .groupBy("application_id")
        .agg(
            *[last_non_null(column, sort_key).alias(column) for column in columns],
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )


def build_milestones(change_log_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per application with its current state, milestone timestamps and any ``aggregates``."""
    changes_df = ordered_changes(change_log_df).extend(progress=position()).rows()
    return changes_df.groupBy("application_id").agg(
        *[
            last_non_null(attribute, "progress").alias(attribute)
            for attribute in MART_ATTRIBUTES
        ],
        F.max(F.when(F.col("progress") == 2, F.col("modified_at"))).alias(
            "second_change_at"
        ),
        first_status_time(IN_REVIEW).alias("reviewed_at"),
        first_status_time(COMPLETED).alias("completed_at"),
        F.max("change_time").alias("last_modified_at"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )


def collect_milestone_changes() -> Column:
    """Return an aggregate for :func:`build_milestones` that collects the changes its result depends on.

    These changes (at most ten) yield the same milestones as the full history, even after more are added.
    """
    change = F.struct(*[name for name in CHANGE_ORDER if name != "change_time"])
    progress = F.col("progress")
    latest_conditions = [F.col(attribute).isNotNull() for attribute in MART_ATTRIBUTES]
    earliest_conditions = [
        progress == 1,
        progress == 2,
        F.col("status") == IN_REVIEW,
        F.col("status") == COMPLETED,
    ]
    milestone_changes = F.array(
        *[
            F.max_by(change, F.when(condition, progress))
            for condition in latest_conditions
        ],
        *[
            F.min_by(change, F.when(condition, progress))
            for condition in earliest_conditions
        ],
    )
    return F.array_distinct(F.array_compact(milestone_changes))


def is_onboarded() -> Column:
    """Return whether an application is onboarded: it has a merchant account, regardless of status."""
    return F.col("merchant_account_id").isNotNull()
