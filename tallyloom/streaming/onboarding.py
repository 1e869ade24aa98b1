"""Incrementally maintain the onboarding mart from a stream of application changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.operators.increments import (
    detect_source_changes,
    to_watermark_properties,
)
from tallyloom.operators.joins import union_all
from tallyloom.plans.onboarding.changes import collect_milestone_changes
from tallyloom.plans.onboarding.jobs import (
    MART_PARTITION_COLUMN,
    mart_with_keys,
    find_stale_applications,
)
from tallyloom.plans.onboarding.sources import DIMENSION_KEYS, OnboardingSources
from tallyloom.sources.local import create_local_df
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table
from tallyloom.streaming.runner import start

MILESTONE_CHANGES = "_decisive_changes"


def maintain_mart(
    changes: DataFrame,
    dimension_dir: str,
    target: str,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``<target>/mart`` equivalent to a full rebuild from all changes so far and the current dimensions.

    A batch contains only part of an application's history, so each mart row stores its few milestone
    changes and is recomputed from those, regardless of history length. Each batch recomputes
    the applications it contains and those that reference a newly loaded dimension row.
    """
    spark = changes.sparkSession
    mart = Table(spark, f"{target}/mart", MART_PARTITION_COLUMN)

    def upsert_batch(batch_df: DataFrame, dimensions_only: bool = False) -> None:
        dimensions = {
            name: read_source(spark, dimension_dir, name) for name in DIMENSION_KEYS
        }
        cursors = {name: df.select("loaded_at") for name, df in dimensions.items()}
        sources = OnboardingSources(batch_df, **dimensions)
        dimension_changes = detect_source_changes(cursors, mart.properties())
        existing_df = None
        if mart.exists():
            stale_id_dfs = find_stale_applications(
                mart.read(bookkeeping=True), sources, dimension_changes
            )
            if dimensions_only and not stale_id_dfs:
                return
            existing_df = materialize(
                mart.read_keys(
                    union_all(
                        [batch_df.select("application_id"), *stale_id_dfs]
                    ).distinct()
                ),
                "old",
            )
            sources = sources.with_log(
                batch_df.unionByName(
                    existing_df.select("application_id", F.inline(MILESTONE_CHANGES))
                )
            )
        updates_df = mart_with_keys(
            sources, hours, **{MILESTONE_CHANGES: collect_milestone_changes()}
        )
        mart.upsert(
            updates_df,
            ["application_id"],
            to_watermark_properties(dimension_changes),
            replacing=existing_df,
        )

    # Apply dimension rows loaded while the stream was stopped, even if no new batch arrives.
    if mart.exists():
        upsert_batch(
            create_local_df(spark, [], changes.schema.toDDL()), dimensions_only=True
        )
    return start(changes, lambda batch_df, _: upsert_batch(batch_df), target, every)
