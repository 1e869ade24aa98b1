"""Replay stored tables through a streaming job to backfill or rebuild its output tables."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.session import run_concurrently
from tallyloom.sources.files import Folder
from tallyloom.sources.raw import read_source, stream_source
from tallyloom.sources.scratch import get_checkpoint_dir

MIN_BATCHES = 3
BATCH_FILES = 1_000

# The column that defines arrival order for each table.
ARRIVAL_ORDER = {
    "onboarding_applications": "loaded_at",
    "web_events": "collector_tstamp",
    "web_page_context": "root_tstamp",
    "crm_contacts": "contact_id",
    "support_conversations": "id",
}

RunningQueries = StreamingQuery | Sequence[StreamingQuery]


def replay(
    spark: SparkSession,
    source_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
    start_job: Callable[..., RunningQueries],
    in_order: bool = False,
    max_files_per_batch: int = BATCH_FILES,
) -> None:
    """Replay raw tables through a job in batches of at most ``max_files_per_batch`` files' worth of data.

    ``start_job`` takes one stream per table in ``columns_by_table``. Tables are streamed in place
    unless ``in_order`` is set or there are too few files for several batches. In those cases, the
    selected columns are first staged into batches by arrival order.
    """
    tables = {
        name: read_source(spark, source_dir, name).select(*columns)
        for name, columns in columns_by_table.items()
    }
    file_counts = {name: len(df.inputFiles()) for name, df in tables.items()}
    num_batches = max(
        MIN_BATCHES, math.ceil(max(file_counts.values()) / max_files_per_batch)
    )
    if (
        in_order
        or min(file_counts.values()) == 0
        or max(file_counts.values()) < MIN_BATCHES
    ):
        _replay_batches(spark, tables, start_job, num_batches)
        return
    files_per_trigger = {
        name: str(math.ceil(count / num_batches)) for name, count in file_counts.items()
    }
    await_queries(
        start_job(
            *[
                stream_source(
                    spark, source_dir, name, maxFilesPerTrigger=files_per_trigger[name]
                )
                for name in tables
            ]
        )
    )


def await_queries(running_queries: RunningQueries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    queries = (
        [running_queries]
        if isinstance(running_queries, StreamingQuery)
        else running_queries
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _replay_batches(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    start_job: Callable[..., RunningQueries],
    deliveries: int,
) -> None:
    """Stage the tables as ``deliveries`` batches and restart the job for each one, as a scheduler would."""
    staging_dir = Folder(
        spark, Folder(spark, get_checkpoint_dir(spark)).make_temporary("replay")
    )
    run_concurrently(
        spark,
        *[
            partial(_cut, df, ARRIVAL_ORDER[name], deliveries, staging_dir / name)
            for name, df in tables.items()
        ],
    )
    for name in tables:
        staging_dir.make(f"landing/{name}.parquet")
    streams = [stream_source(spark, staging_dir / "landing", name) for name in tables]

    for batch_index in range(deliveries):
        for name in tables:
            if staging_dir.exists(f"{name}/delivery={batch_index}"):
                staging_dir.rename(
                    f"{name}/delivery={batch_index}",
                    f"landing/{name}.parquet/{batch_index}",
                )
            elif batch_index == 0:
                # The first batch is only missing for an empty table. The job still needs a batch to create its tables.
                tables[name].write.parquet(staging_dir / f"landing/{name}.parquet/0")
        await_queries(start_job(*streams))


def _cut(rows: DataFrame, arrival: str, deliveries: int, path: str) -> None:
    quantiles = [i / deliveries for i in range(1, deliveries)]
    upper_bounds = rows.agg(
        F.percentile_approx(arrival, quantiles, accuracy=30 * deliveries)
    ).scalar()
    batch_index = F.size(F.filter("_ends", lambda bound: bound < F.col(arrival)))
    batched_df = (
        rows.withColumn("_ends", upper_bounds)
        .withColumn("delivery", batch_index)
        .drop("_ends")
    )
    batched_df.write.partitionBy("delivery").parquet(path)
