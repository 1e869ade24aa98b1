"""Entry points that run the identity jobs on a source directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.clock import timestamp_literal
from tallyloom.plans.identity import stitching
from tallyloom.plans.identity.graph import resolve_identities
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import new_scratch_path

# The half-open arrival time range [start, end) of a batch. None means unbounded on that side.
Period = tuple[datetime | None, datetime | None]

_OCTOBER = datetime(2020, 10, 1)
_NOVEMBER = datetime(2020, 11, 1)

# October is backfilled after November and then replayed.
BACKFILL_PERIODS = (
    (None, _OCTOBER),
    (_NOVEMBER, None),
    (_OCTOBER, _NOVEMBER),
    (_OCTOBER, _NOVEMBER),
)


def stitch_users_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each event to its device's last known user."""
    return stitching.stitch_by_device(read_source(spark, source_dir, "web_events"))


def stitch_users_by_ip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stitch by device, falling back to IP address for devices with no login."""
    return stitching.stitch_by_ip_address(read_source(spark, source_dir, "web_events"))


def identity_map_incremental(
    spark: SparkSession, source_dir: str, batches: Sequence[Period] = BACKFILL_PERIODS
) -> DataFrame:
    """Upsert batches of events sequentially into a stored device-to-user map."""
    table = stitching.get_identity_map_table(
        spark, new_scratch_path(spark, "identity_map")
    )
    arrival_time = F.col("collector_tstamp")
    for start, end in batches:
        batch = read_source(spark, source_dir, "web_events")
        batch = (
            batch.filter(arrival_time >= timestamp_literal(start)) if start else batch
        )
        batch = batch.filter(arrival_time < timestamp_literal(end)) if end else batch
        stitching.upsert_identity_map(table, batch)
    return table.read()


def identity_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group devices and users linked by logins into identities."""
    return resolve_identities(read_source(spark, source_dir, "web_events"))
