"""Append-only, date-partitioned Parquet storage for streaming jobs."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.clock import (
    DAY,
    truncate_to_date,
    to_interval,
    to_bucket_index,
    from_bucket_index,
)
from tallyloom.operators.joins import anti_join
from tallyloom.sources.files import Folder
from tallyloom.sources.local import create_local_df

_DATE, _BATCH = "date", "batch"


def get_dates_in_windows(
    df: DataFrame,
    time_col: str,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> set[str]:
    """Return the dates that overlap the window ``[time_col - before, time_col + after]`` of at least one row."""
    days = F.sequence(
        to_bucket_index(DAY, F.col(time_col) - to_interval(before)),
        to_bucket_index(DAY, F.col(time_col) + to_interval(after)),
    )
    days_df = df.select(F.explode(days).alias("day")).distinct()
    return {
        date
        for (date,) in days_df.select(
            truncate_to_date(from_bucket_index(DAY, "day")).cast("string")
        ).collect()
    }


class MicroBatchHistory:
    """Read and append to ``<path>/date=<date>/batch=<id>`` for the micro-batch with ID ``batch``.

    Rows are partitioned by the date of ``time_col``. A batch never reads its own output, so
    replaying it produces the same result.
    """

    def __init__(self, spark: SparkSession, path: str, time_col: str, batch: int):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._time = time_col
        self._batch = batch

    def read(self, schema: StructType, dates: Collection[str]) -> DataFrame:
        """Read the rows that earlier batches wrote for ``dates``, without listing other date partitions."""
        paths = [
            self._folder / name
            for date in sorted(dates)
            if self._folder.exists(name := f"{_DATE}={date}")
        ]
        if not paths:
            return create_local_df(self._spark, [], schema.toDDL())
        reader = self._spark.read.schema(f"{schema.toDDL()}, {_BATCH} bigint").option(
            "basePath", self._folder.path
        )
        return (
            reader.parquet(*paths)
            .filter(F.col(_BATCH) < self._batch)
            .select(*schema.names)
        )

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` and drop rows whose ``key`` was written by an earlier batch.

        Rows with the same key are assumed identical, timestamp included, so only the dates in ``df`` are scanned.
        """
        if not self._batch:
            return df.distinct()
        return anti_join(
            df.distinct(),
            self.read(df.select(*key).schema, get_dates_in_windows(df, self._time)),
        )

    def append(self, df: DataFrame) -> None:
        """Append this batch's rows. Each date is committed atomically, or skipped if an earlier attempt wrote it."""
        output_df = df.withColumn(
            _DATE, truncate_to_date(self._time).cast("string")
        ).hint("rebalance", _DATE)
        with self._folder.temporary("_draft") as staging_dir:
            output_df.write.mode("append").partitionBy(_DATE).parquet(
                self._folder / staging_dir
            )
            for date_dir in self._folder.names(staging_dir):
                if date_dir.startswith(_DATE) and not self._folder.exists(
                    dst := f"{date_dir}/{_BATCH}={self._batch}"
                ):
                    self._folder.make(date_dir)
                    self._folder.rename(f"{staging_dir}/{date_dir}", dst)

    def append_unseen(self, df: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate ``df`` with :meth:`unseen` and append the result."""
        self.append(self.unseen(df, key))
