"""Partitioned Parquet tables with atomic commits and snapshot isolation for readers.

Each write stages whole partitions in a new directory under ``data/``. They become visible when a
new manifest under ``versions/`` lists them alongside the unchanged partitions, so a job that fails
midway leaves the table intact. A read is a plain Parquet scan of the directories in the latest
manifest. Data is never deleted: :meth:`Table.unused_folders` lists what a retention job may remove.
Each table supports a single writer.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.joins import anti_join, semi_join, sift
from tallyloom.sources.files import Folder
from tallyloom.sources.local import create_local_df
from tallyloom.sources.scratch import materialize

_PARTITION, _WHOLE = "partition", "whole"


def partition_by_date(time_col: str) -> str:
    """Return a SQL expression that partitions by the date of ``time_col``."""
    return f"CAST({time_col} AS DATE)"


def partition_by_hash(key: str, num_buckets: int) -> str:
    """Return a SQL expression that hash-partitions ``key`` into ``num_buckets`` buckets."""
    return f"pmod(xxhash64({key}), {num_buckets})"


@dataclass(frozen=True)
class _Version:
    """The manifest of a table version. ``folders`` maps each partition to its directory."""

    schema: dict
    partition_by: str | None
    folders: dict[str, str]
    properties: dict[str, Any]


class Table:
    """A handle to the table at ``path``, which may not exist yet.

    ``partition_by`` is a SQL expression. It takes effect when the table is created or replaced, and
    applies until the next replacement. ``properties`` are JSON values committed together with the
    data, such as a high-water mark. Columns whose names start with an underscore hold internal job
    metadata and are read only with ``bookkeeping=True``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._seen_version = 0

    def version(self) -> int:
        """Return the number of commits, using exponential search to avoid listing every manifest."""
        step = 1
        while self._has_version(self._seen_version + step):
            self._seen_version += step
            step *= 2
        candidates = range(self._seen_version + 1, self._seen_version + step)
        self._seen_version += bisect_left(
            candidates, True, key=lambda version_id: not self._has_version(version_id)
        )
        return self._seen_version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def properties(self) -> dict[str, Any]:
        """Return the current properties, or an empty dict if the table does not exist."""
        return self._current().properties if self.exists() else {}

    def location(self) -> str:
        """Return the current data directory of an unpartitioned table."""
        [data_dir] = self._current().folders.values()
        return self._folder / data_dir

    def read(
        self, partitions: Collection[str] | None = None, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        return self._scan(self._current(), partitions, bookkeeping)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, including their metadata columns.

        Scans the key columns to find the matching partitions, then reads the other columns from those only.
        """
        matching_partitions = self.partitions_of(
            semi_join(self.read(bookkeeping=True), keys)
        )
        return semi_join(self.read(matching_partitions, bookkeeping=True), keys)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        if not (partition_by := self._current().partition_by):
            return {_WHOLE}
        return {
            name
            for (name,) in rows.select(_partition_value(partition_by))
            .distinct()
            .collect()
        }

    def replace(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows.

        ``audit`` runs on the staged data before the commit; if it raises, nothing is published.
        Set ``arranged`` if ``rows`` is already clustered by partition, to write it without a shuffle.
        """
        partition_dirs = self._write(rows, self._partition_by, arranged)
        version = _Version(
            rows.schema.jsonValue(),
            self._partition_by,
            partition_dirs,
            dict(properties or {}),
        )
        stored_df = self._scan(version)
        if audit:
            audit(stored_df)
        self._publish(version)
        return stored_df

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, creating any new partitions as needed.

        ``carried`` holds existing rows to retain. They are already clustered by partition and are not shuffled.
        """
        current = self._current_for(rows)
        retained = {
            name: data_dir
            for name, data_dir in current.folders.items()
            if name not in partitions
        }
        written = self._write(rows, current.partition_by, carried=carried)
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"some rows belong in partitions that are not being replaced: {conflicts}"
            )
        self._publish(
            replace(
                current,
                folders=retained | written,
                properties=current.properties | dict(properties or {}),
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        properties: Mapping[str, Any] | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by ``key``, replacing all existing rows with a matching key. Matching is null-safe.

        Only partitions with changed rows are rewritten. Existing rows are looked up with
        :meth:`read_keys`, unless the caller supplies them as ``replacing``.
        Rows in ``replacing`` are deleted even if their keys are absent from ``rows``. They are scanned several
        times, so materialize them first if they are expensive to compute. Returns a materialized copy of ``rows``.
        """
        if not self.exists():
            return self.replace(rows, properties)
        current = self._current_for(rows)
        rows = materialize(rows, "upserted")
        if replacing is None:
            keys = rows.select(*key)
            replacing = self.read_keys(keys.distinct())
            replacing = (
                materialize(replacing, "replaced")
                if current.partition_by
                else replacing
            )
        else:
            keys = rows.select(*key).union(replacing.select(*key))
        changed = self._changed_partitions(replacing, rows)
        candidates_df, carried = sift(self.read(changed, bookkeeping=True), keys)
        new_df = rows.filter(_partition_value(current.partition_by).isin(*changed))
        self.replace_partitions(
            changed,
            anti_join(candidates_df, keys.distinct()).unionByName(new_df),
            properties,
            carried,
        )
        return rows

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the affected partitions with ``combine`` applied to the union of their contents and ``rows``."""
        if self.exists():
            partitions = self.partitions_of(rows)
            self.replace_partitions(
                partitions,
                combine(self.read(partitions, bookkeeping=True).unionByName(rows)),
            )
        else:
            self.replace(combine(rows))

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs, safe to delete once no job is using them."""
        used = set(self._current().folders.values()) if self.exists() else set()
        used_parents = {data_dir.rpartition("/")[0] for data_dir in used}
        data_dirs = [f"data/{name}" for name in self._folder.names("data")]
        subdirs = [
            f"{path}/{name}"
            for path in data_dirs
            if path in used_parents
            for name in self._names_in(path)
        ]
        return [
            self._folder / path
            for path in (*data_dirs, *subdirs)
            if path not in used | used_parents
        ]

    def _has_version(self, version_id: int) -> bool:
        return self._folder.exists(_version_path(version_id))

    def _current(self) -> _Version:
        if not (version_id := self.version()):
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        return _Version(**json.loads(self._folder.read_text(_version_path(version_id))))

    def _current_for(self, rows: DataFrame) -> _Version:
        current = self._current()
        table_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(current.schema)
        }
        if dict(rows.dtypes) != table_dtypes:
            raise ValueError(
                f"the rows do not have the columns of {self._folder.path}; replace the table"
            )
        return current

    def _changed_partitions(self, old_df: DataFrame, new_df: DataFrame) -> set[str]:
        """Return the partitions where two DataFrames differ, comparing row by row only where checksums match."""
        if not (partition_by := self._current().partition_by):
            return {_WHOLE}
        checksum = F.sum(
            F.hash(*new_df.columns).cast("decimal(20, 0)") * F.col("_balance")
        )
        checksums = (
            _union_with_sign(old_df, new_df)
            .groupBy(_partition_value(partition_by))
            .agg(checksum)
            .collect()
        )
        changed = {name for name, difference in checksums if difference}
        if len(changed) == len(checksums):
            return changed
        needs_diff = ~_partition_value(partition_by).isin(*changed)
        return changed | self.partitions_of(
            _symmetric_difference(old_df.filter(needs_diff), new_df.filter(needs_diff))
        )

    def _publish(self, version: _Version) -> None:
        self._folder.publish_text(
            _version_path(self.version() + 1), json.dumps(asdict(version))
        )

    def _write(
        self,
        rows: DataFrame,
        partition_by: str | None,
        arranged: bool = False,
        carried: DataFrame | None = None,
    ) -> dict[str, str]:
        data_dir = f"data/{uuid4().hex}"
        if not partition_by:
            (rows if carried is None else rows.unionByName(carried)).write.parquet(
                self._folder / data_dir
            )
            return {_WHOLE: data_dir}
        output_df = rows.withColumn(
            _PARTITION,
            F.expr(partition_by) if arranged else _partition_value(partition_by),
        )
        output_df = output_df if arranged else output_df.hint("rebalance", _PARTITION)
        if carried is not None:
            output_df = output_df.unionByName(
                carried.withColumn(_PARTITION, _partition_value(partition_by))
            )
        output_df.write.partitionBy(_PARTITION).parquet(self._folder / data_dir)
        return {
            unquote(name.partition("=")[2]): f"{data_dir}/{name}"
            for name in self._names_in(data_dir)
        }

    def _names_in(self, data_dir: str) -> list[str]:
        return [
            name
            for name in self._folder.names(data_dir)
            if name.startswith(f"{_PARTITION}=")
        ]

    def _scan(
        self,
        version: _Version,
        partitions: Collection[str] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        schema = StructType(
            [
                field
                for field in StructType.fromJson(version.schema)
                if bookkeeping or field.name[0] != "_"
            ]
        )
        names = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & set(partitions)
        )
        if not names:
            return create_local_df(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(
            *[self._folder / version.folders[name] for name in sorted(names)]
        )


def _partition_value(partition_by: str | None) -> Column:
    if not partition_by:
        return F.lit(_WHOLE)
    return F.expr(f"coalesce(nullif(CAST({partition_by} AS STRING), ''), 'none')")


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("_balance", F.lit(-1)).unionByName(
        new_df.withColumn("_balance", F.lit(1))
    )


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two DataFrames."""
    signed_df = _union_with_sign(old_df, new_df)
    return (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum("_balance").alias("_balance"))
        .filter(F.col("_balance") != 0)
    )


def _version_path(version_id: int) -> str:
    return f"versions/{version_id:010d}.json"
