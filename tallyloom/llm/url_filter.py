"""URL filtering against an arbitrarily large list of allow and block rules on host and path.

Spark compiles the rules into sorted arrays of 64-bit xxhash digests, stored alongside the full
keys. Executors memory-map these files, so their workers share one copy and read only the pages
that a binary search touches. Digest matches are verified against the stored key to rule out collisions.

Each suffix of a URL's host is looked up first. A matching host entry stores the lengths of that
host's rule paths, and only path prefixes of those lengths are looked up. URLs are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.functions.columns import ColumnLike
from tallyloom.functions.text import lower_ascii
from tallyloom.llm.arrays import expand_ranges
from tallyloom.llm.tasks import (
    apply_arrow_udf,
    create_file,
    ship_library,
    create_temp_folder,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42


def extract_host_and_path(url: ColumnLike) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    Both are empty if ``url`` is null or has no ``://``. The host retains any port or user name.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return lower_ascii(host), path


@dataclass(frozen=True)
class UrlFilter:
    """Compiled URL rules, hash-partitioned by digest into one sorted file per shard."""

    files: tuple[str, ...]
    most_labels: int
    digest_bits: int

    @classmethod
    def compile(
        cls, df: DataFrame, rules_per_file: int = 1 << 20, digest_bits: int = 64
    ) -> UrlFilter:
        """Compile rules with ``host``, ``path`` and ``verdict`` columns for the current Spark application.

        A null or empty path matches every URL of the host. Rows are dropped if they have no host, a path
        without a leading slash, or a verdict other than allow or block. If duplicate rules conflict, block
        takes precedence. Lowering ``digest_bits`` causes hash collisions but does not affect correctness.
        """
        spark = df.sparkSession
        rules_df = df.select(
            lower_ascii("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
            r"\A(/|\z)"
        )
        valid_df = rules_df.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))
        num_rules, max_labels = valid_df.agg(
            F.count("*"), F.max(F.size(F.split("host", r"\.")))
        ).first()

        hosts_df = valid_df.select(
            F.col("host").alias("key"), F.length("path").alias("path_length")
        )
        entries_df = (
            valid_df.select(F.concat("host", "path").alias("key"), "verdict")
            .unionByName(hosts_df, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.max("verdict").alias("verdict"),
                F.collect_set("path_length").alias("path_lengths"),
            )
            .withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
        )
        uri = create_temp_folder(spark, "url-rules").uri
        num_shards = max(1, math.ceil(num_rules / rules_per_file))
        files = dict(
            _write_shards(
                entries_df.withColumn("shard", F.pmod("digest", F.lit(num_shards))), uri
            ).collect()
        )
        for name in files.values():
            spark.sparkContext.addFile(f"{uri}/{name}")
        return cls(
            tuple(files.get(shard, "") for shard in range(num_shards)),
            max_labels or 0,
            digest_bits,
        )

    def judge(
        self, host: ColumnLike, path: ColumnLike, otherwise: str = ALLOW
    ) -> Column:
        """Return a struct of the longest matching ``rule`` (host plus path) and its ``verdict``.

        A rule matches its host and all subdomains if its path is a prefix of ``path``. Ties go to
        the rule with the longer host. If no rule matches, as with a null host, the rule is null and
        the verdict is ``otherwise``.
        """
        return apply_arrow_udf(
            partial(self._judge, otherwise=otherwise),
            "rule string, verdict string",
            path,
            host,
        )

    def _judge(
        self, paths: pa.Array, hosts: pa.Array, otherwise: str
    ) -> pa.StructArray:
        paths = paths.fill_null("").to_pylist()
        suffixes = [
            (row, ".".join(labels[start:]))
            for row, labels in enumerate(
                host.split(".") for host in hosts.fill_null("").to_pylist()
            )
            for start in range(max(0, len(labels) - self.most_labels), len(labels))
        ]
        path_lengths = self._look_up([suffix for _, suffix in suffixes], "path_lengths")
        candidates = [
            (row, suffix + paths[row][:length])
            for (row, suffix), lengths in zip(suffixes, path_lengths)
            for length in lengths or ()
            if length <= len(paths[row])
        ]
        rules = [None] * len(paths)
        verdicts = [otherwise] * len(paths)
        for (row, rule), verdict in zip(
            candidates, self._look_up([rule for _, rule in candidates], "verdict")
        ):
            if verdict and len(rule) > len(rules[row] or ""):
                rules[row], verdicts[row] = rule, verdict
        columns = [pa.array(values, pa.string()) for values in (rules, verdicts)]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    def _look_up(self, keys: list[str], column: str) -> list:
        """Return the stored ``column`` value for each key, or None if the key is not found."""
        digests = np.fromiter(
            map(xxh64_intdigest, map(str.encode, keys), repeat(_SEED)), np.uint64
        )
        digests, probe_keys = digests.view(np.int64) >> (
            64 - self.digest_bits
        ), pa.array(keys, pa.string())
        values = [None] * len(keys)
        shards = digests % len(self.files)
        for shard in filter(self.files.__getitem__, np.unique(shards)):
            entries = pa.ipc.open_file(
                pa.memory_map(SparkFiles.get(self.files[shard]))
            ).get_batch(0)
            stored_digests, key_idx = entries["digest"].to_numpy(), np.flatnonzero(
                shards == shard
            )
            starts, ends = (
                np.searchsorted(stored_digests, digests[key_idx], side)
                for side in ("left", "right")
            )
            probes, rows = expand_ranges(starts, ends - starts)
            hits = pc.equal(
                entries["key"].take(rows), probe_keys.take(key_idx[probes])
            ).to_numpy(zero_copy_only=False)
            for index, value in zip(
                key_idx[probes[hits]].tolist(),
                entries[column].take(rows[hits]).to_pylist(),
            ):
                values[index] = value
        return values


def _write_shards(entries_df: DataFrame, folder: str) -> DataFrame:
    """Write and return one file ``name`` per ``shard``. Keys are distinct and hashed, so shards are balanced."""

    def write_shard(shard: pa.Table) -> pa.Table:
        # Each task attempt writes a uniquely named file, and only the accepted attempt's name is returned.
        name = f"url-rules-{uuid4().hex}.arrow"
        table = shard.drop_columns("shard").sort_by("digest").combine_chunks()
        with create_file(f"{folder}/{name}") as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write_table(table)
        return pa.table({"shard": shard["shard"][:1], "name": [name]})

    ship_library(entries_df.sparkSession)
    return entries_df.groupBy("shard").applyInArrow(
        write_shard, "shard bigint, name string"
    )
