"""A two-level index mapping URLs to record locations in web archives.

Captures are sorted by a reversed-host key, so a site's pages are contiguous. Each task writes its
range partition as a shard: CDXJ lines in independently compressed blocks, plus a sparse index of
each block's first key. A lookup binary-searches the shard manifest, then the matching block
indexes, and reads only those byte ranges. Captures of a very common URL or a large site span
multiple blocks and shards, so they are written and read in parallel.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.tasks import create_file, map_batches, open_file, iter_rows
from tallyloom.sources.files import Folder

# These limits bound the size of the shard manifest, the only data a lookup sends to every task.
MAX_SHARDS, _MAX_KEY_CHARS = 16_384, 256

_URL_PATTERN = r"(?s)\A(?:[^:/?#]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(?::(?:80|443)|(:[0-9]+))?(?:/|(?=[?#])|\z)([^#]*)"

# Delimiters that can follow the host in a key, marking the path, a subdomain or a port.
_HOST_DELIMITERS = (")", ",", ":")

# This byte never occurs in UTF-8, so appending it to a prefix gives the upper bound of a prefix scan.
_MAX_KEY_SUFFIX = b"\xff"

_BLOCKS_PER_BATCH = 10_000

_SHARD_SCHEMA = "name string, first_key binary, last_key binary"
_BLOCK_SCHEMA = "name string, offset bigint, length bigint, key binary"
_CAPTURE_SCHEMA = (
    "url string, record_id string, filename string, offset bigint, length bigint"
)


def url_key(url: ColumnLike) -> Column:
    """The sort key of a URL: ``https://www.Example.org/a?b#c`` gives ``org,example)/a?b``.

    Scheme, user, ``www.``, usual port, fragment and case are dropped, and null counts as empty. The
    end of a very long key is replaced with a hash of the whole.
    """
    normalized_url = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20\x7f]", "%20"
    )
    host, port, path_and_query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group_index)
        for group_index in (1, 2, 3)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        path_and_query,
    )
    truncated_key = F.concat(F.substring(key, 1, _MAX_KEY_CHARS - 64), F.sha2(key, 256))
    return F.when(F.length(key) > _MAX_KEY_CHARS, truncated_key).otherwise(key)


def repartition_ranges(
    ranges_df: DataFrame, *partition_columns: ColumnLike
) -> DataFrame:
    """Repartition byte-range references using an explicit partition count.

    Otherwise Spark would size tasks by these small rows rather than by the data they point to.
    """
    return ranges_df.repartition(
        int(ranges_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_columns,
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A sharded index of web archive captures, stored under ``path``."""

    spark: SparkSession
    path: str

    def write(self, captures_df: DataFrame, block_lines: int) -> None:
        """Index rows of ``key``, ``timestamp``, ``url``, ``record_id``, ``filename``, ``offset`` and ``length``.

        The shard manifest is written last and lists only files from successful task attempts.
        """
        Folder(self.spark, self.path).make("blocks")
        fields_json = F.to_json(F.struct(*captures_df.drop("key", "timestamp").columns))
        payload = F.concat_ws(" ", "timestamp", fields_json)
        lines_df = captures_df.select(
            F.col("key").cast("binary"), payload.cast("binary").alias("rest")
        )
        num_shards = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS
        )
        sorted_lines_df = lines_df.repartitionByRange(
            num_shards, "key", "rest"
        ).sortWithinPartitions("key", "rest")
        shards_df = map_batches(
            sorted_lines_df,
            partial(_write_shard, self._blocks_uri(), block_lines),
            _SHARD_SCHEMA,
        )
        shards_df.repartition(1).write.parquet(f"{self.path}/shards")

    def look_up(self, urls_df: DataFrame) -> DataFrame:
        """Return the indexed fields of captures that share a key with any ``url``, once per capture."""
        return self._search(urls_df.select(url_key("url").alias("key")), b"")

    def look_up_sites(self, hosts_df: DataFrame) -> DataFrame:
        """Return distinct captures for each ``host`` and its subdomains, on any port. Null or empty hosts match nothing."""
        host_key = F.regexp_extract(url_key("host"), r"\A[^):]*", 0)
        prefixes = F.array(
            *[F.concat(host_key, F.lit(delimiter)) for delimiter in _HOST_DELIMITERS]
        )
        return self._search(
            hosts_df.filter(host_key != "").select(F.explode(prefixes).alias("key")),
            _MAX_KEY_SUFFIX,
        ).distinct()

    def _search(self, keys: DataFrame, rest: bytes) -> DataFrame:
        """Return the captures in the key range ``[key, key + rest]`` for each distinct ``key``."""
        shards = (
            self.spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{self.path}/shards")
            .toArrow()
        )
        shards = shards.sort_by(
            [("first_key", "ascending"), ("last_key", "ascending")]
        ).to_pydict()
        folder = self._blocks_uri()
        keys = keys.select(F.col("key").cast("binary")).distinct()
        sorted_keys_df = keys.repartitionByRange("key").sortWithinPartitions("key")
        blocks_df = map_batches(
            sorted_keys_df, partial(_find_blocks, folder, shards, rest), _BLOCK_SCHEMA
        )
        sorted_blocks_df = repartition_ranges(
            blocks_df, "name", "offset"
        ).sortWithinPartitions("name", "offset")
        lines_df = map_batches(
            sorted_blocks_df, partial(_read_blocks, folder, rest), "fields string"
        )
        return lines_df.select(
            F.from_json("fields", _CAPTURE_SCHEMA).alias("capture")
        ).select("capture.*")

    def _blocks_uri(self) -> str:
        return f"{Folder(self.spark, self.path).uri}/blocks"


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_name = uuid4().hex
    lines = iter_rows(batches)
    if not (block := list(islice(lines, block_lines))):
        return
    first_key, offset = block[0][0], 0
    with create_file(f"{folder}/{shard_name}.cdxj.gz") as data_file, create_file(
        f"{folder}/{shard_name}.idx"
    ) as index_file:
        while block:
            length = data_file.write(
                gzip.compress(b"".join(b"%b %b\n" % line for line in block), 6, mtime=0)
            )
            index_file.write(b"%b %d %d\n" % (block[0][0], offset, length))
            last_key, offset, block = (
                block[-1][0],
                offset + length,
                list(islice(lines, block_lines)),
            )
    yield pa.record_batch(
        {"name": [shard_name], "first_key": [first_key], "last_key": [last_key]}
    )


def _find_blocks(
    folder: str, shards: dict[str, list], rest: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(2)
    def load_block_index(shard_name: str) -> list[list[bytes]]:
        with open_file(f"{folder}/{shard_name}.idx") as index_file:
            return [line.split(b" ") for line in index_file.read().splitlines()]

    def iter_candidate_blocks(key: bytes) -> Iterator[tuple]:
        shard_range = slice(
            bisect_left(shards["last_key"], key),
            bisect_right(shards["first_key"], key + rest),
        )
        for shard_name in shards["name"][shard_range]:
            block_index = load_block_index(shard_name)
            # Include the preceding block, which starts before the key but may still contain matches.
            start, end = _find_key_range(block_index, key, rest)
            for _, offset, length in block_index[max(start - 1, 0) : end]:
                yield shard_name, int(offset), int(length), key

    blocks = (
        block for (key,) in iter_rows(batches) for block in iter_candidate_blocks(key)
    )
    while block_batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*block_batch))),
            names=["name", "offset", "length", "key"],
        )


def _read_blocks(
    folder: str, rest: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (shard_name, offset, length), requests in groupby(
        iter_rows(batches), itemgetter(0, 1, 2)
    ):
        with open_file(f"{folder}/{shard_name}.cdxj.gz") as data_file:
            lines = [
                line.split(b" ", 2)
                for line in gzip.decompress(
                    data_file.read_at(length, offset)
                ).splitlines()
            ]
        matches = [
            fields
            for *_, key in requests
            for *_, fields in lines[slice(*_find_key_range(lines, key, rest))]
        ]
        yield pa.record_batch({"fields": pa.array(matches, pa.string())})


def _find_key_range(
    entries: list[list[bytes]], key: bytes, rest: bytes
) -> tuple[int, int]:
    return bisect_left(entries, key, key=itemgetter(0)), bisect_right(
        entries, key + rest, key=itemgetter(0)
    )
