"""Write pages to WARC 1.1 archives, index existing crawler files, and fetch pages by URL or site.

Each record is a separate gzip member, so the capture index can store its offset and a single range
read retrieves it. Duplicate payloads are stored once and referenced by revisit records. Tasks
write directly to shared storage. Each task attempt uses unique file names and only committed
attempts are indexed, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from sys import getsizeof
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.columns import div
from tallyloom.llm.capture_index import CaptureIndex, repartition_ranges, url_key
from tallyloom.llm.tasks import (
    CHUNK_SIZE,
    create_file,
    map_batches,
    open_file,
    iter_rows,
)
from tallyloom.llm.warc_format import BLANK_LINE, serialize_record, parse, scan_records
from tallyloom.operators.joins import semi_join, join_lookup
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_BASE32_SHA1 = re.compile("sha1:([A-Z2-7]{32})")

# Records that start in the same byte range of this size are read by the same task.
_READ_GROUP_BYTES = 256 << 10

_CAPTURE_SCHEMA = (
    "url string, record_id string, filename string, offset bigint, length bigint"
)
_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, original_id string, original_url string,
    payload_bytes bigint, payload_digest string, payload binary
"""
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing and indexing an archive.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated. The writer rolls over to a new
    file after ``file_bytes``. Each compressed index block holds ``block_lines`` captures.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30
    block_lines: int = 1_000


DEFAULT_SETTINGS = ArchiveSettings()


class Archive:
    """A folder of WARC files under ``warc/`` with their capture index under ``index/``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._files = f"{self._folder.uri}/warc"
        self._index = CaptureIndex(spark, self._folder / "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        settings: ArchiveSettings = DEFAULT_SETTINGS,
    ) -> None:
        """Write a record for each row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (default: now).

        Pages are deduplicated by payload: the page with the smallest id (nulls last) becomes the
        response and the others become revisits. Ties are broken by the smallest URL, and exact
        duplicates of the selected row are also written as responses.

        Null HTML becomes an empty payload. A null or empty URL is stored as ``about:blank``, and each
        space or control character in a URL is replaced with ``%20``. Other columns are ignored. An
        archive can be written only once and may be empty.
        """
        self._require_unindexed()
        self._folder.make("warc")
        captured_at = (captured_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        payload = F.coalesce("html", F.lit("")).cast("binary")
        page_key = F.struct(
            F.isnull("page_id").alias("unnamed"),
            "page_id",
            _target_uri("url").alias("url"),
        )
        content_hash = F.unhex(F.sha2(payload, 256))
        hashed_df = pages.select(
            page_key.alias("page"),
            payload.alias("payload"),
            content_hash.alias("content"),
        )

        # Materialized before the join so Spark knows its size and avoids shuffling payloads if duplicates are few.
        duplicates_df = (
            hashed_df.where(F.length("payload") >= settings.min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page").alias("first"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
        )
        original_page = F.when(F.col("first") != F.col("page"), F.col("first"))
        original_cols = [
            original_page[field].alias(f"original_{field}")
            for field in ("page_id", "url")
        ]
        joined_df = join_lookup(
            hashed_df,
            materialize(duplicates_df.drop("copies"), "repeated-payloads"),
            "content",
        )
        records_df = joined_df.select(
            "page.page_id", "page.url", "content", "payload", *original_cols
        )
        write_partition = partial(
            _write_records,
            self._files,
            f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            settings.file_bytes,
        )
        captures_df = materialize(
            _map_rows(records_df, write_partition, _CAPTURE_SCHEMA), "captures"
        )
        keyed_df = captures_df.withColumns(
            {"key": url_key("url"), "timestamp": F.lit(f"{captured_at:%Y%m%d%H%M%S}")}
        )
        self._index.write(keyed_df, settings.block_lines)

    def index_files(self, settings: ArchiveSettings = DEFAULT_SETTINGS) -> None:
        """Index the responses and revisits in externally written ``*.warc.gz`` files under ``warc/``.

        Tasks stream WARC 1.0 and 1.1 files without modifying them. If a file is truncated, corrupt or
        not compressed per record, the job fails and no index is published.
        """
        self._require_unindexed()
        reader = self._index.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        filenames_df = reader.load(self._folder / "warc").select("_metadata.file_name")
        raw_df = _map_rows(
            filenames_df,
            partial(_list_captures, self._files),
            f"{_CAPTURE_SCHEMA}, timestamp string",
        )
        timestamp = F.rpad(F.regexp_replace("timestamp", "[^0-9]", ""), 14, "0")
        captures_df = materialize(
            raw_df.withColumns({"url": _target_uri("url"), "timestamp": timestamp}),
            "captures",
        )
        self._index.write(
            captures_df.withColumn("key", url_key("url")), settings.block_lines
        )

    def captures(self, urls: DataFrame) -> DataFrame:
        """Return ``url``, ``record_id``, ``filename``, ``offset`` and ``length`` for records matching any ``url``.

        URLs are compared by :func:`url_key`. Each record is returned once, even if the input has duplicates.
        """
        return self._index.look_up(urls.select(_target_uri("url").alias("url")))

    def site_captures(self, hosts: DataFrame) -> DataFrame:
        """Return the :meth:`captures` for each ``host`` and its subdomains. Null and empty hosts match nothing."""
        return self._index.look_up_sites(hosts)

    def fetch(self, urls: DataFrame, with_payload: bool = True) -> DataFrame:
        """Return the :meth:`records` matching any ``url`` in ``urls``."""
        return self.records(self.captures(urls), with_payload)

    def records(self, captures: DataFrame, with_payload: bool = True) -> DataFrame:
        """Read the records referenced by ``captures`` and verify their payload digests.

        Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (Base32
        SHA-1), ``payload`` (null unless ``with_payload``) and ``refers_to``. A revisit takes its payload
        columns from the referenced response, with that response's page id in ``refers_to``; all are
        null if the response is missing from the archive. Externally written records have no page id,
        their payload is the HTTP body as stored, and their digest is verified only if it is a Base32 SHA-1.
        """
        records_df = materialize(self._read(captures, with_payload), "records")
        revisits_df = records_df.where(F.col("record_type") == REVISIT).drop(
            *_PAYLOAD_COLUMNS
        )
        responses_df = records_df.where(F.col("record_type") == RESPONSE)

        refs_df = revisits_df.select(
            F.col("original_id").alias("record_id"), F.col("original_url").alias("url")
        )
        missing_df = refs_df.distinct().join(
            responses_df.select("record_id").distinct(), "record_id", "left_anti"
        )
        originals_df = responses_df
        if not missing_df.isEmpty():
            extra_captures_df = semi_join(
                self.captures(missing_df), missing_df.select("record_id")
            )
            originals_df = responses_df.unionByName(
                self._read(extra_captures_df, with_payload)
            )
        lookup_df = originals_df.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", *_PAYLOAD_COLUMNS
        )
        resolved_df = join_lookup(revisits_df, lookup_df.distinct(), "original_id")
        combined_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
        return combined_df.select(
            "page_id", "url", "record_type", *_PAYLOAD_COLUMNS, "refers_to"
        )

    def _require_unindexed(self) -> None:
        if self._folder.exists("index/shards"):
            raise FileExistsError(f"{self._folder.path} already holds an archive")

    def _read(self, captures: DataFrame, with_payload: bool) -> DataFrame:
        locations_df = captures.select("filename", "offset", "length")
        sorted_df = repartition_ranges(
            locations_df, "filename", div("offset", _READ_GROUP_BYTES)
        ).sortWithinPartitions("filename", "offset")
        return _map_rows(
            sorted_df, partial(_read_records, self._files, with_payload), _RECORD_SCHEMA
        )


def _target_uri(url_col: str) -> Column:
    return F.regexp_replace(
        F.coalesce(F.nullif(url_col, F.lit("")), F.lit(_PLACEHOLDER_URL)),
        r"[\x00-\x20\x7f]",
        "%20",
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` and emit the output in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(getsizeof, row))
            if buffer_bytes >= CHUNK_SIZE:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def _write_records(
    folder: str, date: str, file_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    for first_page in pages:
        filename = f"{uuid4().hex}.warc.gz"
        info_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Filename": filename,
        }
        with create_file(f"{folder}/{filename}") as file:
            info = b"software: tallyloom\r\nformat: WARC File Format 1.1\r\n"
            offset = file.write(
                serialize_record(
                    {**info_headers, "Content-Type": "application/warc-fields"},
                    date,
                    info,
                )
            )
            for page in chain([first_page], pages):
                headers, block = _build_record_parts(*page)
                length = file.write(serialize_record(headers, date, block))
                yield headers["WARC-Target-URI"], headers[
                    "WARC-Record-ID"
                ], filename, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _build_record_parts(
    page_id: int | None,
    url: str,
    content_hash: bytes,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""

    def make_record_id(page_id: int | None, url: str) -> str:
        # The id is deterministic so a revisit can reference a response written by another task.
        return f"<{uuid5(NAMESPACE_URL, f'{url} {page_id} {content_hash.hex()}').urn}>"

    headers = {
        "WARC-Type": REVISIT if original_url else RESPONSE,
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original_url:
        return headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(original_id, original_url)
    headers["WARC-Refers-To-Target-URI"] = original_url
    return headers, _HTTP_HEADER_TEMPLATE % len(payload)


def _list_captures(folder: str, names: Iterator[tuple]) -> Iterator[tuple]:
    for (filename,) in names:
        try:
            with open_file(f"{folder}/{filename}") as file:
                for headers, offset, length in scan_records(file):
                    if headers["warc-type"] in (RESPONSE, REVISIT):
                        yield _get_header_url(headers), headers[
                            "warc-record-id"
                        ], filename, offset, length, headers["warc-date"]
        except (OSError, KeyError, ValueError, zlib.error) as error:
            raise OSError(f"cannot index {folder}/{filename}: {error!r}") from error


def _read_records(
    folder: str, with_payload: bool, places: Iterator[tuple]
) -> Iterator[tuple]:
    for filename, locations in groupby(places, itemgetter(0)):
        with open_file(f"{folder}/{filename}") as file:
            for _, offset, length in locations:
                record = gzip.decompress(file.read_at(length, offset))
                headers, block_slice = parse(record)
                payload = record[block_slice].partition(BLANK_LINE)[2]
                digest, header_match = _compute_digest(payload), _BASE32_SHA1.fullmatch(
                    headers.get("warc-payload-digest", "")
                )
                is_response = headers["warc-type"] == RESPONSE
                if is_response and header_match and header_match[1] != digest:
                    raise OSError(
                        f"the payload at byte {offset} of {folder}/{filename} does not match its digest"
                    )
                yield (
                    int(headers["page-id"]) if "page-id" in headers else None,
                    _get_header_url(headers),
                    *map(
                        headers.get, ("warc-type", "warc-record-id", "warc-refers-to")
                    ),
                    (
                        None
                        if is_response
                        else _get_header_url(headers, "warc-refers-to-target-uri")
                        or _get_header_url(headers)
                    ),
                    len(payload),
                    digest,
                    payload if with_payload else None,
                )


def _get_header_url(
    headers: dict[str, str], header_name: str = "warc-target-uri"
) -> str:
    """Return a header's URL without WARC 1.0 angle brackets, or an empty string if the header is missing."""
    url = headers.get(header_name, "")
    return (
        url[1:-1]
        if headers["version"] == "WARC/1.0"
        and url.startswith("<")
        and url.endswith(">")
        else url
    )


def _compute_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()
