"""Tests for WARC archives: lossless round trips, file formats and index lookups. All pages are synthetic."""

import gzip
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1
from io import BytesIO
from random import Random
from shutil import copytree

import pytest
from pyspark.errors import PythonException

from tallyloom.llm.capture_index import url_key
from tallyloom.llm.warc import Archive, ArchiveSettings
from tallyloom.llm.warc_format import scan_records
from tallyloom.sources.local import create_local_df
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_sorted_rows

COMMON_URL = "http://example.org/common"

PAGES = [
    *[
        (
            page_id,
            f"https://h{page_id % 7}.example.com/{page_id}",
            f"<p>{page_id % 50}é</p>",
        )
        for page_id in range(100)
    ],
    *[(page_id, COMMON_URL, f"version {page_id}") for page_id in range(100, 160)],
    (160, "http://example.org/a b\r\nWARC-Type: fake", "\r\n\r\nWARC/1.1\r\n\0"),
    (161, None, None),
    (162, "", ""),
    (163, "http://example.org/" + "x" * 5_000, "long " * 500_000),
    (None, "http://example.org/unnamed", "<p>3é</p>"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "first crawl"
    pages_df = with_conflicting_columns(table(spark, "pages", PAGES))
    settings = ArchiveSettings(file_bytes=4_000, block_lines=5)
    Archive(spark, str(path)).write(
        pages_df, datetime(2024, 5, 6, tzinfo=timezone.utc), settings
    )
    return path


def create_urls_df(spark, *urls):
    return create_local_df(spark, zip(urls), "url string")


def test_all_pages_round_trip_despite_orphan_file_from_failed_task(
    spark, folder, tmp_path
):
    copytree(folder, tmp_path / "copy")
    (tmp_path / "copy" / "warc" / "lost.warc.gz").write_bytes(b"\x1f\x8b cut off")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                payload,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    records_df = Archive(spark, f"{tmp_path}/copy").fetch(table(spark, "pages", PAGES))
    actual = to_sorted_rows(
        records_df,
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == [expected[-1], *expected[:-1]]


def test_fetch_returns_only_matching_captures_and_resolves_revisits(spark, folder):
    urls_df = create_urls_df(
        spark,
        "HTTP://www.H3.example.com:80/59#top",
        COMMON_URL,
        COMMON_URL,
        "http://a.a",
        "http://z.z",
        COMMON_URL[:-1],
    )
    actual = to_sorted_rows(
        Archive(spark, str(folder)).fetch(urls_df), "page_id", "payload", "refers_to"
    )
    assert actual == [
        (59, "<p>9é</p>".encode(), 9),
        *[(page_id, b"version %d" % page_id, None) for page_id in range(100, 160)],
    ]


def test_site_range_scan_spans_multiple_blocks_and_shards(spark, folder):
    archive = Archive(spark, str(folder))
    records_df = archive.records(
        archive.site_captures(
            create_urls_df(spark, "example.org", "h3.example.com").toDF("host")
        )
    )
    expected = [
        (page_id, html.encode())
        for page_id, url, html in PAGES
        if url and (".org/" in url or "//h3." in url)
    ]
    assert to_sorted_rows(records_df, "page_id", "payload") == [
        expected[-1],
        *expected[:-1],
    ]


def test_site_lookup_includes_subdomains_and_ports_but_not_similar_hosts(
    spark, tmp_path
):
    matching_urls = [
        "http://a.org",
        "http://a.org:8080/x",
        "http://b.a.org/é",
        "https://www.A.org/" + "x" * 300,
    ]
    non_matching_urls = [
        "http://a-b.org/",
        "http://a1.org/",
        "http://ab.org/",
        "http://a.org.net/",
        "http://org/a",
        None,
    ]
    archive = Archive(spark, str(tmp_path))
    archive.write(
        table(spark, "pages", enumerate(matching_urls + non_matching_urls)),
        settings=ArchiveSettings(block_lines=2),
    )
    hosts_df = create_urls_df(spark, "A.org", "a.org", "b.a.org", "z.z", "", None).toDF(
        "host"
    )
    assert to_sorted_rows(archive.site_captures(hosts_df), "url") == sorted(
        zip(matching_urls)
    )


def test_warc_files_can_be_read_sequentially_without_index(folder):
    record_types = []
    for path in folder.glob("warc/*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                assert (version, headers["WARC-Date"]) == (
                    b"WARC/1.1\r\n",
                    "2024-05-06T00:00:00Z",
                )
                assert file.read(int(headers["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                record_types.append(headers["WARC-Type"])
    assert (record_types.count("response"), record_types.count("revisit")) == (
        len(PAGES) - 52,
        52,
    )
    assert (
        record_types.count("warcinfo") == len(list(folder.glob("warc/*.warc.gz"))) > 8
    )


def test_block_index_stores_first_key_of_each_sorted_block(folder):
    keys_per_shard = []
    for index_path in folder.glob("index/blocks/*.idx"):
        content, shard_keys = index_path.with_suffix(".cdxj.gz").read_bytes(), []
        for first_key, offset, length in map(
            bytes.split, index_path.read_bytes().splitlines()
        ):
            block_keys = [
                line.split()[0]
                for line in gzip.decompress(
                    content[int(offset) :][: int(length)]
                ).splitlines()
            ]
            assert block_keys[0] == first_key and len(block_keys) <= 5
            shard_keys += block_keys
        keys_per_shard.append(shard_keys)
    all_keys = [key for shard_keys in sorted(keys_per_shard) for key in shard_keys]
    assert all_keys == sorted(all_keys) and len(all_keys) == len(PAGES)


def test_fetch_raises_on_corrupt_record(spark, folder, tmp_path):
    copytree(folder, tmp_path / "copy")
    for path in tmp_path.glob("copy/warc/*.warc.gz"):
        path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match="CRC"):
        Archive(spark, f"{tmp_path}/copy").fetch(table(spark, "pages", PAGES))


def test_write_stores_small_payloads_and_duplicate_rows_as_responses_and_rejects_overwrite(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (3, "v", "abc"),
    ]
    archive = Archive(spark, str(tmp_path))
    pages_df = table(spark, "pages", rows)
    archive.write(pages_df, settings=ArchiveSettings(min_revisit_bytes=3))
    assert to_sorted_rows(archive.fetch(pages_df), "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (3, None),
        (3, 3),
    ]
    with pytest.raises(FileExistsError):
        archive.write(pages_df)


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://user@www.Example.org:443/a?b#c": "org,example)/a?b",
        "http://a.b.example.org:8080?q": "org,example,b,a:8080)/?q",
        "example.org": "org,example)/",
        None: ")/",
    }
    assert (
        dict(
            to_sorted_rows(
                create_urls_df(spark, *expected_keys).select(
                    "url", url_key("url").alias("key")
                )
            )
        )
        == expected_keys
    )


def build_warc_record(
    record_type: str, record_id: int, url: str, body: bytes = b"", further: str = ""
) -> bytes:
    """Build a synthetic WARC 1.0 record with unusual but valid header casing and whitespace."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    header = (
        f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\nWARC-Target-URI:  <{url}>\r\n"
        f"WARC-Date: 2020-01-02T03:04:05.678Z\r\n{further}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_indexes_external_warc_files_in_place(spark, tmp_path):
    large_payload = Random(0).randbytes(3 << 20)
    files = {
        "part 0.warc.gz": [
            build_warc_record("request", 0, "http://a.org/"),
            build_warc_record("response", 1, "http://a.org/", b"home"),
            build_warc_record(
                "response",
                2,
                "http://a.org/large",
                large_payload,
                "WARC-Payload-Digest: sha256:00\r\n",
            ),
            build_warc_record("response", 3, "http://b.org/", b"other"),
        ],
        "part 1.warc.gz": [
            build_warc_record(
                "revisit",
                4,
                "http://a.org/",
                further="WARC-Refers-To: <urn:test:1>\r\n",
            ),
            build_warc_record(
                "revisit",
                5,
                "http://a.org/old",
                further="WARC-Refers-To: <urn:test:elsewhere>\r\n",
            ),
        ],
        "empty.warc.gz": [],
        "notes.gz": [b"no record"],
    }
    (tmp_path / "warc").mkdir()
    for name, records in files.items():
        (tmp_path / "warc" / name).write_bytes(b"".join(map(gzip.compress, records)))
    archive = Archive(spark, str(tmp_path))
    archive.index_files(ArchiveSettings(block_lines=2))
    records_df = archive.records(
        archive.site_captures(create_urls_df(spark, "a.org").toDF("host"))
    )
    assert to_sorted_rows(records_df, "url", "record_type", "payload") == [
        ("http://a.org/", "response", b"home"),
        ("http://a.org/", "revisit", b"home"),
        ("http://a.org/large", "response", large_payload),
        ("http://a.org/old", "revisit", None),
    ]
    with pytest.raises(FileExistsError):
        archive.index_files()


def test_scan_records_rejects_malformed_files():
    record = build_warc_record("response", 1, "http://a.org/", b"home")
    # Deliberately malformed files, keyed by the expected error message.
    malformed_files = {
        "cut off": (gzip.compress(record) * 2)[:-1],
        "exactly one record": gzip.compress(record * 2),
        "not a WARC record": gzip.compress(b"text\r\n\r\n"),
    }
    for expected_error, content in malformed_files.items():
        with pytest.raises(OSError, match=expected_error):
            list(scan_records(BytesIO(content)))
