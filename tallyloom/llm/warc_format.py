"""WARC serialization and parsing: one gzip member per record, each with named headers and a content block."""

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_COMPRESSION_LEVEL = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to roughly 16 MB at most.
_READ_CHUNK_BYTES = 16 << 10
_MAX_HEADER_BYTES = 1 << 20


def serialize_record(headers: dict, date: str, block: bytes) -> bytes:
    """Serialize a gzip-compressed WARC 1.1 record, omitting headers whose value is None."""
    all_headers = {**headers, "WARC-Date": date, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def parse(record: bytes) -> tuple[dict[str, str], slice]:
    """Return the headers of ``record`` (lowercase names, plus ``version``) and the slice of its content block."""
    header_end = record.find(BLANK_LINE)
    if header_end < 0 or not record.startswith(b"WARC/"):
        raise OSError(f"not a WARC record: {record[:40]!r}")
    unfolded = (
        record[:header_end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields} | {
        "version": version
    }
    block_start = header_end + len(BLANK_LINE)
    return headers, slice(block_start, block_start + int(headers["content-length"]))


def scan_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], int, int]]:
    """Yield each record's headers, offset and compressed length, streaming content blocks in bounded memory."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = 0
        record_size = 0
        prefix = b""
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_CHUNK_BYTES)):
                raise OSError(f"the record at byte {offset} is cut off")
            decompressed = decompressor.decompress(buffer)
            prefix += decompressed[: _MAX_HEADER_BYTES - len(prefix)]
            length = length + len(buffer) - len(decompressor.unused_data)
            record_size = record_size + len(decompressed)
            buffer = decompressor.unused_data
        headers, block = parse(prefix)
        if not block.stop <= record_size <= block.stop + len(BLANK_LINE):
            raise OSError(
                f"the gzip member at byte {offset} does not hold exactly one record"
            )
        yield headers, offset, length
        offset += length
