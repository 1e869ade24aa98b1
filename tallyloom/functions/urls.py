"""Referrer URL parsing.

Browsers send URLs with spaces and non-ASCII characters, which ``parse_url`` rejects, so components
are extracted verbatim with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column

URL_PARTS = ("scheme", "host", "port", "path", "query", "fragment")

# scheme://host[:port][/path][?query][#fragment], with one capture group per entry in URL_PARTS.
_URL_PATTERN = r"(?s)\A([^:/?#]*)://([^:/?#]*)(?::([0-9]{1,5}))?(/[^?#]*)?(?:\?([^#]*))?(?:#(.*))?\z"


def extract_url_parts(url: ColumnLike, prefix: str) -> list[Column]:
    """Split ``url`` into six columns named ``prefix`` + part. Empty parts are null; a malformed URL yields all nulls."""
    columns = []
    for group_index, part in enumerate(URL_PARTS, start=1):
        value = F.nullif(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))
        columns.append(
            (value.cast("int") if part == "port" else value).alias(prefix + part)
        )
    return columns


def extract_url_host(url: ColumnLike) -> Column:
    """Extract the host from any string containing ``://``, even if the rest of the URL is malformed."""
    return F.when(
        as_column(url).contains("://"), F.regexp_extract(url, "://([^:/?#]*)", 1)
    )
