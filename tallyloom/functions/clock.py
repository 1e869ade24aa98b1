"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``date_format`` first convert to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column, div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Time is measured from midnight on 0001-01-01, a Monday. Offsets are never negative, so integer
# division always floors, and hour, day and week buckets align with calendar boundaries.
ORIGIN = datetime(1, 1, 1)

# Minimum and maximum Unix epoch milliseconds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# IANA time zone names that the JVM does not list, mapped to equivalent supported zones.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def to_naive_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to a naive UTC datetime. Naive input is assumed to be UTC."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal; ``lit`` would interpret it in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def to_interval(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECOND")


def to_bucket_index(unit: timedelta, timestamp: ColumnLike) -> Column:
    """Return the index of the ``unit``-sized time bucket that contains ``timestamp``."""
    if unit <= timedelta(0):
        raise ValueError("a unit of time must be positive")
    return div(as_column(timestamp) - timestamp_literal(ORIGIN), to_interval(unit))


def from_bucket_index(unit: timedelta, bucket_index: ColumnLike) -> Column:
    """Return the start timestamp of a time bucket. Inverse of :func:`to_bucket_index`."""
    micros = as_column(bucket_index).cast("long") * (unit // MICROSECOND)
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(ORIGIN))


def truncate_time(unit: timedelta, timestamp: ColumnLike) -> Column:
    """Truncate ``timestamp`` to a multiple of ``unit``."""
    return from_bucket_index(unit, to_bucket_index(unit, timestamp))


def count_unit_boundaries(
    unit: timedelta, start: ColumnLike, end: ColumnLike
) -> Column:
    """Return the signed count of ``unit`` boundaries crossed, like warehouse ``DATEDIFF``: 10:59 to 11:01 is one hour."""
    return to_bucket_index(unit, end) - to_bucket_index(unit, start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the signed elapsed time in seconds, including fractional seconds."""
    return count_unit_boundaries(MICROSECOND, start, end) / (SECOND // MICROSECOND)


def truncate_to_date(timestamp: ColumnLike) -> Column:
    """Return the date part of ``timestamp``."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnLike) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(truncate_to_date(timestamp), "month")


def from_epoch_millis(millis: ColumnLike) -> Column:
    """Convert Unix epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    millis = as_column(millis)
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return F.when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        F.timestamp_add("MILLISECOND", millis, epoch),
    )


def format_micros(timestamp: ColumnLike) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = as_column(timestamp).cast("string")
    dot = F.lit(".")
    fraction = F.rpad(F.split_part(text, dot, F.lit(2)), 6, "0")
    return F.concat(F.split_part(text, dot, F.lit(1)), dot, fraction)


def to_local_time(
    spark: SparkSession, utc_timestamp: ColumnLike, zone_column: str
) -> Column:
    """Convert ``utc_timestamp`` to the IANA time zone in ``zone_column``. Null or unknown zones fall back to UTC."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zone_ids_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    alias_cases_sql = " ".join(
        f"WHEN '{name}' THEN '{zone}'" for name, zone in _TIMEZONE_ALIASES.items()
    )
    zone = F.expr(
        f"IF({zone_column} IN ({zone_ids_sql}), {zone_column}, CASE {zone_column} {alias_cases_sql} ELSE 'UTC' END)"
    )
    return F.convert_timezone(F.lit("UTC"), zone, utc_timestamp)
