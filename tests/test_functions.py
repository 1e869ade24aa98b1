"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from tallyloom.functions import clock
from tallyloom.functions.keys import surrogate_key
from tallyloom.functions.text import contains_any, fold_ascii, parse_strict
from tallyloom.functions.urls import extract_url_host, extract_url_parts
from tallyloom.sources.local import create_local_df
from tests.support import to_sorted_rows, settings

# Falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2020, 3, 8, 2, 30, 0, 120_000)


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(data_type: str, expression, cases: dict) -> None:
        df = create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
        assert dict(to_sorted_rows(df.select("x", expression.alias("y")))) == cases

    return assert_expression


def test_truncate_time_handles_dst_gap_and_pre_epoch_timestamps(check):
    cases = {
        DST_GAP_TIMESTAMP: datetime(2020, 3, 8, 2),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
        None: None,
    }
    check("timestamp_ntz", clock.truncate_time(clock.HOUR, "x"), cases)


def test_format_micros_keeps_six_fractional_digits(check):
    cases = {
        DST_GAP_TIMESTAMP: "2020-03-08 02:30:00.120000",
        datetime(1, 1, 1): "0001-01-01 00:00:00.000000",
        None: None,
    }
    check("timestamp_ntz", clock.format_micros("x"), cases)


def test_out_of_range_epoch_millis_return_null(check):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        253_402_300_799_999: datetime(9999, 12, 31, 23, 59, 59, 999_000),
        253_402_300_800_000: None,
        -(2**63): None,
    }
    check("bigint", clock.from_epoch_millis("x"), cases)


def test_to_local_time_converts_only_exact_time_zone_names(spark, check):
    noon = datetime(2020, 7, 1, 12)
    cases = {
        "Asia/Kathmandu": noon.replace(hour=17, minute=45),
        "Europe/London": noon.replace(hour=13),
    }
    cases |= {"EST": noon.replace(hour=7), "ROC": noon.replace(hour=20)}
    cases |= dict.fromkeys(
        [None, "", "europe/london", "+02:00", "PST", "GMT+2", "SystemV/EST5"], noon
    )
    check(
        "string", clock.to_local_time(spark, clock.timestamp_literal(noon), "x"), cases
    )


def test_surrogate_keys_are_unique_for_distinct_rows(spark):
    texts = [None, "", "-", "a", "1:a", "a-", "1:a1:a"]
    df = create_local_df(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    )
    keys = [key for (key,) in to_sorted_rows(df.select(surrogate_key("a", "b")))]
    assert len(set(keys)) == len(texts) ** 2
    assert all(re.fullmatch("[0-9a-f]{32}", key) for key in keys)


def test_surrogate_keys_use_microsecond_precision_and_ignore_session_time_zone(spark):
    df = create_local_df(
        spark,
        [
            (DST_GAP_TIMESTAMP,),
            (DST_GAP_TIMESTAMP + clock.MICROSECOND,),
            (DST_GAP_TIMESTAMP + clock.HOUR,),
        ],
        "x timestamp_ntz",
    )
    keys = to_sorted_rows(df.select(surrogate_key("x")))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert to_sorted_rows(df.select(surrogate_key("x"))) == keys
    assert len(set(keys)) == 3


def test_url_parts_are_extracted_without_normalisation(spark):
    cases = {
        "HTTP://A.example:080/a b/é?q=1?2#f#g": (
            "HTTP",
            "A.example",
            80,
            "/a b/é",
            "q=1?2",
            "f#g",
        ),
        "app-link://a.example?#": ("app-link", "a.example", None, None, None, None),
        "https://a.example#part?x=1": (
            "https",
            "a.example",
            None,
            None,
            None,
            "part?x=1",
        ),
        **dict.fromkeys(
            [None, "a.example/x", "http://a.example:port/", "http://a.example:123456"],
            (None,) * 6,
        ),
    }
    urls = create_local_df(spark, [(url,) for url in cases], "x string")
    assert {
        row[0]: row[1:]
        for row in to_sorted_rows(urls.select("x", *extract_url_parts("x", "url_")))
    } == cases


def test_extract_url_host_ignores_invalid_port(check):
    check(
        "string",
        extract_url_host("x"),
        {"http://a.example:port/": "a.example", "a.example": None, "file:///x": ""},
    )


def test_contains_any_is_literal_and_case_sensitive(check):
    cases = {
        "examplebot": True,
        "EXAMPLEBOT": False,
        "a.c": True,
        "abc": False,
        "": False,
        None: False,
    }
    check("string", contains_any("x", ["examplebot", "bot", "bot", "a.c", "%"]), cases)
    check("string", contains_any("x", []), {"bot": False})


def test_fold_ascii_only_changes_ascii_letters_and_spaces(check):
    check("string", fold_ascii("x"), {" CPC ": "cpc", "É\t": "É\t"})


def test_strict_parsing(check):
    def parse_as(data_type):
        return parse_strict(F.col("x"), data_type, "dd.MM.yyyy")

    check(
        "string",
        parse_as(IntegerType()),
        {"007": 7, "+5": 5, "2.5": None, "2147483648": None, "5\n": None},
    )
    check("string", parse_as(DoubleType()), {"2.5": 2.5, "ten": None})
    invalid_dates = dict.fromkeys(
        ["29.02.2021", "1.2.2020", "01x02x2020", "01.01.0000", "01.13.2020"]
    )
    check(
        "string",
        parse_as(DateType()),
        {"29.02.2020": date(2020, 2, 29), **invalid_dates},
    )


def test_rejects_date_format_with_unsupported_fields(spark):
    with pytest.raises(ValueError, match="date format"):
        parse_strict(F.col("x"), DateType(), "mm/dd/yyyy")
