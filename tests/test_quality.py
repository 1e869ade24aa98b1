"""Tests for data quality checks, the validation store, and batch readers."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest

from tallyloom.operators.checks import (
    RowCheck,
    Suite,
    compare_with_expected,
    key_tests,
    suites_from_config,
    validate,
)
from tallyloom.operators.typed_load import split_valid_and_rejected
from tallyloom.plans.quality.monitors import freshness
from tallyloom.plans.quality.queries import CONTACT_COLUMNS
from tallyloom.plans.quality.store import ValidationStore
from tallyloom.sources.batches import (
    EXPORT_OPTIONS,
    read_catalog_batch,
    read_file_batch,
    read_export,
    write_export,
)
from tallyloom.sources.local import create_local_df
from tallyloom.sources.raw import read_source
from tests.support import assert_same_rows, build_raw_df, to_sorted_rows

POSITIVE_SUITE = Suite("numbers", [RowCheck("positive", "n <= 0")])
MIDNIGHT = datetime(2020, 12, 1)


def numbers(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "n int")


def test_store_keeps_history_and_reruns_are_idempotent(spark, tmp_path):
    store = ValidationStore(spark, str(tmp_path))
    store.run(
        {"numbers": numbers(spark, 1, None)},
        [POSITIVE_SUITE],
        "nightly",
        MIDNIGHT - timedelta(days=1),
    )
    store.run(
        {"numbers": numbers(spark, 1, 0, -1)}, [POSITIVE_SUITE], "nightly", MIDNIGHT
    )
    same_instant = MIDNIGHT.replace(hour=2, tzinfo=timezone(timedelta(hours=2)))
    latest = store.run(
        {"numbers": numbers(spark, 1, 0, -1)}, [POSITIVE_SUITE], "nightly", same_instant
    )

    assert to_sorted_rows(latest) == [
        ("numbers", "positive", "nightly", MIDNIGHT, "failure", 3, 2, False, None, None)
    ]
    assert store.results.read().count() == 2
    assert to_sorted_rows(store.metric("numbers", "row_count")) == [
        (date(2020, 11, 30), 2),
        (date(2020, 12, 1), 3),
    ]
    assert to_sorted_rows(store.report.read()) == [
        ("numbers", "positive", 2, 1, 0.5, 2, date(2020, 12, 1), False)
    ]


def test_suite_compares_with_latest_stored_metric(spark, tmp_path):
    store = ValidationStore(spark, str(tmp_path))
    metric_suite = replace(POSITIVE_SUITE, metrics={"total": "sum(n)"})
    store.run(
        {"numbers": numbers(spark, 100)},
        [metric_suite],
        "load",
        MIDNIGHT + timedelta(hours=1),
    )
    store.run({"numbers": numbers(spark, 7)}, [metric_suite], "load", MIDNIGHT)
    rules = {
        "a": {"must_be": "equal"},
        "b": {"must_be": "equal", "tolerance_percent": 5},
        "c": {"must_be": "at_most"},
        "d": {"must_be": "at_least", "tolerance_percent": 4.9},
        "e": {"must_be": "at_most", "metric": "missing"},
    }
    defaults = {
        "type": "metric",
        "observed": "sum(n)",
        "metric": "total",
        "of": "numbers",
    }
    config = [
        {
            "table": "copy",
            "checks": [
                {**defaults, "name": name, **rule} for name, rule in rules.items()
            ],
        }
    ]
    results = store.run(
        {"copy": numbers(spark, 90, 5)}, suites_from_config(config), "reconcile"
    )
    expected = [
        (100, 95, False),
        (100, 95, True),
        (100, 95, True),
        (100, 95, False),
        (None, 95, False),
    ]
    assert [
        row[1:]
        for row in to_sorted_rows(
            results, "check_name", "expected", "observed", "passed"
        )
    ] == expected
    assert to_sorted_rows(store.run_metrics.read(), "value") == [(7,), (100,)]


def test_null_keys_fail_only_the_not_null_check(spark):
    results = key_tests(numbers(spark, 1, 1, 1, 2, None, None), "n")
    assert to_sorted_rows(results) == [
        ("not_null", "n", 6, 2, False),
        ("unique", "n", 6, 1, False),
    ]


def test_invalid_suites_are_rejected(spark):
    with pytest.raises(ValueError, match="type"):
        suites_from_config(
            [{"table": "numbers", "checks": [{"name": "a", "type": "magic"}]}]
        )
    with pytest.raises(ValueError, match="severity"):
        suites_from_config([{"table": "numbers", "checks": [], "severity": "fatal"}])
    with pytest.raises(ValueError, match="two checks"):
        validate({"numbers": numbers(spark)}, [POSITIVE_SUITE, POSITIVE_SUITE])


def test_tolerance_is_inclusive(spark):
    expected = create_local_df(
        spark, [(1, 100), (2, 100), (3, 100)], "day int, value bigint"
    )
    observed = create_local_df(
        spark, [(1, 95), (2, 106), (4, 1)], "day int, value bigint"
    )
    assert to_sorted_rows(compare_with_expected(observed, expected, ["day"], 5)) == [
        (1, 100, 95, True),
        (2, 100, 106, False),
        (3, 100, 0, False),
        (4, None, 1, False),
    ]


def test_six_hour_freshness_threshold_is_inclusive(spark):
    cutoff = MIDNIGHT - timedelta(hours=6)
    load_times = {
        "at_limit": [(cutoff,)],
        "beyond": [(cutoff - timedelta(microseconds=1),)],
        "empty": [],
    }
    sources = {
        name: create_local_df(spark, rows, "loaded_at timestamp_ntz")
        for name, rows in load_times.items()
    }
    assert to_sorted_rows(
        freshness(sources, MIDNIGHT), "source_name", "age_s", "status"
    ) == [
        ("at_limit", 21_600.0, "pass"),
        ("beyond", 21_600.000001, "warn"),
        ("empty", None, "warn"),
    ]


def test_rejected_rows_keep_their_raw_values(spark):
    # Synthetic contacts.
    contact = {"email": " a@x.example ", "signup_date": "02/29/2020"}
    raw = [
        {**contact, "contact_id": 1, "staff_count": "007"},
        {**contact, "contact_id": 2, "staff_count": "2.5"},
    ]
    valid, rejected = split_valid_and_rejected(
        build_raw_df(spark, "crm_contacts", raw).drop("interest_ms"), CONTACT_COLUMNS
    )
    assert to_sorted_rows(valid) == [(1, "a@x.example", date(2020, 2, 29), 7)]
    assert to_sorted_rows(rejected) == [
        (2, " a@x.example ", "02/29/2020", "2.5", "staff_count")
    ]


@pytest.mark.parametrize("file_format", EXPORT_OPTIONS)
def test_export_round_trip_preserves_rows(spark, awkward_dir, tmp_path, file_format):
    df = read_source(spark, awkward_dir, "support_conversations")
    path = f"{tmp_path}/export"
    write_export(df, path, file_format)
    assert_same_rows(read_export(spark, path, file_format, df.schema), df)


def test_read_file_batch_accepts_reader_options(spark, tmp_path):
    (tmp_path / "batch.csv").write_text("name;n\na;1\n")
    batch = read_file_batch(
        spark, str(tmp_path), "csv", "name string, n int", header="true", sep=";"
    )
    assert to_sorted_rows(batch) == [("a", 1)]


def test_read_catalog_batch_accepts_either_table_or_query(spark):
    spark.sql("CREATE SCHEMA staging")
    numbers(spark, 1, 2).write.saveAsTable("staging.numbers")
    assert to_sorted_rows(read_catalog_batch(spark, "numbers", "staging")) == [
        (1,),
        (2,),
    ]
    assert to_sorted_rows(
        read_catalog_batch(spark, query="SELECT n FROM staging.numbers WHERE n > 1")
    ) == [(2,)]
    with pytest.raises(ValueError, match="either"):
        read_catalog_batch(spark, "numbers", query="SELECT 1")
