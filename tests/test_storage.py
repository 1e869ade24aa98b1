"""Tests for table storage, file layout, and the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyloom.operators.checks import DataQualityError, require_key
from tallyloom.operators.joins import bloom_semi_join, sift
from tallyloom.session import run_concurrently
from tallyloom.sources.layout import read_by_key, replace_clustered
from tallyloom.sources.local import create_local_df
from tallyloom.sources.scratch import materialize, scratch_step, get_checkpoint_dir
from tallyloom.sources.tables import Table, partition_by_hash
from tests.support import (
    Interrupted,
    killed_before_commit,
    plan_of,
    to_sorted_rows,
    settings,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, value int")


def test_reading_missing_table_raises(table):
    assert not table.exists() and table.properties() == {}
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_its_snapshot_when_table_is_overwritten_from_it(table, frame):
    snapshot_df = table.replace(frame(("a", 1)))
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize(
    "partition_by", [None, partition_by_hash("key", 2), "value", "concat(key, ' /%:=')"]
)
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, frame, partition_by
):
    table = Table(spark, f"{tmp_path}/table", partition_by)
    table.upsert(
        frame((None, 1), ("", 1), ("a", 1), ("a", 2), ("b", 1), ("c", 1)),
        ["key"],
        {"run": 1, "kept": True},
    )
    table.upsert(frame((None, 3), ("a", 3), ("d", 3)), ["key"])
    table.upsert(
        frame(("c", 4), ("c", 5)), ["key"], replacing=table.read().filter("key > 'a'")
    )
    table.upsert(frame(), ["key"])
    table.upsert(frame(("d", 6)).select("value", "key"), ["key"], {"run": 5})

    reopened = Table(spark, f"{tmp_path}/table")
    assert to_sorted_rows(reopened.read()) == [
        (None, 3),
        ("", 1),
        ("a", 3),
        ("c", 4),
        ("c", 5),
        ("d", 6),
    ]
    assert (reopened.version(), reopened.properties()) == (5, {"run": 5, "kept": True})


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), "value")
    original_files = set(
        table.replace(frame(("a", 1), ("b", 2), ("c", 2), ("d", 3))).inputFiles()
    )
    table.upsert(frame(("b", 4), ("d", 3)), ["key"])
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 4), ("c", 2), ("d", 3)]
    new_files = set(table.read().inputFiles()) - original_files
    assert {Path(file).parent.name for file in new_files} == {
        "partition=2",
        "partition=4",
    }
    assert [Path(folder).name for folder in table.unused_folders()] == ["partition=2"]
    assert "Join" not in plan_of(table.read())


def test_bloom_filter_false_positives_do_not_affect_results(spark, tmp_path, frame):
    rows = [(None, 0), *[(f"{i:03d}", i % 2) for i in range(200)]]
    table = Table(spark, str(tmp_path), "value")
    updates = [(key, 2) for key, _ in rows[:40]]
    stored_df = table.replace(frame(*rows))
    keys_df = frame(*updates).select("key")
    undersized_filter = partial(sift, words=1)
    assert len(updates) < undersized_filter(stored_df, keys_df)[0].count() < len(rows)
    with patch("tallyloom.operators.joins.sift", undersized_filter), patch(
        "tallyloom.sources.tables.sift", undersized_filter
    ):
        assert to_sorted_rows(bloom_semi_join(stored_df, keys_df)) == rows[:40]
        table.upsert(frame(*updates), ["key"])
    assert to_sorted_rows(table.read()) == updates + rows[40:]


def test_upsert_detects_change_despite_checksum_collision(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key")
    schema = "key int, first int, second int"
    table.replace(create_local_df(spark, [(1, 5, None), (2, 5, 5)], schema))
    table.upsert(create_local_df(spark, [(1, None, 5), (2, 6, 6)], schema), ["key"])
    assert to_sorted_rows(table.read()) == [(1, None, 5), (2, 6, 6)]


def test_write_is_not_committed_after_interruption_or_failed_audit(table, frame):
    table.replace(frame(("a", 1)))
    with killed_before_commit("table"), pytest.raises(Interrupted):
        table.upsert(frame(("a", 2)), ["key"])
    for invalid_df in (frame(("a", 3), ("a", 4)), frame((None, 5))):
        with pytest.raises(DataQualityError):
            table.replace(invalid_df, audit=lambda df: require_key(df, "key"))
    assert to_sorted_rows(table.read()) == [("a", 1)]
    assert len(table.unused_folders()) == 3


def test_writes_with_mismatched_schema_or_partitions_are_rejected(
    spark, tmp_path, frame
):
    table = Table(spark, str(tmp_path), "value")
    table.replace(frame(("a", 1), ("b", 2)))
    with pytest.raises(ValueError, match="columns"):
        table.upsert(frame(("a", 3)).drop("value"), ["key"])
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions({"1"}, frame(("a", 2)))
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_hot_key_is_split_across_sorted_files_in_one_bucket(spark, tmp_path, table):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "hash(id) AS time"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = replace_clustered(df, f"{tmp_path}/table", "key", "time")

    [(hot_bucket,)] = to_sorted_rows(
        stored_df.filter("key = -1").select("bucket").distinct()
    )
    assert len(list(tmp_path.rglob(f"partition={hot_bucket}/*.parquet"))) > 2
    assert stored_df.filter("key IS NULL").select("bucket").distinct().count() == 8
    for file in tmp_path.rglob("*.parquet"):
        times = pq.read_table(file)["time"].to_pylist()
        assert times == sorted(times)

    hot_key_df = read_by_key(table, -1)
    assert hot_key_df.count() == 10_000
    assert {Path(file).parent.name for file in hot_key_df.inputFiles()} == {
        f"partition={hot_bucket}"
    }


@pytest.mark.parametrize("keys", [("device", "value"), ("key", "time")])
def test_bucket_and_sort_columns_must_exist(tmp_path, frame, keys):
    with pytest.raises(ValueError, match="not one of its columns"):
        replace_clustered(frame(), str(tmp_path), *keys)


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    [file] = materialize(frame(("a", 1)), "example").inputFiles()
    assert Path(get_checkpoint_dir(spark)).name in file


def test_scratch_step_cleans_up_only_its_own_intermediate_tables(spark, frame):
    earlier_df = materialize(frame(("a", 1)), "earlier")
    with scratch_step(spark):
        [file] = materialize(frame(("b", 2)), "inner").inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists() and to_sorted_rows(earlier_df) == [
        ("a", 1)
    ]


def test_scratch_step_cleans_up_tables_from_its_concurrent_jobs(spark):
    with scratch_step(spark):
        [[file]] = run_concurrently(
            spark,
            lambda: materialize(spark.range(1, numPartitions=1), "inner").inputFiles(),
        )
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
