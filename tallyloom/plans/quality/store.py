"""Storage for validation results, their metrics and the summary report."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.clock import truncate_to_date, to_naive_utc, timestamp_literal
from tallyloom.operators.checks import MetricCheck, Suite, compute_metrics, validate
from tallyloom.operators.joins import union_all
from tallyloom.session import run_concurrently
from tallyloom.sources.local import create_local_df
from tallyloom.sources.tables import Table

_RUN_COLUMNS = ("run_name", "run_time")
_RESULT_COLUMNS = (
    "table_name",
    "check_name",
    *_RUN_COLUMNS,
    "severity",
    "rows_checked",
    "failing_rows",
    "passed",
)
_COMPARISON_COLUMNS = ("expected", "observed")
_METRIC_KEY = ("table_name", "metric_name", "batch_date")


class ValidationStore:
    """Manages the ``results``, ``run_metrics``, daily ``metrics`` and ``report`` tables under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.results = Table(spark, f"{path}/results")
        self.run_metrics = Table(spark, f"{path}/run_metrics")
        self.metrics = Table(spark, f"{path}/metrics")
        self.report = Table(spark, f"{path}/report")

    def run(
        self,
        batches: Mapping[str, DataFrame],
        suites: Sequence[Suite],
        run_name: str,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Validate related batches as one run and return its stored results.

        ``run_time`` defaults to the current time, and naive values are treated as UTC. Rerunning with the
        same name and time overwrites only that run's results and metrics. Metric checks compare against
        the latest values stored before this run started.
        """
        run_timestamp = timestamp_literal(to_naive_utc(run_time))
        self._record(
            batches, suites, {"run_name": F.lit(run_name), "run_time": run_timestamp}
        )
        return self.results.read().filter(
            (F.col("run_name") == run_name) & (F.col("run_time") == run_timestamp)
        )

    def run_per_day(
        self,
        batches: Mapping[str, DataFrame],
        suites: Sequence[Suite],
        run_name: str,
        time_col: str,
    ) -> None:
        """Validate all dates in ``time_col`` together, recording a separate run for each date."""
        day_start = truncate_to_date(time_col).cast("timestamp_ntz")
        dated_batches = {
            name: df.withColumn("run_time", day_start) for name, df in batches.items()
        }
        self._record(
            dated_batches, suites, {"run_name": F.lit(run_name)}, per=["run_time"]
        )

    def record_metric(
        self, table_name: str, metric_name: str, values: DataFrame
    ) -> None:
        """Upsert one count (``value``) per ``batch_date`` as a baseline for later checks."""
        metrics_df = values.withColumns(
            {"table_name": F.lit(table_name), "metric_name": F.lit(metric_name)}
        )
        self._upsert_metrics(metrics_df)

    def metric(self, table_name: str, metric_name: str) -> DataFrame:
        """Return a metric's stored ``value`` for each ``batch_date``."""
        metric_filter = (F.col("table_name") == table_name) & (
            F.col("metric_name") == metric_name
        )
        return self.metrics.read().filter(metric_filter).select("batch_date", "value")

    def _latest_metrics(self) -> DataFrame:
        if not self.run_metrics.exists():
            return create_local_df(
                self.spark, [], "table_name string, metric_name string, value bigint"
            )
        latest_value = F.max_by("value", F.struct("run_time", "run_name"))
        return (
            self.run_metrics.read()
            .groupBy("table_name", "metric_name")
            .agg(latest_value.alias("value"))
        )

    def _record(
        self,
        batches: Mapping[str, DataFrame],
        suites: Sequence[Suite],
        run_cols: dict[str, Column],
        per: Sequence[str] = (),
    ) -> None:
        if any(
            isinstance(check, MetricCheck) for suite in suites for check in suite.checks
        ):
            results = validate(batches, suites, per, self._latest_metrics())
        else:
            results = validate(batches, suites, per).withColumns(
                dict.fromkeys(_COMPARISON_COLUMNS, F.lit(None).cast("long"))
            )
        self.results.upsert(
            results.withColumns(run_cols).select(
                *_RESULT_COLUMNS, *_COMPARISON_COLUMNS
            ),
            _RUN_COLUMNS,
        )
        if metric_dfs := [
            compute_metrics(batches[suite.table], suite, per)
            for suite in suites
            if suite.metrics
        ]:
            self.run_metrics.upsert(
                union_all(metric_dfs).withColumns(run_cols), _RUN_COLUMNS
            )
        history = self.results.read()
        run_concurrently(
            self.spark,
            lambda: self._upsert_metrics(_daily_row_counts(history)),
            lambda: self.report.replace(_build_report(history)),
        )

    def _upsert_metrics(self, metrics_df: DataFrame) -> None:
        self.metrics.upsert(metrics_df.select(*_METRIC_KEY, "value"), _METRIC_KEY)


def _daily_row_counts(history: DataFrame) -> DataFrame:
    """Return the row count per table and date, taken from that date's latest run."""
    return history.groupBy(
        "table_name", truncate_to_date("run_time").alias("batch_date")
    ).agg(
        F.lit("row_count").alias("metric_name"),
        F.max_by("rows_checked", F.struct("run_time", "run_name")).alias("value"),
    )


def _build_report(history: DataFrame) -> DataFrame:
    return history.groupBy("table_name", "check_name").agg(
        F.count("*").alias("runs"),
        F.count_if("passed").alias("passed_runs"),
        (F.count_if("passed") / F.count("*")).alias("pass_rate"),
        F.sum("failing_rows").alias("failing_rows"),
        truncate_to_date(F.max("run_time")).alias("latest_run_date"),
        F.max_by("passed", F.struct("run_time", "run_name")).alias("latest_passed"),
    )
