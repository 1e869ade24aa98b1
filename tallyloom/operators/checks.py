"""Data quality checks, defined declaratively and evaluated as aggregations."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import is_true, null_to_zero
from tallyloom.operators.joins import join_null_safe, join_lookup

SEVERITIES = ("failure", "warning")

_COMPARISONS = ("equal", "at_least", "at_most")


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint that must hold before it is published or used."""


@dataclass(frozen=True)
class RowCheck:
    """Rows fail where the SQL condition ``fails_when`` is true; null is not a failure."""

    name: str
    fails_when: str


@dataclass(frozen=True)
class UniqueCheck:
    """Rows fail if they are duplicates on ``columns``. Nulls compare as equal."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Rows fail if ``column`` is non-null and has no match in the same column of the ``parent`` batch."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class MetricCheck:
    """The SQL aggregate ``observed`` must be equal to, at least or at most a stored ``metric`` of the table ``of``.

    It may deviate by up to ``tolerance_percent`` of the metric. The check fails if no such metric is stored.
    """

    name: str
    observed: str
    metric: str
    of: str
    must_be: str = "equal"
    tolerance_percent: float = 0

    def __post_init__(self) -> None:
        if self.must_be not in _COMPARISONS:
            raise ValueError(
                f"must_be must be one of {_COMPARISONS}, not {self.must_be!r}"
            )


Check = RowCheck | UniqueCheck | ForeignKeyCheck | MetricCheck

_CHECK_TYPES = {
    "row": RowCheck,
    "unique": UniqueCheck,
    "foreign_key": ForeignKeyCheck,
    "metric": MetricCheck,
}


@dataclass(frozen=True)
class Suite:
    """A group of checks with the same severity, applied to the batch named ``table``.

    ``metrics`` maps names to integer-valued SQL aggregates that a run stores for use in later checks.
    """

    table: str
    checks: Sequence[Check]
    severity: str = "failure"
    metrics: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )


def suites_from_config(config: Iterable[Mapping]) -> list[Suite]:
    """Build suites from parsed JSON, where each check is defined by its fields plus a ``type``."""

    def build_check(type: str, **fields) -> Check:
        if type not in _CHECK_TYPES:
            raise ValueError(
                f"a check's type must be one of {list(_CHECK_TYPES)}, not {type!r}"
            )
        return _CHECK_TYPES[type](**fields)

    return [
        Suite(
            **{**suite, "checks": [build_check(**fields) for fields in suite["checks"]]}
        )
        for suite in config
    ]


def validate(
    batches: Mapping[str, DataFrame],
    suites: Iterable[Suite],
    group_cols: Sequence[str] = (),
    metrics_df: DataFrame | None = None,
) -> DataFrame:
    """Run the suites and return one result row per check, or per check and group if ``group_cols`` is given.

    All row checks on a batch share one scan across suites, as do its metric checks. Metric checks
    require ``metrics_df``, with one ``value`` per ``table_name`` and ``metric_name``, and add the
    columns ``expected`` and ``observed``. They apply at the aggregate level and report no failing rows.
    """
    row_checks, metric_checks, results, seen = (
        defaultdict(list),
        defaultdict(list),
        [],
        set(),
    )
    for suite in suites:
        for check in suite.checks:
            if (suite.table, check.name) in seen:
                raise ValueError(f"{suite.table} has two checks named {check.name!r}")
            seen.add((suite.table, check.name))
            if isinstance(check, RowCheck):
                row_checks[suite.table].append(
                    _build_outcome(suite, check, F.lit(1), F.expr(check.fails_when))
                )
            elif isinstance(check, MetricCheck):
                metric_checks[suite.table].append(_build_observation(suite, check))
            else:
                key_counts_df, is_failure = _count_by_check_key(
                    batches, suite.table, check, group_cols
                )
                results.append(
                    _aggregate_outcomes(
                        key_counts_df,
                        group_cols,
                        [_build_outcome(suite, check, F.col("_rows"), is_failure)],
                    )
                )
    results += [
        _aggregate_outcomes(batches[table], group_cols, outcomes)
        for table, outcomes in row_checks.items()
    ]
    results = [df.withColumn("passed", F.col("failing_rows") == 0) for df in results]
    results += [
        _compare_with_metrics(
            _aggregate_outcomes(batches[table], group_cols, observations), metrics_df
        )
        for table, observations in metric_checks.items()
    ]
    if not results:
        raise ValueError("there are no checks to run")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


def compute_metrics(
    batch_df: DataFrame, suite: Suite, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a suite's metrics in one aggregation, returning ``table_name``, ``metric_name`` and ``value``."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.expr(aggregate).cast("long").alias("value"),
        )
        for name, aggregate in suite.metrics.items()
    ]
    return _aggregate_outcomes(batch_df, group_cols, metric_structs).withColumn(
        "table_name", F.lit(suite.table)
    )


def _build_observation(suite: Suite, check: MetricCheck) -> Column:
    settings = {"metric": check.metric, "of": check.of, "must_be": check.must_be}
    rule = F.struct(*[F.lit(value).alias(name) for name, value in settings.items()])
    return (
        _build_outcome(suite, check, F.lit(1), F.lit(False))
        .withField("observed", F.expr(check.observed).cast("long"))
        .withField(
            "rule",
            rule.withField("tolerance_percent", F.lit(float(check.tolerance_percent))),
        )
    )


def _compare_with_metrics(
    observations_df: DataFrame, metrics_df: DataFrame | None
) -> DataFrame:
    if metrics_df is None:
        raise ValueError(
            "metric checks need stored metrics; run them through a validation store"
        )
    expected_df = metrics_df.selectExpr(
        "table_name AS of", "metric_name AS metric", "value AS expected"
    )
    diff = F.col("observed") - F.col("expected")
    comparison = F.col("must_be")
    deviation = (
        F.when(comparison == "at_most", diff)
        .when(comparison == "at_least", -diff)
        .otherwise(F.abs(diff))
    )
    passed = is_true(deviation * 100 <= F.abs("expected") * F.col("tolerance_percent"))
    joined_df = join_null_safe(
        observations_df.select("*", "rule.*"), expected_df, ["of", "metric"], "left"
    )
    return joined_df.select(
        *observations_df.drop("rule").columns, "expected", passed.alias("passed")
    )


def _count_by_check_key(
    batches: Mapping[str, DataFrame],
    table: str,
    check: UniqueCheck | ForeignKeyCheck,
    group_cols: Sequence[str],
) -> tuple[DataFrame, Column]:
    """Return the batch's row counts by the check's key, and the condition that identifies failing keys."""
    row_count = F.count("*").alias("_rows")
    if isinstance(check, UniqueCheck):
        return (
            batches[table].groupBy(*group_cols, *check.columns).agg(row_count),
            F.col("_rows") > 1,
        )
    parent_keys_df = (
        batches[check.parent]
        .select(check.column, F.lit(True).alias("_found"))
        .distinct()
    )
    key_counts_df = join_lookup(
        batches[table].groupBy(*group_cols, check.column).agg(row_count),
        parent_keys_df,
        check.column,
    )
    return key_counts_df, F.col(check.column).isNotNull() & F.col("_found").isNull()


def _build_outcome(
    suite: Suite, check: Check, row_count: Column, is_failure: Column
) -> Column:
    return F.struct(
        F.lit(suite.table).alias("table_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(suite.severity).alias("severity"),
        null_to_zero(F.sum(row_count)).alias("rows_checked"),
        null_to_zero(F.sum(F.when(is_failure, row_count))).alias("failing_rows"),
    )


def _aggregate_outcomes(
    df: DataFrame, group_cols: Sequence[str], outcomes: list[Column]
) -> DataFrame:
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*group_cols, F.inline("outcomes"))
    )


def key_tests(model: DataFrame, key: str) -> DataFrame:
    """Run ``unique`` and ``not_null`` tests on a primary key, counting duplicated values and rows with a null key."""
    is_null = F.col(key).isNull()
    return (
        model.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .agg(
            null_to_zero(F.sum("_rows")).alias("rows_checked"),
            F.count_if(~is_null & (F.col("_rows") > 1)).alias("unique"),
            null_to_zero(F.sum(F.when(is_null, F.col("_rows")))).alias("not_null"),
        )
        .unpivot("rows_checked", ["unique", "not_null"], "test_name", "failures")
        .select(
            "test_name",
            F.lit(key).alias("column_name"),
            "rows_checked",
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def require_key(model: DataFrame, key: str) -> None:
    """Raise :class:`DataQualityError` unless ``key`` is a primary key of ``model``."""
    failures = dict(
        key_tests(model, key)
        .filter("NOT passed")
        .select("test_name", "failures")
        .collect()
    )
    if failures:
        raise DataQualityError(f"{key} is not a primary key: {failures}")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys, distinguishing redelivered exact duplicates from conflicting rows."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def find_aggregate_mismatches(
    df: DataFrame, keys: Sequence[str], left_agg: Column, right_agg: Column
) -> DataFrame:
    """Return the groups where two aggregates differ, using null-safe comparison."""
    aggregated_df = df.groupBy(*keys).agg(left_agg, right_agg)
    left_name, right_name = aggregated_df.columns[-2:]
    return aggregated_df.filter(~F.col(left_name).eqNullSafe(F.col(right_name)))


def compare_with_expected(
    observed_df: DataFrame,
    expected_df: DataFrame,
    keys: Sequence[str],
    tolerance_percent: float,
) -> DataFrame:
    """Compare observed and expected counts. Both DataFrames contain ``keys`` and a count named ``value``.

    A missing observed count defaults to 0. A key with no expected count always fails.
    """
    joined_df = expected_df.select(*keys, F.col("value").alias("expected")).join(
        observed_df, list(keys), "full"
    )
    within_tolerance = (
        F.abs(F.col("observed") - F.col("expected")) * 100
        <= F.col("expected") * tolerance_percent
    )
    return joined_df.select(
        *keys, "expected", null_to_zero("value").alias("observed")
    ).withColumn("passed", is_true(within_tolerance))
