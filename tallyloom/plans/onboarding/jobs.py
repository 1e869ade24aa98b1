"""Jobs that publish the onboarding models and incrementally update the mart."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.functions.columns import is_true, last_non_null
from tallyloom.operators.checks import key_tests, require_key
from tallyloom.operators.increments import (
    SourceChanges,
    detect_source_changes,
    to_watermark_properties,
)
from tallyloom.operators.joins import (
    anti_join,
    semi_join,
    refresh_from_dimension,
    union_all,
)
from tallyloom.plans.onboarding import models
from tallyloom.plans.onboarding.changes import get_application_state, stage_changes
from tallyloom.plans.onboarding.sources import (
    DIMENSION_KEYS,
    CHANGE_LOG_TABLE,
    OnboardingSources,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table

MART = "onboarding_applications"
MODEL_KEYS = {**DIMENSION_KEYS, MART: "application_id"}
MART_PARTITION_COLUMN = "application_created_month"

# The change log's foreign key column for each dimension that is joined on its primary key.
_LOG_FOREIGN_KEYS = {
    "dim_opportunity": "opportunity_id",
    "dim_merchant": "merchant_account_id",
    "dim_user": "final_reviewer_id",
}


@dataclass(frozen=True)
class Model:
    """A published model; ``materialized`` is ``view``, ``table`` or ``incremental``."""

    name: str
    materialized: str
    rows: DataFrame


def run_project(
    spark: SparkSession,
    source_dir: str,
    target: str,
    open_hour: int = DEFAULT_WORKING_HOURS.open_hour,
    close_hour: int = DEFAULT_WORKING_HOURS.close_hour,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
) -> list[Model]:
    """Publish the staging and transform views, the four dimension tables and the mart.

    Key test results are written to the ``key_tests`` table. Every step is idempotent,
    so an interrupted run can safely be retried.
    """
    sources = OnboardingSources.read(spark, source_dir)
    hours = WorkingHours(open_hour, close_hour)
    tables = {
        name: Table(
            spark, f"{target}/{name}", MART_PARTITION_COLUMN if name == MART else None
        )
        for name in MODEL_KEYS
    }
    view_names, _ = run_concurrently(
        spark,
        partial(publish_views, sources, hours),
        partial(build_tables, tables, sources, hours, lookback, full_refresh),
    )
    model_dfs = {name: table.read() for name, table in tables.items()}
    Table(spark, f"{target}/key_tests").replace(run_key_tests(model_dfs))
    return [
        *[Model(name, "view", spark.table(name)) for name in view_names],
        *[Model(name, get_materialization(name), df) for name, df in model_dfs.items()],
    ]


def build_tables(
    tables: Mapping[str, Table],
    sources: OnboardingSources,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
) -> None:
    """Overwrite the four dimension tables and update the mart concurrently."""
    run_concurrently(
        sources.log.sparkSession,
        partial(update_mart, tables[MART], sources, hours, lookback, full_refresh),
        *[
            partial(tables[name].replace, sources.tables()[name])
            for name in DIMENSION_KEYS
        ],
    )


def get_materialization(name: str) -> str:
    """Return the materialization type of the named stored model."""
    return "incremental" if name == MART else "table"


def publish_views(
    sources: OnboardingSources, hours: WorkingHours = DEFAULT_WORKING_HOURS
) -> list[str]:
    """Register the staging and transform models as temporary views and return their names."""
    views = {
        **{f"stg__{name}": sources.tables()[name] for name in DIMENSION_KEYS},
        "stg__onboarding_applications": stage_changes(sources.log),
        "stg__business_calendar": models.business_calendar(sources.log, hours),
        "tr__onboarding_applications": models.application_events(sources, hours),
        "tr__business_calendar_calcs": models.business_metrics(sources, hours),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def count_model_rows(published_models: list[Model]) -> DataFrame:
    """Return the name, materialization type and row count of each published model."""
    return union_all(
        model.rows.agg(
            F.lit(model.name).alias("model"),
            F.lit(model.materialized).alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for model in published_models
    )


def run_key_tests(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run unique and not-null tests on the primary keys of the dimensions and the mart."""
    return union_all(
        key_tests(model_dfs[name], key).select(F.lit(name).alias("model"), "*")
        for name, key in MODEL_KEYS.items()
    )


def publish_mart(
    table: Table, rows: DataFrame, properties: Mapping | None = None
) -> DataFrame:
    """Overwrite the mart, publishing it only if ``application_id`` is unique and non-null."""
    return table.replace(
        rows, properties, audit=partial(require_key, key="application_id")
    )


def mart_with_keys(
    sources: OnboardingSources, hours: WorkingHours, **bookkeeping: Column
) -> DataFrame:
    """Build the mart with each application's dimension foreign keys as internal metadata columns."""
    foreign_keys = {
        f"_{name}": last_non_null(name, "progress")
        for name in _LOG_FOREIGN_KEYS.values()
    }
    return models.mart(sources, hours, **foreign_keys, **bookkeeping)


def update_mart(
    table: Table,
    sources: OnboardingSources,
    hours: WorkingHours = DEFAULT_WORKING_HOURS,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
) -> None:
    """Incrementally update the mart to match a full rebuild, rewriting only what changed.

    New rows are detected by ``loaded_at`` rather than event time, so late-arriving changes are
    included, as are rows with a ``loaded_at`` earlier than rows already processed.
    ``lookback`` covers rows that are overwritten without a newer ``loaded_at``. Watermarks are
    committed with the data, so an interrupted run cannot skip rows.
    """
    stored_properties = table.properties()
    source_changes = detect_source_changes(
        {name: df.select("loaded_at") for name, df in sources.tables().items()},
        stored_properties,
    )
    properties = {
        **to_watermark_properties(source_changes),
        "hours": [hours.open_hour, hours.close_hour],
    }
    if (
        full_refresh
        or stored_properties.get("hours") != properties["hours"]
        or source_changes[CHANGE_LOG_TABLE].lost_rows
    ):
        publish_mart(table, mart_with_keys(sources, hours), properties)
    elif lookback or any(changes.changed for changes in source_changes.values()):
        changed_ids_df = (
            source_changes[CHANGE_LOG_TABLE]
            .rows(sources.log, lookback)
            .select("application_id")
        )
        stale_id_dfs = find_stale_applications(
            table.read(bookkeeping=True), sources, source_changes, lookback
        )
        history_df = materialize(
            semi_join(
                sources.log, union_all([changed_ids_df, *stale_id_dfs]).distinct()
            ),
            "history",
        )
        table.upsert(
            mart_with_keys(sources.with_log(history_df), hours),
            ["application_id"],
            properties,
        )


def find_stale_applications(
    mart_df: DataFrame,
    sources: OnboardingSources,
    source_changes: Mapping[str, SourceChanges],
    lookback: timedelta = timedelta(0),
) -> list[DataFrame]:
    """Return, for each changed dimension, the application IDs in ``mart_df`` that reference a new or deleted row."""
    # A change to the country dimension can remap any name or code, so every application is stale.
    if source_changes["dim_country"].changed:
        return [mart_df.select("application_id")]
    stale_dfs = []
    for name, foreign_key in _LOG_FOREIGN_KEYS.items():
        dimension_df = sources.tables()[name]
        join_key = F.col(DIMENSION_KEYS[name]).alias(f"_{foreign_key}")
        # Filter out null join keys to avoid skew: many applications have no merchant or final reviewer yet.
        referencing_df = mart_df.filter(F.col(f"_{foreign_key}").isNotNull())
        if lookback or source_changes[name].changed:
            stale_dfs.append(
                semi_join(
                    referencing_df,
                    source_changes[name]
                    .rows(dimension_df, lookback)
                    .select(join_key)
                    .distinct(),
                )
            )
        if source_changes[name].lost_rows:
            stale_dfs.append(
                anti_join(referencing_df, dimension_df.select(join_key).distinct())
            )
    return [df.select("application_id") for df in stale_dfs]


def store_name_history(table: Table, change_log_df: DataFrame) -> None:
    """Write one row per application with the merchant name recorded on the application."""
    table.replace(
        get_application_state(
            change_log_df, "merchant_account_id", "merchant_name"
        ).select(
            "application_id",
            "merchant_account_id",
            F.col("merchant_name").alias("name_at_application"),
            "merchant_name",
            F.lit(False).alias("renamed"),
        )
    )


def refresh_merchant_names(table: Table, merchants_df: DataFrame) -> DataFrame:
    """Rewrite the history table with current merchant names, without rereading the change log."""
    refreshed_df = refresh_from_dimension(
        table.read(), merchants_df, "merchant_account_id", ["merchant_name"]
    )
    return table.replace(
        refreshed_df.withColumn(
            "renamed", is_true(F.col("merchant_name") != F.col("name_at_application"))
        )
    )
