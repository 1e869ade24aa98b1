"""Publishing the onboarding models to a catalog, where any Spark session can query them by name."""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.plans.onboarding.jobs import (
    MODEL_KEYS,
    Model,
    build_tables,
    get_materialization,
)
from tallyloom.plans.onboarding.sources import OnboardingSources
from tallyloom.plans.onboarding.views import view_definitions
from tallyloom.plans.quality.monitors import freshness
from tallyloom.sources.raw import CATALOG_PREFIX
from tallyloom.sources.tables import Table

_log = logging.getLogger(__name__)


def publish_project(
    spark: SparkSession,
    source_schema: str,
    target_schema: str,
    working_hours: WorkingHours = DEFAULT_WORKING_HOURS,
    as_of: datetime | None = None,
    full_refresh: bool = False,
) -> list[Model]:
    """Build eight views and five tables in ``target_schema`` from the raw tables in ``source_schema``.

    Schemas are given as ``<schema>`` or ``<database>.<schema>``. Views reflect source changes
    immediately. The dimensions are overwritten and the mart is upserted, then each catalog table is
    atomically repointed to its new files. Sources that are stale at ``as_of`` (default: now) are
    logged as warnings.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target_schema}")
    source_db, target_db = map(
        spark.catalog.getDatabase, (source_schema, target_schema)
    )
    if source_db == target_db:
        raise ValueError(
            "the models have the names of their sources, so they need a schema of their own"
        )
    sources = OnboardingSources.read(spark, CATALOG_PREFIX + source_schema)
    for stale_source in (
        freshness(sources.tables(), as_of).filter("status = 'warn'").collect()
    ):
        _log.warning(
            "%s.%s was last loaded at %s",
            source_schema,
            stale_source.source_name,
            stale_source.max_loaded_at,
        )

    views = view_definitions(source_schema, target_schema, working_hours)
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {target_schema}.{name} AS {query}")
    tables = {
        name: Table(spark, f"{target_db.locationUri}/{name}") for name in MODEL_KEYS
    }
    build_tables(tables, sources, working_hours, full_refresh=full_refresh)
    for name, table in tables.items():
        _register_external_table(f"{target_schema}.{name}", table)

    materializations = dict.fromkeys(views, "view") | {
        name: get_materialization(name) for name in tables
    }
    return [
        Model(name, materialization, spark.table(f"{target_schema}.{name}"))
        for name, materialization in materializations.items()
    ]


def _register_external_table(name: str, table: Table) -> None:
    """Create or repoint a catalog table. It is external, so the catalog never moves or deletes its files."""
    location = table.location().replace("\\", "\\\\").replace("'", "\\'")
    if table.spark.catalog.tableExists(name):
        table.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        table.spark.catalog.refreshTable(name)
    else:
        table.spark.sql(
            f"CREATE TABLE {name} ({table.read().schema.toDDL()}) USING parquet LOCATION '{location}'"
        )
