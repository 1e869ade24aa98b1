"""The five raw source tables of the onboarding project."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.clock import timestamp_literal
from tallyloom.sources.raw import read_source

CHANGE_LOG_TABLE = "onboarding_applications"

DIMENSION_KEYS = {
    "dim_opportunity": "opportunity_id",
    "dim_merchant": "merchant_account_id",
    "dim_country": "country_key",
    "dim_user": "user_id",
}


@dataclass(frozen=True)
class OnboardingSources:
    """The change log and its four dimension tables, with each field named after its table."""

    onboarding_applications: DataFrame
    dim_opportunity: DataFrame
    dim_merchant: DataFrame
    dim_country: DataFrame
    dim_user: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> OnboardingSources:
        """Read all five tables using their declared schemas."""
        return cls(
            *[read_source(spark, source_dir, field.name) for field in fields(cls)]
        )

    @property
    def log(self) -> DataFrame:
        """The change log, with one row per application change."""
        return self.onboarding_applications

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def with_log(self, change_log: DataFrame) -> OnboardingSources:
        """Return a copy with a different change log, such as one filtered to a few applications."""
        return replace(self, onboarding_applications=change_log)

    def loaded_before(self, cutoff: datetime) -> OnboardingSources:
        """Filter the sources to rows loaded before ``cutoff``. The country and user dimensions are not filtered."""
        is_before_cutoff = F.col("loaded_at") < timestamp_literal(cutoff)
        incremental_tables = (CHANGE_LOG_TABLE, "dim_opportunity", "dim_merchant")
        return replace(
            self,
            **{
                name: getattr(self, name).filter(is_before_cutoff)
                for name in incremental_tables
            },
        )
