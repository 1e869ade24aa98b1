"""Lookup joins from applications to the four dimensions. Unmatched rows are kept with null attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup

_COUNTRY_CODE_LENGTH = 3


def with_opportunity(
    df: DataFrame, opportunities_df: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``opportunity_created_at`` and any other ``attributes`` of the opportunity."""
    created_at = F.col("created_at").alias("opportunity_created_at")
    return join_lookup(
        df,
        opportunities_df.select("opportunity_id", created_at, *attributes).distinct(),
        "opportunity_id",
    )


def with_merchant(
    df: DataFrame, merchants_df: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``merchant_created_at`` and any other ``attributes`` of the merchant."""
    lookup_df = merchants_df.select(
        "merchant_account_id", "merchant_created_at", *attributes
    ).distinct()
    return join_lookup(df, lookup_df, "merchant_account_id")


def with_reviewer_name(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add ``final_reviewer_name``."""
    reviewers_df = users_df.select(
        F.col("user_id").alias("final_reviewer_id"),
        F.col("user_name").alias("final_reviewer_name"),
    )
    return join_lookup(df, reviewers_df, "final_reviewer_id")


def is_country_name(column: str) -> Column:
    """Return whether ``column`` holds a country name. Applicants enter a name or a code; only length distinguishes them."""
    return F.length(column) > _COUNTRY_CODE_LENGTH


def with_country(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add ``country_key``, ``country_full_name``, ``region`` and ``risk_level``.

    Names and codes are exploded into a single join key column to allow an equi-join.
    If several countries share a name or code, the one with the lowest ``country_key`` is used.
    """
    join_keys = F.array(
        F.when(is_country_name("country_iso_name"), F.col("country_iso_name")),
        F.when(~is_country_name("country_iso3_code"), F.col("country_iso3_code")),
    )
    details = F.struct(
        "country_key",
        F.col("country_iso_name").alias("country_full_name"),
        "region",
        "risk_level",
    )
    lookup_df = (
        countries_df.select(
            F.explode(join_keys).alias("country"), details.alias("details")
        )
        .groupBy("country")
        .agg(F.min("details").alias("details"))
        .select("country", "details.*")
    )
    return join_lookup(df, lookup_df, "country")
