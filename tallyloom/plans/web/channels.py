"""Acquisition models: traffic sources, channel grouping, and channel and campaign performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.clock import truncate_to_date
from tallyloom.functions.columns import as_column, sum_columns
from tallyloom.functions.text import fold_ascii
from tallyloom.functions.urls import extract_url_host, extract_url_parts
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.profile import distinct_sketch
from tallyloom.plans.web.events import (
    ACQUISITION_COLUMNS,
    DEVICE_ID,
    PAGE_VIEW,
    ATTRIBUTED_USER_ID,
    deduplicate_events,
    has_device,
    is_landing,
    landing_channel,
    has_event_name,
    referer_medium,
)
from tallyloom.sources.local import create_local_df
from tallyloom.sources.schemas import SCHEMAS

LOCAL_DATE = "local_time__date"

CAMPAIGN = (
    "marketing_campaign",
    "marketing_medium",
    "marketing_source",
    "marketing_term",
    "marketing_content",
    "marketing_network",
)

# Default channel grouping, as match field -> channel -> matching values.
STANDARD_CHANNELS = {
    "marketing_medium": {
        "Paid Search": ("cpc", "ppc", "paidsearch"),
        "Display": ("display", "cpm", "banner"),
        "Other Advertising": ("cpv", "cpa", "cpp", "content-text"),
        "Affiliates": ("affiliate",),
        "Email": ("email",),
        "Organic Search": ("organic",),
        "Referral": ("referral",),
        "Social": (
            "social",
            "social-network",
            "social-media",
            "sm",
            "social network",
            "social media",
        ),
    },
    "referer_medium": {
        "Direct": ("direct", "internal"),
        "Organic Search": ("search",),
        "Social": ("social",),
        "Email": ("email",),
    },
}


def extract_referrer_fields(events: DataFrame) -> DataFrame:
    """Extract the referrer medium and referrer URL components of each page view event."""
    page_views = deduplicate_events(
        events.filter(has_event_name(PAGE_VIEW)),
        referer_medium().alias("referer_medium"),
        "referer_url",
    )
    return page_views.select(
        "event_id", "referer_medium", *extract_url_parts("referer_url", "referer_url_")
    )


def with_mapped_channel(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``channel`` and ``rule_id`` to landings, page views or sessions using the rules in ``mapping``.

    Rules on ``marketing_medium`` take precedence over rules on the ``referer_url`` host. If no rule matches,
    the channel falls back to ``referer_medium``. Ties between rules are broken by the lowest ``rule_id``.
    """
    df_with_rules = _with_matched_rules(
        df, mapping, ["marketing_medium", "referer_host"]
    )
    rule = F.coalesce("marketing_medium_rule", "referer_host_rule")
    channel = F.coalesce(rule["channel"], "referer_medium")
    return df_with_rules.select(
        *df.columns, channel.alias("channel"), rule["rule_id"].alias("rule_id")
    )


def with_channel_group(df: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Add a non-null ``channel`` column using ``mapping``, which defaults to the standard channel grouping.

    Rows with a non-blank ``marketing_medium`` are classified by that field alone and default to ``Other``.
    The remaining rows are matched on ``referer_host``, then ``referer_medium``, and default to ``Referral``.
    """
    match_fields = ["marketing_medium", "referer_host", "referer_medium"]
    if mapping is None:
        mapping, match_fields = _standard_mapping(df.sparkSession), list(
            STANDARD_CHANNELS
        )
    marketing_channel, *referrer_channels = [
        F.col(f"{field}_rule.channel") for field in match_fields
    ]
    tagged_channel = F.when(
        F.trim("marketing_medium") != "", F.coalesce(marketing_channel, F.lit("Other"))
    )
    channel = F.coalesce(tagged_channel, *referrer_channels, F.lit("Referral"))
    return _with_matched_rules(df, mapping, match_fields).select(
        *df.columns, channel.alias("channel")
    )


def assign_channels(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the mapped channel and matching rule ID for each landing event."""
    medium = referer_medium().alias("referer_medium")
    landings = deduplicate_events(
        events.filter(is_landing()), "marketing_medium", "referer_url", medium
    )
    return with_mapped_channel(landings, mapping).select(
        "event_id", "channel", "rule_id"
    )


def daily_mapped_channels(sessions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Aggregate visitor and engagement metrics by local date and mapped channel."""
    by_channel = with_mapped_channel(sessions, mapping).groupBy(
        _local_date(), "channel"
    )
    return by_channel.agg(F.count("*").alias("sessions"), *_reach_and_engagement())


def daily_channels(sessions: DataFrame) -> DataFrame:
    """Aggregate visitor and engagement metrics by local date and acquisition columns.

    The referrer URL is a grouping key, so it is parsed once per group instead of once per session.
    """
    daily_df = sessions.groupBy(_local_date(), *ACQUISITION_COLUMNS).agg(
        *_reach_and_engagement()
    )
    return daily_df.select(
        *daily_df.columns[:2],
        *extract_url_parts("referer_url", "referer_url_"),
        *daily_df.columns[2:],
    )


def daily_campaigns(sessions: DataFrame) -> DataFrame:
    """Aggregate visitor and engagement metrics for paid traffic by local date and campaign."""
    paid_sessions = sessions.filter(F.col("marketing_campaign") != "")
    return paid_sessions.groupBy(_local_date(), *CAMPAIGN).agg(
        F.count("*").alias("sessions"), *_reach_and_engagement()
    )


def estimate_channel_reach(events: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Estimate daily and trailing-window distinct visitors per channel using HyperLogLog sketches.

    Events are scanned once to build daily sketches. Only the sketches are exploded across the trailing window.
    """
    daily_sketches = (
        events.filter(is_landing() & has_device())
        .groupBy(
            truncate_to_date("derived_tstamp").alias("day"),
            landing_channel().alias("channel"),
        )
        .agg(distinct_sketch(F.col(DEVICE_ID)).alias("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("event_date"), "channel")
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "visitors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"visitors_{trailing_days}d"
            ),
        )
        .filter(F.col("visitors").isNotNull())
    )


def _standard_mapping(spark: SparkSession) -> DataFrame:
    rules = [
        (field, value, channel)
        for field, channels in STANDARD_CHANNELS.items()
        for channel, values in channels.items()
        for value in values
    ]
    return create_local_df(
        spark,
        [(rule_id, *rule) for rule_id, rule in enumerate(rules)],
        SCHEMAS["channel_mapping"],
    )


def _with_matched_rules(
    df: DataFrame, mapping: DataFrame, match_fields: Sequence[str]
) -> DataFrame:
    """Add ``<field>_rule`` for each field. Join keys are normalized, except the tracker-set ``referer_medium``."""
    for field in match_fields:
        normalize = as_column if field == "referer_medium" else fold_ascii
        rules = (
            mapping.filter(
                (F.col("match_field") == field) & F.col("channel").isNotNull()
            )
            .groupBy(normalize("match_value").alias("subject"))
            .agg(F.min(F.struct("rule_id", "channel")).alias(f"{field}_rule"))
        )
        join_key = extract_url_host("referer_url") if field == "referer_host" else field
        df = join_lookup(
            df.withColumn("subject", normalize(join_key)), rules, "subject"
        )
    return df


def _local_date() -> Column:
    return truncate_to_date("session_local_time").alias(LOCAL_DATE)


def _reach_and_engagement() -> list[Column]:
    """Return the shared aggregates. ``users`` counts devices; ``users_engaged`` and ``users_bounced`` count sessions."""
    return [
        F.count_distinct(DEVICE_ID).alias("users"),
        F.count_distinct(ATTRIBUTED_USER_ID).alias("attributed_user"),
        F.count_if("user_engaged").alias("users_engaged"),
        F.count_if("user_bounced").alias("users_bounced"),
        *sum_columns(["time_engaged_in_s", "engaged_page_views", "bounced_page_views"]),
    ]
