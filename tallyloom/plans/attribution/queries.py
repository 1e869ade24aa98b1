"""Entry points that run the attribution models on a source directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.attribution import rules
from tallyloom.plans.attribution.journeys import journey_steps
from tallyloom.plans.attribution.learned import fit_channel_weights
from tallyloom.plans.attribution.markov import compute_removal_effects
from tallyloom.plans.web.events import TRANSACTION
from tallyloom.sources.raw import read_source


def first_touch_attribution(
    spark: SparkSession, source_dir: str, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Credit each conversion to the stitched user's first touch."""
    return rules.attribute_single_touch(
        _load_journey_steps(spark, source_dir, conversion_event), "first_touch"
    )


def last_touch_attribution(
    spark: SparkSession, source_dir: str, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Credit each conversion to the stitched user's latest touch."""
    return rules.attribute_single_touch(
        _load_journey_steps(spark, source_dir, conversion_event), "last_touch"
    )


def linear_attribution(
    spark: SparkSession,
    source_dir: str,
    conversion_event: str = TRANSACTION,
    lookback: timedelta = rules.LOOKBACK,
) -> DataFrame:
    """Split each conversion's credit equally among the touches in the lookback window, summed by channel."""
    credits = rules.compute_channel_credits(
        _load_journey_steps(spark, source_dir, conversion_event),
        lookback,
        half_life=timedelta.max,
    )
    return rules.select_model_credits(credits, "linear")


def time_decay_attribution(
    spark: SparkSession,
    source_dir: str,
    conversion_event: str = TRANSACTION,
    lookback: timedelta = rules.LOOKBACK,
    half_life: timedelta = rules.HALF_LIFE,
) -> DataFrame:
    """Split each conversion's credit by exponential decay, halving a touch's weight every ``half_life``."""
    credits = rules.compute_channel_credits(
        _load_journey_steps(spark, source_dir, conversion_event), lookback, half_life
    )
    return rules.select_model_credits(credits, "time_decay")


def attribution_model_comparison(
    spark: SparkSession, source_dir: str, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Compare the conversions and revenue attributed to each channel by the four rule-based models."""
    return rules.compare_models(
        rules.compute_channel_credits(
            _load_journey_steps(spark, source_dir, conversion_event)
        )
    )


def markov_attribution(
    spark: SparkSession, source_dir: str, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Measure how much conversion probability is lost when a channel is removed."""
    return compute_removal_effects(
        _load_journey_steps(spark, source_dir, conversion_event)
    )


def learned_channel_weights(
    spark: SparkSession, source_dir: str, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Estimate each channel's effect on a visitor's log odds of converting."""
    return fit_channel_weights(
        read_source(spark, source_dir, "web_events"), conversion_event
    )


def _load_journey_steps(
    spark: SparkSession, source_dir: str, conversion_event: str
) -> DataFrame:
    return journey_steps(read_source(spark, source_dir, "web_events"), conversion_event)
