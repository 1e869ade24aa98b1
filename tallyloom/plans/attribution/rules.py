"""Rule-based attribution: first touch, last touch, linear and time decay.

Joining each conversion to all of its user's touches is quadratic, which is costly for skewed keys
such as a shared cookie. Conversions instead read running aggregates over the touches.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.clock import MICROSECOND, to_bucket_index
from tallyloom.functions.columns import div, null_to_zero
from tallyloom.operators.joins import join_null_safe, semi_join
from tallyloom.operators.ordered import (
    order_within_keys,
    running_max,
    running_min,
    running_sum,
)
from tallyloom.plans.attribution.journeys import UNATTRIBUTED, order_journey_steps
from tallyloom.plans.web.events import ATTRIBUTED_USER_ID

LOOKBACK = timedelta(days=30)
HALF_LIFE = timedelta(days=7)
MODELS = ("first_touch", "last_touch", "linear", "time_decay")

# Weights are summed within periods (``era``) of this many half-lives to avoid overflowing a double.
_HALF_LIVES_PER_ERA = 512

# The largest possible gap between two timestamps. Any longer lookback is equivalent.
_MAX_LOOKBACK = datetime.max - datetime.min

_HALF_WINDOW_KEYS = (ATTRIBUTED_USER_ID, "block", "is_tail")


def attribute_single_touch(steps: DataFrame, model: str) -> DataFrame:
    """Attribute each conversion to the user's ``first_touch`` or ``last_touch`` at or before it, with no lookback limit."""
    running_agg = {"first_touch": running_min, "last_touch": running_max}[model]
    touch = F.when(~F.col("is_conversion"), F.struct("time", "event_id", "channel"))
    return (
        order_journey_steps(steps)
        .extend(touch=running_agg(touch))
        .rows()
        .filter("is_conversion")
        .select(
            F.col("event_id").alias("conversion_event_id"),
            ATTRIBUTED_USER_ID,
            F.col("time").alias("converted_at"),
            F.col("touch.event_id").alias("touch_event_id"),
            F.col("touch.time").alias("touched_at"),
            F.coalesce("touch.channel", F.lit(UNATTRIBUTED)).alias("channel"),
        )
    )


def compute_channel_credits(
    steps: DataFrame, lookback: timedelta = LOOKBACK, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Compute the credit under each of ``MODELS`` per conversion and channel touched within ``lookback``.

    Also returns ``touches`` and the conversion's ``revenue``. Each model's credit sums to 1 per
    conversion. A conversion with no touches is credited entirely to ``unattributed``.
    """
    # Each window partition has one row per channel, regardless of the number of touches.
    conversion_window = Window.partitionBy("conversion_event_id")
    credit_by_model = {
        "first_touch": (F.col("first") == F.min("first").over(conversion_window)).cast(
            "double"
        ),
        "last_touch": (F.col("last") == F.max("last").over(conversion_window)).cast(
            "double"
        ),
        "linear": F.col("touches") / F.sum("touches").over(conversion_window),
        "time_decay": F.col("weight") / F.sum("weight").over(conversion_window),
    }
    return (
        _compute_exposure(steps, lookback, half_life)
        .select(
            "conversion_event_id",
            F.coalesce("channel", F.lit(UNATTRIBUTED)).alias("channel"),
            null_to_zero("touches").alias("touches"),
            "revenue",
            *[
                F.coalesce(credit_by_model[model], F.lit(1.0)).alias(model)
                for model in MODELS
            ],
            F.sum("touches").over(conversion_window).isNull().alias("untouched"),
        )
        .filter((F.col("touches") > 0) | F.col("untouched"))
        .drop("untouched")
    )


def select_model_credits(credits: DataFrame, model: str) -> DataFrame:
    """Select one model's credit from the output of :func:`compute_channel_credits`."""
    return credits.select(
        "conversion_event_id", "channel", "touches", F.col(model).alias("credit")
    )


def compare_models(credits: DataFrame) -> DataFrame:
    """Sum attributed conversions and revenue by model and channel."""
    return (
        credits.unpivot(["channel", "revenue"], list(MODELS), "model", "credit")
        .filter(F.col("credit") > 0)
        .groupBy("model", "channel")
        .agg(
            F.sum("credit").alias("conversions"),
            F.sum(F.col("credit") * F.col("revenue")).alias("revenue"),
        )
    )


def _compute_exposure(
    steps: DataFrame, lookback: timedelta, half_life: timedelta
) -> DataFrame:
    """Compute the touch count, weight, and first and last touch within ``lookback``, per conversion and channel.

    Time is bucketed into blocks of length ``lookback``, so each lookback window has two halves: the
    head of the conversion's block and the tail of the previous block. Running aggregates go forward
    over heads and backward over tails. This needs no subtraction, so weights keep their precision
    and min and max can be computed too. A half with no touches yields a row with a null channel.
    """
    if min(lookback, half_life) <= timedelta(0):
        raise ValueError("the lookback and the half-life must be positive")
    touches_and_probes = _build_touch_and_probe_rows(
        steps, min(lookback, _MAX_LOOKBACK), half_life
    )
    running_totals = order_within_keys(
        touches_and_probes,
        [*_HALF_WINDOW_KEYS, "channel", "era"],
        ["place", "is_conversion", "event_id"],
    ).extend(
        touches=running_sum(F.when(~F.col("is_conversion"), 1)),
        weight=running_sum("own_weight"),
        first=running_min("touch"),
        last=running_max("touch"),
    )
    eras_before_latest = F.max("era").over(Window.partitionBy("event_id")) - F.col(
        "era"
    )
    return (
        running_totals.rows()
        .filter("is_conversion")
        .withColumn(
            "weight",
            F.col("weight") * F.pow(0.5, eras_before_latest * _HALF_LIVES_PER_ERA),
        )
        .groupBy(F.col("event_id").alias("conversion_event_id"), "revenue", "channel")
        .agg(
            F.sum("touches").alias("touches"),
            F.sum("weight").alias("weight"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _build_touch_and_probe_rows(
    steps: DataFrame, lookback: timedelta, half_life: timedelta
) -> DataFrame:
    """Union the touches of converting users with one probe row per conversion, half-window, channel and era.

    Probe rows read the running aggregates. Weights are relative to the start of their era and are
    later rescaled to the era of the conversion's latest touch; the scale factor cancels out in the
    credit. There is only one era unless the half-life is a tiny fraction of the lookback.
    """
    conversions = steps.filter("is_conversion")
    lookback_us = lookback // MICROSECOND
    half_life_us = half_life // MICROSECOND
    since_tail_start_us = F.when(F.col("is_tail"), -F.col("place")).otherwise(
        F.col("place") + lookback_us
    )
    era_length_us = min(_HALF_LIVES_PER_ERA * half_life_us, 2 * lookback_us)
    touches = (
        semi_join(
            steps.filter(~F.col("is_conversion")),
            conversions.select(ATTRIBUTED_USER_ID).distinct(),
        )
        .withColumn("touch", F.struct("time", "event_id"))
        .select(
            ATTRIBUTED_USER_ID,
            "channel",
            "event_id",
            "is_conversion",
            "touch",
            _assign_half_windows(lookback, tail_serves=1),
        )
        .withColumn("era", div(since_tail_start_us, era_length_us))
        .withColumn(
            "own_weight",
            F.pow(2.0, since_tail_start_us % era_length_us / float(half_life_us)),
        )
    )
    probes = join_null_safe(
        conversions.select(
            ATTRIBUTED_USER_ID,
            "event_id",
            "is_conversion",
            "revenue",
            _assign_half_windows(lookback, tail_serves=0),
        ),
        touches.groupBy(*_HALF_WINDOW_KEYS, "channel", "era").agg(
            F.min("place").alias("nearest")
        ),
        _HALF_WINDOW_KEYS,
        "left",
        also=F.col("nearest") <= F.col("place"),
    )
    return touches.unionByName(probes.drop("nearest"), allowMissingColumns=True)


def _assign_half_windows(block_length: timedelta, tail_serves: int) -> Column:
    """Explode a step into head and tail rows, each with ``block``, ``is_tail`` and the sort key ``place``.

    A touch counts toward conversions with an equal or greater ``place`` in the same half-window.
    ``tail_serves`` is the tail row's block offset: 1 for a touch, whose tail row applies to
    conversions in the next block, and 0 for a conversion, which stays in its own block.
    """
    block = to_bucket_index(block_length, "time")
    offset = to_bucket_index(MICROSECOND, "time") % (block_length // MICROSECOND)
    head = F.struct(
        block.alias("block"), F.lit(False).alias("is_tail"), offset.alias("place")
    )
    tail = F.struct(
        (block + tail_serves).alias("block"),
        F.lit(True).alias("is_tail"),
        (-offset).alias("place"),
    )
    return F.inline(F.array(head, tail))
