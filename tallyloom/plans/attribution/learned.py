"""Attribution weights learned by logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import is_true, null_to_zero
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordered import order_within_keys, position
from tallyloom.plans.web.events import (
    DEVICE_ID,
    TRANSACTION,
    has_device,
    is_landing,
    landing_channel,
    has_event_name,
)
from tallyloom.sources.local import create_local_df
from tallyloom.sources.scratch import materialize


def fit_channel_weights(
    events: DataFrame, conversion_event: str = TRANSACTION, l2_penalty: float = 1.0
) -> DataFrame:
    """Estimate how much a touch from each channel adds to a device's log odds of converting.

    The fit minimizes the summed log loss plus ``l2_penalty`` times half the sum of squared weights.
    The weights are null if all devices have the same label. Channels are indexed with a join, so
    the model holds one coefficient per channel and no channel names.
    """
    touches = materialize(_label_touches(events, conversion_event), "labelled_touches")
    channel_counts = touches.groupBy("channel").agg(
        F.count("*").alias("devices"), F.sum("label").alias("converted")
    )
    channels = materialize(
        order_within_keys(channel_counts, [], ["channel"])
        .extend(feature=position())
        .rows(),
        "channels",
    )

    # Collapse identical examples into one weighted row so each training iteration scans little data.
    patterns = (
        join_lookup(touches, channels.select("channel", "feature"), "channel")
        .groupBy(DEVICE_ID, "label")
        .agg(F.sort_array(F.collect_list(F.col("feature") - 1)).alias("touched"))
        .groupBy("touched", "label")
        .agg(F.count("*").alias("devices"))
    )
    patterns = materialize(patterns, "touch_patterns")
    num_devices, num_converted = patterns.agg(
        F.sum("devices"), null_to_zero(F.sum(F.col("devices") * F.col("label")))
    ).first()
    if num_converted in (0, num_devices):
        null_coefficients = {
            name: F.lit(None).cast("double") for name in ("weight", "intercept")
        }
        return channels.drop("feature").withColumns(null_coefficients)

    training_df = patterns.withColumn(
        "features", _encode_multi_hot("touched", channels.count())
    )
    # Spark minimizes the mean loss, so the penalty is divided by the number of examples as well.
    model = LogisticRegression(
        weightCol="devices",
        regParam=l2_penalty / num_devices,
        standardization=False,
        tol=1e-7,
        maxIter=1_000,
    ).fit(training_df)
    weights = enumerate(model.coefficients.toArray().tolist(), start=1)
    weights_df = create_local_df(
        events.sparkSession, weights, "feature bigint, weight double"
    )
    return (
        join_lookup(channels, weights_df, "feature")
        .drop("feature")
        .withColumn("intercept", F.lit(model.intercept))
    )


def _encode_multi_hot(indices_col: str, size: int) -> Column:
    """Build a sparse multi-hot vector. Parsing it from JSON is the only way to avoid a Python UDF."""
    ones = F.array_repeat(F.lit(1.0), F.size(indices_col))
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": F.col(indices_col),
        "values": ones,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _label_touches(events: DataFrame, conversion_event: str) -> DataFrame:
    """Return one row per device and touch ``channel``, with the device's conversion ``label``.

    Touches after a device's first conversion cannot have caused it and are excluded.
    """
    first_touches = (
        events.filter(is_landing() & has_device())
        .groupBy(DEVICE_ID, landing_channel().alias("channel"))
        .agg(F.min("derived_tstamp").alias("touched_at"))
    )
    first_conversions = (
        events.filter(has_event_name(conversion_event))
        .groupBy(DEVICE_ID)
        .agg(F.min("derived_tstamp").alias("converted_at"))
    )
    return (
        join_lookup(first_touches, first_conversions, DEVICE_ID)
        .filter(~is_true(F.col("touched_at") > F.col("converted_at")))
        .select(
            DEVICE_ID,
            "channel",
            F.col("converted_at").isNotNull().cast("int").alias("label"),
        )
    )
