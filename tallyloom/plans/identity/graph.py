"""Identity graph: the connected components of devices and users linked by logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import null_to_zero
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.web.events import DEVICE_ID, has_device
from tallyloom.sources.scratch import materialize


def resolve_identities(events: DataFrame) -> DataFrame:
    """Return each device's ``identity_id`` (a member's user ID) and that identity's device and user counts.

    Each device is represented by its minimum user ID, with edges from that user to the device's
    other users. Most devices have a single user and link no others, which keeps the graph small.
    """
    logins = materialize(
        events.filter(has_device()).select(DEVICE_ID, "user_id").distinct(), "logins"
    )
    device_nodes = logins.groupBy(DEVICE_ID).agg(F.min("user_id").alias("node"))
    components = connected_components(
        join_lookup(logins, device_nodes, DEVICE_ID).select("node", "user_id")
    )

    user_nodes = logins.select(F.col("user_id").alias("node")).dropna().distinct()
    members = join_lookup(
        device_nodes.unionByName(user_nodes, allowMissingColumns=True),
        components,
        "node",
    )
    members = materialize(
        members.select(DEVICE_ID, F.coalesce("component", "node").alias("identity_id")),
        "members",
    )
    identity_sizes = members.groupBy("identity_id").agg(
        F.count(DEVICE_ID).alias("devices"), F.count_if(~has_device()).alias("users")
    )
    return join_lookup(
        members.filter(has_device()), identity_sizes, "identity_id"
    ).select(
        DEVICE_ID,
        "identity_id",
        F.coalesce("devices", F.lit(1)).alias("identity_devices"),
        null_to_zero("users").alias("identity_users"),
    )
