"""Test identity resolution against a reference implementation that merges sets one login at a time."""

from tallyloom.plans.identity.queries import identity_graph
from tests.support import assert_same_rows, to_sorted_rows, run_sql, settings


def test_identities_match_connected_components_of_logins(spark, source_dir):
    logins_sql = "SELECT DISTINCT domain_userid, user_id FROM web_events WHERE domain_userid IS NOT NULL"
    components = {}
    for device, user in to_sorted_rows(run_sql(source_dir, logins_sql)):
        nodes = [("device", device)] + ([] if user is None else [("user", user)])
        merged = frozenset(nodes).union(*[components.get(node, ()) for node in nodes])
        components.update(dict.fromkeys(merged, merged))

    actual = to_sorted_rows(identity_graph(spark, source_dir))
    identity_by_component = {}
    assert [row[0] for row in actual] == sorted(
        node_id for node_type, node_id in components if node_type == "device"
    )
    for device, identity, device_count, user_count in actual:
        component = components["device", device]
        users = {node_id for node_type, node_id in component if node_type == "user"}
        assert (device_count, user_count) == (len(component) - len(users), len(users))
        assert identity in (users or {None})
        assert identity_by_component.setdefault(component, identity) == identity


def test_identity_ids_are_independent_of_partitioning(spark, awkward_dir):
    expected = identity_graph(spark, awkward_dir).toArrow()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(identity_graph(spark, awkward_dir), expected)
