"""Test attribution models against reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise, takewhile

import numpy as np
import pytest

from tallyloom.plans.attribution import queries, rules
from tallyloom.plans.attribution.duckdb_sql import CONVERSIONS, TOUCHES
from tallyloom.plans.attribution.journeys import journey_steps
from tallyloom.plans.attribution.learned import fit_channel_weights
from tallyloom.plans.attribution.markov import compute_removal_effects
from tallyloom.sources.raw import read_source
from tests.support import build_raw_df, to_sorted_rows, run_sql

START, WON, LOST = object(), object(), object()


def build_events_df(spark, *steps: tuple[str, float, str]):
    """Build synthetic events from (device, day, action) tuples, where action is ``signup`` or a landing channel."""
    rows = [
        {
            "event_id": event_id,
            "domain_userid": device,
            "derived_tstamp": datetime(2020, 1, 1) + timedelta(days=day),
            "event_name": "signup" if action == "signup" else "page_view",
            "marketing_medium": action,
        }
        for event_id, (device, day, action) in enumerate(steps)
    ]
    return build_raw_df(spark, "web_events", rows)


def get_channel_histories(source_dir: str, key_column: str) -> list[list]:
    """Return the ordered channel history for each key, with None marking a conversion."""
    steps_sql = f"""SELECT {key_column}, touched_at, false AS converts, touch_event_id, touch_channel FROM ({TOUCHES}) UNION ALL
                SELECT {key_column}, converted_at, true, conversion_event_id, NULL FROM ({CONVERSIONS})"""
    histories = defaultdict(list)
    for key, *_, channel in to_sorted_rows(run_sql(source_dir, steps_sql)):
        histories[key].append(channel)
    return list(histories.values())


def compute_reference_removal_effects(source_dir: str) -> list[tuple]:
    """Compute each channel's removal effect by fixed-point iteration on the Markov chain without that channel."""
    transition_counts = Counter()
    for history in get_channel_histories(source_dir, "attributed_user_id"):
        journey = []
        for step in [*history, LOST]:
            if isinstance(step, str):
                journey.append(step)
            elif journey:
                transition_counts.update(pairwise([START, *journey, step or WON]))
                journey = []
    outgoing_counts = Counter()
    for (source, _), count in transition_counts.items():
        outgoing_counts[source] += count

    def compute_conversion_probability(removed_channel) -> float:
        probs, next_probs = None, Counter()
        while next_probs != probs:
            probs = next_probs
            next_probs = Counter({WON: 1.0})
            for (source, target), count in transition_counts.items():
                if source != removed_channel:
                    next_probs[source] += (
                        probs[target] * count / outgoing_counts[source]
                    )
        return probs[START]

    baseline = compute_conversion_probability(None)
    removal_probs = {
        channel: compute_conversion_probability(channel)
        for channel in sorted(outgoing_counts.keys() - {START})
    }
    return [
        pytest.approx((channel, baseline, prob, 1 - prob / baseline), abs=1e-8)
        for channel, prob in removal_probs.items()
    ]


def test_removal_effects(spark, source_dir):
    assert to_sorted_rows(
        queries.markov_attribution(spark, source_dir)
    ) == compute_reference_removal_effects(source_dir)


@pytest.mark.parametrize("tile_channels", [2, 5])
def test_removal_effects_are_independent_of_tile_size(
    spark, awkward_dir, tile_channels
):
    steps = journey_steps(read_source(spark, awkward_dir, "web_events"))
    assert to_sorted_rows(
        compute_removal_effects(steps, tile_channels)
    ) == compute_reference_removal_effects(awkward_dir)


def test_removal_effects_match_numpy_for_thousands_of_connected_channels(spark):
    num_channels = 2_000
    rng = np.random.default_rng(0)
    journeys = [
        [*rng.integers(num_channels, size=10), *[num_channels] * (rng.random() < 0.3)]
        for _ in range(4_000)
    ]
    transition_counts = np.zeros((num_channels, num_channels + 1))
    visits = np.bincount(np.concatenate(journeys))[:num_channels]
    np.add.at(
        transition_counts,
        tuple(zip(*[pair for journey in journeys for pair in pairwise(journey)])),
        1,
    )
    transition_matrix = transition_counts / visits[:, None]
    start_states = [journey[0] for journey in journeys]

    names = [*map(str, range(num_channels)), "signup"]
    actions = [
        (f"d{user}", day, names[step])
        for user, steps in enumerate(journeys)
        for day, step in enumerate(steps)
    ]
    effects = compute_removal_effects(
        journey_steps(build_events_df(spark, *actions), "signup")
    )
    actual = dict(to_sorted_rows(effects, "channel", "probability_without"))
    assert len(actual) == num_channels
    removed_channels = np.arange(0, num_channels, 125)
    probs = np.zeros((num_channels, 16))
    for _ in range(300):
        probs = (
            transition_matrix[:, :num_channels] @ probs
            + transition_matrix[:, num_channels:]
        )
        probs[removed_channels, range(16)] = 0
    assert [actual[names[channel]] for channel in removed_channels] == pytest.approx(
        probs[start_states].mean(axis=0), abs=1e-9
    )


def test_removal_effects_with_hundreds_of_channels(spark):
    touches = [(f"d{i}", 0, f"channel-{i}") for i in range(700)]
    steps = journey_steps(
        build_events_df(spark, *touches, ("d0", 1, "signup"), ("d99", 1, "signup")),
        "signup",
    )
    effects = to_sorted_rows(
        compute_removal_effects(steps), "channel", "removal_effect"
    )
    assert len(effects) == 700
    assert [row for row in effects if row[1]] == [
        ("channel-0", 0.5),
        ("channel-99", 0.5),
    ]


def test_effects_and_weights_are_null_without_conversions(spark):
    events = build_events_df(spark, ("a", 0, "ad"))
    assert to_sorted_rows(compute_removal_effects(journey_steps(events))) == [
        ("ad", 0.0, 0.0, None)
    ]
    assert to_sorted_rows(fit_channel_weights(events)) == [("ad", 1, 0, None, None)]


def test_learned_weights_minimise_regularised_loss(spark, source_dir):
    examples = [
        (list(takewhile(lambda step: step is not None, history)), None in history)
        for history in get_channel_histories(source_dir, "domain_userid")
        if history[0] is not None
    ]
    channels = sorted({channel for touches, _ in examples for channel in touches})
    features = np.array(
        [
            [*(channel in touches for channel in channels), True]
            for touches, _ in examples
        ],
        float,
    )
    labels = np.array([converted for _, converted in examples], float)

    weights, penalty = np.zeros(len(channels) + 1), np.diag(
        [1.0] * len(channels) + [0.0]
    )
    for _ in range(30 if examples else 0):
        predicted = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * predicted * (1 - predicted)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + penalty @ weights
        )

    expected = [
        pytest.approx(
            (
                channel,
                features[:, i].sum(),
                features[:, i] @ labels,
                weights[i],
                weights[-1],
            ),
            abs=1e-3,
        )
        for i, channel in enumerate(channels)
    ]
    assert (
        to_sorted_rows(queries.learned_channel_weights(spark, source_dir)) == expected
    )


def test_credits_respect_lookback_and_half_life(spark):
    touches = [
        ("a", 7.999, "old"),
        ("a", 8, "ad"),
        ("a", 9, "mail"),
        ("a", 10, "ad"),
        ("a", 10.001, "late"),
    ]
    steps = journey_steps(
        build_events_df(spark, ("a", 10, "signup"), ("b", 10, "signup"), *touches),
        "signup",
    )
    credits = rules.compute_channel_credits(
        steps, lookback=timedelta(days=2), half_life=timedelta(days=1)
    )
    assert to_sorted_rows(credits, "channel", "touches", *rules.MODELS) == [
        pytest.approx(("ad", 2, 1, 1, 2 / 3, 5 / 7)),
        pytest.approx(("mail", 1, 0, 0, 1 / 3, 2 / 7)),
        ("unattributed", 0, 1, 1, 1, 1),
    ]
    with pytest.raises(ValueError, match="positive"):
        rules.compute_channel_credits(steps, half_life=timedelta(0))


@pytest.mark.parametrize(
    "lookback", [timedelta(days=30), timedelta(days=36_500), timedelta.max]
)
def test_one_minute_half_life_works_with_any_lookback(spark, lookback):
    # Last touches fall on every minute of a ten-hour range, so some touch pairs cross a decay era boundary.
    minute_offsets = [(-9_000, "old"), (-1, "mail"), (0, "ad"), (20_000, "signup")]
    actions = [
        (f"d{user}", (user + offset) / 1_440, action)
        for user in range(600)
        for offset, action in minute_offsets
    ]
    steps = journey_steps(build_events_df(spark, *actions), "signup")
    credits = rules.compute_channel_credits(
        steps, lookback, half_life=timedelta(minutes=1)
    )
    expected = [("ad", 1 / 3, 2 / 3), ("mail", 1 / 3, 1 / 3), ("old", 1 / 3, 0)]
    assert to_sorted_rows(credits, "channel", "linear", "time_decay") == list(
        map(pytest.approx, sorted(expected * 600))
    )


def test_credits_scale_to_billions_of_touch_conversion_pairs_per_user(spark):
    steps = spark.range(100_000).selectExpr(
        "'shared' AS attributed_user_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2020-01-01') AS time",
        "id AS event_id",
        "id % 2 = 1 AS is_conversion",
        "IF(id % 2 = 0, 'ad', NULL) AS channel",
        "0D AS revenue",
    )
    credits = rules.select_model_credits(rules.compute_channel_credits(steps), "linear")
    assert to_sorted_rows(credits.selectExpr("sum(touches)", "sum(credit)")) == [
        (50_000 * 50_001 // 2, 50_000.0)
    ]
