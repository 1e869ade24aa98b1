"""Test business-time arithmetic against hand-computed cases and brute-force enumeration."""

import random
from datetime import datetime, timedelta

import pytest

from tallyloom.functions.business_time import DEFAULT_WORKING_HOURS, WorkingHours
from tallyloom.functions.clock import HOUR, count_unit_boundaries
from tallyloom.sources.local import create_local_df
from tests.support import to_sorted_rows

INTERVAL_SCHEMA = "start timestamp_ntz, end timestamp_ntz"


def make_january_datetime(day: int, hour: int, minute: int = 0) -> datetime:
    """Return a datetime in January 2024, which starts on a Monday."""
    return datetime(2024, 1, day, hour, minute)


def list_business_hour_slots(
    hours: WorkingHours, start: datetime, end: datetime
) -> list[datetime]:
    first_slot = start.replace(minute=0, second=0, microsecond=0)
    hourly_slots = [
        first_slot + offset * HOUR for offset in range((end - first_slot) // HOUR + 1)
    ]
    return [
        slot
        for slot in hourly_slots
        if slot.weekday() < 5 and hours.open_hour <= slot.hour < hours.close_hour
    ]


def test_intervals_match_hand_computed_values(spark):
    # Start, end, rolled-forward start, business hours, business days, elapsed hours.
    cases = [
        (
            make_january_datetime(1, 7),
            make_january_datetime(1, 17, 59),
            make_january_datetime(1, 9),
            9,
            1,
            10,
        ),
        (
            make_january_datetime(1, 9),
            make_january_datetime(15, 9),
            make_january_datetime(1, 9),
            91,
            11,
            336,
        ),
        (
            make_january_datetime(1, 10, 15),
            make_january_datetime(1, 10, 45),
            make_january_datetime(1, 10),
            1,
            1,
            0,
        ),
        (
            make_january_datetime(1, 10, 59),
            make_january_datetime(1, 11, 1),
            make_january_datetime(1, 10),
            2,
            1,
            1,
        ),
        (
            make_january_datetime(1, 18),
            make_january_datetime(2, 9),
            make_january_datetime(2, 9),
            1,
            1,
            15,
        ),
        (
            make_january_datetime(3, 12),
            make_january_datetime(2, 12),
            make_january_datetime(3, 12),
            0,
            0,
            -24,
        ),
        (
            make_january_datetime(5, 17, 30),
            make_january_datetime(8, 9, 30),
            make_january_datetime(5, 17),
            2,
            2,
            64,
        ),
        (
            make_january_datetime(5, 18),
            make_january_datetime(8, 8, 59),
            make_january_datetime(8, 9),
            0,
            0,
            62,
        ),
        (
            make_january_datetime(6, 12),
            make_january_datetime(7, 12),
            make_january_datetime(8, 9),
            0,
            0,
            24,
        ),
        (
            make_january_datetime(7, 12),
            make_january_datetime(9, 12),
            make_january_datetime(8, 9),
            13,
            2,
            48,
        ),
        (
            make_january_datetime(8, 12),
            None,
            make_january_datetime(8, 12),
            None,
            None,
            None,
        ),
        (None, make_january_datetime(8, 12), None, None, None, None),
    ]
    result_df = create_local_df(
        spark, [case[:2] for case in cases], INTERVAL_SCHEMA
    ).select(
        "*",
        DEFAULT_WORKING_HOURS.roll_forward("start").alias("rolled"),
        DEFAULT_WORKING_HOURS.between("hour", "start", "end").alias("hours"),
        DEFAULT_WORKING_HOURS.between("day", "start", "end").alias("days"),
        count_unit_boundaries(HOUR, "start", "end").alias("elapsed"),
    )
    assert set(to_sorted_rows(result_df)) == set(cases)


@pytest.mark.parametrize(
    "hours",
    [
        DEFAULT_WORKING_HOURS,
        WorkingHours(0, 24),
        WorkingHours(23, 24),
        WorkingHours(0, 3),
    ],
)
def test_arithmetic_matches_brute_force_enumeration(spark, hours):
    rng = random.Random(1)
    base_dates = [
        datetime(1, 2, 1),
        datetime(1969, 12, 25),
        datetime(2020, 3, 1),
        datetime(9999, 10, 1),
    ]
    starts = [
        rng.choice(base_dates) + timedelta(days=rng.uniform(0, 14)) for _ in range(400)
    ]
    intervals = [
        (start, start + timedelta(days=rng.uniform(-1, 2) ** 3)) for start in starts
    ]
    slot_bounds = hours.first_slot("start"), hours.slot_after("end") - 1
    result_df = create_local_df(spark, intervals, INTERVAL_SCHEMA).select(
        "*",
        hours.hours_between("start", "end").alias("hours"),
        hours.days_between("start", "end").alias("days"),
        hours.slot_starts(*slot_bounds).alias("slots"),
        hours.slot_dates(*slot_bounds).alias("dates"),
        hours.roll_forward("start").alias("rolled"),
        hours.is_open("start").alias("open"),
    )
    for start, end, *actual in to_sorted_rows(result_df):
        slots = list_business_hour_slots(hours, start, end)
        dates = sorted({slot.date() for slot in slots})
        rolled_start = list_business_hour_slots(
            hours, start, start + timedelta(days=4)
        )[0]
        assert actual == [
            len(slots),
            len(dates),
            slots,
            dates,
            rolled_start,
            rolled_start <= start,
        ]


def test_weekend_interval_end_rolls_forward_to_monday(spark):
    weekend_df = create_local_df(
        spark,
        [(make_january_datetime(6, 12), make_january_datetime(7, 12))],
        INTERVAL_SCHEMA,
    )
    assert to_sorted_rows(
        weekend_df.select(DEFAULT_WORKING_HOURS.hours_to_rolled("start", "end"))
    ) == [(1,)]


@pytest.mark.parametrize("opening", [(9, 9), (18, 9), (-1, 5), (9, 25)])
def test_rejects_invalid_working_hours(opening):
    with pytest.raises(ValueError, match="not a working day"):
        WorkingHours(*opening)


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="unit"):
        DEFAULT_WORKING_HOURS.between("week", "start", "end")
