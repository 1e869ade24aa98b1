"""Business-hours arithmetic without a calendar table join.

A slot is one working hour, Monday to Friday. Slots are indexed consecutively from a fixed origin,
so the working time in an interval is the difference between two slot indices. This takes constant
time for any interval and needs neither a shuffle nor a calendar table covering the date range.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.clock import (
    DAY,
    HOUR,
    truncate_to_date,
    to_bucket_index,
    from_bucket_index,
)
from tallyloom.functions.columns import ColumnLike, as_column, div, null_to_zero

WORKDAYS_PER_WEEK = 5

_HOURS_PER_WEEK = 7 * 24


@dataclass(frozen=True)
class WorkingHours:
    """Daily working hours, from ``open_hour`` (inclusive) to ``close_hour`` (exclusive).

    An interval includes the slots of both its start and end hours, so Monday 10:59 to 11:01
    counts as two. A reversed interval counts as zero. Counts are null if either endpoint is null.
    """

    open_hour: int = 9
    close_hour: int = 18

    def __post_init__(self) -> None:
        if not 0 <= self.open_hour < self.close_hour <= 24:
            raise ValueError(
                f"not a working day: {self.open_hour} to {self.close_hour}"
            )

    @property
    def slots_per_day(self) -> int:
        """The length of the working day in hours."""
        return self.close_hour - self.open_hour

    def is_open(self, timestamp: ColumnLike) -> Column:
        """Return whether ``timestamp`` falls within working hours."""
        is_workday = F.weekday(truncate_to_date(timestamp)) < WORKDAYS_PER_WEEK
        return is_workday & F.hour(timestamp).between(
            self.open_hour, self.close_hour - 1
        )

    def first_slot(self, timestamp: ColumnLike) -> Column:
        """Return the index of the first slot at or after the hour of ``timestamp``."""
        return self._slots_before(to_bucket_index(HOUR, timestamp))

    def slot_after(self, timestamp: ColumnLike) -> Column:
        """Return the index of the first slot after the hour of ``timestamp``."""
        return self._slots_before(to_bucket_index(HOUR, timestamp) + 1)

    def slot_start(self, slot: Column) -> Column:
        """Return the start timestamp for a slot index."""
        return from_bucket_index(
            HOUR,
            _workday_to_day_index(self._workday(slot)) * 24
            + self.open_hour
            + slot % self.slots_per_day,
        )

    def roll_forward(self, timestamp: ColumnLike) -> Column:
        """Return ``timestamp`` truncated to the hour if within working hours, else the next opening time."""
        return self.slot_start(self.first_slot(timestamp))

    def hours_between(self, start: ColumnLike, end: ColumnLike) -> Column:
        """Count the slots from ``start`` through ``end``."""
        return self.hours_in(self.first_slot(start), self.slot_after(end))

    def hours_to_rolled(self, start: ColumnLike, end: ColumnLike) -> Column:
        """Count the slots from ``start`` through ``roll_forward(end)``."""
        return self.hours_in(self.first_slot(start), self.first_slot(end) + 1)

    def days_between(self, start: ColumnLike, end: ColumnLike) -> Column:
        """Count the workdays with at least one slot from ``start`` through ``end``."""
        return self.days_in(self.first_slot(start), self.slot_after(end))

    def hours_in(self, start_slot: Column, end_slot: Column) -> Column:
        """Count the slots in the range ``[start_slot, end_slot)``."""
        return _zero_unless(start_slot < end_slot, end_slot - start_slot)

    def days_in(self, start_slot: Column, end_slot: Column) -> Column:
        """Count the workdays with at least one slot in the range ``[start_slot, end_slot)``."""
        return _zero_unless(
            start_slot < end_slot,
            self._workday(end_slot - 1) - self._workday(start_slot) + 1,
        )

    def holiday_slot(self, holiday_date: ColumnLike) -> Column:
        """Return the index of the first slot on ``holiday_date``, or null if it falls on a weekend."""
        return F.when(
            F.weekday(holiday_date) < WORKDAYS_PER_WEEK,
            self.first_slot(as_column(holiday_date).cast("timestamp_ntz")),
        )

    def without_holidays(self, slot: Column, holidays: ColumnLike) -> Column:
        """Reindex ``slot`` to exclude ``holidays``, an array of distinct :meth:`holiday_slot` values.

        A slot that falls on a holiday maps to the index of the next working slot.
        """

        def add_holiday_slots(acc: Column, holiday_start: Column) -> Column:
            return acc + F.least(
                F.greatest(slot - holiday_start, F.lit(0)), F.lit(self.slots_per_day)
            )

        return slot - null_to_zero(
            F.aggregate(holidays, F.lit(0).cast("long"), add_holiday_slots)
        )

    def between(self, unit: str, start: ColumnLike, end: ColumnLike) -> Column:
        """Return the working time from ``start`` through ``end`` in ``unit`` (``hour`` or ``day``)."""
        counters = {"hour": self.hours_between, "day": self.days_between}
        if unit not in counters:
            raise ValueError(f"unit must be 'hour' or 'day', not {unit!r}")
        return counters[unit](start, end)

    def slot_starts(self, first_slot: Column, last_slot: Column) -> Column:
        """Return the start timestamps of the slots in ``[first_slot, last_slot]``, or an empty array if none."""
        start_times = F.transform(
            F.sequence(first_slot, last_slot), lambda slot: self.slot_start(slot)
        )
        return F.when(first_slot <= last_slot, start_times).otherwise(F.array())

    def slot_dates(self, first_slot: Column, last_slot: Column) -> Column:
        """Return the distinct dates of the slots in ``[first_slot, last_slot]``, or an empty array if none."""
        workdays = F.sequence(self._workday(first_slot), self._workday(last_slot))
        dates = F.transform(
            workdays,
            lambda workday: truncate_to_date(
                from_bucket_index(DAY, _workday_to_day_index(workday))
            ),
        )
        return F.when(first_slot <= last_slot, dates).otherwise(F.array())

    def _workday(self, slot: Column) -> Column:
        return div(slot, self.slots_per_day)

    def _slots_before(self, hour_index: Column) -> Column:
        slots_per_week = WORKDAYS_PER_WEEK * self.slots_per_day
        slots_today = F.least(
            F.greatest(hour_index % 24 - self.open_hour, F.lit(0)),
            F.lit(self.slots_per_day),
        )
        slots_this_week = F.least(
            div(hour_index % _HOURS_PER_WEEK, 24) * self.slots_per_day + slots_today,
            F.lit(slots_per_week),
        )
        return div(hour_index, _HOURS_PER_WEEK) * slots_per_week + slots_this_week


DEFAULT_WORKING_HOURS = WorkingHours()


def _workday_to_day_index(workday: Column) -> Column:
    """Convert a workday index to a calendar day index."""
    return workday + div(workday, WORKDAYS_PER_WEEK) * (7 - WORKDAYS_PER_WEEK)


def _zero_unless(condition: Column, count: Column) -> Column:
    """Return ``count`` if ``condition`` is true and 0 if it is false, propagating nulls.

    Multiplication preserves nulls and, unlike ``when``, allows subexpression elimination. Without
    that, a few duration columns are enough to generate a method too large for the JVM to compile.
    """
    return count * condition.cast("long")
