"""Option expiry calculations. Times are in epoch seconds and durations are in minutes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import floor_div, floor_to
from wickwork.functions.times import HOUR, MINUTE


@dataclass(frozen=True)
class SlotGrid:
    """A schedule of ``count`` expiries, ``step`` seconds apart, starting with the first over ``notice`` seconds away."""

    step: int
    notice: int
    count: int

    def expiry(self, now: Column, slot: Column | int) -> Column:
        """Return the expiry time for a zero-based slot index."""
        return floor_to(now + self.notice, self.step) + (slot + 1) * self.step

    def nearest_slot(self, now: Column, target: Column) -> Column:
        """Return the index of the slot closest to ``target``, choosing the earlier slot on a tie."""
        slot = floor_div(target - self.expiry(now, 0) + (self.step - 1) // 2, self.step)
        return (
            F.when(slot < 0, 0).when(slot >= self.count, self.count - 1).otherwise(slot)
        )


# Expiry schedules for turbo and binary options.
TURBO_SLOTS = SlotGrid(step=60, notice=30, count=5)
BINARY_SLOTS = SlotGrid(step=900, notice=300, count=50)

# Lead times for digital spot contracts and strike lists.
_SPOT_LEAD_SECONDS = 90
_STRIKE_LIST_LEAD_SECONDS = 10


def spot_expiry(now: Column, duration: Column) -> Column:
    """Return the first expiry whose minute of the hour is a multiple of ``duration``.

    The earliest candidate is ``now`` plus 90 seconds, truncated to the minute.
    """
    step = duration.cast("bigint") * MINUTE
    earliest = floor_to(now + _SPOT_LEAD_SECONDS, MINUTE)
    hour_start = floor_to(earliest, HOUR)
    return F.least(earliest + F.pmod(hour_start - earliest, step), hour_start + HOUR)


def strike_list_expiry(now: Column, duration: Column) -> Column:
    """Return the next ``duration`` boundary, measured from the start of the hour, at least 10 seconds away."""
    step = duration.cast("bigint") * MINUTE
    hour_start = floor_to(now, HOUR)
    next_expiry = hour_start + floor_to(now - hour_start, step) + step
    return F.when(
        next_expiry - now < _STRIKE_LIST_LEAD_SECONDS, next_expiry + step
    ).otherwise(next_expiry)
