"""Arithmetic on prices and amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for any other string."""
    return F.when(
        text.rlike(rf"\A{DECIMAL_NUMBER_PATTERN}\z"),
        finite_or_null(text.try_cast("double")),
    )


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``, which must be positive."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide ``value`` by a positive ``divisor`` without converting to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def to_cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero. Integer sums do not depend on row order."""
    return F.round(amount * 100).try_cast("bigint")


def profit_percent(ask: Column | str) -> Column:
    """Return the percentage profit on a contract that costs ``ask`` and pays 100, or null for an invalid ask."""
    ask = finite_or_null(ask)
    return F.try_divide((100 - ask) * 100, ask)


def huber_loss(error: Column) -> Column:
    """Compute the Huber loss with delta 1: quadratic for small errors and linear for large ones."""
    abs_error = F.abs(error)
    return F.when(abs_error <= 1, abs_error * abs_error / 2).otherwise(abs_error - 0.5)
