"""Aggregation and comparison helpers that give reports consistent types and null handling."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(18, 2)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def as_total(amount: Column | str) -> Column:
    """Cast an amount to a decimal type wide enough for totals, replacing null with 0."""
    return zero_if_null(amount).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no rows."""
    return as_total(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def as_struct(columns: Sequence[str]) -> Column:
    """Combine columns into a struct, allowing null-safe comparison of their values."""
    return F.struct(*columns)
