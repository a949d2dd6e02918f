"""Numeric helpers for monetary amounts and quantities, which are kept as exact decimals until reporting."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_double(name: str) -> Column:
    """Cast a column to double, preserving its name."""
    return F.col(name).cast("double").alias(name)


def round_price(price: Column | str) -> Column:
    """Round to cents as NumPy does: scale the double, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and differ on values such as 0.545.
    """
    return F.rint(as_column(price).cast("double") * 100) / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def binary_search_count(length: int, predicate: Callable[[Column], Column]) -> Column:
    """Count the indexes in ``range(length)`` that satisfy ``predicate``. Matching indexes must precede all others.

    The binary search includes the predicate only once, so a large literal in it is not duplicated in the query plan.
    """
    steps = F.lit([1 << power for power in reversed(range(length.bit_length()))]).cast(
        "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            (count + step <= length) & predicate(count + step - 1), count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string consists only of digits with an optional sign and decimal point."""
    return text.rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z")


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Return null for anything else, including ``NaN`` and ``1d``."""
    number = text.try_cast("double")
    is_well_formed = text.rlike(rf"\A{PLAIN_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?\z")
    return F.when(is_well_formed & (F.abs(number) < float("inf")), number)
