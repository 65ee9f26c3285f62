"""Numeric expressions that handle nulls, NaN and infinities safely."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all the columns are finite. The result is never null."""
    return reduce(and_, map(is_finite, columns)).eqNullSafe(True)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null if it is invalid or non-finite.

    A plain cast is too lenient: it trims whitespace and accepts ``1d``, ``0x1p3`` and ``inf``.
    """
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.cast("double")))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down. Exact for any long and a positive divisor."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. Exact for any long and a positive divisor."""
    return floor_div(dividend - 1, divisor) + 1
