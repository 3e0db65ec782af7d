"""Numeric parsing and arithmetic helpers that return null instead of raising errors."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    try_divide,
    when,
)

from tallyloom.functions import ColumnOrName, as_column, quoted

MONEY = "decimal(24,2)"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def all_finite(column_names: Sequence[str]) -> Column:
    """Build a predicate that all given columns are finite, in a form that supports predicate pushdown."""
    predicates = (
        f"{name} > double('-inf') AND {name} < double('inf')"
        for name in map(quoted, column_names)
    )
    return expr(" AND ".join(predicates))


def safe_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    default: float | None = None,
    digits: int | None = None,
) -> Column:
    """Divide as doubles, returning `default` if the denominator is 0 or either operand is null."""
    ratio = try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    if default is not None:
        ratio = coalesce(ratio, lit(float(default)))
    return ratio if digits is None else F.round(ratio, digits)


def total(value: ColumnOrName, data_type: str = "double") -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)


def exact_mean(value: ColumnOrName) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so row order cannot affect ties."""
    return safe_ratio(F.sum(value), count(value))


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a digits-only string as an integer; return null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName, data_type: str = MONEY) -> Column:
    """Parse digits with an optional minus sign and fractional part; return null on invalid input or overflow."""
    return regexp_extract(text, r"^-?[0-9]+(?:\.[0-9]+)?\z", 0).try_cast(data_type)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation as a double; return null otherwise."""
    text = as_column(text)
    return when(
        text.rlike(r"^[-+.eE0-9\s]+\z"), finite_or_null(text.try_cast("double"))
    )


def _strip_currency_formatting(text: ColumnOrName) -> Column:
    return replace(replace(text, lit("$")), lit(","))


def parse_price(text: ColumnOrName, data_type: str = "decimal(28,6)") -> Column:
    """Parse a formatted price such as `$1,250.00`; return null on invalid input or overflow."""
    return parse_decimal(_strip_currency_formatting(text), data_type)


def parse_amount(text: ColumnOrName, data_type: str = MONEY) -> Column:
    """Parse an amount in accounting format, ignoring surrounding spaces and treating `(1,234)` as negative."""
    cleaned = _strip_currency_formatting(trim(text))
    signed = when(
        as_column(text).contains("("), regexp_replace(cleaned, r"^\((.*)\)\z", "-$1")
    ).otherwise(cleaned)
    return parse_decimal(signed, data_type)


def label_by_threshold(
    value: ColumnOrName,
    threshold: float,
    labels: tuple[str, str] = ("negative", "positive"),
) -> Column:
    """Return `labels[1]` at or above the threshold, `labels[0]` below it, and null for null input."""
    value = as_column(value)
    return when(value >= threshold, labels[1]).when(value < threshold, labels[0])


def interpolate(value: ColumnOrName, points: Sequence[tuple[float, float]]) -> Column:
    """Linearly interpolate between `points`, which must be sorted by x. Out-of-range inputs are clamped."""
    value = as_column(value)
    piecewise_expr = when(value <= points[0][0], points[0][1])
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        piecewise_expr = piecewise_expr.when(
            value < x1, y0 + (value - x0) * ((y1 - y0) / (x1 - x0))
        )
    return piecewise_expr.when(value.isNotNull(), points[-1][1])


def polynomial(value: Column, coefficients: Sequence[float | Column]) -> Column:
    """Evaluate a polynomial at `value` using Horner's method. Coefficients start with the constant term."""
    result = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * value + coefficient
    return result
