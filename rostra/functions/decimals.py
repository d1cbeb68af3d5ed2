"""Exact decimal arithmetic. Ties round away from zero, and overflow fails the job."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(22, 2)

_PLAIN_DECIMAL_PATTERN = r"\A *+-?[0-9]++(\.[0-9]++)? *+\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_amounts(value: Column | str) -> Column:
    """Return the exact sum of hours or costs."""
    return F.sum(value).cast(TOTAL_TYPE)


def total_or_zero(value: Column | str) -> Column:
    """Cast hours or a cost to ``TOTAL_TYPE``, replacing nulls (e.g. from an outer join) with 0."""
    return coalesce(_to_column(value), lit(0)).cast(TOTAL_TYPE)


def count_or_zero(value: Column | str) -> Column:
    """Cast a count to long, replacing nulls (e.g. from an outer join) with 0."""
    return coalesce(_to_column(value), lit(0)).cast("long")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide_to_hundredths(numerator: Column, denominator: Column) -> Column:
    """Divide by a positive denominator, rounding once to two decimal places.

    Spark's decimal division already rounds to its own scale, so rounding the result again can be
    off by 0.01. Integer division is exact and avoids this double rounding.
    """
    adjusted_numerator = F.abs(numerator) * 100 + denominator * lit(Decimal("0.5"))
    hundredths = call_function("div", adjusted_numerator, denominator)
    return when(numerator < 0, -hundredths).otherwise(hundredths) * lit(Decimal("0.01"))


def is_plain_decimal(text: Column | str) -> Column:
    """Check that text is ASCII digits with an optional minus, fraction and surrounding spaces."""
    return _to_column(text).rlike(_PLAIN_DECIMAL_PATTERN)


def parse_decimal(text: Column | str, as_type: DecimalType) -> Column:
    """Parse and round user-entered text. Return null if it is not a plain decimal or overflows."""
    return when(is_plain_decimal(text), _to_column(text).try_cast(as_type))


def parse_decimal_clamped(text: Column | str, as_type: DecimalType) -> Column:
    """Like :func:`parse_decimal`, but clamp overflowing values to the range of ``as_type``."""
    max_value = Decimal(10**as_type.precision - 1).scaleb(-as_type.scale)
    bound = when(_to_column(text).contains("-"), lit(-max_value)).otherwise(
        lit(max_value)
    )
    return when(
        is_plain_decimal(text), coalesce(_to_column(text).try_cast(as_type), bound)
    )
