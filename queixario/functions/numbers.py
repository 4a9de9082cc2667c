"""Parsers for Brazilian-formatted numbers, and exact rate and mean calculations.

Parsers return null for blank, malformed or overflowing input, regardless of the session's ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate, trim, when
from pyspark.sql.types import DecimalType

INDEX_TYPE = DecimalType(10, 2)
MEAN_INDEX_TYPE = DecimalType(11, 2)
GRADE_TYPE = DecimalType(10, 6)
MEAN_GRADE_TYPE = DecimalType(7, 2)
RATE_TYPE = DecimalType(27, 2)

# A plain cast would also accept tabs, control characters and exponents.
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"


def read_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; '1.234' and '12,5' return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def read_count(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_index(text: Column) -> Column:
    """Parse a complaint index such as '1.234,56': dots are ignored and the comma is the decimal separator."""
    return _parse_dot_decimal(translate(trim(text), ",.", "."), INDEX_TYPE)


def read_grade(text: Column) -> Column:
    """Parse a grade or duration with no thousands separator, such as '3,14' or '3.14'."""
    return _parse_dot_decimal(translate(trim(text), ",", "."), GRADE_TYPE)


def _parse_dot_decimal(text: Column, result: DecimalType) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(result))


def rounded_ratio(
    numerator: Column, denominator: Column, result: DecimalType
) -> Column:
    """Return the quotient rounded half up, or null if the integer denominator is not positive.

    Decimal division already rounds, and double rounding can turn 0.00499... into 0.01.
    To avoid this, first truncate the quotient to one digit beyond the target scale, which is exact.
    """
    dividend = numerator.cast(DecimalType(32, 6))
    divisor = denominator.cast(DecimalType(19, 0))
    remainder = dividend % (divisor * lit(Decimal(1).scaleb(-result.scale - 1)))
    return when(denominator > 0, ((dividend - remainder) / divisor).cast(result))


def per_million(
    count: Column, clients: Column, result: DecimalType = RATE_TYPE
) -> Column:
    """Compute complaints per million clients."""
    return rounded_ratio(count.cast(DecimalType(19, 0)) * 1_000_000, clients, result)


def rounded_mean(values: Column | str, result: DecimalType) -> Column:
    """Aggregate function: return the mean of decimal values, rounded half up without double rounding."""
    return rounded_ratio(F.sum(values), F.count(values), result)


def total(counts: Column | str) -> Column:
    """Aggregate function: sum counts, returning null on 64-bit overflow, as `read_count` does."""
    return decimal_sum(counts).try_cast("bigint")


def decimal_sum(counts: Column | str) -> Column:
    """Aggregate function: sum counts as decimals to avoid overflow regardless of summation order."""
    return F.sum(
        (col(counts) if isinstance(counts, str) else counts).cast(DecimalType(28, 0))
    )
