"""Parsers for period labels such as '1º', and calendar arithmetic on the `ano` and `trimestre` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    regexp_substr,
    substring,
    when,
)

QUARTER = ("ano", "trimestre")
SEMESTER_COLUMNS = ("ano", "semestre")

_QUARTER_NUMBERS = (1, 2, 3, 4)


def leading_digit(label: Column) -> Column:
    """Parse the period from the first character of an API label; null if it is not an ASCII digit."""
    first_char = substring(label, 1, 1)
    return when(first_char.between("0", "9"), first_char.try_cast("int"))


def first_number(label: Column) -> Column:
    """Parse the period from the first run of ASCII digits in a file label; null if absent or on 32-bit overflow."""
    return regexp_substr(label, lit("[0-9]+")).try_cast("int")


def is_calendar_quarter() -> Column:
    return isnotnull("ano") & col("trimestre").isin(*_QUARTER_NUMBERS)


def to_quarter_index(quarter: str = "trimestre") -> Column:
    """Return a sequential quarter index counted from the start of year 0, or null for an invalid quarter."""
    return when(
        col(quarter).isin(*_QUARTER_NUMBERS),
        col("ano").cast("bigint") * 4 + col(quarter) - 1,
    )


def year_from_quarter_index(quarter_index: Column) -> Column:
    return floor(quarter_index / 4).try_cast("int")


def quarter_from_quarter_index(quarter_index: Column) -> Column:
    return (pmod(quarter_index, 4) + 1).cast("int")
