"""Column expressions that parse raw text into typed values.

All parsing stays inside Spark's JVM expressions (regex gate plus
``try_cast``), so it is code-generated and never raises on dirty input: a
value that does not fit becomes NULL and ``fits`` tells a NULL that came in
from a NULL that came out of a failed parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schemas import INTEGER, MONEY, TIMESTAMP

# Accepted timestamp text: date and time separated by a space or a 'T'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# Accepted number text: optional sign, digits with an optional dot-fraction.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

_WIDE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(_col(c))


def parse_timestamp(c: Column | str) -> Column:
    """`YYYY-MM-DD HH:MM:SS` (or with `T`) on a real calendar date, else NULL."""
    text = strip_spaces(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(T.TimestampNTZType()))


def parse_integer(c: Column | str) -> Column:
    """Any decimal number, rounded half away from zero to an int, else NULL."""
    text = strip_spaces(c)
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.round(text.try_cast(_WIDE_DECIMAL), 0).try_cast(T.IntegerType()),
    )


def parse_money(c: Column | str) -> Column:
    """Dot-decimal rounded half away from zero to cents; at most 8 integer digits."""
    text = strip_spaces(c)
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.round(text.try_cast(_WIDE_DECIMAL), 2).try_cast(T.DecimalType(10, 2)),
    )


_PARSERS = {TIMESTAMP: parse_timestamp, INTEGER: parse_integer, MONEY: parse_money}
TARGET_TYPES = {
    TIMESTAMP: T.TimestampNTZType(),
    INTEGER: T.IntegerType(),
    MONEY: T.DecimalType(10, 2),
}


def parse_as(kind: str, c: Column | str, current_type: T.DataType | None = None) -> Column:
    """Parse text of the given kind; a column that is already typed is cast through."""
    if current_type is not None and not isinstance(current_type, T.StringType):
        return _col(c).cast(TARGET_TYPES[kind])
    return _PARSERS[kind](c)


def fits(raw: Column | str, parsed: Column) -> Column:
    """True when the raw value is NULL or parsed successfully."""
    return _col(raw).isNull() | parsed.isNotNull()
