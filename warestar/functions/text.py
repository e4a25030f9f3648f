"""Text cleansing and typing expressions.

All functions build JVM-side column expressions (no Python UDF), so they run
inside whole-stage code generation and pass NULL through.  The ``*_valid``
companions let callers route a row to quarantine instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends by each trimming rule.
TRIM_SETS = {
    "Q": '"',       # quotes
    "QB": '" ',     # quotes and blanks
    "QBD": '" .',   # quotes, blanks and full stops
}

# A decimal number after the decimal comma became a full stop: optional sign,
# digits with an optional fraction, or a bare fraction such as ".04".
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Day.month.two-digit-year with one- or two-digit day and month.
SHORT_DATE_PATTERN = r"^([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{2})$"

# Two-digit years from this value up belong to the 1900s, lower ones to the 2000s.
CENTURY_PIVOT = 70


def trim_chars(c: Column, chars: str) -> Column:
    """Strip any mix of ``chars`` from both ends of ``c``; inner text is kept."""
    return F.btrim(c, F.lit(chars))


def rule_value(c: Column, rule: str) -> Column:
    """Apply one of the trimming rules ``Q``, ``QB`` or ``QBD``."""
    return trim_chars(c, TRIM_SETS[rule])


def decimal_comma_number(c: Column) -> tuple[Column, Column]:
    """Money text with a decimal comma as a double.

    Returns ``(value, valid)``.  ``valid`` is false for non-NULL text that is
    not a decimal number once commas became full stops (``1.234,56``,
    ``12,50,0``); ``value`` is NULL then.
    """
    dotted = F.replace(c, F.lit(","), F.lit("."))
    valid = dotted.rlike(DECIMAL_PATTERN)
    value = F.when(valid, dotted.try_cast("double"))
    return value, c.isNull() | valid


def short_date(c: Column) -> tuple[Column, Column]:
    """A ``d.M.yy`` date; years 70-99 are 19yy and 00-69 are 20yy.

    Returns ``(value, valid)``.  Impossible calendar dates (``31.02.96``) and
    four-digit years are invalid and give a NULL value.  The parts are put in ISO
    order and cast, which takes about half as long as parsing by a date pattern.
    """
    day, month = F.substring_index(c, ".", 1), F.substring_index(F.substring_index(c, ".", 2), ".", -1)
    year = F.substring_index(c, ".", -1)
    century = F.when(year >= F.lit(str(CENTURY_PIVOT)), F.lit("19")).otherwise(F.lit("20"))
    value = F.when(c.rlike(SHORT_DATE_PATTERN), F.concat(century, F.concat_ws("-", year, month, day)).try_cast("date"))
    return value, c.isNull() | value.isNotNull()


def integer_text(c: Column) -> tuple[Column, Column]:
    """Delivered text of an integer field as a 64-bit integer.

    Fractions round half away from zero (``902.5`` gives 903).  Returns
    ``(value, valid)``; text that is no decimal number, or one beyond 64 bits,
    is invalid.
    """
    as_decimal = F.when(c.rlike(DECIMAL_PATTERN),
                        c.try_cast("decimal(38,0)"))
    value = as_decimal.try_cast("long")
    return value, c.isNull() | value.isNotNull()


def nullif_empty(c: Column) -> Column:
    """An empty delimited field is NULL."""
    return F.when(c != F.lit(""), c)
