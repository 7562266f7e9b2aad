"""Strict integer parsing of text fields.

A field is an integer when it is an optional minus sign followed by ASCII
digits and the value fits the target type.  Anything else -- surrounding
spaces, a plus sign, a decimal point, words -- is not a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text) -> Column:
    """INT value of ``text``, or NULL when it is not a strict integer in range."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_long(text) -> Column:
    """BIGINT value of ``text``, or NULL when it is not a strict integer in range."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def is_strict_integer(text, type_name: str) -> Column:
    """True when ``text`` is a strict integer that fits ``type_name`` ('int' or 'bigint')."""
    c = _col(text)
    return c.rlike(INTEGER_PATTERN) & c.try_cast(type_name).isNotNull()
