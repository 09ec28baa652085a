"""Strict integer parsing: optional sign and decimal digits, in range, else null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lathe.functions.text import full_match

# An optional sign and decimal digits, nothing else.
_INTEGER_FORM = "[+-]?[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(s) -> Column:
    """``s`` as a 64-bit integer when it is an optional sign and digits only, else null.

    Unlike a plain cast this refuses padding blanks, decimals and exponents, and it never
    raises: out-of-range numbers give null.
    """
    c = _col(s)
    return F.when(full_match(c, _INTEGER_FORM), c.try_cast("bigint"))


def strict_int(s) -> Column:
    """``s`` as a 32-bit integer when it is an optional sign and digits only, else null."""
    c = _col(s)
    return F.when(full_match(c, _INTEGER_FORM), c.try_cast("int"))
