"""Binary-record expressions: key prefixes and checksum rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_prefix(b, nbytes: int = 3) -> Column:
    """The first ``nbytes`` bytes of ``b`` as a big-endian unsigned integer.

    Missing bytes of a shorter value count as 0x00, so short keys keep their order.
    """
    padded = F.substring(F.concat(_col(b), F.unhex(F.lit("00" * nbytes))), 1, nbytes)
    return F.conv(F.hex(padded), 16, 10).cast("bigint")


def hex_checksum(total) -> Column:
    """A non-negative decimal(38,0) rendered as lower-case hex without leading zeros.

    Spark's ``hex`` works on 64-bit values only, so the number is cut into 60-bit parts
    (2^60 = 16^15: exactly 15 hex digits each). Remainders are exact, and only multiples
    of 2^60 are divided, so no quotient is rounded.
    """
    rest, base, digits = _col(total).cast("decimal(38,0)"), F.lit(1 << 60).cast("decimal(19,0)"), []
    for _ in range(3):
        part = rest % base
        digits.insert(0, F.lpad(F.hex(part.cast("bigint")), 15, "0"))
        rest = ((rest - part) / base).cast("decimal(38,0)")
    return F.lower(F.regexp_replace(F.concat(*digits), "^0+(?=.)", ""))
