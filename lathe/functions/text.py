"""String expressions for the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are runs of characters other than the five separators: space, tab, line feed,
# carriage return and form feed.
# Vertical tab, no-break space and every other character belong to tokens, so the
# regular-expression class \s (which also matches vertical tab) must not be used.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters above U+FFFF take two UTF-16 code units.
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(line) -> Column:
    """Array of the maximal runs of non-separator characters of ``line``.

    A null or blank line gives an empty array; no token is empty. One regular-expression
    pass with no lambda, so the expression stays inside generated code.
    """
    return F.regexp_extract_all(F.coalesce(_col(line), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def blank_split(line) -> Column:
    """Pieces of ``line`` cut at every single space or tab, trailing empty pieces dropped.

    Leading and inner empty pieces are kept. An empty line gives one empty piece, a line
    of only spaces and tabs gives none, and a null line gives none.
    """
    c = _col(line)
    trimmed = F.regexp_replace(c, r"[ \t]+\z", "")
    pieces = F.split(trimmed, r"[ \t]", -1)
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(pieces)
    )


def match_texts(line, regex: str, group: int = 0) -> Column:
    """Text of group ``group`` of each successive non-overlapping match of ``regex``.

    Java regular-expression syntax. A group that took no part in a match yields ''.
    """
    return F.regexp_extract_all(F.coalesce(_col(line), F.lit("")), F.lit(regex), group)


def utf16_length(s) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two.

    A string whose UTF-8 byte count equals its character count is ASCII and needs no
    further look; only the others are scanned for characters above U+FFFF.
    """
    c = _col(s)
    return F.when(F.octet_length(c) == F.length(c), F.length(c)).otherwise(
        F.length(c) + F.regexp_count(c, F.lit(_ASTRAL))
    )


def full_match(s, regex: str) -> Column:
    """True when the whole string matches ``regex`` (Java syntax), not just a part of it.

    The pattern is anchored with ``\\A`` and ``\\z``, so a final line terminator is not
    silently allowed the way ``$`` would allow it.
    """
    return _col(s).rlike(r"\A(?:" + regex + r")\z")
