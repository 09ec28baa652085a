"""Column expressions used by the operators; all run inside Spark's JVM code generation."""

from lathe.functions.text import (
    blank_split,
    full_match,
    match_texts,
    token_array,
    utf16_length,
)
from lathe.functions.numbers import strict_int, strict_long
from lathe.functions.binary import hex_checksum, unsigned_prefix

__all__ = [
    "blank_split",
    "full_match",
    "match_texts",
    "token_array",
    "utf16_length",
    "strict_int",
    "strict_long",
    "hex_checksum",
    "unsigned_prefix",
]
