"""Property checks of the text expressions against plain Python definitions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lathe.functions.text import blank_split, token_array, utf16_length

ALPHABET = st.sampled_from(list("ab ,\t\n\r\f\u000b é😀") + ["Z"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def tokens(line):
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def pieces(line):
    if line == "":
        return [""]
    parts = re.split(r"[ \t]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def units(word):
    return len(word.encode("utf-16-le")) // 2


@settings(max_examples=25, deadline=None)
@given(LINES)
def test_text_expressions_match_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = df.select("line", token_array("line").alias("t"), blank_split("line").alias("p")).collect()
    for r in rows:
        assert r.t == tokens(r.line)
        assert r.p == pieces(r.line)
    words = sorted({w for line in lines for w in tokens(line)})
    if words:
        got = dict(
            spark.createDataFrame([(w,) for w in words], "w string").select("w", utf16_length("w")).collect()
        )
        assert got == {w: units(w) for w in words}
