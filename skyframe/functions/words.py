"""Word and line expressions for text tables.

A word is a maximal run of characters other than space, tab, CR, LF, FF and
VT, taken as it is: case, accents and punctuation stay part of it.
Splitting runs in the JVM; only Unicode normalization (which Spark has no
built-in for) runs in Python, batched through Arrow, on distinct tokens.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six white-space characters that separate words: space, tab, CR, LF, FF, VT.
WORD_SEPARATORS = "[ \\t\\r\\n\\f\\x0B]+"
BLANK_LINE = "^[ \\t\\r\\n\\f\\x0B]*\\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(value: Column | str = "value") -> Column:
    """Array of the words of a line, in order (no empty tokens)."""
    return F.filter(F.split(_c(value), WORD_SEPARATORS, -1), lambda w: w != "")


def is_blank_line(value: Column | str = "value") -> Column:
    """Empty or only white space."""
    return _c(value).rlike(BLANK_LINE)


def normalize_word(token: str) -> str:
    """NFC, Unicode default lower-casing, then leading/trailing punctuation removed."""
    w = unicodedata.normalize("NFC", token).lower()
    start, end = 0, len(w)
    while start < end and unicodedata.category(w[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(w[end - 1]).startswith("P"):
        end -= 1
    return w[start:end]


@F.pandas_udf(T.StringType())
def normalized(tokens: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_word` (Arrow batches)."""
    return tokens.map(lambda t: None if t is None else normalize_word(t))
