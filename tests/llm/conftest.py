"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up words of two invented languages.
WORDS = {"xa": "zorka miltu vanpe drokka selim purto gavni holdu trebi lankos".split(),
         "xb": "quilla ambereo nuovic sarfadi beluma ojenta wixari thumel phorea yastin".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return ". ".join(" ".join(rng.choice(WORDS[lang]) for _ in range(8)) for _ in range(max(1, words // 8)))


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, null ids, repeated rows, repeated ids, ties, non-ASCII text, and one very long text."""
    rng = random.Random(3)
    rows = [(i, prose(rng, "xa" if i % 2 else "xb", 20 + i % 50), "xa" if i % 2 else "xb", f"s{i % 3}", 0) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "xa", None, 0), (62, " \t\n", "xb", "s1", 3), (None, "zorka miltu", "xa", "s1", 1),
             (63, rows[5][1].upper(), "xa", "s2", 1), (64, rows[5][1], None, "s2", 1), (7, "another text with the id of one", "xa", "s0", 2),
             (65, "Ünï \U0001f600 cödé   \x1c ÀÉ", "xb", "s0", 2), (66, "12 34 !!", "xb", "s0", 2),
             (67, prose(rng, "xa", 60000), "xa", "s1", 9)]
    return rows + [rows[9], rows[9], rows[60]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(odd_rows, SCHEMA)
    return docs.withColumns({name: F.lit(1) for name in ("id", "task", "size", "digest", "component", "good", "prev_key", "hash")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
