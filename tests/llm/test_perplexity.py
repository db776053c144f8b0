from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from skyframe.llm import perplexity
from skyframe.llm.perplexity import ORDER, judge_texts, measures
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_measures_against_plain_definitions(odd_rows):
    rng = random.Random(1)
    texts = [row[1] for row in odd_rows if len(row[1] or "") < 5000]
    texts += ["".join(rng.choice("ab \n\t#|é\x1c\x85 ") for _ in range(rng.randint(0, 80))) for _ in range(500)]
    for text in texts:
        assert measures(text) == plain_measures(text), text


def runs_of(text, order):
    data = re.sub(rb"[\t-\r]", b" ", re.sub(rb"[0-9]", b"0", (text or "").encode().lower()))
    return [data[k:k + order] for k in range(len(data) - order + 1)]


def plain_perplexities(texts):
    """Modified Kneser-Ney by its definition, with dictionaries."""
    tables = {ORDER: {run: n - 1 for run, n in Counter(run for t in texts for run in set(runs_of(t, ORDER))).items()}}
    for order in range(ORDER - 1, 0, -1):
        above = tables[order + 1]
        tables[order] = {run: 0 for run in {longer[1:] for longer in above}} | Counter(longer[1:] for longer, n in above.items() if n)
    off = {}
    for order, table in tables.items():
        n = [sum(v == k for v in table.values()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if all(n[1:]) else None
        off[order] = [0, *([min(max(k - (k + 1) * y * n[k + 1] / n[k], perplexity.LEAST_DISCOUNT), k) for k in (1, 2, 3)] if y else perplexity.USUAL_DISCOUNTS)]

    def chance(run):
        if not run:
            return 1 / 256
        table, taken = tables[len(run)], off[len(run)]
        same = [n for n in (table.get(run[:-1] + bytes([b]), 0) for b in range(256)) if n]
        if not same:
            return chance(run[1:])
        times = table[run]
        return (times - taken[min(times, 3)] + sum(taken[min(n, 3)] for n in same) * chance(run[1:])) / sum(same)

    known = {run: math.log(chance(run)) for run in tables[ORDER]}
    return [-sum(map(known.get, runs)) / len(runs) if (runs := runs_of(t, ORDER)) else None for t in texts]


@pytest.mark.parametrize("size", [1 << 25, 300])
def test_perplexity_against_plain_model(spark, monkeypatch, size):
    monkeypatch.setattr(perplexity, "PIECE", 50)
    monkeypatch.setattr(perplexity, "BATCH_BYTES", size)
    rng = random.Random(2)
    texts = [prose(rng, rng.choice(("xa", "xb")), rng.randint(8, 60)) for _ in range(40)] + [None, "", "four", "exact", "Ünï 12 \x1c", "zorka " * 30]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["log_perplexity"] for r in judge_texts(rows).collect()}
    for k, want in enumerate(plain_perplexities(texts)):
        assert got[k] == want if want is None else abs(got[k] - want) < 1e-5, texts[k]


def test_odd_rows_and_verdicts(spark, odd_docs, odd_rows, no_docs):
    assert judge_texts(no_docs).count() == 0
    tables = len(spark.catalog.listTables())
    got = judge_texts(odd_docs.withColumn("runs", odd_docs["size"])).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(row[0] for row in odd_rows) and len(spark.catalog.listTables()) == tables
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in got)
    rng = random.Random(3)
    texts = [prose(rng, "xa" if k % 3 else "xb", 80) for k in range(300)]
    texts += [" ".join("".join(rng.choice("qwxyzvkjåß") for _ in range(7)) for _ in range(70)) for _ in range(5)]
    rows = spark.createDataFrame([(k, t, "xb" if k < 300 and k % 3 == 0 else "xa") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in judge_texts(rows, most_repeated=1.0).where("kept").collect()}
    assert kept == set(range(300))
