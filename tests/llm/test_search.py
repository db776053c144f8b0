from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skyframe.llm import search
from skyframe.llm.jobs import benchmark_documents
from skyframe.llm.search import GridTreap, rank_documents
from tests.compare import assert_same, duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, count):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    with_term = Counter(term for _, c in counts for term in c)
    found = set()
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * total // max(1, length)
            scores.append((sum(math.floor(1000 * math.log((2 * total + 2) / (2 * with_term[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t]), doc))
        best = sorted((-score, doc is not None, doc or 0) for score, doc in scores if score > 0)[:count]
        found |= {(item, rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("seed", range(20))
def test_treap_finds_the_best_columns(seed):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, 9, (rng.integers(1, 40), rng.integers(1, 90))) * (rng.random() > rng.random((1, 1)))
    grid[0, 0] = 1
    rows, columns = np.nonzero(grid)
    treap = GridTreap(rows, columns, grid[rows, columns])
    weights = rng.integers(1, 4, 12)
    wanted = rng.choice(60, 12, replace=False)  # some beyond the grid
    scores = sum(w * grid[r] for r, w in zip(wanted, weights) if r < len(grid)) + np.zeros(grid.shape[1], int)
    for least in (0, 5):
        want = sorted((-s, c) for c, s in enumerate(scores.tolist()) if s > least)[:7]
        assert treap.best(list(zip(wanted.tolist(), weights.tolist())), 7, least) == [(-s, c) for s, c in want]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_benchmark_documents_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(benchmark_documents(spark, folder), duck(folder, search.RANKED_DOCUMENTS_SQL), rel=0.0)


def test_odd_rows_in_small_blocks_and_grids(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARS", 60)
    monkeypatch.setattr(search, "GRID_ENTRIES", 40)
    rng = random.Random(1)
    docs = [row[:2] for row in odd_rows]
    items = [(i, " ".join(rng.choice(terms(docs[rng.randrange(60)][1])) for _ in range(5))) for i in range(12)]
    items += [(20, None), (21, "!"), (22, "unheard"), (None, "ÀÉ zorka"), (3, "Quilla"), (3, "Quilla"), (23, "12, ÜNÏ Ünï")]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as item", "2 as place")
    got = rank_documents(odd_docs, table, count=6).collect()
    assert Counter(tuple(row) for row in got) == Counter(brute_force(docs, items, 6))
    assert rank_documents(no_docs, table).count() == rank_documents(odd_docs, table.limit(0)).count() == 0
