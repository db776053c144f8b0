from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyframe.llm.mixing import mix
from skyframe.llm.packing import best_fit, non_negative_least_squares, pack, plan


def test_pieces_tile_every_document(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = pack(odd_docs, window=1024).collect()
    ids = {row[1]: np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2], "<u4") for row in odd_rows}
    want = Counter((row[0], low, min(1024, len(ids[row[1]]) - low), zlib.crc32(ids[row[1]][low:low + 1024].tobytes()), len(ids[row[1]]))
                   for row in odd_rows for low in range(0, len(ids[row[1]]), 1024))
    assert Counter(tuple(row)[:5] for row in got) == want
    sequences = defaultdict(list)
    for row in got:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(row["length"] for row in got)
    assert len(sequences) * 1024 - total < 0.03 * total + 1024


def test_plan_uses_up_most_of_the_histogram():
    short_ones_abound = 50000 // np.arange(1, 65)
    histogram = np.r_[0, short_ones_abound + np.random.default_rng(1).integers(0, 200, 64)]
    places, sequences = plan(histogram)
    left = sum(histogram[a] - first[-1] for a, (first, _, repeats) in places.items() if not repeats[-1])
    steps = sum(a * n for a, n in enumerate(histogram))
    assert left < 0.02 * histogram.sum() and abs(sequences * 64 / steps - 1) < 0.02


def test_best_fit_is_the_same_in_any_order(spark):
    schema = "length long, task int, level int, number long, sequence_id long"
    rows = [(1 + k % 7, k % 3, 1, k // 3, None) for k in range(200)]
    first, again = (sorted(spark.createDataFrame(x, schema).coalesce(1).mapInArrow(best_fit(16, 0), schema).collect()) for x in (rows, rows[::-1]))
    assert first == again


def test_least_squares_conditions():
    rng = np.random.default_rng(2)
    matrix, goal = rng.random((12, 30)), rng.random(12) * 5
    x = non_negative_least_squares(matrix, goal)
    slope = matrix.T @ (goal - matrix @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and np.abs(slope[x > 0]).max() < 1e-6


def shared_out(sizes: dict, total: float) -> dict:
    """Targets by sharing the excess again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    done: dict = {}
    while True:
        open_ = [s for s in order if s not in done]
        rest = total * sum(sizes.values()) - sum(done.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: 2.0 * sizes[s] for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return done | share
        done |= over


def test_mix_meets_targets(odd_docs, odd_rows):
    sizes: dict = defaultdict(int)
    for row in odd_rows:
        sizes[row[3]] += len((row[1] or "").encode().split())
    got = mix(odd_docs).collect()
    again = mix(odd_docs.repartition(3)).collect()
    assert Counter((r["_row"], r["copies"]) for r in got) == Counter((r["_row"], r["copies"]) for r in again)
    assert len(got) == len(odd_rows) and all(0 <= r["copies"] <= 2 for r in got)
    assert sorted({(r["source_size"], round(r["target"], 3)) for r in got}) == sorted(
        {(sizes[s], round(t, 3)) for s, t in shared_out(sizes, 1.5).items()})


def test_mix_is_near_its_target_in_blocks(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 97 as int)) as text",
                                         "if(id % 3 = 0, 'b', 'a') as source", "'x' as lang")
    taken = mix(docs).groupBy("target").agg({"*": "count"}).count()
    assert taken == 2
    for row in mix(docs).selectExpr("target", "size * copies as words").groupBy("target").sum("words").collect():
        assert row[1] == pytest.approx(row[0], rel=0.001)


def test_empty_tables(no_docs):
    assert pack(no_docs).count() == 0
    assert mix(no_docs).count() == 0
