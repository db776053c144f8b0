from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from skyframe.llm.exact_duplicates import exact_duplicates
from skyframe.llm.near_duplicates import fingerprint_links, near_duplicates, signed
from skyframe.operators.components import connected_components


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values, radius):
    """Smallest value reachable over pairs within the radius, by comparing all pairs."""
    values = sorted(set(values))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows):
    got = near_duplicates(odd_docs).collect()
    prints = {row[1]: simhash(row[1]) for row in odd_rows}
    group = components(prints.values(), 2)
    ids = defaultdict(list)
    for row in odd_rows:
        if row[0] is not None:
            ids[group[prints[row[1]]]].append(row[0])
    want = Counter((row[0], f"{prints[row[1]]:016x}", min(ids[group[prints[row[1]]]], default=None)) for row in odd_rows)
    assert Counter(map(tuple, got)) == want


def test_links_span_the_components_of_dense_groups(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(30):  # centres with many neighbours, some far from each other, in every segment
        centre = rng.getrandbits(64)
        for _ in range(rng.choice((2, 5, 150))):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    for radius in (1, 2, 3):
        rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
        links = fingerprint_links(rows, radius).collect()
        mask = (1 << 64) - 1
        assert all(((a ^ b) & mask).bit_count() <= 64 for a, b in links)
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in links:
            low, high = sorted((find(a & mask), find(b & mask)))
            root[high] = low
        assert {v: find(v) for v in values} == components(values, radius)


def test_exact_duplicates(odd_docs, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[lower(row[1])].append(row[0])
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    want = Counter((row[0], keep[lower(row[1])], len(groups[lower(row[1])]), row[0] == keep[lower(row[1])]) for row in odd_rows)
    got = exact_duplicates(odd_docs).collect()
    assert Counter(tuple(row)[:4] for row in got) == want
    assert len({row["text_sha256"] for row in got}) == len(groups)


def test_index_remembers_earlier_deliveries(spark, tmp_path):
    path = str(tmp_path / "index")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(8, "B"), (9, "c")], "doc_id long, text string")
    for _ in range(2):
        assert exact_duplicates(first, index_path=path, buckets=4).where("kept").count() == 2
    for _ in range(2):
        got = {row["doc_id"]: (row["keep_id"], row["kept"]) for row in exact_duplicates(second, index_path=path, buckets=4).collect()}
        assert got == {8: (2, False), 9: (9, True)}
    assert spark.read.parquet(path).count() == 3


def test_empty_tables(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert exact_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 600).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    assert connected_components(spark.range(600), links).select("component").distinct().collect()[0][0] == 0


def test_bits_count_as_unsigned():
    assert np.int64(signed((1 << 64) - 1)) == -1 and signed(5) == 5
