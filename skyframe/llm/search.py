"""Ranked search: the best documents for each item of a query set, by the terms they share.

The texts are read once, to find how often each term of the items occurs in every
document. Each range of documents then becomes a grid of terms by documents,
stored as a K2-treap: a quadtree that keeps only cells with an entry, each with the greatest
impact inside it. The rows of an item's terms descend the tree together. At every step the
range of documents that promises most is halved; its promise is the sum of the terms'
weighted maxima there. A range that can't reach the best found so far is never opened.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.session import saved

# A-Z in lower case; ASCII characters other than letters and digits become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Characters of items searched for at once, which bounds what every task is sent.
BLOCK_CHARS = 1 << 25
# Entries of one grid.
GRID_ENTRIES = 1 << 20
PARTS = 64
# Rows of a grid lie this far apart, and frequent terms together. So the terms part before the ranges of
# documents are small, and a range's maxima are those of single terms.
ROW_STEP = 64

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
counts AS (SELECT doc_id, term, count(*) AS times FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(times)::BIGINT AS terms FROM counts GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(terms)::BIGINT AS terms FROM lengths),
spread AS (SELECT term, count(*) AS docs FROM counts GROUP BY term),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(floor(1000 * ln((2 * total.docs + 2) / (2 * spread.docs + 1)))::BIGINT
      * ((1000000000 * times) // (1000 * times + 8 * (10 + (90 * lengths.terms * total.docs) // total.terms))))::BIGINT AS score
  FROM wanted JOIN counts USING (term) JOIN spread USING (term) JOIN lengths USING (doc_id), total
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class GridTreap:
    """Impacts in a grid of terms (rows) by documents (columns), as a quadtree with maxima.

    ``levels`` go from the whole grid to single entries. A cell has four bits for the
    quadrants in use, the place of its first one in the next level, and its greatest impact.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        self.levels = [(None, None, memoryview(best))]
        for _ in range(self.height):
            above = code >> 2
            first = np.flatnonzero(np.diff(above, prepend=-1))
            used = np.bitwise_or.reduceat(1 << (code & 3), first)
            code, best = above[first], np.maximum.reduceat(best, first)
            self.levels.insert(0, (memoryview(used), memoryview(first), memoryview(best)))

    def best(self, terms: list[tuple[int, int]], count: int, least: int) -> list[tuple[int, int]]:
        """Up to ``count`` columns with the greatest sum of weight times impact, above ``least``, as (score, column); ties by column.

        ``terms`` are (row, weight); rows beyond the grid have no entry.
        """
        height, levels = self.height, self.levels
        terms = [(row, weight) for row, weight in terms if row >> height == 0]
        ranges = [(-sum(weight * levels[0][2][0] for _, weight in terms), 0, 0, [(row, weight, 0) for row, weight in terms])]
        found: list[tuple[int, int]] = []
        while ranges and len(found) < count:
            promise, column, level, cells = heappop(ranges)
            if -promise <= least:
                break
            if level == height:
                found.append((-promise, column))
                continue
            used, first, _ = levels[level]
            below = levels[level + 1][2]
            bit = height - 1 - level
            left, right, left_promise, right_promise = [], [], 0, 0
            for row, weight, cell in cells:
                present, to = used[cell], first[cell]
                if row >> bit & 1:
                    to += (present & 3).bit_count()
                    present >>= 2
                if present & 1:
                    left_promise += weight * below[to]
                    left.append((row, weight, to))
                    to += 1
                if present & 2:
                    right_promise += weight * below[to]
                    right.append((row, weight, to))
            if left_promise > least:
                heappush(ranges, (-left_promise, column, level + 1, left))
            if right_promise > least:
                heappush(ranges, (-right_promise, column | 1 << bit, level + 1, right))
        return found


def count_terms(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``length`` (terms in the text), and the ``terms`` among ``numbers`` with their ``times``, for every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("length long, terms array<int>, times array<int>").fields])
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # at most BLOCK_CHARS characters

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter([wanted[word] for word in words if word in wanted])
                lengths.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                                             names=schema.names)

    return rows.mapInArrow(counted, schema)


def grids(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``GRID_ENTRIES`` entries, or one document."""
    ends = batch.column(2).offsets.to_numpy()[1:]
    at = 0
    while at < len(ends):
        start = ends[at - 1] if at else batch.column(2).offsets[0].as_py()
        to = max(at + 1, int(np.searchsorted(ends, start + GRID_ENTRIES, "right")))
        yield batch.slice(at, to - at)
        at = to


def search_block(docs: DataFrame, items: list[tuple[int, set[bytes]]], id_col: str, text_col: str, count: int) -> DataFrame:
    """``item, id, score``: candidates for the best documents of each item, ``count`` or fewer from each task."""
    numbers = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    counted = saved(count_terms(docs, numbers, id_col, text_col), "term-counts")
    total, length = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    spread = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term of the items
    weight = {term: math.floor(1000 * math.log((2 * total + 2) / (2 * docs_with + 1))) for term, docs_with in spread.items()}
    row = np.zeros(len(numbers), np.int64)
    row[sorted(spread, key=lambda term: (-spread[term], term))] = ROW_STEP * np.arange(len(spread))
    queries = [(item, [(int(row[n]), weight[n]) for n in (numbers[term] for term in terms) if weight.get(n)]) for item, terms in items]
    shared = docs.sparkSession.sparkContext.broadcast(queries)  # at most BLOCK_CHARS characters of items

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, list[int]] = defaultdict(list)  # best scores of earlier documents, whose ids are smaller
        for grid in (grid for batch in batches for grid in grids(batch)):
            terms, times = (grid.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
            columns = np.repeat(np.arange(grid.num_rows), grid.column(2).value_lengths().to_numpy())
            extra = 10 + 90 * grid.column(1).to_numpy() * total // length
            treap = GridTreap(row[terms], columns, 1_000_000_000 * times // (1000 * times + 8 * extra[columns]))
            found = []
            for item, query in shared.value:
                scores = reached[item]
                new = treap.best(query, count, scores[-1] if len(scores) == count else 0)
                reached[item] = sorted(scores + [score for score, _ in new], reverse=True)[:count]
                found += [(item, column, score) for score, column in new]
            items, places, scores = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(items.astype(np.int32)), grid.column(0).take(pa.array(places)), pa.array(scores)], names=["item", "id", "score"])

    schema = T.StructType([T.StructField("item", T.IntegerType()), counted.schema["id"], T.StructField("score", T.LongType())])
    return counted.where(F.size("terms") > 0).sortWithinPartitions("id").mapInArrow(searched, schema)


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", count: int = 10) -> DataFrame:
    """The ``count`` best documents of every item: its id, ``rank`` from 1, the document's id, ``score``; ties by ascending id.

    A term's weight is greater the fewer documents have it, and its impact grows with its share of the document. Items
    are searched for in blocks of bounded size, each against all documents. Null texts have no
    terms. An item without a document that shares a term has no rows. Rows with the same item id are one item;
    every row of ``docs`` is a document of its own.
    """
    spark = docs.sparkSession
    queries = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    schema = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("name", queries.schema["item"].dataType)])
    parts = []
    for number in range(blocks):
        terms: dict[object, set[bytes]] = defaultdict(set)
        for item, text in queries.where(block == number).collect():
            terms[item].update(terms_of(text))
        names = spark.createDataFrame(list(enumerate(terms)), schema)
        found = search_block(docs, list(enumerate(terms.values())), id_col, text_col, count)
        parts.append(found.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "id", "score"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionAll(part)
    best = [F.desc("score"), F.asc("id")]
    # First within parts, so that an item's candidates from very many tasks don't meet in one.
    some = every.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*best))).where(F.col("rank") <= count)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best))).where(F.col("rank") <= count)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
