"""Toxicity scores from a learned lexicon, matched with misspellings and read in context.

The lexicon holds words that labelled toxic texts have and clean ones lack. It is
stored as a trie and intersected with Levenshtein automata: a state is the set of
(trie node, edits so far) that a word's letters can lead to, built when first
needed and kept, so most words leave after a few letters. Each match counts as
abuse or, when quotation marks of its paragraph enclose it, as quotation. A logistic model over these counts gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.samples import bounded_sample
from skyframe.session import saved

WORD = re.compile(r"[^\W_]+")
MARK = re.compile(r"[\"“”„«»‘\n]|’(?!\w)")  # not the apostrophe within a word
OPENED_BY = {'"': '"', "”": "“„", "“": "„", "»": "«", "’": "‘"}
WORDS_KEPT = 500_000
FEATURES = 4


def allowed_edits(term: str) -> int:
    """Short words have too many neighbours that mean something else."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Finds the lexicon term nearest to a word, within the edits its length allows."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.room: list[int] = [-1]  # most edits allowed to any term below a node
        self.ends: dict[int, int] = {}  # node of a whole term: its allowed edits
        for term in terms:
            node, edits = 0, allowed_edits(term)
            self.room[0] = max(self.room[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.room.append(-1)
                node = self.children[node][letter]
                self.room[node] = max(self.room[node], edits)
            self.ends[node] = edits
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.edits_at: list[int | None] = []
        self.moves: list[dict[str, int]] = []
        self.words: dict[str, int | None] = {}
        self.start = self.state({0: 0})

    def state(self, reached: dict[int, int]) -> int:
        """The number of the state for {node: edits}, after letters of a term that the word leaves out."""
        todo = list(reached.items())
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.room[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    todo.append((child, edits + 1))
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.edits_at.append(min((e for n, e in key if e <= self.ends.get(n, -1)), default=None))
        return self.states[key]

    def move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            steps = [(node, edits + 1)] + [(child, edits + (x != letter)) for x, child in self.children[node].items()]
            for to, cost in steps:
                if cost <= self.room[to] and cost < reached.get(to, 99):
                    reached[to] = cost
        self.moves[state][letter] = found = self.state(reached)
        return found

    def edits(self, word: str) -> int | None:
        """Edits between the word and the nearest term; None if none is near enough."""
        if word in self.words:
            return self.words[word]
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter, -1) if letter in self.moves[state] else self.move(state, letter)
            if not self.sets[state]:
                break
        if len(self.words) >= WORDS_KEPT:
            self.words.clear()
        self.words[word] = found = self.edits_at[state]
        return found


def quoted_places(text: str) -> bytearray:
    """For each character 1 if a pair of quotation marks in its paragraph encloses it, else 0."""
    inside = bytearray(len(text))
    opened: dict[str, int] = {}
    for match in MARK.finditer(text):
        mark, at = match[0], match.start()
        if mark == "\n":
            opened.clear()
            continue
        start = max((opened[o] for o in OPENED_BY.get(mark, "") if o in opened), default=-1)
        if start >= 0:
            inside[start:at] = b"\1" * (at - start)
            opened = {o: place for o, place in opened.items() if place < start}
        elif mark in "“„«‘" or mark == '"' and not text[at - 1:at].isalnum():  # 5" is a length
            opened[mark] = at
    return inside


def features(text: str | None, lexicon: FuzzyLexicon) -> list[float]:
    """Of the matches: exact abuse, misspelled abuse, quotation (as logs), and their share of all words."""
    text = text or ""
    lowered = text.lower()
    words = WORD.findall(lowered)
    edits = lexicon.edits
    if not any([edits(w) is not None for w in set(words)]):
        return [0.0] * FEATURES
    exact = near = quoted = 0
    inside = quoted_places(lowered)
    for match in WORD.finditer(lowered):
        cost = edits(match[0])
        if cost is None:
            continue
        if inside[match.start()]:
            quoted += 1
        elif cost:
            near += 1
        else:
            exact += 1
    return [math.log1p(exact), math.log1p(near), math.log1p(quoted), 10 * (exact + near) / len(words)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def learn_lexicon(texts: DataFrame, least_texts: int, chance_share: float = 0.1) -> list[str]:
    """Words in at least ``least_texts`` toxic texts and twenty times as often there as in clean ones.

    Of the words accepted, at most ``chance_share`` are expected to lean so far to toxic texts by chance. That takes a
    few texts whatever their number, so the insults of a rare language are learned too.
    """
    words = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))).alias("word"))
    totals = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("clean"))
    n, share = F.col("bad") + F.col("clean"), totals[0] / max(1, totals[0] + totals[1])
    counts = saved(counts.where(n >= least_texts), "word-counts")  # rarer words can't pass, so they don't count as tries
    # Chernoff's bound on the chance of so many toxic texts among the word's n, as a negative logarithm.
    evidence = (F.col("bad") * F.log(F.col("bad") / n / F.lit(share or 1.0))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / F.lit(1 - share or 1.0))).otherwise(0.0))
    lift = ((F.col("bad") + 0.5) / (totals[0] + 1)) / ((F.col("clean") + 0.5) / (totals[1] + 1))
    found = counts.where((F.col("bad") >= least_texts) & (lift >= 20)).select(evidence.alias("evidence"), "word").collect()  # words of the bounded sample of texts
    if not totals[1]:
        return sorted(row["word"] for row in found)
    found.sort(reverse=True)
    tries = counts.count()
    most = max((n for n, row in enumerate(found, 1) if row["evidence"] >= math.log(tries / (chance_share * n))), default=0)
    return sorted(row["word"] for row in found[:most])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most_labels: int = 20000, least_texts: int = 4) -> DataFrame:
    """One row per row of ``docs``: id and ``score``, the chance that the text is toxic.

    ``labels`` has the id and ``toxic`` (0 or 1); up to ``most_labels`` of each are
    learned from, equal texts once. Null and empty texts score like texts without a match. Without
    any toxic label all scores are near 0.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(marked.select(F.col(id_col).alias("labelled_id"), "toxic"), "labelled_id", "toxic", most_labels)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = saved(rows.where(F.col("text").isNotNull()).join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))  # at most 2 x most_labels ids
                  .groupBy(F.xxhash64("text").alias("hash")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")), "labelled-texts")
    shared = docs.sparkSession.sparkContext.broadcast(learn_lexicon(texts, least_texts))
    lexicons: dict[int, FuzzyLexicon] = {}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = lexicons.setdefault(0, FuzzyLexicon(shared.value))
        for batch in batches:
            found = [features(text.as_py(), lexicon) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["id", "features"])

    def schema(kind: T.DataType) -> T.StructType:
        return T.StructType([T.StructField("id", kind), T.StructField("features", T.ArrayType(T.DoubleType()))])

    known = texts.select("toxic", "text").mapInArrow(measured, schema(T.IntegerType())).toPandas()  # bounded by the sample
    x = np.array(known["features"].tolist()).reshape(-1, FEATURES)
    weights = fit_logistic(x, known["id"].to_numpy(float)) if len(known) else np.array([0.0] * FEATURES + [-5.0])
    odds = sum((F.lit(float(w)) * F.col("features")[k] for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return rows.mapInArrow(measured, schema(rows.schema["id"].dataType)).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score"))
