"""Pack documents into token sequences of one window length with little padding.

Documents are tokenized and cut at multiples of the window, which leaves whole
windows and one remainder each. Remainders are counted by length, in steps of
``STEP`` tokens rounded up. Shallow combinations of lengths that fill a window
exactly (one length repeated with one other, or three different ones) are
the columns of a non-negative least squares problem whose solution says how often
to use each combination to use up the histogram. Rounded down to what is there,
the combinations give every remainder of a length, by its number among them, a
place in a sequence. What is left over is packed by best fit.

Only the histogram (one number per length) reaches the driver. Numbers within a
length are a task's own count plus the counts of the tasks before it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyframe.session import saved

STEP = 16
# Words whose token ids a Python worker remembers.
WORDS_KEPT = 450_000
# Left-over pieces packed by one task.
REST_ROWS = 200_000


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first seen.

    Holds for tokenizers that drop white space and never join what it separates.
    Where the tokenizer lower-cases, splits off punctuation and spells letters as
    bytes (tried out on ``PROBES``), plain words go to its model directly, which is
    ten times as fast as its whole chain of steps.
    """

    PROBES = ("Word", "\u00c9t\u00e9", "stra\u00dfe", "end.", "and,", "ABC")

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.spelling = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.direct = all(self.plain(w.encode()) == self.encoded(w) for w in self.PROBES)
        self.clear()

    def encoded(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def plain(self, word: bytes) -> bytes | None:
        """Ids of a word of Latin letters, perhaps with a full stop or comma; None for any other."""
        if word[-1:] in (b".", b",") and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        spelled = word.decode("utf-8", "replace").lower()
        if not word.isalpha():  # not ASCII letters alone
            if not spelled.isalpha() or max(spelled) >= "\u0250":
                return None
            spelled = self.spelling.pre_tokenize_str(spelled)[0][0]
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        found = self.plain(word) if getattr(self, "direct", False) else None
        if found is None:
            found = self.encoded(word.decode("utf-8", "replace"))
        if len(self) < WORDS_KEPT:  # frequent words come early
            self[word] = found
        return found


@cache
def word_ids(path: str) -> WordIds:
    """One for each file and Python worker, which keeps it from task to task."""
    return WordIds(path)


def token_pieces(path: str, end_id: int, window: int):
    """A function for mapInArrow over (id, text): pieces of at most ``window`` tokens, numbered by length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        task, seen = TaskContext.get().partitionId(), np.zeros(-(-window // STEP) + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, start, length, crc, total, level, number = ([] for _ in range(7))
            for k, text in enumerate(batch.column(1)):
                ids = b"".join(map(words.__getitem__, (text.as_py() or "").encode("utf-8", "replace").split())) + end
                count = len(ids) // 4
                for low in range(0, count, window):
                    size = min(window, count - low)
                    step = -(-size // STEP)
                    for values, value in ((row, k), (start, low), (length, size), (total, count), (level, step),
                                          (crc, zlib.crc32(ids[4 * low:4 * (low + size)])), (number, seen[step])):
                        values.append(value)
                    seen[step] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(v, pa.int64()) for v in (start, length, crc, total)),
                 pa.array([task] * len(row), pa.int32()), pa.array(level, pa.int32()), pa.array(number, pa.int64())],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "task", "level", "number"])

    return pieces


def combinations(top: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths (up to three each, in steps) and repeats of the combinations that sum to ``top``."""
    found = [((top, 0, 0), (1, 0, 0))]
    for a in range(1, top):
        for k in range(1, top // a + 1):
            rest = top - k * a
            if rest != a:
                found.append(((a, rest, 0), (k, int(rest > 0), 0)))
        for b in range(a + 1, (top - a + 1) // 2):
            found.append(((a, b, top - a - b), (1, 1, 1)))
    lengths, repeats = (np.array(x) for x in zip(*found))
    return lengths, repeats


def non_negative_least_squares(matrix: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """x >= 0 that minimizes |matrix @ x - goal|, with few entries above 0 (active set method)."""
    x = np.zeros(matrix.shape[1])
    used = np.zeros(len(x), bool)
    for _ in range(3 * len(goal)):
        slope = matrix.T @ (goal - matrix @ x)
        slope[used] = 0
        if slope.max(initial=0) <= 1e-9 * max(1.0, np.abs(goal).max()):
            break
        used[np.argmax(slope)] = True
        while True:
            columns = np.flatnonzero(used)
            best = np.linalg.lstsq(matrix[:, columns], goal, rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[columns] = best
                break
            falling = best <= 0
            now = x[columns]
            reach = (now[falling] / np.maximum(now[falling] - best[falling], 1e-300)).min()
            x[columns] = np.maximum(now + reach * (best - now), 0)
            used &= x > 1e-12
            x[~used] = 0
            if not used.any():
                return x
    return x


def plan(histogram: np.ndarray) -> tuple[dict[int, tuple[np.ndarray, ...]], int]:
    """Where the pieces of each length go: by length, (first numbers, first sequences, repeats); and the sequences used.

    Piece n of a length belongs to the last entry whose first number is n or
    less; its sequence is that entry's first one + (n - first number) // repeats.
    Entries without repeats hold what no combination uses.
    """
    top = len(histogram) - 1
    lengths, repeats = combinations(top)
    matrix = np.zeros((top + 1, len(lengths)))
    np.add.at(matrix, (lengths, np.arange(len(lengths))[:, None]), repeats)
    scale = max(1.0, float(histogram.max()))
    times = non_negative_least_squares(matrix[1:], histogram[1:] / scale) * scale
    left, sequences = histogram.copy(), 0
    places: dict[int, list[tuple[int, int, int]]] = {}
    for c in np.argsort(-times, kind="stable"):
        parts = [(a, k) for a, k in zip(lengths[c], repeats[c]) if k]
        count = min(int(times[c] + 0.5), *(int(left[a] // k) for a, k in parts))
        if times[c] <= 0:
            break
        if count:
            for a, k in parts:
                places.setdefault(int(a), []).append((int(histogram[a] - left[a]), sequences, int(k)))
                left[a] -= count * k
            sequences += count
    for a in np.flatnonzero(left):
        places.setdefault(int(a), []).append((int(histogram[a] - left[a]), 0, 0))
    return {a: tuple(np.array(x) for x in zip(*rows)) for a, rows in places.items()}, sequences


def placed(places: dict[int, tuple[np.ndarray, ...]]):
    """A function for mapInArrow that adds ``sequence_id`` (null: left over) to rows with level and number."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level, number = batch.column("level").to_numpy(), batch.column("number").to_numpy()
            sequence = np.full(len(level), -1, np.int64)
            for a in np.unique(level):
                rows = np.flatnonzero(level == a)
                first, base, repeats = places[int(a)]
                at = np.searchsorted(first, number[rows], "right") - 1
                used = repeats[at] > 0
                rows, at = rows[used], at[used]
                sequence[rows] = base[at] + (number[rows] - first[at]) // repeats[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence, mask=sequence < 0)],
                                             names=[*batch.schema.names, "sequence_id"])

    return place


def best_fit(window: int, base: int):
    """A function for mapInArrow that gives rows a ``sequence_id`` by best fit, longest first.

    Equal lengths go by task, level and number: a task that runs again may get its rows in another order.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        length, *ties = (rows.column(name).to_numpy() for name in ("length", "task", "level", "number"))
        sequence = np.zeros(len(length), np.int64)
        space: list[list[int]] = [[] for _ in range(window + 1)]
        spaces, opened = 0, 0  # bit s of spaces: some sequence has s tokens left
        for i in np.lexsort((*reversed(ties), -length)):
            size = int(length[i])
            fitting = spaces >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                target = space[room].pop()
                if not space[room]:
                    spaces ^= 1 << room
            else:
                room, target, opened = window, opened, opened + 1
            sequence[i] = target
            if room > size:
                space[room - size].append(target)
                spaces |= 1 << (room - size)
        first = base + (TaskContext.get().partitionId() << 32)
        at = rows.schema.get_field_index("sequence_id")
        yield from rows.set_column(at, "sequence_id", pa.array(sequence + first)).to_batches()

    return fit


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         window: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of all documents: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer`` is a file for the tokenizers library whose model drops white
    space (default: ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names).
    Every document ends with ``end_id``; a null or empty text is that token alone.
    ``window`` is a multiple of 16. ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian 32-bit integers. Offsets in a sequence have no gaps. Rows
    that repeat each other are separate documents; ids may be null.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(
        "start long, length long, ids_crc32 long, doc_tokens long, task int, level int, number long").fields])
    pieces = saved(rows.mapInArrow(token_pieces(path, end_id, window), schema), "pieces")
    counts = pieces.groupBy("task", "level").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("level").orderBy("task")) - F.col("rows")
    starts = saved(counts.select("task", "level", "rows", before.alias("before")), "piece-counts")
    histogram = np.zeros(window // STEP + 1, np.int64)
    for level, count in starts.groupBy("level").agg(F.sum("rows")).collect():  # one row for each length step
        histogram[level] = count
    places, sequences = plan(histogram)
    numbered = pieces.join(starts.drop("rows"), ["task", "level"]).withColumn("number", F.col("number") + F.col("before")).drop("before")
    out = T.StructType([*numbered.schema.fields, T.StructField("sequence_id", T.LongType())])
    fitted = saved(numbered.mapInArrow(placed(places), out), "placed")
    left = sum(int(histogram[a] - first[-1]) for a, (first, _, repeats) in places.items() if not repeats[-1])
    rest = (fitted.where(F.col("sequence_id").isNull()).repartition(max(1, -(-left // REST_ROWS)))
            .mapInArrow(best_fit(window, sequences), out))
    order = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "task", "level", "number")
    return (fitted.where(F.col("sequence_id").isNotNull()).unionByName(rest)
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    (F.sum("length").over(order) - F.col("length")).alias("offset")))
