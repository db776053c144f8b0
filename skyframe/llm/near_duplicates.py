"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint takes, for each of 64 bits, the majority over the
XXH64 hashes of its word shingles. Two fingerprints link when they differ in at
most ``radius`` bits.

Candidates: the 64 bits are cut into segments so narrow that any ``radius`` of
them hold at most 16 bits together. Two linked fingerprints agree outside some
choice of ``radius`` segments, so each distinct fingerprint is filed once under
every choice, keyed by its other bits. A bucket then holds at most 2**16 distinct
fingerprints however many documents resemble each other: no bucket needs a cap,
and no link is lost.

Comparison: within a bucket only the 16 free bits can differ. They are stored
vertically, one bitmap per bit over all buckets of a batch. The bitmap XOR itself
shifted by d compares every fingerprint with its d-th successor at once; carry-save
counters add up the distances 64 at a time, and a block of words is abandoned as
soon as all its distances exceed the radius. Of the links found, a spanning forest
per bucket is enough for the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.operators.components import connected_components
from skyframe.session import saved

SEED = 42
FREE_BITS = 16
# Shingles hashed at once, which bounds the memory a very long text takes.
SHINGLES_AT_ONCE = 1 << 16
# Words of 64 distances in one block of the comparison.
BLOCK = 256
# Fingerprints compared at once, beyond the last whole bucket.
BATCH_ROWS = 1 << 17


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without any word.

    ASCII letters count in lower case, and ASCII white space separates words.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    count = max(1, len(parts) - words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        piece = parts[start:min(count, start + SHINGLES_AT_ONCE) + words - 1]
        shingles = map(b" ".join, zip(*(piece[k:] for k in range(words)))) if len(piece) >= words else [b" ".join(piece)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id, fingerprint`` of every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    return rows.mapInArrow(hashed, schema)


def segment_masks(radius: int) -> list[tuple[int, list[int]]]:
    """For every choice of ``radius`` segments: its free bits as a mask and as positions."""
    width = FREE_BITS // radius
    segments = [range(low, min(64, low + width)) for low in range(0, 64, width)]
    choices = [[bit for segment in chosen for bit in segment] for chosen in combinations(segments, radius)]
    return [(sum(1 << bit for bit in bits), bits) for bits in choices]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every 16-bit value, 64 values to a word, with one empty word at the end."""
    words = -(-len(values) // 64) + 1
    padded = np.zeros(words * 64, "<u2")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 2), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(planes: np.ndarray, lag: int, rows: int, radius: int) -> np.ndarray:
    """Which of the first ``rows`` values differ from their ``lag``-th successor in at most ``radius`` bits."""
    skip, shift = divmod(lag, 64)
    words = -(-rows // 64)
    far = np.full(words, ~np.uint64(0))
    digits = radius.bit_length()
    start_at = (1 << digits) - 1 - radius  # the counter overflows on the first difference too many
    for low in range(0, words, BLOCK):
        high = min(words, low + BLOCK)
        count = [np.full(high - low, ~np.uint64(0) if start_at >> k & 1 else np.uint64(0)) for k in range(digits)]
        over = np.zeros(high - low, np.uint64)
        for b, plane in enumerate(planes):
            other = np.zeros(high - low, np.uint64)
            part = plane[low + skip:high + skip]
            other[:len(part)] = part >> np.uint64(shift)
            if shift:
                part = plane[low + skip + 1:high + skip + 1]
                other[:len(part)] |= part << np.uint64(64 - shift)
            carry = plane[low:high] ^ other
            for k in range(digits):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry
            if b % 4 == 3 and (~over == 0).all():
                break
        far[low:high] = over
    return np.unpackbits((~far).view(np.uint8), bitorder="little")[:rows].astype(bool)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of a[i] and b[i]; ``root`` maps every element to its set's smallest one."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def forest(bucket: np.ndarray, free: np.ndarray, radius: int) -> np.ndarray:
    """For every row the first row of its bucket that links lead to; equal ``bucket`` values are adjacent."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    by_size = np.argsort(-sizes, kind="stable")
    by_size = by_size[sizes[by_size] > 1]
    sizes, starts = sizes[by_size], starts[by_size]
    ends = np.cumsum(sizes)
    root = np.arange(len(bucket))
    if not len(sizes):
        return root
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    row, after = np.repeat(starts, sizes) + place, np.repeat(sizes, sizes) - place
    planes = bit_planes(free[row])
    for lag in range(1, int(sizes[0])):
        rows = int(ends[np.searchsorted(-sizes, -lag, "left") - 1])  # those in buckets of more than lag rows
        near = np.flatnonzero(within(planes, lag, rows, radius) & (after[:rows] > lag))
        merge(root, row[near], row[near + lag])
    return root


def bucket_links(radius: int):
    """A function for mapInArrow over rows sorted by (choice, shared): links that span each bucket's components."""
    choices = segment_masks(radius)

    def free_bits(choice: np.ndarray, value: np.ndarray) -> np.ndarray:
        out = np.zeros(len(value), "<u2")
        for c in np.unique(choice):
            rows = choice == c
            for place, bit in enumerate(choices[c][1]):
                out[rows] |= ((value[rows] >> np.uint64(bit) & np.uint64(1)) << np.uint64(place)).astype("<u2")
        return out

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
            bucket = np.cumsum(new)
            shared = np.r_[~new[1:], False] | ~new  # a bucket of one row has nothing to compare
            bucket, rows = bucket[shared], rows[shared]
            value = rows[:, 2]
            if not len(value):
                return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names=["src", "dst"])
            root = forest(bucket, free_bits(rows[:, 0], value.view(np.uint64)), radius)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(value[moved]), pa.array(value[root[moved]])], names=["src", "dst"])

        for batch in batches:
            held.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(map(len, held)) >= BATCH_ROWS:
                rows = np.concatenate(held)
                last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))  # the last bucket may go on
                held = [rows[last:]]
                if last:
                    yield compare(rows[:last])
        if held and sum(map(len, held)):
            yield compare(np.concatenate(held))

    return linked


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """``src, dst``: links whose components are those of all pairs of ``fingerprint`` within ``radius`` bits.

    ``prints`` holds each fingerprint once. ``radius`` is 1 to 3.
    """
    filed = prints.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(~mask))).alias("shared"),
                 F.col("fingerprint").alias("value"))
        for c, (mask, _) in enumerate(segment_masks(radius))])).alias("f")).select("f.*")
    return (filed.repartition("choice", "shared").sortWithinPartitions("choice", "shared", "value")
            .mapInArrow(bucket_links(radius), "src long, dst long").distinct())


def signed(bits: int) -> int:
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the own one
    included. A null or empty text counts as a text without words: fingerprint
    zero, linked like any other. Texts with the same fingerprint are linked;
    repeated rows come back repeated. A null id is smaller than no other id: it
    is a component's id only if the component has no other.
    """
    hashed = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    prints = hashed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = saved(fingerprint_links(prints, radius), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(ends, links).select(F.col("id").alias("fingerprint"), F.col("component").alias("lead"))
    named = saved(prints.join(groups, "fingerprint", "left")
                  .select("fingerprint", "first", F.coalesce("lead", "fingerprint").alias("lead")), "groups")
    leads = named.groupBy("lead").agg(F.min("first").alias("component_id"))
    labels = saved(named.join(leads, "lead").select("fingerprint", "component_id"), "components")
    return (hashed.join(labels, "fingerprint")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
