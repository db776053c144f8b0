"""Quality filter by importance resampling with hashed n-gram models.

Two models count the n-grams of text in a fixed number of hash buckets: one over
good texts (a bounded sample of labelled ones), one over all texts. A document's
importance is the ratio of its probability under the two. Adding Gumbel noise to
the log ratio and taking the k largest samples k documents without
replacement, in proportion to their importance. k is the number of documents at
least as likely as nearly all good ones, so that good text stays.

N-grams are runs of three bytes, and for each pair of neighbouring words whether
the second repeats the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.rows import ROW, row_key
from skyframe.llm.samples import bounded_sample
from skyframe.session import saved

BUCKET_BITS = 14
BUCKETS = (1 << BUCKET_BITS) + 2  # the last two: pairs of different and of equal words
PIECE = 1 << 20
SPLITS = 4096


def text_grams(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, a megabyte of text at a time."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    repeats = sum(map(eq, words, words[1:]))
    yield np.repeat([BUCKETS - 2, BUCKETS - 1], [max(0, len(words) - 1) - repeats, repeats])
    for low in range(0, len(data) - 2, PIECE):
        b = np.frombuffer(data, np.uint8, min(PIECE + 2, len(data) - low), low).astype(np.uint32)
        grams = ((b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]) * np.uint32(2654435761)
        yield grams >> np.uint32(32 - BUCKET_BITS)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, good) to one row per bucket and task: how often it occurs in all texts and in good ones."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
            for grams in text_grams(text.as_py()):
                found = np.bincount(grams, minlength=BUCKETS)
                counts[0] += found
                if good:
                    counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     names=["bucket", "raw", "target"])


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log ratio of the two models by bucket, from the summed counts (at most ``BUCKETS`` rows)."""
    table = counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.full(BUCKETS, 0.5), np.full(BUCKETS, 0.5)
    for bucket, all_times, good_times in table:
        raw[bucket] += all_times
        target[bucket] += good_times
    pairs = slice(BUCKETS - 2, BUCKETS), slice(0, BUCKETS - 2)
    ratio = np.zeros(BUCKETS)
    for part in pairs:  # word pairs and bytes are models of their own
        ratio[part] = np.log(target[part] / target[part].sum()) - np.log(raw[part] / raw[part].sum())
    return ratio


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The k-th largest value, up to a 4096th of a 4096th of a 4096th of the range; k is 1 or more.

    Each pass counts the values in equal steps of the range that is left.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    for _ in range(3):
        step = (high - low) / SPLITS
        if step <= 0:
            break
        place = F.least(F.floor((F.col(value) - low) / step), F.lit(SPLITS - 1)).cast("int")
        inside = rows.where(F.col(value).between(low, high)).groupBy(place.alias("place")).count().collect()
        above = 0
        for at, count in sorted(inside, reverse=True):
            if above + count >= k:
                break
            above += count
        k, low, high = k - above, low + at * step, min(high, low + (at + 1) * step)
    return low


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key alone."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_labels: int = 20000, keep_good: float = 0.995, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: ``_row`` (its key), id, ``log_ratio``, ``kept``.

    ``labels`` has the id and ``quality`` (1: good); up to ``most_labels`` good ones
    make the target model. ``keep_good`` is the share of them whose ratio the
    sample size k aims to include. Null and empty texts have ratio 0. Without a good
    label everything is kept. Documents tied at the limit stay.
    """
    good = bounded_sample(labels.where(F.col("quality") == 1).select(F.col(id_col).alias("good_id"), "quality")
                          .where(F.col("good_id").isNotNull()).distinct(), "good_id", "quality", most_labels)
    rows = docs.select(row_key(docs, id_col).alias(ROW), F.col(text_col).cast("string").alias("text"))
    marked = (rows.join(F.broadcast(good), F.col(f"{ROW}.id") == F.col("good_id"), "left")  # at most most_labels ids
              .withColumn("good", F.col("good_id").isNotNull()))
    counts = saved(marked.select("text", "good").mapInArrow(count_grams, "bucket int, raw long, target long"), "gram-counts")
    ratio = log_ratios(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [float(sum(ratio[grams].sum() for grams in text_grams(text.as_py()))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("good"), pa.array(values, pa.float64())], names=[ROW, "good", "log_ratio"])

    schema = T.StructType([marked.schema[ROW], T.StructField("good", T.BooleanType()), T.StructField("log_ratio", T.DoubleType())])
    scored = saved(marked.select(ROW, "good", "text").mapInArrow(score, schema)
                   .withColumn("drawn", F.col("log_ratio") + gumbel(F.col(ROW), seed)), "quality")
    least = scored.where("good").agg(F.percentile_approx("log_ratio", 1 - keep_good, 10000)).first()[0]
    wanted = scored.where(F.col("log_ratio") >= least).count() if least is not None else 0
    limit = kth_largest(scored, "drawn", wanted) if wanted else float("-inf")
    return scored.select(ROW, F.col(f"{ROW}.id").alias(id_col), "log_ratio", (F.col("drawn") >= limit).alias("kept"))
