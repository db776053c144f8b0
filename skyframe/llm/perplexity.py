"""Quality rules: simple measures of a text, and its perplexity under a model of all texts.

The model is a modified Kneser-Ney model of runs of five bytes (A-Z in lower case, digits as 0,
white space as spaces). Spark counts in how many documents each run occurs. One is taken off,
since every document is scored by what the others have. Shorter runs count by how many
different bytes precede them. A run of five bytes is a 40-bit number and so its own hash.

The model grows with the corpus, so no task holds it whole. Texts are kept in batches; each
batch gets a sorted array of just its own runs with their probabilities, and looks up
its texts there. The batches are stored in buckets, so the texts themselves are never shuffled.

Texts of one language have much the same perplexity. Those far outside its usual band are rejected:
above it lies what doesn't read like the language, below it what repeats itself.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.operators.skew import join_spread
from skyframe.session import new_output_dir, saved

ORDER = 5
NORMAL = bytes(48 if 48 <= b < 58 else 32 if 9 <= b < 14 else b for b in bytes(range(256)).lower())
SYMBOLS, SPACES = b"#*$%&|<>", " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bytes of text in one batch, and bytes worked on at once.
BATCH_BYTES = 1 << 24
PIECE = 1 << 20
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)
LEAST_DISCOUNT = 0.1  # so that every run keeps a chance
LEAST_SPREAD = 0.01  # of the middle half of a language's texts, in log perplexity


def measures(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, lines equal to an earlier one, words in three-word runs that recur."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, covered = Counter(runs), -1  # the last word counted
        for at, run in enumerate(runs):
            if times[run] > 1:
                repeated += at + 2 - max(covered, at - 1)
                covered = at + 2
    chars = len(text or "") - sum(map((text or "").count, SPACES))
    return len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def byte_runs(text: str | None) -> Iterator[np.ndarray]:
    """All runs of five bytes of a text as numbers, a megabyte of text at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL)
    for low in range(0, len(data) - ORDER + 1, PIECE):
        b = np.frombuffer(data, np.uint8, min(PIECE + ORDER - 1, len(data) - low), low).astype(np.int64)
        runs = b[:1 - ORDER]
        for k in range(1, ORDER):
            runs = runs << 8 | b[k:len(b) - ORDER + 1 + k]
        yield runs


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, lang, text) to batches of at most ``BATCH_BYTES`` or one text, each a row of lists with the runs in it and their numbers of texts."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES, "right")))
            piece, at = batch.slice(at, to - at), to
            found, runs = [], [np.zeros(0, np.int64)]
            for text in piece.column(2):
                text = text.as_py()
                found.append(measures(text))
                runs += [np.unique(np.concatenate(parts)) for parts in [[np.unique(part) for part in byte_runs(text)]] if parts]
            runs, texts = np.unique(np.concatenate(runs), return_counts=True)
            lists = [*piece.columns, *(pa.array(values, pa.int64()) for values in zip(*found)), pa.array(runs), pa.array(texts)]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
                                             names=["batch", "id", "lang", "text", *MEASURES, "runs", "texts"])
            number += 1


def discounts(table: DataFrame) -> tuple[float, ...]:
    """What is taken off counts of one, two, and three or more, from how many runs have each count."""
    n = table.agg(*(F.count_if(F.col("times") == k) for k in range(1, 5))).first()
    if not all(n):
        return USUAL_DISCOUNTS
    share = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * share * n[k] / n[k - 1], LEAST_DISCOUNT), float(k)) for k in (1, 2, 3))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``run, chance`` of its last byte after the others, for every run of ``counts`` (run, texts)."""
    tables = [counts.select("run", (F.col("texts") - 1).alias("times"))]
    for order in range(ORDER - 1, 0, -1):
        shorter = (F.col("run") % 256 ** order).alias("run")
        tables.append(saved(tables[-1].groupBy(shorter).agg(F.count_if(F.col("times") > 0).alias("times")), "shorter-runs"))
    below = None
    for order, table in enumerate(reversed(tables), 1):
        one, two, more = discounts(table)
        off = F.when(F.col("times") > 2, more).when(F.col("times") == 2, two).when(F.col("times") == 1, one).otherwise(0.0)
        rows = table.select("run", "times", off.alias("off"), F.shiftright("run", 8).alias("context"), (F.col("run") % 256 ** (order - 1)).alias("shorter"))
        # At most 256 runs share a context or a shorter run.
        contexts = rows.groupBy("context").agg(F.sum("times").alias("total"), F.sum("off").alias("spare")).where(F.col("total") > 0)
        rows = rows.join(contexts, "context", "left")
        if below is None:
            rows = rows.withColumn("back", F.lit(1 / 256))
        else:
            rows = rows.join(below.select(F.col("run").alias("shorter"), F.col("chance").alias("back")), "shorter")
        chance = F.coalesce((F.col("times") - F.col("off") + F.col("spare") * F.col("back")) / F.col("total"), F.col("back"))
        below = saved(rows.select("run", chance.alias("chance")), "run-chances")
    return below


def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with their sorted runs and log chances to one row per text, with the log of its perplexity per byte."""
    for batch in batches:
        for row in range(batch.num_rows):
            values = {name: batch.column(name).slice(row, 1).flatten() for name in batch.schema.names if name != "batch"}
            model = values.pop("model")
            runs, logs = model.field("run").to_numpy(), model.field("log_chance").to_numpy().astype(float)
            scores = []
            for text in values.pop("text"):
                total = length = 0
                for part in byte_runs(text.as_py()):
                    total, length = total - logs[np.searchsorted(runs, part)].sum(), length + len(part)
                scores.append(total / length if length else None)
            yield pa.RecordBatch.from_arrays([*values.values(), pa.array(scores, pa.float64())], names=[*values, "log_perplexity"])


def text_scores(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``id, lang``, the measures and ``log_perplexity`` of every row of ``docs``."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    lists = [T.StructField("batch", T.LongType()), T.StructField("id", T.ArrayType(kind)),
             *T.StructType.fromDDL("lang array<string>, text array<string>, " + ", ".join(f"{m} array<long>" for m in (*MEASURES, "runs", "texts"))).fields]
    table = f"text_batches_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.mapInArrow(text_batches, T.StructType(lists)).write.format("parquet").option("compression", "zstd")
     .option("path", new_output_dir(spark, "text-batches")).bucketBy(buckets, "batch").saveAsTable(table))
    stored = spark.table(table)
    runs = stored.select("batch", F.explode(F.arrays_zip(F.col("runs").alias("run"), F.col("texts").alias("texts"))).alias("x")).select("batch", "x.*")
    chances = kneser_ney(saved(runs.groupBy("run").agg(F.sum("texts").alias("texts")), "run-counts"))
    entry = F.struct("run", F.log("chance").cast("float").alias("log_chance"))
    models = runs.select("batch", "run").join(chances, "run").groupBy("batch").agg(F.sort_array(F.collect_list(entry)).alias("model"))
    schema = T.StructType([T.StructField("id", kind), *T.StructType.fromDDL("lang string, " + ", ".join(f"{m} long" for m in MEASURES) + ", log_perplexity double").fields])
    scores = saved(stored.drop("runs", "texts").join(models.hint("shuffle_hash"), "batch", "left").mapInArrow(score_texts, schema), "text-scores")
    spark.sql(f"DROP TABLE {table}")  # the entry in the catalogue; the files stay
    return scores


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_words: int = 50,
                most_repeated: float = 0.5, below: float = 6.0, above: float = 3.0) -> DataFrame:
    """One row per row of ``docs``: id, its measures, ``base_failed``, ``log_perplexity`` (null below five bytes), ``kept``.

    A text fails the base rules with fewer than ``least_words`` words, or if more than ``most_repeated`` of
    them are in three-word runs that recur in it. The band of a language reaches from the lower quartile of its other texts
    ``below`` times the quartiles' distance down, and from the upper one ``above`` times up. It is wider below, where
    good texts with many copies lie. Null texts count as empty, null languages as one.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scores = text_scores(docs, id_col, text_col, lang_col).withColumn("base_failed", failed)
    quartiles = F.percentile_approx(F.when(~F.col("base_failed"), F.col("log_perplexity")), [0.25, 0.75], 10000)
    bands = scores.groupBy("lang").agg(quartiles.alias("quartiles"))
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    spread = F.greatest(high - low, F.lit(LEAST_SPREAD))
    usual = F.coalesce(F.col("log_perplexity").between(low - below * spread, high + above * spread), F.lit(True))
    return join_spread(scores, bands, ["lang"], "id").select(F.col("id").alias(id_col), *MEASURES, "base_failed", "log_perplexity", (~F.col("base_failed") & usual).alias("kept"))
