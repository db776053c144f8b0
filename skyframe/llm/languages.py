"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table of bit masks serves all languages: bit l of each entry belongs to the
Bloom filter of language l. The AND of the entries that an n-gram hashes to is the
set of all languages that contain it, however many there are. A text's n-grams are
counted per language bit; the count expected from false positives is taken off
(a filter with more bits set says yes more often), and the largest share wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.llm.samples import bounded_sample
from skyframe.session import saved

UNKNOWN = "und"
LENGTHS = (2, 3, 4)
TABLE_BITS = 20
HASHES = 3
NOT_LETTERS = re.compile(r"[\W\d_]+")
MAYBE_LETTER = re.compile(r"[^\W\d_]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def letter_grams(text: str) -> np.ndarray:
    """64-bit hashes of the text's n-grams of letters, lower-case, with one space around words; repeats included."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(match[0].isalpha() for match in MAYBE_LETTER.finditer(letters)):  # numerals such as ½ are no letters
        return np.zeros(0, np.uint64)
    points = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found = []
    for n in LENGTHS:
        if len(points) >= n:
            grams = np.full(len(points) - n + 1, n, np.uint64)
            for k in range(n):
                grams = (grams ^ points[k:len(points) - n + 1 + k]) * MULTIPLIER
                grams ^= grams >> np.uint64(29)
            found.append(grams)
    return np.concatenate(found)


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The ``HASHES`` table entries of each n-gram."""
    return [(grams * np.uint64(2 * k + 3) * MULTIPLIER >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for k in range(HASHES)]


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, gram, times), summed within a batch."""
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(letter_grams(text or ""))
        for lang, grams in by_lang.items():
            values, times = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)),
                                              pa.array(times.astype(np.int64))], names=["lang", "gram", "times"])


class LanguageFilters:
    """Bit-sliced Bloom filters; ``masks`` has one column for every 64 languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.masks = np.zeros((1 << TABLE_BITS, max(1, -(-len(languages) // 64))), np.uint64)

    def add(self, language: int, grams: np.ndarray) -> None:
        word, bit = divmod(language, 64)
        for slot in slots(grams):
            self.masks[slot, word] |= np.uint64(1 << bit)

    def close(self) -> None:
        """Measure how often each filter says yes to an n-gram it does not hold."""
        used = np.array([np.count_nonzero(self.masks[:, n // 64] >> np.uint64(n % 64) & np.uint64(1)) for n in range(len(self.languages))])
        self.false_rate = (used / len(self.masks)) ** HASHES

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = letter_grams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        found = self.masks[slots(grams)[0]]
        for slot in slots(grams)[1:]:
            found &= self.masks[slot]
        yes = np.array([np.count_nonzero(found[:, n // 64] & np.uint64(1 << n % 64)) for n in range(len(self.languages))])
        share = np.clip((yes / len(grams) - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def learn_languages(labelled: DataFrame, most_texts: int = 2000, least_share: float = 0.5) -> LanguageFilters:
    """Fit the filters to ``labelled`` (lang, text), on up to ``most_texts`` texts of each language.

    An n-gram belongs to a language if it was seen there twice and is at least
    ``least_share`` times as frequent as in the language that has it most, so
    that a few foreign passages do not put it in every filter.
    """
    texts = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
             .select("lang", "text", F.xxhash64("text").alias("hash")))
    chosen = bounded_sample(texts.select("lang", "hash").distinct(), "hash", "lang", most_texts)
    picked = texts.join(F.broadcast(chosen), ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"])
    counts = saved(picked.select("lang", "text").mapInArrow(gram_counts, "lang string, gram long, times long")
                   .groupBy("lang", "gram").agg(F.sum("times").alias("times")), "grams")
    totals = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    share = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("times") / F.col("total"))
    top = share.groupBy("gram").agg(F.max("share").alias("top"))
    held = share.join(top, "gram").where((F.col("times") > 1) & (F.col("share") >= least_share * F.col("top")))
    table = held.select("lang", "gram").toPandas()  # bounded by the sample
    filters = LanguageFilters(sorted(table["lang"].unique()))
    for n, lang in enumerate(filters.languages):
        filters.add(n, table.loc[table["lang"] == lang, "gram"].to_numpy().view(np.uint64))
    filters.close()
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row of ``docs``; ``und`` and 0 where a text is null or has no letter.

    ``score`` is the share of the text's n-grams that the language contains, corrected for false positives.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # fixed size: one table of masks

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], names=[id_col, "lang_pred", "score"])

    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predicted, schema)
