"""The corpus operators applied to the tables of a corpus folder.

Each job takes the session and a folder holding ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``, and covers every row and whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm import exact_duplicates as exact
from skyframe.llm import fingerprints, languages, mixing, packing, pages, perplexity, quality, search, secrets, toxicity, whitening
from skyframe.llm import near_duplicates as near
from skyframe.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in at most two bits."""
    return near.near_duplicates(read_table(spark, folder, "documents"), words=3, radius=2)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays among those with the same text."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document, sources weighed 5, 2, 1."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), total=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of at most 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), window=4096, end_id=2)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    kinds = ("assign", "access", "hex")
    every = F.col("secrets")
    counts = [F.size(secrets.of_kind(every, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secrets.written(secrets.of_kind(every, *kinds)), 256).alias("base_sha256"), secrets.written(every).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of a half-edited copy, with their likeness."""
    return fingerprints.compare_with_edit(read_table(spark, folder, "documents"))


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents")
    filters = languages.learn_languages(docs.where(fold("doc_id", 5) != 0).select("lang", "text"))
    found = languages.identify_languages(docs, filters)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents an importance resampling towards good text keeps."""
    return quality.resample_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("_row")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three of four folds."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its sixteen leading principal components, each scaled to variance one."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=16)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the ten documents most like it, by the terms they share."""
    return search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), count=10)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass simple rules and have the usual perplexity of their language."""
    return perplexity.judge_texts(read_table(spark, folder, "documents"))
