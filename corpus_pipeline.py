"""Prepare a text corpus for training: filter, deduplicate, mix, pack.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. All but the last return the columns of ``documents``. ``run`` writes every
stage as Parquet and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.exact_duplicates import exact_duplicates
from skyframe.llm.mixing import mix
from skyframe.llm.near_duplicates import near_duplicates
from skyframe.llm.packing import pack
from skyframe.llm.quality import resample_quality
from skyframe.llm.rows import ROW, keep_rows, row_key
from skyframe.session import saved
from skyframe.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling towards good text keeps."""
    scored = resample_quality(docs, read_table(spark, folder, "labels"))
    return keep_rows(docs, scored.where("kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, case of A-Z aside."""
    keyed = docs.select(row_key(docs).alias(ROW), "text")
    return keep_rows(docs, exact_duplicates(keyed, id_col=ROW).where("kept"), once=True)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    keyed = docs.select(row_key(docs).alias(ROW), "text")
    return keep_rows(docs, near_duplicates(keyed, id_col=ROW, words=3, radius=2).where(F.col(ROW) == F.col("component_id")), once=True)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix(docs).groupBy(ROW).agg(F.sum("copies").cast("int").alias("copies")).where(F.col("copies") > 0)
    rows = docs.select(row_key(docs).alias(ROW), F.struct(*docs.columns).alias("doc")).dropDuplicates([ROW])
    return rows.join(taken, ROW).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
