"""Exact duplicates against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, one row per text
ever seen. A delivery is reduced to one row per distinct text (combined before
the shuffle, so a text with a third of all copies is one row per task), sort-merge
anti-joined with the index, whose buckets are read in place, and what is new is
appended. Applying the same delivery again appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.session import new_output_dir, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text):
    """SHA-256 (hex) of the text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)).cast("binary"), 256)


class DigestIndex:
    """The digests of all texts seen so far, with the id of the row that stays for each.

    ``path`` is a folder in shared storage, created on first use. ``buckets`` is
    fixed when it is created: later sessions must pass the same number. About
    100 MB of digests (a million texts) a bucket keep the tasks of a merge small.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: T.DataType, buckets: int):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type.simpleString()}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Add the rows of ``texts`` (digest, keep_id; each digest once) whose digest is not there yet."""
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        saved(new, "new-digests").write.insertInto(self.table)

    def close(self) -> None:
        """Take the index out of the catalogue; its files stay."""
        self.spark.sql(f"DROP TABLE {self.table}")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     index_path: str | None = None, buckets: int | None = None) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts (A-Z in either case, null as empty) the row with the largest
    id stays; a text that the index at ``index_path`` already holds keeps the row
    it was first stored with. ``group_size`` counts the rows of ``docs`` with the
    text. Without ``index_path`` a fresh index is made in the work folder.
    Null ids rank below all others. Rows that repeat both id and text all come
    back, each marked like the others.
    """
    spark = docs.sparkSession
    digests = saved(docs.select(F.col(id_col).alias("id"), F.unhex(text_digest(F.col(text_col))).alias("digest")), "digests")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, index_path or new_output_dir(spark, "digest-index"), digests.schema["id"].dataType, buckets)
    groups = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append_new(groups.select("digest", "keep_id"))
    # Written once more, so that the join below shuffles both sides for itself and its hot texts can be split.
    stays = saved(groups.drop("keep_id").join(index.rows().hint("merge"), "digest"), "kept-rows")
    index.close()
    return (digests.join(stays, "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
