"""Rows of a corpus table told apart without a key of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_row"


def row_key(docs: DataFrame, id_col: str = "doc_id") -> Column:
    """The id with a hash of all columns: only rows that repeat each other wholly share it, and it is never null."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(*docs.columns).alias("content"))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys`` (column ``_row``); with ``once``, one of those that repeat each other wholly."""
    rows = docs.select(row_key(docs, id_col).alias(ROW), F.struct(*docs.columns).alias("doc"))  # whatever the names of its columns
    kept = rows.join(keys.select(ROW), ROW, "left_semi")
    return (kept.dropDuplicates([ROW]) if once else kept).select("doc.*")
