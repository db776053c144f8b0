"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` (plain or compressed) as ``value``.

    Lines end at LF, CR or CR LF; the terminator is not kept.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)
