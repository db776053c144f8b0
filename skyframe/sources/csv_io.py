"""Headerless CSV sinks and positional readers for chaining jobs.

Writers produce comma-separated part files with ``NULL`` for null, no header
and no quoting, into a folder that must not exist yet. Doubles are written in
their shortest round-trip form (exponent notation allowed), so reading them
back with the explicit schema gives identical values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTS_SCHEMA = "objectId bigint, n_sources bigint"
EXTENTS_SCHEMA = ("objectId bigint, n_sources bigint, max_source_id bigint, "
                  "min_ra double, max_ra double, min_decl double, max_decl double")
ZONES_SCHEMA = "objectId bigint, zone string"

_OPTIONS = {"header": "false", "nullValue": "NULL", "emptyValue": "", "quote": "\u0000",
            "escape": "\u0000"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headerless CSV part files into a new folder; fails if it exists."""
    df.write.mode("errorifexists").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV part files by position with an explicit schema."""
    return (spark.read.schema(schema)
            .options(**_OPTIONS, mode="FAILFAST")
            .csv(path))


def read_extents(spark: SparkSession, path: str) -> DataFrame:
    """Saved per-object extents, seven fields by position."""
    return read_csv(spark, path, EXTENTS_SCHEMA)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Saved per-object counts, two fields by position."""
    return read_csv(spark, path, COUNTS_SCHEMA)
