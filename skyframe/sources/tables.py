"""Typed survey tables stored as Parquet, one folder entry per table.

A catalog folder holds ``<name>.parquet`` for each table below. Readers are
lazy: Catalyst prunes the columns and pushes the filters of each job into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a survey folder.
DETECTIONS = "catalog_source"
OBJECTS = "catalog_object"
RAW_LINES = "catalog_lines"
DDL = "catalog_ddl"
FILTERS = "photo_filter"
TEXT = "lab_text"
DELIVERY = "object_delivery"
MONITOR = "star_monitor"
REGIONS = "sky_region"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a survey folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def detections(spark: SparkSession, folder: str) -> DataFrame:
    """Typed detections, every delivered version and copy."""
    return read_table(spark, folder, DETECTIONS)


def objects(spark: SparkSession, folder: str) -> DataFrame:
    """Typed object catalog, possibly with identical repeated rows."""
    return read_table(spark, folder, OBJECTS)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered text shards: catalog, shard, line_no, value."""
    return read_table(spark, folder, RAW_LINES)


def ddl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``CREATE TABLE`` statements, one row per line."""
    return read_table(spark, folder, DDL)


def filters(spark: SparkSession, folder: str) -> DataFrame:
    """The six photometric filters (small, fixed)."""
    return read_table(spark, folder, FILTERS)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Course notes as lines: doc, line_no, value."""
    return read_table(spark, folder, TEXT)


def monitored(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated flux measurements of selected stars."""
    return read_table(spark, folder, MONITOR)


def regions(spark: SparkSession, folder: str) -> DataFrame:
    """Outlines of sky regions: lists of corner coordinates."""
    return read_table(spark, folder, REGIONS)
