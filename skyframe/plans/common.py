"""Shared inputs of the detection jobs and the SQL fragments of their reference queries.

The reference SQL (DuckDB dialect, tables registered as views under their
table names) states what each job returns; the tests compare job and SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators.versions import current_associated, current_versions, distinct_objects
from skyframe.sources import tables

# Current version of every detection: its row with the highest procHistoryId.
CURRENT_SQL = """cur AS (
  SELECT * FROM catalog_source
  QUALIFY row_number() OVER (PARTITION BY sourceId ORDER BY procHistoryId DESC) = 1)"""

# Finite position inside the coordinate ranges.
VALID_SQL = ("isfinite(ra) AND isfinite(decl) AND ra >= 0 AND ra < 360 "
             "AND decl >= -90 AND decl <= 90")

# Current associated detections with a valid position.
GOOD_SQL = CURRENT_SQL + f""",
good AS (SELECT * FROM cur WHERE objectId IS NOT NULL AND {VALID_SQL})"""

# Distinct catalogued objects (repeated deliveries are identical rows).
OBJECTS_SQL = """obj AS (
  SELECT * FROM catalog_object
  QUALIFY row_number() OVER (PARTITION BY objectId ORDER BY objectId) = 1)"""


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of all detections."""
    return current_versions(tables.detections(spark, folder))


def current_good(spark: SparkSession, folder: str) -> DataFrame:
    """Current associated detections with a valid position."""
    return current_associated(tables.detections(spark, folder), positions=True)


def current_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Current associated detections, positions unchecked."""
    return current_associated(tables.detections(spark, folder), positions=False)


def catalogued(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogued objects."""
    return distinct_objects(tables.objects(spark, folder))
