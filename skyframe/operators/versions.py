"""Version selection for reprocessed detections.

A detection (``sourceId``) may be delivered several times: identical copies,
and reprocessed versions with a higher ``procHistoryId``. The *current*
version is the one with the highest ``procHistoryId``; the *first* version is
the lowest. Rows equal in (sourceId, procHistoryId) are identical, so picking
any one of them is exact.

Both selections are a ``row_number() = 1`` window partitioned by sourceId.
Spark plans this as a per-partition group limit before the shuffle (partial
deduplication) and a sort-based window after it; only the columns a job uses
reach the shuffle, because column pruning passes through the window. sourceId
is a unique detection id, so the shuffle cannot be skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.sky import valid_position


def _one_version(df: DataFrame, highest: bool, key: str, version: str) -> DataFrame:
    order = F.col(version).desc() if highest else F.col(version).asc()
    w = Window.partitionBy(key).orderBy(order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_versions(df: DataFrame, key: str = "sourceId",
                     version: str = "procHistoryId") -> DataFrame:
    """One row per key: its row with the highest version."""
    return _one_version(df, True, key, version)


def first_versions(df: DataFrame, key: str = "sourceId",
                   version: str = "procHistoryId") -> DataFrame:
    """One row per key: its row with the lowest version."""
    return _one_version(df, False, key, version)


def associated(df: DataFrame, key: str = "objectId") -> DataFrame:
    """Detections attached to an object (non-null key)."""
    return df.where(F.col(key).isNotNull())


def with_valid_position(df: DataFrame, ra: str = "ra", decl: str = "decl") -> DataFrame:
    """Rows whose position is finite and inside the sky's coordinate ranges."""
    return df.where(valid_position(ra, decl))


def current_associated(df: DataFrame, positions: bool = True) -> DataFrame:
    """Current versions with an object, optionally with a valid position.

    Filters after version selection: a newer version may clear objectId or
    carry a bad position, and must then hide the older one.
    """
    out = associated(current_versions(df))
    return with_valid_position(out) if positions else out


def distinct_objects(objects: DataFrame, key: str = "objectId") -> DataFrame:
    """One row per catalogued object; repeated deliveries are identical rows."""
    return objects.dropDuplicates([key])
