"""Per-object extents, sky bounds and displacements.

All aggregates here are algebraic (count, min, max), so Spark combines them
map-side before the shuffle: an object holding a tenth of all detections
costs one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.sky import planar_diagonal

EXTENTS_COLUMNS = ["objectId", "n_sources", "max_source_id",
                   "min_ra", "max_ra", "min_decl", "max_decl"]


def object_extents(df: DataFrame, id_order: str = "numeric", key: str = "objectId",
                   count_name: str = "n_sources") -> DataFrame:
    """Per key: count, largest sourceId, and independent min/max of ra and decl.

    ``id_order="text"`` compares sourceIds as strings ("9" > "10"), the way a
    text-only pipeline would; the default compares numbers.
    """
    if id_order == "numeric":
        max_id = F.max("sourceId")
    elif id_order == "text":
        max_id = F.max(F.col("sourceId").cast("string")).cast("long")
    else:
        raise ValueError(f"id_order must be 'numeric' or 'text', not {id_order!r}")
    return (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_name),
                   max_id.alias("max_source_id"),
                   F.min("ra").alias("min_ra"), F.max("ra").alias("max_ra"),
                   F.min("decl").alias("min_decl"), F.max("decl").alias("max_decl")))


def sky_bounds(df: DataFrame) -> DataFrame:
    """One row: bounding box of all positions and their number.

    An ungrouped aggregate: every partition reduces to one partial row, so the
    final single-task merge handles as many rows as there are partitions.
    Empty input gives null bounds and a count of 0.
    """
    return df.agg(F.min("ra").alias("min_ra"), F.max("ra").alias("max_ra"),
                  F.min("decl").alias("min_decl"), F.max("decl").alias("max_decl"),
                  F.count(F.lit(1)).alias("n_sources"))


def enclosing_box(boxes: DataFrame) -> DataFrame:
    """Smallest box enclosing every (min_ra, max_ra, min_decl, max_decl) box."""
    return boxes.agg(F.min("min_ra").alias("min_ra"), F.max("max_ra").alias("max_ra"),
                     F.min("min_decl").alias("min_decl"), F.max("max_decl").alias("max_decl"))


def object_displacement(extents: DataFrame, key: str = "objectId") -> DataFrame:
    """Planar diagonal of each object's box (no cos(decl), no wrap at ra = 0)."""
    return extents.select(key, planar_diagonal("min_ra", "max_ra", "min_decl", "max_decl")
                          .alias("displacement"))


def top_ranked(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first k rows in the given total order, numbered 1..k.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each partition
    keeps its own top k and only those reach the final merge. The rank is
    then numbered over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), *df.columns)


def largest_mover(displacements: DataFrame, key: str = "objectId") -> DataFrame:
    """The object with the largest displacement; ties go to the smallest id."""
    return (displacements.orderBy(F.col("displacement").desc(), F.col(key).asc())
                         .limit(1))
