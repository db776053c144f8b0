"""Detections inside sky regions of any outline.

Every region is covered with cells of one grid: a search starts from two cells that make up
the whole sky and splits those that its outline may cross, down to the size of the grid's
cells. Cells surely inside a region take their numbers of detections per object, added up
once for all regions. Only detections in cells near an outline are tested one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.sky import unit_vector, valid_position
from skyframe.plans.common import current
from skyframe.session import saved
from skyframe.sources import tables

DEPTH = 9  # splits from cells of 180 degrees down to 0.35 degrees
ON_OUTLINE = 1e-15  # rounding error of products of unit vectors
# One entry per side of an outline: its first corner a, the normal n = a x b, and a . b.
SIDE_FIELDS = ["ax", "ay", "az", "nx", "ny", "nz", "ab"]
COVER_SCHEMA = f"regionId bigint, cell bigint, sides array<struct<{', '.join(f'{c}: double' for c in SIDE_FIELDS)}>>"


def vectors(ra: np.ndarray, decl: np.ndarray) -> np.ndarray:
    r, d = np.radians(ra), np.radians(decl)
    return np.stack([np.cos(d) * np.cos(r), np.cos(d) * np.sin(r), np.sin(d)], axis=-1)


def outline_sides(ra: np.ndarray, decl: np.ndarray) -> np.ndarray:
    """The sides of an outline, turned so that the smaller part of the sphere lies to their left."""
    a = vectors(ra, decl)
    a = a[np.any(a != np.roll(a, -1, axis=0), axis=1)]  # a corner given twice in a row has no side
    b = np.roll(a, -1, axis=0)
    top = a.sum(axis=0)
    top = top / np.linalg.norm(top) if np.linalg.norm(top) > 1e-9 else np.array([0.0, 0.0, 1.0])
    # Signed areas of the triangles between each side and a point amid the corners.
    area = 2 * np.arctan2(np.cross(a, b) @ top, 1 + a @ top + b @ top + (a * b).sum(axis=1)).sum()
    if np.remainder(area, 4 * np.pi) > 2 * np.pi:
        a, b = b, a
    return np.hstack([a, np.cross(a, b), (a * b).sum(axis=1)[:, None]])


def inside_and_distance(points: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector: whether it is inside the outline, and its angle to the nearest side."""
    a, n, ab = sides[:, :3], sides[:, 3:6], sides[:, 6]
    b = ab[:, None] * a + np.cross(n, a)
    pa, pb, pn = points @ a.T, points @ b.T, points @ n.T
    turned = np.arctan2(pn, ab - pa * pb).sum(axis=1)
    between = (points @ np.cross(n, a).T >= 0) & (points @ np.cross(b, n).T >= 0)
    across = np.abs(np.arcsin(np.clip(pn / np.linalg.norm(n, axis=1), -1, 1)))
    ends = np.arccos(np.clip(np.maximum(pa, pb), -1, 1))
    return turned > np.pi, np.where(between, across, ends).min(axis=1)


def covering_cells(sides: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the grid cells that a region touches, and which of them are surely inside it."""
    x, y, whole = np.array([0, 1]), np.array([0, 0]), np.array([False, False])
    for level in range(depth + 1):
        size = 180.0 / 2 ** level
        decl = (y + 0.5) * size - 90
        inside, distance = inside_and_distance(vectors((x + 0.5) * size, decl), sides)
        reach = np.radians(size / 2 * (1 + np.cos(np.radians(decl)))) + 1e-7  # no point of the cell is farther from its centre
        whole = whole | (inside & (distance > reach))
        kept = whole | inside | (distance <= reach)
        x, y, whole = x[kept], y[kept], whole[kept]
        if level < depth:
            x, y = (2 * x[:, None] + [0, 1, 0, 1]).ravel(), (2 * y[:, None] + [0, 0, 1, 1]).ravel()
            whole = np.repeat(whole, 4)
    return y * 2 ** (depth + 1) + x, whole


def region_cover(regions: DataFrame, depth: int = DEPTH) -> DataFrame:
    """One row per region and grid cell it touches; ``sides`` is null where the cell is surely inside."""

    def cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for region, ra, decl in zip(batch["regionId"], batch["ra"], batch["decl"]):
                sides = outline_sides(np.asarray(ra), np.asarray(decl))
                cells, whole = covering_cells(sides, depth)
                listed = [dict(zip(SIDE_FIELDS, side)) for side in sides.tolist()]
                yield pd.DataFrame({"regionId": region, "cell": cells, "sides": [None if w else listed for w in whole]})

    return regions.select("regionId", "ra", "decl").mapInPandas(cover, COVER_SCHEMA)


def grid_cell(ra: Column | str, decl: Column | str, depth: int = DEPTH) -> Column:
    """Number of the grid cell that holds a position."""
    ra, decl = (F.col(c) if isinstance(c, str) else c for c in (ra, decl))
    size, rows = 180.0 / 2 ** depth, 2 ** depth
    return F.least(F.floor((decl + 90.0) / size), F.lit(rows - 1)) * (2 * rows) + F.least(F.floor(ra / size), F.lit(2 * rows - 1))


def within(point: Column, sides: Column) -> Column:
    """True if a unit vector (struct x, y, z) is inside the outline or on it.

    Seen from a point inside, the outline turns once around to the left; the turns of
    its sides add up to a full circle.
    """
    def turn(total: Column, side: Column) -> Column:
        pa = point["x"] * side["ax"] + point["y"] * side["ay"] + point["z"] * side["az"]
        pn = point["x"] * side["nx"] + point["y"] * side["ny"] + point["z"] * side["nz"]
        # b = (a . b) a + n x a, so p . b needs no further fields.
        pb = side["ab"] * pa + (point["x"] * (side["ny"] * side["az"] - side["nz"] * side["ay"])
                                + point["y"] * (side["nz"] * side["ax"] - side["nx"] * side["az"])
                                + point["z"] * (side["nx"] * side["ay"] - side["ny"] * side["ax"]))
        ahead = side["ab"] - pa * pb
        on_side = (F.abs(pn) <= ON_OUTLINE) & (ahead <= ON_OUTLINE) & (pa + pb > 0)
        return total + F.when(on_side, F.lit(1000.0)).otherwise(F.atan2(pn, ahead))

    return F.aggregate(sides, F.lit(0.0), turn) > np.pi


def usable_outlines(regions: DataFrame) -> DataFrame:
    """Regions with as many right ascensions as declinations, valid corners and at least three different ones."""
    corners = F.arrays_zip("ra", "decl")
    valid = F.forall(corners, lambda c: F.coalesce(valid_position(c["ra"], c["decl"]), F.lit(False)))
    return regions.where((F.size("ra") == F.size("decl")) & valid & (F.size(F.array_distinct(corners)) >= 3))


def count_in_regions(detections: DataFrame, regions: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Detections and distinct objects inside every region, outline included.

    ``detections`` has objectId, ra and decl (valid positions); ``regions`` has regionId and
    the lists ra and decl of its corners in order. Neighbouring corners are joined by the
    shorter great-circle arc, and the region is the smaller part of the sphere so cut off.
    Regions without a usable outline are left out; an empty one counts 0.
    """
    outlines = usable_outlines(regions)
    # Outlines are few but slow to cover: dealt over all tasks, and covered once for both joins.
    tasks = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cover = saved(region_cover(outlines.repartition(tasks, "regionId"), depth), "region-cover")
    placed = detections.select("objectId", "ra", "decl", grid_cell("ra", "decl", depth).alias("cell"))
    per_object = placed.groupBy("cell", "objectId").agg(F.count(F.lit(1)).alias("n"))
    inside = per_object.join(cover.where(F.col("sides").isNull()), "cell").select("regionId", "objectId", "n")
    x, y, z = unit_vector("ra", "decl")
    near = (placed.join(cover.where(F.col("sides").isNotNull()), "cell")
            .withColumn("point", F.struct(x.alias("x"), y.alias("y"), z.alias("z")))
            .where(within(F.col("point"), F.col("sides"))).select("regionId", "objectId", F.lit(1).cast("long").alias("n")))
    counts = (inside.unionByName(near).groupBy("regionId", "objectId").agg(F.sum("n").alias("n"))
              .groupBy("regionId").agg(F.sum("n").alias("n_sources"), F.count("objectId").alias("n_objects")))
    zero = F.lit(0).cast("long")
    return outlines.select("regionId").join(counts, "regionId", "left").select(
        "regionId", F.coalesce("n_sources", zero).alias("n_sources"), F.coalesce("n_objects", zero).alias("n_objects"))


def region_detection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current detections and their objects inside each of the survey's sky regions."""
    return count_in_regions(current(spark, folder).where(valid_position()), tables.regions(spark, folder))
