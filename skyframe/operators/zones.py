"""Zoning of sky positions: midpoint grids, k-by-k grids and adaptive quadtrees.

A grid (or a bounding box) is a one-row DataFrame from an ungrouped
aggregate. It reaches the detections as a scalar subquery returning one
struct: Spark evaluates it once and uses the value in the projection, so no
join is needed and nothing passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.session import saved


def grid_splits(bounds: DataFrame) -> DataFrame:
    """Midpoint cuts of a (min_ra, max_ra, min_decl, max_decl) box; null for a null box."""
    return bounds.select(((F.col("min_ra") + F.col("max_ra")) / 2.0).alias("split_ra"),
                         ((F.col("min_decl") + F.col("max_decl")) / 2.0).alias("split_decl"))


def quadrant_label(ra, decl, split_ra, split_decl):
    """Two characters: '0' below the cut, '1' at or above it, ra first.

    A point on a cut goes to the upper cell.
    """
    return F.concat(F.when(ra < split_ra, F.lit("0")).otherwise(F.lit("1")),
                    F.when(decl < split_decl, F.lit("0")).otherwise(F.lit("1")))


def one_row(df: DataFrame, names: list[str]) -> dict:
    """Columns of a one-row DataFrame as values of a single scalar subquery."""
    value = df.select(F.struct(*names).alias("_row")).scalar()
    return {n: value.getField(n) for n in names}


def assign_zones(points: DataFrame, splits: DataFrame, keep: list[str]) -> DataFrame:
    """Label each point with its quadrant of a one-row grid of cuts.

    ``splits`` must hold exactly one row. A null grid (no bounds) can only
    come from empty input, so no row is labelled null.
    """
    cuts = one_row(splits, ["split_ra", "split_decl"])
    return points.select(*keep, quadrant_label(F.col("ra"), F.col("decl"),
                                               cuts["split_ra"], cuts["split_decl"]).alias("zone"))


def fixed_zones(points: DataFrame, split_ra: float, split_decl: float,
                keep: list[str]) -> DataFrame:
    """Label points with the quadrant of fixed cut values (no bounds needed)."""
    return points.select(*keep, quadrant_label(F.col("ra"), F.col("decl"),
                                               F.lit(float(split_ra)), F.lit(float(split_decl)))
                         .alias("zone"))


def grid_cells(points: DataFrame, bounds: DataFrame, k: int, keep: list[str]) -> DataFrame:
    """Cells of a k-by-k grid over the bounds; the maximum falls in the last cell."""
    if k < 1:
        raise ValueError("k must be at least 1")
    box = one_row(bounds, ["min_ra", "max_ra", "min_decl", "max_decl"])

    def cell(v: str, lo, hi):
        raw = F.floor((F.col(v) - lo) / (hi - lo) * F.lit(k))
        return (F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(k - 1)))).cast("int")

    return points.select(*keep, cell("ra", box["min_ra"], box["max_ra"]).alias("cell_ra"),
                         cell("decl", box["min_decl"], box["max_decl"]).alias("cell_decl"))


def quadtree_paths(points: DataFrame, bounds: DataFrame, levels: int,
                   keep: list[str]) -> DataFrame:
    """The quadrant path of every point through ``levels`` midpoint splits.

    Each level halves the point's current box at its own midpoint
    (cut = (lo + hi) / 2) and appends the quadrant label, so the path depends
    only on the root box and the point. Successive projections keep each
    level's box as columns rather than one exponentially nested expression.
    """
    box = one_row(bounds, ["min_ra", "max_ra", "min_decl", "max_decl"])
    cur = points.select(*keep, "ra", "decl", box["min_ra"].alias("_lo_ra"),
                        box["max_ra"].alias("_hi_ra"), box["min_decl"].alias("_lo_decl"),
                        box["max_decl"].alias("_hi_decl"), F.lit("").alias("path"))
    for _ in range(levels):
        mid_ra = (F.col("_lo_ra") + F.col("_hi_ra")) / 2.0
        mid_decl = (F.col("_lo_decl") + F.col("_hi_decl")) / 2.0
        up_ra = F.col("ra") >= mid_ra
        up_decl = F.col("decl") >= mid_decl
        cur = cur.select(
            *keep, "ra", "decl",
            F.concat("path", quadrant_label(F.col("ra"), F.col("decl"), mid_ra, mid_decl)).alias("path"),
            F.when(up_ra, mid_ra).otherwise(F.col("_lo_ra")).alias("_lo_ra"),
            F.when(up_ra, F.col("_hi_ra")).otherwise(mid_ra).alias("_hi_ra"),
            F.when(up_decl, mid_decl).otherwise(F.col("_lo_decl")).alias("_lo_decl"),
            F.when(up_decl, F.col("_hi_decl")).otherwise(mid_decl).alias("_hi_decl"))
    return cur.select(*keep, "path")


def adaptive_quadtree(points: DataFrame, bounds: DataFrame, capacity: int,
                      max_depth: int, key: str = "sourceId",
                      keep: list[str] | None = None) -> DataFrame:
    """Split crowded cells at their own midpoints until each holds <= capacity.

    Every point first gets its full path to ``max_depth``. Then, level by
    level, only the points still in crowded cells are counted per cell prefix
    (an algebraic aggregate, combined map-side). Points whose cell holds at
    most ``capacity`` detections are finished at that depth; the rest go one
    level down. The open set is written to the shared checkpoint folder
    at each level, so the plan does not grow with depth and a lost executor
    recomputes at most one level. Spark chooses how to join the crowded cells
    from their measured size.

    Returns ``keep`` columns, ``cell`` (labels along the path; '' for the
    root) and ``depth``.
    """
    keep = keep or [key]
    open_pts = saved(quadtree_paths(points, bounds, max_depth, keep), "paths")
    finished = []
    depth = 0
    while depth < max_depth:
        prefix = F.substring("path", 1, 2 * depth)
        counts = open_pts.groupBy(prefix.alias("_cell")).count()
        crowded = saved(counts.where(F.col("count") > capacity)
                        .select("_cell", F.lit(True).alias("_split")), "crowded-cells")
        tagged = open_pts.withColumn("_cell", prefix).join(crowded, "_cell", "left")
        finished.append(tagged.where(F.col("_split").isNull())
                              .select(*keep, F.col("_cell").alias("cell"),
                                      F.lit(depth).alias("depth")))
        if crowded.isEmpty():
            open_pts = None
            break
        open_pts = saved(tagged.where(F.col("_split")).select(*keep, "path"), "paths")
        depth += 1
    if open_pts is not None:
        finished.append(open_pts.select(*keep, F.substring("path", 1, 2 * depth).alias("cell"),
                                        F.lit(depth).alias("depth")))
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(*keep, "cell", F.col("depth").cast("int").alias("depth"))
