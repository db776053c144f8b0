"""Friends-of-friends grouping that stays linear inside crowded spots.

Points are linked when their great-circle separation is at most r; groups
are the connected components. Emitting every pair within r would be
quadratic in a crowded spot (a source detected in thousands of exposures).
Instead points are first gathered into fine grid cells (height r / 2):

* a cell whose points' bounding box has a diagonal of at most r is a
  *clique*: all its points are linked, so it becomes one node, its smallest
  id. Other cells keep their points as separate nodes;
* two nodes' cells are compared by their boxes: if the farthest corners are
  within r every cross pair is linked (one node edge); if the nearest edges
  are farther than r no pair is; only the remaining uncertain cell pairs are
  settled point by point, with the exact separation.

Box distances use a local flat approximation with a safety margin, and cells
near the poles are always checked point by point, so every decision taken
from boxes is exact. Components over the node graph give each point the
smallest id of its group.

Tables of points, cells and cell pairs are joined by shuffling both sides. In
files they are a fraction of their size in memory, so the optimizer would
broadcast several of them at once through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.sky import angular_separation
from skyframe.operators.components import connected_components
from skyframe.operators.spatial import pairs_within, with_cell
from skyframe.session import saved

_MARGIN = 1e-6
_POLAR = 80.0


def _box_distances(r: float):
    """Lower and upper bounds (deg) of distances between points of boxes a_* and b_*."""
    # b's ra interval shifted by a whole turn to lie next to a's.
    shift = F.when(F.col("b_mid") - F.col("a_mid") > 180.0, -360.0) \
             .when(F.col("b_mid") - F.col("a_mid") < -180.0, 360.0).otherwise(0.0)
    b_lo, b_hi = F.col("b_lo_ra") + shift, F.col("b_hi_ra") + shift
    top = F.greatest(F.abs("a_lo_de"), F.abs("a_hi_de"), F.abs("b_lo_de"), F.abs("b_hi_de"))
    low = F.least(F.abs("a_lo_de"), F.abs("a_hi_de"), F.abs("b_lo_de"), F.abs("b_hi_de"))
    crosses = (F.signum("a_lo_de") != F.signum("b_hi_de")) | (F.signum("a_hi_de") != F.signum("b_lo_de"))
    c_small = F.cos(F.radians(F.least(top, F.lit(90.0))))
    c_large = F.when(crosses, F.lit(1.0)).otherwise(F.cos(F.radians(low)))
    gap_ra = F.greatest(F.lit(0.0), F.col("a_lo_ra") - b_hi, b_lo - F.col("a_hi_ra")) * c_small
    gap_de = F.greatest(F.lit(0.0), F.col("a_lo_de") - F.col("b_hi_de"), F.col("b_lo_de") - F.col("a_hi_de"))
    span_ra = (F.greatest(F.col("a_hi_ra"), b_hi) - F.least(F.col("a_lo_ra"), b_lo)) * c_large
    span_de = F.greatest(F.col("a_hi_de"), F.col("b_hi_de")) - F.least(F.col("a_lo_de"), F.col("b_lo_de"))
    nearest = F.sqrt(gap_ra * gap_ra + gap_de * gap_de)
    farthest = F.sqrt(span_ra * span_ra + span_de * span_de)
    return nearest, farthest, top


def cell_plan(points: DataFrame, radius: float, key: str):
    """Fine cells, point nodes and judged candidate cell pairs for a radius (deg).

    Returns (cells, nodes, judged, to_check): cells with ``n``, ``rep``, box
    and ``clique``; points with their ``_cell_id`` and ``node``; candidate cell
    pairs a < b flagged ``sure`` / ``apart``; and the cell pairs (a, b) whose
    points must be compared one by one (uncertain pairs, and a non-clique
    cell with itself).
    """
    h = radius / 2.0
    cell_id = F.shiftleft("_zone", 32) + F.col("_cell")
    pts = saved(with_cell(points.select(key, "ra", "decl"), h)
                .select(key, "ra", "decl", cell_id.alias("_cell_id")), "cell-points")
    cells = pts.groupBy("_cell_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("rep"),
        F.min("ra").alias("lo_ra"), F.max("ra").alias("hi_ra"),
        F.min("decl").alias("lo_de"), F.max("decl").alias("hi_de"))
    span_ra = (F.col("hi_ra") - F.col("lo_ra")) * F.cos(F.radians(
        F.least(F.abs("lo_de"), F.abs("hi_de"))))
    diag = F.sqrt(span_ra * span_ra + (F.col("hi_de") - F.col("lo_de")) ** 2)
    polar = F.greatest(F.abs("lo_de"), F.abs("hi_de")) > _POLAR
    cells = cells.withColumn("clique", (F.col("n") == 1)
                             | (~polar & (diag <= radius * (1 - _MARGIN))))
    cells = saved(cells, "cells")

    # Node of each point: its cell's smallest id for cliques, itself otherwise.
    nodes = saved(pts.join(cells.select("_cell_id", "clique", "rep").hint("merge"), "_cell_id")
             .select(key, "ra", "decl", "_cell_id", "clique",
                     F.when(F.col("clique"), F.col("rep")).otherwise(F.col(key)).alias("node")), "nodes")

    # Candidate cell pairs: cells whose boxes may come within radius.
    centers = cells.select("_cell_id", ((F.col("lo_ra") + F.col("hi_ra")) / 2).alias("ra"),
                           ((F.col("lo_de") + F.col("hi_de")) / 2).alias("decl"))
    reach = radius + float(h * math.sqrt(2.0) * 2.0)
    cand = (pairs_within(centers, centers, reach, {"a": "_cell_id"}, {"b": "_cell_id"}, h=reach)
            .where(F.col("a") < F.col("b")).select("a", "b"))
    box = cells.select("_cell_id", "lo_ra", "hi_ra", "lo_de", "hi_de", "clique",
                       ((F.col("lo_ra") + F.col("hi_ra")) / 2).alias("mid"))
    pa = box.select(*[F.col(c).alias(f"a_{c}") if c != "_cell_id" else F.col(c).alias("a")
                      for c in box.columns])
    pb = box.select(*[F.col(c).alias(f"b_{c}") if c != "_cell_id" else F.col(c).alias("b")
                      for c in box.columns])
    judged = cand.join(pa.hint("merge"), "a").join(pb.hint("merge"), "b")
    nearest, farthest, top = _box_distances(radius)
    judged = saved(judged.select(
        "a", "b",
        (F.col("a_clique") & F.col("b_clique") & (top <= _POLAR)
         & (farthest <= radius * (1 - _MARGIN))).alias("sure"),
        ((top <= _POLAR) & (nearest > radius * (1 + _MARGIN))).alias("apart")), "cell-pairs")
    uncertain = judged.where(~F.col("sure") & ~F.col("apart")).select("a", "b")
    inside = cells.where(~F.col("clique")).select(F.col("_cell_id").alias("a"),
                                                  F.col("_cell_id").alias("b"))
    return cells, nodes, judged, uncertain.unionByName(inside)


def _point_pairs(nodes: DataFrame, to_check: DataFrame, radius: float, key: str) -> DataFrame:
    """Point pairs (ka in cell a, kb in cell b) of the listed cell pairs within radius."""
    pa_pts = nodes.select(F.col("_cell_id").alias("a"), F.col(key).alias("ka"),
                          F.col("node").alias("na"), F.col("ra").alias("ra_a"),
                          F.col("decl").alias("de_a"))
    pb_pts = nodes.select(F.col("_cell_id").alias("b"), F.col(key).alias("kb"),
                          F.col("node").alias("nb"), F.col("ra").alias("ra_b"),
                          F.col("decl").alias("de_b"))
    return (to_check.join(pa_pts.hint("merge"), "a").join(pb_pts.hint("merge"), "b")
            .where(F.col("ka") != F.col("kb"))
            .where(angular_separation("ra_a", "de_a", "ra_b", "de_b") <= radius))


def friends_of_friends(points: DataFrame, radius: float, key: str = "sourceId") -> DataFrame:
    """``key, group_id, group_size`` for points (``key, ra, decl``) linked within radius (deg)."""
    cells, nodes, judged, to_check = cell_plan(points, radius, key)
    reps = cells.select("_cell_id", "rep")
    sure_edges = (judged.where("sure").join(reps.withColumnRenamed("_cell_id", "a").hint("merge"), "a")
                  .select(F.col("rep").alias("src"), "b")
                  .join(reps.withColumnRenamed("_cell_id", "b").hint("merge"), "b")
                  .select("src", F.col("rep").alias("dst")))
    point_edges = (_point_pairs(nodes, to_check, radius, key)
                   .where(F.col("na") != F.col("nb"))
                   .select(F.col("na").alias("src"), F.col("nb").alias("dst")).distinct())
    edges = sure_edges.unionByName(point_edges)
    comps = connected_components(nodes.select(F.col("node").alias("id")).distinct(), edges)
    labelled = nodes.join(comps.withColumnRenamed("id", "node").hint("merge"), "node")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labelled.join(sizes.hint("merge"), "component")
            .select(key, F.col("component").alias("group_id"), "group_size"))


def neighbor_counts(points: DataFrame, radius: float, key: str = "objectId") -> DataFrame:
    """``key, n_neighbors``: other points within radius (deg) of each point.

    A clique cell contributes its other points, a surely linked cell pair its
    whole cells, and only uncertain cell pairs are compared point by point.
    """
    cells, nodes, judged, to_check = cell_plan(points, radius, key)
    sizes = cells.select("_cell_id", "n")
    sure = judged.where("sure").select("a", "b")
    both = sure.unionByName(sure.select(F.col("b").alias("a"), F.col("a").alias("b")))
    from_sure = (both.join(sizes.withColumnRenamed("_cell_id", "b").hint("merge"), "b")
                 .groupBy("a").agg(F.sum("n").alias("_sure")))
    pairs = _point_pairs(nodes, to_check, radius, key).select("ka", "kb")
    directed = pairs.unionByName(pairs.select(F.col("kb").alias("ka"), F.col("ka").alias("kb")))
    from_points = directed.distinct().groupBy(F.col("ka").alias(key)).agg(F.count(F.lit(1)).alias("_pts"))
    own = F.when(F.col("clique"), F.col("n") - 1).otherwise(0)
    return (nodes.select(key, "_cell_id", "clique")
            .join(sizes.hint("merge"), "_cell_id")
            .join(from_sure.withColumnRenamed("a", "_cell_id").hint("merge"), "_cell_id", "left")
            .join(from_points.hint("merge"), key, "left")
            .select(key, (own + F.coalesce("_sure", F.lit(0)) + F.coalesce("_pts", F.lit(0)))
                    .cast("bigint").alias("n_neighbors")))


def with_partner_elsewhere(points: DataFrame, radius: float, group: str,
                           key: str = "sourceId") -> DataFrame:
    """Keys of points that have another point within radius (deg) with a different ``group``.

    Decided per fine cell where possible: a clique cell holding two groups
    marks all its points; a surely linked neighbour cell marks a point when
    it holds a group other than the point's; only uncertain cell pairs and
    non-clique cells compare points one by one.
    """
    _, nodes, judged, to_check = cell_plan(points, radius, key)
    pts = nodes.join(points.select(key, group).hint("merge"), key)
    cstat = pts.groupBy("_cell_id").agg(F.min(group).alias("g_lo"), F.max(group).alias("g_hi"))
    sure = judged.where("sure").select("a", "b")
    both = sure.unionByName(sure.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = (both.join(cstat.withColumnRenamed("_cell_id", "b").hint("merge"), "b")
              .groupBy("a").agg(F.max((F.col("g_lo") != F.col("g_hi")).cast("int")).alias("n_multi"),
                                F.min("g_lo").alias("v_lo"), F.max("g_hi").alias("v_hi")))
    by_cells = (pts.join(cstat.hint("merge"), "_cell_id")
                .join(around.withColumnRenamed("a", "_cell_id").hint("merge"), "_cell_id", "left")
                .where((F.col("clique") & (F.col("g_lo") != F.col("g_hi")))
                       | (F.col("n_multi") == 1)
                       | (F.col("v_lo") != F.col("v_hi"))
                       | (F.col("v_lo") != F.col(group)))
                .select(key))
    gp = pts.select(key, F.col(group).alias("_g"))
    by_points = (_point_pairs(nodes, to_check, radius, key)
                 .join(gp.withColumnRenamed(key, "ka").withColumnRenamed("_g", "ga").hint("merge"), "ka")
                 .join(gp.withColumnRenamed(key, "kb").withColumnRenamed("_g", "gb").hint("merge"), "kb")
                 .where(F.col("ga") != F.col("gb")))
    directed = by_points.select(F.col("ka").alias(key)).unionByName(by_points.select(F.col("kb").alias(key)))
    return by_cells.unionByName(directed).distinct()
