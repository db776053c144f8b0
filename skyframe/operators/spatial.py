"""Sky proximity joins on a declination-zone by right-ascension-cell grid.

Points are keyed by a grid cell: zone = floor((decl + 90) / h) and an ra cell
whose width in that zone is at least h / cos(the zone's largest |decl|), with
a whole number of cells per turn so that cell indices wrap at ra = 0. With h
at least the search radius r, every point within r of a probe lies in a cell
that the probe's search circle touches: the zone above, its own and the one
below, and in each the ra cells spanned by ra +- the circle's half width at
that declination (all cells of a zone near a pole).

One side is replicated into the (few) cells its circles touch, the other
keeps its own cell, and an equi-join on (zone, cell) yields candidate pairs,
which the exact great-circle test filters. Work grows with the number of
true neighbours in each cell, never with a cross product of the tables;
adaptive execution splits a crowded cell across tasks. Both sides are
shuffled: the optimizer takes the replicated side for as small as the table it
comes from, and would collect all of it in the driver to broadcast it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.sky import angular_separation

ARCSEC = 1.0 / 3600.0


def _zone(decl, h: float):
    return F.floor((decl + F.lit(90.0)) / F.lit(h)).cast("long")


def _cells_in_zone(zone, h: float):
    """Number of ra cells of a zone: at least 1, width >= h / cos(max |decl| of the zone)."""
    lo = zone * F.lit(h) - F.lit(90.0)
    hi = lo + F.lit(h)
    worst = F.greatest(F.abs(lo), F.abs(hi))
    c = F.cos(F.radians(F.least(worst, F.lit(90.0))))
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) * c / F.lit(h))).cast("long")


def _ra_cell(ra, n_cells):
    width = F.lit(360.0) / n_cells
    return F.least(F.floor(ra / width).cast("long"), n_cells - 1)


def with_cell(df: DataFrame, h: float, ra: str = "ra", decl: str = "decl") -> DataFrame:
    """Key each point by its own (_zone, _cell)."""
    z = _zone(F.col(decl), h)
    return df.withColumn("_zone", z).withColumn("_cell", _ra_cell(F.col(ra), _cells_in_zone(z, h)))


def with_search_cells(df: DataFrame, h: float, radius: float, ra: str = "ra",
                      decl: str = "decl") -> DataFrame:
    """One row per (point, cell its search circle of ``radius`` may reach)."""
    if radius > h:
        raise ValueError("grid height must be at least the search radius")
    z0 = _zone(F.col(decl), h)
    rows = df.withColumn("_zone", F.explode(F.sequence(z0 - 1, z0 + 1)))
    zmax = int(math.floor(180.0 / h))
    rows = rows.where((F.col("_zone") >= 0) & (F.col("_zone") <= zmax))
    n = _cells_in_zone(F.col("_zone"), h)
    # Half width in ra of the circle: asin(sin r / cos(|decl| + r)), all ra near a pole.
    edge = F.abs(F.col(decl)) + F.lit(radius)
    ratio = F.lit(math.sin(math.radians(radius))) / F.cos(F.radians(F.least(edge, F.lit(90.0))))
    half = F.when((edge >= 90.0) | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
    width = F.lit(360.0) / n
    lo = F.floor((F.col(ra) - half) / width).cast("long")
    hi = F.floor((F.col(ra) + half) / width).cast("long")
    span = F.when((half >= 180.0) | (hi - lo + 1 >= n), F.sequence(F.lit(0).cast("long"), n - 1)) \
            .otherwise(F.sequence(lo, hi))
    return (rows.withColumn("_c", F.explode(span))
                .withColumn("_cell", F.pmod(F.col("_c"), n)).drop("_c"))


def pairs_within(probes: DataFrame, targets: DataFrame, radius: float,
                 probe_cols: dict[str, str], target_cols: dict[str, str],
                 h: float | None = None) -> DataFrame:
    """Candidate pairs (probe, target) with great-circle separation <= radius (degrees).

    ``probe_cols`` / ``target_cols`` map the output names to the input columns
    to keep; both inputs need ``ra`` and ``decl``. Output adds ``sep_deg``.
    Targets are replicated into the cells their circles touch (use the
    smaller table as targets); probes keep their own cell.
    """
    h = h or radius
    p = with_cell(probes.select(*[F.col(c).alias(n) for n, c in probe_cols.items()],
                                F.col("ra").alias("_pra"), F.col("decl").alias("_pdecl")),
                  h, "_pra", "_pdecl")
    t = with_search_cells(targets.select(*[F.col(c).alias(n) for n, c in target_cols.items()],
                                         F.col("ra").alias("_tra"), F.col("decl").alias("_tdecl")),
                          h, radius, "_tra", "_tdecl")
    sep = angular_separation("_pra", "_pdecl", "_tra", "_tdecl")
    return (p.join(t.hint("merge"), ["_zone", "_cell"])
            .withColumn("sep_deg", sep)
            .where(F.col("sep_deg") <= F.lit(radius))
            .drop("_zone", "_cell", "_pra", "_pdecl", "_tra", "_tdecl"))
