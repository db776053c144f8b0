"""Right-ascension arcs that are correct across ra = 0.

The smallest arc holding a set of ra values is the circle minus the largest
gap between neighbouring values (the wrap gap first + 360 - last included).
A sorted-gap computation needs every value of an object in one ordered
window, which would put a hot object (a tenth of all rows) on one task. But
only one gap can exceed 180 degrees, so two algebraic aggregates settle
almost every object exactly:

1. the wrap gap (min_ra + 360) - max_ra exceeds 180: the arc starts at min_ra;
2. the gap from the largest ra below 180 to the smallest ra at or above 180
   exceeds 180: the arc starts at that smallest value.

Only objects spread so widely that neither holds (no gap over 180 degrees)
have their gaps measured, and they are joined back by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _finish(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, "n_sources", "ra_start",
                     ((F.col("ra_start") + F.col("ra_width")) % 360.0).alias("ra_end"),
                     "ra_width", "min_decl", "max_decl")


def smallest_ra_arcs(points: DataFrame, key: str = "objectId") -> DataFrame:
    """Per key: n_sources, ra_start, ra_end, ra_width, min_decl, max_decl.

    ra_width = 360 - largest gap; ra_start is the value just after the
    largest gap (the smallest such value on a tie); ra_end = (ra_start +
    ra_width) mod 360.
    """
    pts = points.select(key, "ra", "decl")
    summary = (pts.groupBy(key)
               .agg(F.count(F.lit(1)).alias("n_sources"),
                    F.min("ra").alias("min_ra"), F.max("ra").alias("max_ra"),
                    F.min("decl").alias("min_decl"), F.max("decl").alias("max_decl"),
                    F.max(F.when(F.col("ra") < 180.0, F.col("ra"))).alias("below_hi"),
                    F.min(F.when(F.col("ra") >= 180.0, F.col("ra"))).alias("above_lo")))
    wrap_gap = (F.col("min_ra") + 360.0) - F.col("max_ra")
    mid_gap = F.col("above_lo") - F.col("below_hi")
    solved = summary.select(
        key, "n_sources", "min_decl", "max_decl",
        F.when(wrap_gap > 180.0, F.col("min_ra"))
         .when(mid_gap > 180.0, F.col("above_lo")).alias("ra_start"),
        F.when(wrap_gap > 180.0, F.col("max_ra") - F.col("min_ra"))
         .when(mid_gap > 180.0, 360.0 - mid_gap).alias("ra_width"))
    easy = solved.where(F.col("ra_start").isNotNull())
    hard = solved.where(F.col("ra_start").isNull()).select(key, "n_sources", "min_decl", "max_decl")

    # Widely spread objects: gaps within each degree of ra, which deals an object over many
    # tasks, and between one occupied degree and the next, at most 360 for each object.
    degrees = pts.join(hard.select(key), key, "left_semi").select(key, "ra", F.floor("ra").alias("_degree")).distinct()
    inner = F.col("ra") - F.lag("ra").over(Window.partitionBy(key, "_degree").orderBy("ra"))
    ends = (degrees.withColumn("_gap", inner).groupBy(key, "_degree")
            .agg(F.min("ra").alias("_first"), F.max("ra").alias("_last"),
                 F.max(F.struct(F.col("_gap").alias("gap"), (-F.col("ra")).alias("before"))).alias("_inner")))
    w = Window.partitionBy(key).orderBy("_degree")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    outer = F.coalesce(F.col("_first") - F.lag("_last").over(w), F.col("_first") + 360.0 - F.last("_last").over(whole))
    start = (ends.select(key, F.greatest("_inner", F.struct(outer.alias("gap"), (-F.col("_first")).alias("before"))).alias("_widest"))
             .groupBy(key).agg(F.max("_widest").alias("_widest"))
             .select(key, (-F.col("_widest.before")).alias("ra_start"), F.col("_widest.gap").alias("max_gap")))
    general = (hard.join(start, key)
               .select(key, "n_sources", "min_decl", "max_decl", "ra_start",
                       (360.0 - F.col("max_gap")).alias("ra_width")))
    return _finish(easy.unionByName(general), key)
