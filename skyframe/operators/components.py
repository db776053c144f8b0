"""Connected components of a graph held as DataFrames.

Minimum-label propagation with pointer jumping: every round each vertex takes
the smallest label among itself and its neighbours, then the label of its
label (a vertex of the same component whose label is never larger). Jumping
halves label chains, so the number of rounds grows with the logarithm of the
graph's diameter rather than the diameter. Rounds go on until no label
changes. The tables between the joins are written to the shared checkpoint
folder, so plans stay short, a lost executor costs at most one round, and both
sides of each join are shuffled for that join alone, which lets adaptive
execution split the partition of a hub vertex or a giant component.
The component id is the smallest vertex id in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.session import saved


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex (``id``), given undirected ``src, dst`` edges."""
    both = saved(edges.select("src", "dst")
                 .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .distinct(), "edges")
    labels = saved(vertices.select("id", F.col("id").alias("component")).distinct(), "labels")
    changed = True
    while changed:
        offers = (both.join(labels.withColumnRenamed("id", "src"), "src")
                  .select(F.col("dst").alias("id"), "component", F.lit(None).cast("boolean").alias("own")))
        spread = saved(labels.select("id", "component", F.lit(True).alias("own")).unionByName(offers)
                       .groupBy("id").agg(F.min("component").alias("component"),
                                          F.min(F.when(F.col("own"), F.col("component"))).alias("old")),
                       "spread")
        parent = spread.select(F.col("id").alias("component"), F.col("component").alias("up"))
        jumped = saved(spread.join(parent, "component", "left")
                       .select("id", F.least("component", F.coalesce("up", "component")).alias("component"), "old"),
                       "labels")
        changed = not jumped.where(F.col("component") != F.col("old")).isEmpty()
        labels = jumped.drop("old")
    return labels
