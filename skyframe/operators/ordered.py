"""Per-key ordered scans that stay balanced when one key holds most rows.

Numbering the rows of each key in order, or pairing each row with its
predecessor, is a window partitioned by the key; that puts every row of a key
on one task, and a bright star with a tenth of all detections would then be
sorted by a single task. Instead:

1. range-partition the rows on (key, order...): Spark samples the sort keys,
   so a hot key is spread over many consecutive range partitions; write the
   rows with their partition number once;
2. number the rows and take predecessors within each (partition, key) slice,
   a window whose groups are at most one range partition large;
3. per (partition, key) slice keep its row count and its last row (an
   algebraic aggregate: at most one row per key and partition);
4. over that small slice table, a window per key ordered by partition gives
   each slice the number of rows before it and the last row of the previous
   slice;
5. join the slices back: position = rows before + local position, and the
   first row of a slice takes the previous slice's last row as predecessor.

The slice table holds one row per (key, partition) pair present, so it grows
with the number of keys and partitions, not with the size of any key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.session import saved


def ordered_scan(df: DataFrame, key: str, order: list[str], carry: list[str] | None = None,
                 partitions: int | None = None, seq: str = "seq",
                 prev_prefix: str = "prev_", weight: str | None = None) -> DataFrame:
    """Add ``seq`` (1-based position within key by ``order``) and ``prev_<c>``.

    ``order`` must make rows of a key distinct (add a unique tiebreaker).
    ``prev_<c>`` is column c of the preceding row of the same key, null for
    the first row. With ``weight``, ``seq`` is instead the running sum of that
    column up to and including the row.
    """
    carry = carry or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = F.col(weight) if weight else F.lit(1)
    # Written once: both uses below must see the same slices, and a second range
    # shuffle could sample other boundaries.
    ranged = saved(df.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id()), "ranged")
    local_w = Window.partitionBy("_slice", key).orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lseq", F.sum(w_col).over(running))
    local = local.withColumn("_lfirst", F.row_number().over(local_w) == 1)
    for c in carry:
        local = local.withColumn(f"_lprev_{c}", F.lag(c).over(local_w))

    last = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_c_{c}") for c in carry]))
    slices = ranged.groupBy("_slice", key).agg(F.sum(w_col).alias("_n"), last.alias("_last"))
    slice_w = Window.partitionBy(key).orderBy("_slice")
    before = slice_w.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", key,
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.lag("_last").over(slice_w).alias("_prev_last"))

    out = local.join(slices, ["_slice", key])
    prevs = [F.when(F.col("_lfirst"), F.col(f"_prev_last._c_{c}"))
              .otherwise(F.col(f"_lprev_{c}")).alias(f"{prev_prefix}{c}") for c in carry]
    return out.select(*df.columns, (F.col("_offset") + F.col("_lseq")).cast("bigint").alias(seq),
                      *prevs)


def exact_quantiles(df: DataFrame, key: str, value: str, ranks: dict) -> DataFrame:
    """Values at given 1-based ranks of each key's ascending sort, exactly.

    ``ranks`` maps an output name to a rank expression of ``n`` (the key's
    row count), e.g. ``{"p50": F.ceil(F.col("n") * 0.5)}``; ranks below 1
    become 1. Values are first reduced to distinct (key, value) pairs with
    their multiplicity (combined map-side), then ordered by a distributed
    ordered scan that accumulates multiplicities, so no key's values are
    gathered in one task. A value covers ranks (running - count, running].
    The distinct table feeds the scan's sampling, its slices, and the counts,
    so it is written once to the shared work folder rather than recomputed
    from the input by each branch.
    Returns one row per key with ``n`` and one column per rank.
    """
    distinct = saved(df.where(F.col(value).isNotNull()).groupBy(key, value)
                     .agg(F.count(F.lit(1)).alias("_cnt")), "distinct")
    scanned = ordered_scan(distinct, key, [value], weight="_cnt", seq="_cum")
    counts = distinct.groupBy(key).agg(F.sum("_cnt").cast("bigint").alias("n"))
    wanted = counts.select(key, "n", *[F.greatest(F.lit(1), r.cast("bigint")).alias(name)
                                       for name, r in ranks.items()])
    covers = {name: (F.col("_cum") - F.col("_cnt") < F.col(name)) & (F.col(name) <= F.col("_cum"))
              for name in ranks}
    hits = (scanned.join(wanted, key)
            .where(F.greatest(*[c for c in covers.values()]) if len(covers) > 1 else list(covers.values())[0])
            .groupBy(key).agg(*[F.max(F.when(c, F.col(value))).alias(f"_v_{n}") for n, c in covers.items()]))
    out = wanted.join(hits, key, "left").select(key, "n", *[F.col(f"_v_{n}").alias(n) for n in ranks])
    return out.select(key, "n", *list(ranks))
