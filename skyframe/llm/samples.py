"""Bounded samples of labelled rows, the same ones on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.session import saved

SLICE_BITS = 16


def bounded_sample(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """Up to ``most`` rows of each value of ``group``: those with the smallest hash of ``key``.

    Hashes are cut into 65,536 slices. Counting the rows of each tells in which slice a group's limit
    falls, and only rows up to there are ranked, so no task sees much more than ``most`` rows however
    large a group is. Pass the columns needed only, and few groups. Rows without a group are left out.
    """
    hashed = saved(rows.where(F.col(group).isNotNull()).withColumn("_hash", F.xxhash64(F.col(key)))
                   .withColumn("_slice", F.shiftright("_hash", 64 - SLICE_BITS)), "sample-rows")
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = hashed.groupBy(group, "_slice").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    last = slices.where(F.col("_before") < most).groupBy(group).agg(F.max("_slice").alias("_last"))
    order = Window.partitionBy(group).orderBy("_hash", F.xxhash64(*rows.columns))
    return (hashed.join(F.broadcast(last), group).where(F.col("_slice") <= F.col("_last"))  # one row for each label or language
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).select(*rows.columns))
