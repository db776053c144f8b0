"""Join every row with the latest earlier row of another table.

Both tables are range-partitioned together on (key, time), so a key with most of the
rows is spread over many tasks. Each task carries the last value forward within its
part of a key. What the next part starts with comes from a small table that holds the last value
of every part, one row for each key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.session import saved


def latest_before(rows: DataFrame, values: DataFrame, key: str, at: str, carry: list[str], partitions: int | None = None) -> DataFrame:
    """``rows`` with the columns ``carry`` of the row of ``values`` that has the same ``key`` and the latest ``at`` before their own.

    They are null where there is none, and where key or time is null. Of several
    values at one time the greatest counts. ``carry`` must not name columns of ``rows``.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.struct(F.col(at).alias("since"), *carry)
    # A value sorts after the rows of its own time, so it counts only from the next time on.
    mine = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.xxhash64(*rows.columns).alias("_tie"), F.struct(*rows.columns).alias("_row"))
    given = values.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at"), value.alias("_value"))
    both = mine.unionByName(given, allowMissingColumns=True).withColumn("_later", F.col("_value").isNotNull())
    # Written once: both uses below must see the same parts.
    ranged = saved(both.repartitionByRange(n, "_key", "_at", "_later", "_tie").withColumn("_part", F.spark_partition_id()), "asof")
    within = Window.partitionBy("_part", "_key").orderBy("_at", "_later", "_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = ranged.withColumn("_found", F.last("_value", ignorenulls=True).over(within)).where(~F.col("_later"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_key", "_part").agg(F.max("_value").alias("_last"))
              .select("_key", "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_before")))
    found = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_before"))
    return here.join(before, ["_key", "_part"], "left").select("_row.*", *[found[c].alias(c) for c in carry])
