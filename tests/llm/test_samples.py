from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyframe.llm.samples import bounded_sample


def test_sample_of_one_large_group(spark):
    rows = spark.range(300_000).select("id", F.when(F.col("id") % 1000 == 0, "small").otherwise("large").alias("kind"))
    rows = rows.unionAll(spark.createDataFrame([(-1, None), (None, "small"), (-2, "one")], "id long, kind string"))
    order = Window.partitionBy("kind").orderBy(F.xxhash64("id"))
    for most in (1, 150, 2500):
        want = rows.where("kind is not null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank")
        got = bounded_sample(rows, "id", "kind", most)
        assert got.columns == rows.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert bounded_sample(rows.limit(0), "id", "kind", 5).count() == 0
