"""Laws that hold between jobs, and results that must not depend on partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyframe.operators.ordered import exact_quantiles, ordered_scan
from skyframe.plans import extents, objects, shards


def test_counts_bounds_and_zones_agree(spark, sf_small):
    counts = shards.detections_per_object(spark, sf_small).agg(F.sum("n_sources")).first()[0]
    zoned = shards.quadrant_zones(spark, sf_small).count()
    assert counts == zoned
    bounds = extents.sky_bounds(spark, sf_small).first()
    assert extents.zone_labels(spark, sf_small).count() == bounds["n_sources"]
    box = extents.enclosing_box(spark, sf_small).first()
    assert tuple(box) == (bounds["min_ra"], bounds["max_ra"], bounds["min_decl"], bounds["max_decl"])
    ext_total = extents.current_object_extents(spark, sf_small).agg(F.sum("n_sources")).first()[0]
    assert ext_total == bounds["n_sources"]


def _skewed_rows(n_hot=3000, n_other=1500, seed=1):
    rng = random.Random(seed)
    # Made-up keyed rows: one key holds two thirds of them, with repeated values.
    rows = [(1, float(rng.randint(0, 500)), i) for i in range(n_hot)]
    rows += [(rng.randint(2, 60), float(rng.randint(0, 50)), n_hot + i) for i in range(n_other)]
    return rows


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ordered_scan_matches_window(spark, parts):
    df = spark.createDataFrame(_skewed_rows(), "k long, v double, id long").repartition(5)
    got = ordered_scan(df, "k", ["v", "id"], carry=["v", "id"], partitions=parts)
    w = Window.partitionBy("k").orderBy("v", "id")
    want = df.select("k", "v", "id", F.row_number().over(w).alias("seq"),
                     F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(map(tuple, got.select("k", "v", "id", "seq", "prev_v", "prev_id").collect())) == \
        sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_exact_quantiles_match_sorting(spark, parts):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k long, v double, id long")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        ranks = {"p10": F.ceil(F.col("n") * 0.1), "p50": F.ceil(F.col("n") * 0.5),
                 "p90": F.ceil(F.col("n") * 0.9)}
        got = {r["k"]: (r["n"], r["p10"], r["p50"], r["p90"]) for r in exact_quantiles(df, "k", "v", ranks).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_key = {}
    for k, v, _ in rows:
        by_key.setdefault(k, []).append(v)
    import math
    for k, vals in by_key.items():
        vals.sort()
        n = len(vals)
        want = tuple(vals[max(1, math.ceil(q * n)) - 1] for q in (0.1, 0.5, 0.9))
        assert got[k] == (n, *want)


def test_sequence_numbers_do_not_depend_on_partitions(spark, sf_small):
    a = objects.detection_sequence_numbers(spark, sf_small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = objects.detection_sequence_numbers(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b))
