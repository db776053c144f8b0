"""Merged tables, incremental extents and partitioned writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyframe.plans import catalog
from skyframe.plans import tables as p
from skyframe.session import new_output_dir
from skyframe.sources import tables
from tests.compare import assert_same, duck

CASES = [
    (p.source_reprocessing_upsert, p.SOURCE_REPROCESSING_UPSERT_SQL),
    (p.object_catalog_upsert, p.OBJECT_CATALOG_UPSERT_SQL),
    (p.incremental_object_extents, p.INCREMENTAL_OBJECT_EXTENTS_SQL),
    (p.object_chunk_partitioned_write, p.OBJECT_CHUNK_PARTITIONED_WRITE_SQL),
    (p.zone_partitioned_write, p.ZONE_PARTITIONED_WRITE_SQL),
    (catalog.detection_version_history, catalog.DETECTION_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=0.0)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rebuilt_catalogue_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(catalog.object_catalog_rebuild(spark, folder), duck(folder, catalog.OBJECT_CATALOG_REBUILD_SQL), rel=1e-9)


def test_versions_that_arrive_late_were_never_current(spark, sf_tiny, tmp_path):
    """Made-up arrivals of one detection: version 2, then 1 (late), then 4 and 3 at one instant."""
    row = tables.detections(spark, sf_tiny).limit(1).withColumn("sourceId", F.lit(7).cast("long"))
    arrivals = [(2, 1), (1, 2), (4, 3), (3, 3)]
    versions = [row.withColumn("procHistoryId", F.lit(v).cast("long"))
                .withColumn("loadedAt", F.timestamp_seconds(F.lit(day * 86400))) for v, day in arrivals]
    rows = versions[0]
    for version in versions[1:]:
        rows = rows.unionByName(version)
    rows.write.parquet(str(tmp_path / "catalog_source.parquet"))
    got = {r.procHistoryId: (r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in catalog.detection_version_history(spark, str(tmp_path)).collect()}
    assert got == {2: (2, 4), 4: (4, None)}


def test_merge_is_idempotent_and_order_free(spark):
    rows = [(1, 10, "a"), (1, 12, "b"), (2, 10, "c"), (1, 11, "d"), (3, 5, "e"), (3, 5, "e")]
    schema = "sourceId long, procHistoryId long, v string"

    def merged(*parts):
        table = p.current_detections_table(spark, new_output_dir(spark, "merge-test"), schema)
        assert table.rows().count() == 0
        for part in parts:
            table.merge(spark.createDataFrame(part, schema))
        compact = table.compacted(new_output_dir(spark, "compacted"))
        assert compact.stored().count() == compact.rows().count()
        assert sorted(compact.rows().collect()) == sorted(table.rows().collect())
        return sorted(tuple(r) for r in table.rows().collect())

    want = [(1, 12, "b"), (2, 10, "c"), (3, 5, "e")]
    assert merged([rows[0], rows[2]], [rows[1]], [], [rows[3], rows[4], rows[5]], [rows[1]]) == want
    assert merged(rows) == want


def test_a_merge_stores_only_its_delivery(spark):
    table = p.current_detections_table(spark, new_output_dir(spark, "merge-test"), "sourceId long, procHistoryId long")
    table.merge(spark.range(1000).select(F.col("id").alias("sourceId"), F.lit(1).cast("long").alias("procHistoryId")))
    table.merge(spark.createDataFrame([(5, 2)], "sourceId long, procHistoryId long"))
    assert table.stored().count() == 1001


def test_days_folded_in_parts_again_or_at_once_give_the_same_extents(spark, odd_dir):
    src = tables.detections(spark, odd_dir)
    extents, counted = new_output_dir(spark, "ext"), new_output_dir(spark, "counted")
    months = p.arrival_batches(spark, src)
    half = F.col("sourceId") % 2 == 0
    for start in months:
        batch = p.in_batch(src, start, "month")
        p.fold_extents(spark, extents, counted, batch.where(half))
        p.fold_extents(spark, extents, counted, batch)
    p.fold_extents(spark, extents, counted, p.in_batch(src, months[0], "month"))
    assert_same(p.folded_extents(spark, extents), duck(odd_dir, p.INCREMENTAL_OBJECT_EXTENTS_SQL), rel=0.0)
    stored = spark.read.parquet(counted)
    assert stored.count() == stored.select("sourceId", "procHistoryId").distinct().count()
