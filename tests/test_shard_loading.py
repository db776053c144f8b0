"""Text shards that land in a folder are loaded once, whatever the runs."""

from __future__ import annotations

import gzip

from skyframe.session import new_output_dir
from skyframe.sources.ddl import Column, Layout
from skyframe.streaming.shards import load_log, load_new_shards, loaded_detections

LAYOUT = Layout("Source", (Column("sourceId", "NUMBER(19, 0)", "bigint", True), Column("objectId", "NUMBER(19, 0)", "bigint", False),
                           Column("ra", "FLOAT (24)", "double", True), Column("decl", "FLOAT (24)", "double", True)))
# Made-up shards with repeats, blank lines, bad numbers and a missing field.
SHARDS = {"a.csv": "1,10,5.0,1.0\n1,10,5.0,1.0\n\n2,NULL,6.0,1.0\nx,10,5.0,1.0\n", "b.csv": "2,NULL,6.0,1.0\n3,10,7.0,NULL\n4,11,7.5,1.0\n",
          "c.csv": "\n \n", "d.csv": "4,11,7.5,1.0\n5,11,8.0\n6,12,8.0,1.0"}
LOG = {("a.csv", 3, 1, 2, 1), ("b.csv", 2, 1, 1, 1), ("c.csv", 0, 0, 0, 0), ("d.csv", 2, 1, 1, 1)}


def write(folder, name):
    if name in ("b.csv", "d.csv"):
        (folder / f"{name}.gz").write_bytes(gzip.compress(SHARDS[name].encode()))
    else:
        (folder / name).write_text(SHARDS[name])


def log_of(spark, store):
    rows = load_log(spark, store, LAYOUT).collect()
    return {(r.shard.rsplit("/", 1)[1].removesuffix(".gz"), *r[1:]) for r in rows}


def test_each_shard_is_loaded_once(spark, tmp_path):
    store = new_output_dir(spark, "store")
    for names in (["a.csv"], [], ["b.csv", "c.csv"], ["d.csv"]):
        for name in names:
            write(tmp_path, name)
        load_new_shards(spark, str(tmp_path), store, LAYOUT)
    assert log_of(spark, store) == LOG
    loaded = loaded_detections(spark, store, LAYOUT)
    assert sorted((r.sourceId, r.line_no) for r in loaded.collect()) == [(1, 1), (1, 2), (2, 1), (2, 4), (4, 1), (4, 3), (6, 3)]
    refused = spark.read.parquet(f"{store}/quarantine")
    assert {(r.line_no, r.reason) for r in refused.collect()} == {(5, "bad sourceId"), (2, "null decl"), (2, "expected 4 fields, found 3")}


def test_lines_appended_again_after_a_failure_count_once(spark, tmp_path):
    """A run that stops before it is recorded repeats its files: their rows are in the tables twice."""
    store = new_output_dir(spark, "store")
    for name in SHARDS:
        write(tmp_path, name)
    load_new_shards(spark, str(tmp_path), store, LAYOUT)
    for table in ("detections", "shards"):
        rows = spark.read.parquet(f"{store}/{table}").collect()
        spark.createDataFrame(rows, spark.read.parquet(f"{store}/{table}").schema).write.mode("append").parquet(f"{store}/{table}")
    assert log_of(spark, store) == LOG
    assert loaded_detections(spark, store, LAYOUT).count() == 7
