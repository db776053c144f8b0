"""Loading text shards as they land in a delivery folder, each file once.

A store is a folder with three growing Parquet tables and the stream's checkpoint,
which remembers the files loaded:

* ``detections``: valid lines, typed, with shard and line number;
* ``quarantine``: the others, with shard, line number and reason;
* ``shards``: every loaded shard with its number of valid and invalid lines.

A run that fails is repeated by the next one, which may append lines that are there
already. Readers therefore take each line of a shard once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.operators.merge import stored_rows
from skyframe.plans.ingest import check_source_lines, refused_lines, typed_lines
from skyframe.session import saved
from skyframe.sources.ddl import Layout
from skyframe.sources.shards import file_lines, number_lines
from skyframe.streaming.detections import run_until_caught_up

SHARDS_SCHEMA = "shard string, n_valid bigint, n_invalid bigint"


def load_new_shards(spark: SparkSession, deliveries: str, store: str, layout: Layout, shard: Column | None = None) -> None:
    """Load the files under ``deliveries`` that no earlier run has loaded into ``store``.

    Files may be plain or compressed. ``shard`` is an expression for a file's name in
    the tables, by default its path.
    """
    files = spark.readStream.option("recursiveFileLookup", "true").text(deliveries)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = saved(number_lines(batch), "shard-lines")
        checked = check_source_lines(lines, layout)
        typed_lines(checked, layout).write.mode("append").parquet(f"{store}/detections")
        refused_lines(checked, layout).write.mode("append").parquet(f"{store}/quarantine")
        outcomes = checked.select("shard", "_ok").unionByName(lines.select("shard", F.lit(None).cast("boolean").alias("_ok")))
        (outcomes.groupBy("shard").agg(F.count_if("_ok").alias("n_valid"), F.count_if(~F.col("_ok")).alias("n_invalid"))
         .write.mode("append").parquet(f"{store}/shards"))

    run_until_caught_up(file_lines(files, shard).writeStream.foreachBatch(load)
                        .option("checkpointLocation", f"{store}/checkpoint"))


def _stored_lines(spark: SparkSession, store: str, layout: Layout) -> DataFrame:
    return stored_rows(spark, f"{store}/detections", f"{layout.ddl_string()}, shard string, line_no bigint")


def loaded_detections(spark: SparkSession, store: str, layout: Layout) -> DataFrame:
    """The valid lines loaded so far, typed, each once."""
    return _stored_lines(spark, store, layout).dropDuplicates(["shard", "line_no"])


def load_log(spark: SparkSession, store: str, layout: Layout) -> DataFrame:
    """What each shard added: valid and invalid lines, and detections and objects that no shard before it has.

    Shards count in order of their names, so the log does not depend on how they
    were spread over runs.
    """
    lines = _stored_lines(spark, store, layout)
    log = stored_rows(spark, f"{store}/shards", SHARDS_SCHEMA).dropDuplicates(["shard"])
    for key, name in (("sourceId", "n_new_sources"), ("objectId", "n_new_objects")):
        firsts = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("shard").alias("shard"))
        log = log.join(firsts.groupBy("shard").agg(F.count(F.lit(1)).alias(name)), "shard", "left").fillna(0, [name])
    return log
