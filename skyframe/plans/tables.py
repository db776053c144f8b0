"""Maintained tables: keyed merges, incremental extents and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyframe.functions.sky import valid_position
from skyframe.operators.extents import object_extents
from skyframe.operators.merge import KeyedTable, stored_rows
from skyframe.operators.versions import distinct_objects
from skyframe.plans.common import CURRENT_SQL, GOOD_SQL, OBJECTS_SQL, VALID_SQL
from skyframe.plans.extents import zone_labels
from skyframe.session import new_output_dir
from skyframe.sources import tables

UPSERT_COLUMNS = ["sourceId", "scienceCcdExposureId", "filterId", "objectId", "movingObjectId",
                  "procHistoryId", "ra", "raSigmaForDetection", "raSigmaForWcs", "decl",
                  "declSigmaForDetection", "declSigmaForWcs", "taiMidPoint", "taiRange", "psfFlux",
                  "psfFluxSigma", "apFlux", "apFluxSigma", "Ixx", "Iyy", "Ixy", "snr", "chi2", "sky",
                  "skySigma", "extendedness", "flagForAssociation", "flagForDetection", "flagForWcs",
                  "shard", "loadedAt"]


def arrival_batches(spark: SparkSession, df: DataFrame, unit: str = "month") -> list:
    """The arrival periods (UTC ``day`` or ``month`` of loadedAt) present, in order.

    A list of at most one entry per period of the survey, small whatever the
    number of rows.
    """
    period = F.date_trunc(unit, F.col("loadedAt")).alias("_p")
    return [r["_p"] for r in df.select(period).distinct().orderBy("_p").collect()]


def in_batch(df: DataFrame, start, unit: str) -> DataFrame:
    """Rows that arrived in the period from ``start``, as a range that the Parquet scan can skip by."""
    after = F.lit(start) + F.expr(f"INTERVAL 1 {unit}")
    return df.where((F.col("loadedAt") >= F.lit(start)) & (F.col("loadedAt") < after))


# --- current detections by merge ---------------------------------------------------

def current_detections_table(spark: SparkSession, path: str, schema: StructType | str) -> KeyedTable:
    """Detections by sourceId: a higher procHistoryId replaces a lower one."""
    return KeyedTable(spark, path, schema, "sourceId", (F.col("procHistoryId").desc(),))


def source_reprocessing_upsert(spark: SparkSession, folder: str, unit: str = "month") -> DataFrame:
    """Apply all detections in arrival batches to a table holding each sourceId's current row."""
    src = tables.detections(spark, folder)
    table = current_detections_table(spark, new_output_dir(spark, "current-detections"), src.schema)
    for start in arrival_batches(spark, src, unit):
        table.merge(in_batch(src, start, unit))
    return table.rows().select(*UPSERT_COLUMNS)


SOURCE_REPROCESSING_UPSERT_SQL = f"WITH {CURRENT_SQL} SELECT {', '.join(UPSERT_COLUMNS)} FROM cur"


def object_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge object deliveries into a table with one row per objectId (all columns written)."""
    objs = tables.objects(spark, folder)
    table = KeyedTable(spark, new_output_dir(spark, "objects"), objs.schema, "objectId", (F.col("objectId"),))
    table.merge(objs)
    return table.rows().select("objectId", "iauId", "ra_PS", "decl_PS", "extendedness", "rFlux_PS",
                               "chunkId", "subChunkId")


OBJECT_CATALOG_UPSERT_SQL = f"""WITH {OBJECTS_SQL}
SELECT objectId, iauId, ra_PS, decl_PS, extendedness, rFlux_PS, chunkId, subChunkId FROM obj"""


# --- incremental extents ----------------------------------------------------------

COUNTED_SCHEMA = ("sourceId bigint, procHistoryId bigint, objectId bigint, ra double, decl double, "
                  "day date")
DAY_EXTENTS_SCHEMA = ("day date, objectId bigint, n_records bigint, max_source_id bigint, min_ra double, "
                      "max_ra double, min_decl double, max_decl double")


def fold_extents(spark: SparkSession, extents_path: str, counted_path: str, batch: DataFrame) -> None:
    """Fold newly delivered detection records into saved per-object extents, each record once.

    Extents are saved per object and day of arrival. Copies of a record share their
    arrival time, so a batch is compared only with the counted records of its own
    days, and only those days' extents are computed. A batch may hold one day, part of
    a day or a backfill of many. Folding a batch again changes nothing.
    """
    key = ["sourceId", "procHistoryId"]
    recs = (batch.where(F.col("objectId").isNotNull() & valid_position("ra", "decl"))
            .select(*key, "objectId", "ra", "decl", F.to_date("loadedAt").alias("day")).dropDuplicates(key))
    first, last = recs.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    same_days = F.col("day").between(F.lit(first), F.lit(last))
    counted = stored_rows(spark, counted_path, COUNTED_SCHEMA).where(same_days)
    (recs.join(counted, key, "left_anti").select(*recs.columns).sortWithinPartitions("day")
     .write.mode("append").parquet(counted_path))
    counted = stored_rows(spark, counted_path, COUNTED_SCHEMA).where(same_days).dropDuplicates(key)
    by_day = object_extents(counted.withColumn("_of", F.struct("day", "objectId")), key="_of", count_name="n_records")
    by_day.select("_of.*", *by_day.columns[1:]).write.mode("append").parquet(extents_path)


def folded_extents(spark: SparkSession, extents_path: str) -> DataFrame:
    """Per-object extents over all days folded so far.

    A day folded again has several rows per object. Its records only ever grow, so the
    largest count and the widest bounds are those of the last fold.
    """
    def widest(rows: DataFrame, keys: list[str], count) -> DataFrame:
        return rows.groupBy(*keys).agg(
            count("n_records").cast("bigint").alias("n_records"), F.max("max_source_id").alias("max_source_id"),
            F.min("min_ra").alias("min_ra"), F.max("max_ra").alias("max_ra"),
            F.min("min_decl").alias("min_decl"), F.max("max_decl").alias("max_decl"))

    saved = stored_rows(spark, extents_path, DAY_EXTENTS_SCHEMA)
    return widest(widest(saved, ["objectId", "day"], F.max), ["objectId"], F.sum)


def incremental_object_extents(spark: SparkSession, folder: str, unit: str = "month") -> DataFrame:
    """Per-object extents from a saved table, into which the arrivals of one period after another are folded.

    A period is a run of days; a regular job folds every ``day`` as it is delivered.
    """
    src = tables.detections(spark, folder)
    extents_path, counted_path = new_output_dir(spark, "incremental-extents"), new_output_dir(spark, "counted-records")
    for start in arrival_batches(spark, src, unit):
        fold_extents(spark, extents_path, counted_path, in_batch(src, start, unit))
    return folded_extents(spark, extents_path)


INCREMENTAL_OBJECT_EXTENTS_SQL = f"""WITH r AS (
  SELECT DISTINCT sourceId, procHistoryId, objectId, ra, decl FROM catalog_source
  WHERE objectId IS NOT NULL AND {VALID_SQL})
SELECT objectId, count(*) AS n_records, max(sourceId) AS max_source_id, min(ra) AS min_ra,
       max(ra) AS max_ra, min(decl) AS min_decl, max(decl) AS max_decl
FROM r GROUP BY objectId"""


# --- partitioned writes -----------------------------------------------------------

def object_chunk_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write distinct objects into one folder per chunkId, read them back and count per chunk.

    Rows are gathered by chunk before the write (a large chunk by several tasks), so
    that tasks don't each write a small file to every chunk.
    """
    objs = distinct_objects(tables.objects(spark, folder))
    path = new_output_dir(spark, "objects-by-chunk")
    objs.hint("rebalance", "chunkId").write.mode("errorifexists").partitionBy("chunkId").parquet(path)
    back = spark.read.schema(objs.schema).parquet(path)
    return back.groupBy("chunkId").agg(F.countDistinct("objectId").alias("n_objects"),
                                       F.min("decl_PS").alias("min_decl_ps"),
                                       F.max("decl_PS").alias("max_decl_ps"))


OBJECT_CHUNK_PARTITIONED_WRITE_SQL = f"""WITH {OBJECTS_SQL}
SELECT chunkId, count(*) AS n_objects, min(decl_PS) AS min_decl_ps, max(decl_PS) AS max_decl_ps
FROM obj GROUP BY chunkId"""

ZONED_SCHEMA = "sourceId bigint, objectId bigint, ra double, decl double, zone string"


def zone_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write zone-labelled detections into one folder per zone and read them back intact."""
    z = zone_labels(spark, folder, keep_position=True)
    path = new_output_dir(spark, "detections-by-zone")
    (z.select("sourceId", "objectId", "ra", "decl", "zone").hint("rebalance", "zone")
     .write.mode("errorifexists").partitionBy("zone").parquet(path))
    return spark.read.schema(ZONED_SCHEMA).parquet(path).select(
        "sourceId", "objectId", "ra", "decl", "zone")


ZONE_PARTITIONED_WRITE_SQL = f"""WITH {GOOD_SQL},
s AS (SELECT (min(ra) + max(ra)) / 2 AS sr, (min(decl) + max(decl)) / 2 AS sd FROM good)
SELECT sourceId, objectId, ra, decl,
       (CASE WHEN ra < sr THEN '0' ELSE '1' END) || (CASE WHEN decl < sd THEN '0' ELSE '1' END) AS zone
FROM good, s"""
