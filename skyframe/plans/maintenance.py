"""Upkeep of the catalogue: objects for unassociated detections, and withdrawal of a faulty run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.sky import unit_vector, valid_position
from skyframe.operators.extents import object_extents
from skyframe.operators.groups import friends_of_friends
from skyframe.operators.merge import KeyedTable
from skyframe.operators.spatial import ARCSEC
from skyframe.operators.versions import current_associated, current_versions, distinct_objects
from skyframe.plans.common import CURRENT_SQL, VALID_SQL
from skyframe.plans.crossmatch import nearest_objects
from skyframe.session import new_output_dir, saved
from skyframe.sources import tables

EXTENT_COLUMNS = ["max_source_id", "min_ra", "max_ra", "min_decl", "max_decl"]
EXTENTS_SCHEMA = ("objectId bigint, n_sources bigint, max_source_id bigint, min_ra double, max_ra double, "
                  "min_decl double, max_decl double, revision bigint")


# --- an object for every detection --------------------------------------------------

def associate(detections: DataFrame, objects: DataFrame, detections_path: str, objects_path: str,
              radius_arcsec: float = 1.0) -> DataFrame:
    """Give every current detection an object, and save both tables as they stand then.

    A given objectId stays. A detection without one joins the nearest object of
    ``objects`` within the radius. Those left over are grouped by chains of neighbours
    within the radius, and each group becomes a new object, named by its smallest
    sourceId (so ids of detections and of objects must not overlap). Detections on a
    moving object's track and those without a valid position take no part.

    ``detections_path`` receives the detections with their objectId and how they came by
    it (``association``: given, matched or new), ``objects_path`` the objects with the new
    ones added. Returns one row per object with detections: their numbers by kind and
    their mean position.
    """
    spark = detections.sparkSession
    taking_part = valid_position() & (F.col("objectId").isNotNull() | F.col("movingObjectId").isNull())
    current = current_versions(detections).where(taking_part)
    known = distinct_objects(objects)
    free = saved(current.where(F.col("objectId").isNull()).select("sourceId", "ra", "decl"), "unassociated")
    matched = saved(nearest_objects(free, known.where(valid_position("ra_PS", "decl_PS")), radius_arcsec), "matched")
    unmatched = saved(free.join(matched, "sourceId", "left_anti"), "unmatched")
    groups = friends_of_friends(unmatched, radius_arcsec * ARCSEC)
    found = matched.select("sourceId", F.col("objectId").alias("_found"), F.lit("matched").alias("_how")).unionByName(
        groups.select("sourceId", F.col("group_id").alias("_found"), F.lit("new").alias("_how")))
    # The current versions lie by sourceId already, so this join moves only the ids found.
    (current.join(found, "sourceId", "left")
     .withColumn("objectId", F.coalesce("objectId", "_found")).withColumn("association", F.coalesce("_how", F.lit("given")))
     .select(*detections.columns, "association").write.parquet(detections_path))

    x, y, z = (F.sum(part) for part in unit_vector("ra", "decl"))
    kinds = [F.count_if(F.col("association") == kind).alias(f"n_{kind}") for kind in ("given", "matched", "new")]
    sums = spark.read.parquet(detections_path).groupBy("objectId").agg(*kinds, x.alias("x"), y.alias("y"), z.alias("z"))
    turn = F.pmod(F.degrees(F.atan2("y", "x")), F.lit(360.0))
    result = saved(sums.select("objectId", "n_given", "n_matched", "n_new", F.when(turn < 360.0, turn).otherwise(0.0).alias("ra_PS"),
                               F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("decl_PS")), "object-positions")
    added = result.where(F.col("n_new") > 0).select("objectId", "ra_PS", "decl_PS")
    known.unionByName(added, allowMissingColumns=True).write.parquet(objects_path)
    return result


def object_association_update(spark: SparkSession, folder: str) -> DataFrame:
    """Every current detection with an object: given, matched or new, counted per object."""
    return associate(tables.detections(spark, folder), tables.objects(spark, folder),
                     new_output_dir(spark, "associated-detections"), new_output_dir(spark, "enlarged-objects"))


# --- withdrawal of a processing run -------------------------------------------------

def saved_extents(spark: SparkSession, path: str) -> KeyedTable:
    """Per-object extents; the row of the latest revision counts. An object without detections has n_sources 0."""
    return KeyedTable(spark, path, EXTENTS_SCHEMA, "objectId", (F.col("revision").desc(),))


def withdraw_run(detections: DataFrame, run: int, extents: KeyedTable, current_path: str) -> DataFrame:
    """Take back processing run ``run`` and repair the saved extents of the objects concerned.

    ``detections`` holds every delivered version. ``current_path`` receives the current
    detections as they stand without the run: the versions it had replaced are back,
    and detections that only it delivered are gone. Objects that had a detection of the run, or get one back, are measured anew
    and appended to ``extents``; all others keep their rows. Withdrawing the run again
    changes nothing. Returns the objects concerned with their number of detections
    before and after, and their extents after.
    """
    spark = detections.sparkSession
    good = F.col("objectId").isNotNull() & valid_position()
    withdrawn = saved(current_versions(detections.select("sourceId", "procHistoryId", "objectId", "ra", "decl"))
                      .where(F.col("procHistoryId") == run), "withdrawn")
    current_versions(detections.where(F.col("procHistoryId") != run)).write.parquet(current_path)
    after = spark.read.schema(detections.schema).parquet(current_path).where(good)
    restored = after.join(withdrawn.select("sourceId"), "sourceId", "left_semi")
    concerned = saved(withdrawn.where(good).select("objectId").union(restored.select("objectId")).distinct(), "concerned")
    measured = object_extents(after.join(concerned, "objectId", "left_semi"), count_name="n_after")
    before = extents.rows().select("objectId", F.col("n_sources").alias("n_before"), "revision")
    none = F.lit(0).cast("long")
    repaired = saved(concerned.join(measured, "objectId", "left").join(before, "objectId", "left").select(
        "objectId", F.coalesce("n_before", none).alias("n_before"), F.coalesce("n_after", none).alias("n_after"), *EXTENT_COLUMNS,
        (F.coalesce("revision", none) + 1).alias("revision")), "repaired")
    extents.merge(repaired.select("objectId", F.col("n_after").alias("n_sources"), *EXTENT_COLUMNS, "revision"))
    return repaired.drop("revision")


def processing_run_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw the latest processing run, and report the objects that it concerned."""
    dets = tables.detections(spark, folder)
    extents = saved_extents(spark, new_output_dir(spark, "object-extents"))
    extents.merge(object_extents(current_associated(dets)).withColumn("revision", F.lit(0).cast("long")))
    latest = dets.agg(F.max("procHistoryId")).first()[0]
    return withdraw_run(dets, latest if latest is not None else 0, extents, new_output_dir(spark, "current-detections"))


PROCESSING_RUN_ROLLBACK_SQL = f"""WITH {CURRENT_SQL},
run AS (SELECT max(procHistoryId) AS r FROM catalog_source),
old AS (SELECT * FROM catalog_source WHERE procHistoryId <> (SELECT r FROM run)
        QUALIFY row_number() OVER (PARTITION BY sourceId ORDER BY procHistoryId DESC) = 1),
b AS (SELECT * FROM cur WHERE objectId IS NOT NULL AND {VALID_SQL}),
a AS (SELECT * FROM old WHERE objectId IS NOT NULL AND {VALID_SQL}),
gone AS (SELECT sourceId FROM cur WHERE procHistoryId = (SELECT r FROM run)),
concerned AS (SELECT objectId FROM b WHERE sourceId IN (FROM gone) UNION SELECT objectId FROM a WHERE sourceId IN (FROM gone)),
nb AS (SELECT objectId, count(*) AS n FROM b GROUP BY objectId),
na AS (SELECT objectId, count(*) AS n, max(sourceId) AS max_source_id, min(ra) AS min_ra, max(ra) AS max_ra,
              min(decl) AS min_decl, max(decl) AS max_decl FROM a GROUP BY objectId)
SELECT objectId, coalesce(nb.n, 0) AS n_before, coalesce(na.n, 0) AS n_after, max_source_id, min_ra, max_ra, min_decl, max_decl
FROM concerned LEFT JOIN nb USING (objectId) LEFT JOIN na USING (objectId)"""
