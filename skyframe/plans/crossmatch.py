"""Positional matching: offsets from catalogued positions, cross-matches, neighbours, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.sky import angular_separation, valid_position
from skyframe.operators.groups import friends_of_friends, neighbor_counts
from skyframe.operators.skew import join_spread
from skyframe.operators.spatial import ARCSEC, pairs_within
from skyframe.plans.common import CURRENT_SQL, GOOD_SQL, OBJECTS_SQL, VALID_SQL, catalogued, current, current_good
from skyframe.session import saved

# DuckDB haversine separation in arcseconds between (ra, decl) and (ra2, decl2).
def _sep_sql(ra1: str, d1: str, ra2: str, d2: str) -> str:
    return (f"3600 * degrees(2 * asin(sqrt(least(1.0, pow(sin(radians({d2} - {d1}) / 2), 2) "
            f"+ cos(radians({d1})) * cos(radians({d2})) * pow(sin(radians({ra2} - {ra1}) / 2), 2)))))")


def detection_offsets_from_object(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance (arcsec) of each associated detection from its catalogued object.

    The detections of each object are spread over several tasks, so a bright star
    with a large part of all detections does not hold the join up.
    """
    g = current_good(spark, folder).select("sourceId", "objectId", "filterId", "taiMidPoint", "ra", "decl")
    objs = catalogued(spark, folder).select("objectId", "ra_PS", "decl_PS")
    return (join_spread(g, objs, ["objectId"], "sourceId")
            .select("sourceId", "objectId", "filterId", "taiMidPoint",
                    (angular_separation("ra", "decl", "ra_PS", "decl_PS") * 3600.0).alias("sep_arcsec")))


DETECTION_OFFSETS_FROM_OBJECT_SQL = f"""WITH {GOOD_SQL}, {OBJECTS_SQL}
SELECT sourceId, objectId, filterId, taiMidPoint, {_sep_sql('ra', 'decl', 'ra_PS', 'decl_PS')} AS sep_arcsec
FROM good JOIN obj USING (objectId)"""


def association_outliers(spark: SparkSession, folder: str, radius_arcsec: float = 2.0) -> DataFrame:
    """Associated detections farther than radius_arcsec from their catalogued object."""
    return detection_offsets_from_object(spark, folder).where(F.col("sep_arcsec") > radius_arcsec)


ASSOCIATION_OUTLIERS_SQL = f"SELECT * FROM ({DETECTION_OFFSETS_FROM_OBJECT_SQL}) WHERE sep_arcsec > 2.0"


def unassociated_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Current detections with no object, no moving-object track and a valid position."""
    return (current(spark, folder)
            .where(F.col("objectId").isNull() & F.col("movingObjectId").isNull()
                   & valid_position("ra", "decl"))
            .select("sourceId", "ra", "decl"))


def nearest_objects(dets: DataFrame, objects: DataFrame, radius_arcsec: float = 1.0) -> DataFrame:
    """Nearest object (``objectId, ra_PS, decl_PS``) within the radius for each detection that has one."""
    objs = objects.select("objectId", F.col("ra_PS").alias("ra"), F.col("decl_PS").alias("decl"))
    pairs = pairs_within(dets, objs, radius_arcsec * ARCSEC, {"sourceId": "sourceId"},
                         {"objectId": "objectId"})
    best = pairs.groupBy("sourceId").agg(F.min(F.struct("sep_deg", "objectId")).alias("_b"))
    return best.select("sourceId", F.col("_b.objectId").alias("objectId"),
                       (F.col("_b.sep_deg") * 3600.0).alias("sep_arcsec"))


def crossmatch_unassociated(spark: SparkSession, folder: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Nearest catalogued object within the radius for each unassociated detection."""
    return nearest_objects(unassociated_detections(spark, folder), catalogued(spark, folder), radius_arcsec)


CROSSMATCH_UNASSOCIATED_SQL = f"""WITH {CURRENT_SQL}, {OBJECTS_SQL},
d AS (SELECT sourceId, ra, decl FROM cur
      WHERE objectId IS NULL AND movingObjectId IS NULL AND {VALID_SQL}),
p AS (SELECT sourceId, objectId, {_sep_sql('ra', 'decl', 'ra_PS', 'decl_PS')} AS sep
      FROM d JOIN obj ON abs(obj.decl_PS - d.decl) <= 1.0 / 3600)
SELECT sourceId, objectId, sep AS sep_arcsec FROM p WHERE sep <= 1.0
QUALIFY row_number() OVER (PARTITION BY sourceId ORDER BY sep, objectId) = 1"""


def _object_points(spark: SparkSession, folder: str) -> DataFrame:
    return catalogued(spark, folder).select("objectId", F.col("ra_PS").alias("ra"),
                                            F.col("decl_PS").alias("decl"))


def object_neighbor_counts(spark: SparkSession, folder: str, radius_arcsec: float = 30.0) -> DataFrame:
    """For each catalogued object, the other catalogued objects within the radius."""
    return neighbor_counts(_object_points(spark, folder), radius_arcsec * ARCSEC, "objectId")


OBJECT_NEIGHBOR_COUNTS_SQL = f"""WITH {OBJECTS_SQL},
p AS (SELECT a.objectId, {_sep_sql('a.ra_PS', 'a.decl_PS', 'b.ra_PS', 'b.decl_PS')} AS sep
      FROM obj a JOIN obj b ON abs(a.decl_PS - b.decl_PS) <= 30.0 / 3600 AND a.objectId <> b.objectId)
SELECT obj.objectId, count(p.sep) FILTER (WHERE p.sep <= 30.0) AS n_neighbors
FROM obj LEFT JOIN p USING (objectId) GROUP BY obj.objectId"""


def nearest_neighbors(points: DataFrame, max_radius: float, first_radius: float | None = None) -> DataFrame:
    """Nearest other point within max_radius (degrees) for each point (``objectId, ra, decl``).

    Searches in rounds of doubling radius up to max_radius: a point that finds
    any neighbour within the round's radius has found its nearest one and
    leaves; only the others search again, wider. In crowded regions the grid
    cells stay small; only isolated points reach the wide rounds, where cells
    are large but sparsely filled. The remaining set is saved between
    rounds so the plan does not grow.
    """
    r = first_radius or max_radius / 64.0
    radii = []
    while r < max_radius:
        radii.append(r)
        r *= 2.0
    radii.append(max_radius)
    remaining = points
    found = []
    for radius in radii:
        pairs = pairs_within(remaining, points, radius, {"objectId": "objectId"},
                             {"neighbor_id": "objectId"}).where(F.col("objectId") != F.col("neighbor_id"))
        best = saved(pairs.groupBy("objectId").agg(F.min(F.struct("sep_deg", "neighbor_id")).alias("_b"))
                .select("objectId", F.col("_b.neighbor_id").alias("neighbor_id"),
                        F.col("_b.sep_deg").alias("sep_deg")), "nearest")
        found.append(best)
        if radius == max_radius:
            break
        remaining = saved(remaining.join(best.select("objectId"), "objectId", "left_anti"), "remaining")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def nearest_object_neighbor(spark: SparkSession, folder: str, radius_arcsec: float = 600.0) -> DataFrame:
    """For each catalogued object, its nearest other catalogued object within the radius."""
    nn = nearest_neighbors(_object_points(spark, folder), radius_arcsec * ARCSEC)
    return nn.select("objectId", "neighbor_id", (F.col("sep_deg") * 3600.0).alias("sep_arcsec"))


NEAREST_OBJECT_NEIGHBOR_SQL = f"""WITH {OBJECTS_SQL},
p AS (SELECT a.objectId, b.objectId AS neighbor_id,
             {_sep_sql('a.ra_PS', 'a.decl_PS', 'b.ra_PS', 'b.decl_PS')} AS sep
      FROM obj a JOIN obj b ON abs(a.decl_PS - b.decl_PS) <= 600.0 / 3600 AND a.objectId <> b.objectId)
SELECT objectId, neighbor_id, sep AS sep_arcsec FROM p WHERE sep <= 600.0
QUALIFY row_number() OVER (PARTITION BY objectId ORDER BY sep, neighbor_id) = 1"""


def friends_of_friends_groups(spark: SparkSession, folder: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Groups of unassociated detections chained by neighbours within the radius."""
    return friends_of_friends(unassociated_detections(spark, folder), radius_arcsec * ARCSEC)
