"""Per-object extents, sky bounds, displacements and zones over typed detections.

Each job is ``job(spark, folder) -> DataFrame`` over a survey folder, with its
reference SQL as a constant beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.sky import valid_position
from skyframe.operators import extents as ext
from skyframe.operators import wrap
from skyframe.operators import zones
from skyframe.plans.common import CURRENT_SQL, GOOD_SQL, VALID_SQL, current, current_good
from skyframe.sources import tables


def current_object_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: count, largest sourceId and coordinate extents of current detections."""
    return ext.object_extents(current_good(spark, folder))


CURRENT_OBJECT_EXTENTS_SQL = f"""WITH {GOOD_SQL}
SELECT objectId, count(*) AS n_sources, max(sourceId) AS max_source_id,
       min(ra) AS min_ra, max(ra) AS max_ra, min(decl) AS min_decl, max(decl) AS max_decl
FROM good GROUP BY objectId"""


def sky_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and count of current associated detections with valid positions."""
    return ext.sky_bounds(current_good(spark, folder).select("ra", "decl"))


SKY_BOUNDS_SQL = f"""WITH {GOOD_SQL}
SELECT min(ra) AS min_ra, max(ra) AS max_ra, min(decl) AS min_decl, max(decl) AS max_decl,
       count(*) AS n_sources FROM good"""


def enclosing_box(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest box enclosing every per-object box."""
    return ext.enclosing_box(current_object_extents(spark, folder))


ENCLOSING_BOX_SQL = f"""WITH {GOOD_SQL},
boxes AS (SELECT objectId, min(ra) AS a, max(ra) AS b, min(decl) AS c, max(decl) AS d
          FROM good GROUP BY objectId)
SELECT min(a) AS min_ra, max(b) AS max_ra, min(c) AS min_decl, max(d) AS max_decl FROM boxes"""


def object_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """Planar diagonal of each object's bounding box."""
    return ext.object_displacement(current_object_extents(spark, folder))


OBJECT_DISPLACEMENT_SQL = f"""WITH {GOOD_SQL}
SELECT objectId, sqrt((max(ra) - min(ra)) * (max(ra) - min(ra))
                      + (max(decl) - min(decl)) * (max(decl) - min(decl))) AS displacement
FROM good GROUP BY objectId"""


def top_movers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k objects with the largest displacement, ranked 1..k."""
    return ext.top_ranked(object_displacement(spark, folder), k,
                          [F.col("displacement").desc(), F.col("objectId").asc()])


TOP_MOVERS_SQL = f"""WITH {GOOD_SQL},
d AS (SELECT objectId, sqrt((max(ra) - min(ra)) * (max(ra) - min(ra))
                      + (max(decl) - min(decl)) * (max(decl) - min(decl))) AS displacement
      FROM good GROUP BY objectId)
SELECT CAST(row_number() OVER (ORDER BY displacement DESC, objectId) AS INTEGER) AS rank,
       objectId, displacement
FROM d ORDER BY displacement DESC, objectId LIMIT 100"""


def matched_positions_observed(spark: SparkSession, folder: str
                               ) -> tuple[DataFrame, Observation]:
    """Associated rows as delivered, with unusable positions rejected.

    The number of rejected rows is collected as an observed metric
    (``n_rejected``) during the same pass that produces the rows; read it from
    the returned Observation after an action on the DataFrame.
    """
    obs = Observation("matched_positions")
    rows = (tables.detections(spark, folder)
            .select("sourceId", "objectId", "ra", "decl")
            .where(F.col("objectId").isNotNull()))
    good = valid_position("ra", "decl")
    observed = rows.observe(obs, F.count_if(~F.coalesce(good, F.lit(False))).alias("n_rejected"),
                            F.count(F.lit(1)).alias("n_associated"))
    return observed.where(good), obs


def matched_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Associated detections with typed ids and coordinates, bad positions rejected."""
    return matched_positions_observed(spark, folder)[0]


MATCHED_POSITIONS_SQL = f"""SELECT sourceId, objectId, ra, decl FROM catalog_source
WHERE objectId IS NOT NULL AND {VALID_SQL}"""


def matched_positions_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: associated rows as delivered, and how many of them have an unusable position."""
    rows = tables.detections(spark, folder).where(F.col("objectId").isNotNull())
    bad = ~F.coalesce(valid_position("ra", "decl"), F.lit(False))
    return rows.agg(F.count(F.lit(1)).alias("n_associated"), F.count_if(bad).alias("n_rejected"))


MATCHED_POSITIONS_REPORT_SQL = f"""SELECT count(*) AS n_associated,
       count(*) FILTER (WHERE NOT coalesce({VALID_SQL}, false)) AS n_rejected
FROM catalog_source WHERE objectId IS NOT NULL"""


def grid_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Midpoint cuts of the bounding box of current associated detections."""
    return zones.grid_splits(sky_bounds(spark, folder))


GRID_SPLITS_SQL = f"""WITH {GOOD_SQL}
SELECT (min(ra) + max(ra)) / 2 AS split_ra, (min(decl) + max(decl)) / 2 AS split_decl FROM good"""


def zone_labels(spark: SparkSession, folder: str, keep_position: bool = False) -> DataFrame:
    """Quadrant of the midpoint grid for each current associated detection."""
    good = current_good(spark, folder).select("sourceId", "objectId", "ra", "decl")
    splits = zones.grid_splits(ext.sky_bounds(good))
    keep = ["sourceId", "objectId"] + (["ra", "decl"] if keep_position else [])
    return zones.assign_zones(good, splits, keep)


ZONE_LABELS_SQL = f"""WITH {GOOD_SQL},
s AS (SELECT (min(ra) + max(ra)) / 2 AS sr, (min(decl) + max(decl)) / 2 AS sd FROM good)
SELECT sourceId, objectId,
       (CASE WHEN ra < sr THEN '0' ELSE '1' END) || (CASE WHEN decl < sd THEN '0' ELSE '1' END) AS zone
FROM good, s"""


def zone_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per quadrant: labelled detections and distinct objects."""
    return (zone_labels(spark, folder).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("n_sources"),
                 F.countDistinct("objectId").alias("n_objects")))


ZONE_OCCUPANCY_SQL = f"""WITH z AS ({ZONE_LABELS_SQL})
SELECT zone, count(*) AS n_sources, count(DISTINCT objectId) AS n_objects FROM z GROUP BY zone"""


def objects_spanning_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose detections fall into more than one quadrant."""
    per_zone = (zone_labels(spark, folder).groupBy("objectId", "zone")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_zone.groupBy("objectId")
            .agg(F.array_join(F.array_sort(F.collect_list("zone")), ",").alias("zones"),
                 F.count(F.lit(1)).cast("int").alias("n_zones"),
                 F.sum("n").alias("n_sources"))
            .where(F.col("n_zones") >= 2))


OBJECTS_SPANNING_ZONES_SQL = f"""WITH z AS ({ZONE_LABELS_SQL})
SELECT objectId, string_agg(DISTINCT zone, ',' ORDER BY zone) AS zones,
       CAST(count(DISTINCT zone) AS INTEGER) AS n_zones, count(*) AS n_sources
FROM z GROUP BY objectId HAVING count(DISTINCT zone) >= 2"""


def nested_grid_zones(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Cells of a k-by-k grid over the bounding box of current associated detections."""
    good = current_good(spark, folder).select("sourceId", "objectId", "ra", "decl")
    return zones.grid_cells(good, ext.sky_bounds(good), k, ["sourceId", "objectId"])


NESTED_GRID_ZONES_SQL = f"""WITH {GOOD_SQL},
b AS (SELECT min(ra) AS a, max(ra) AS bb, min(decl) AS c, max(decl) AS d FROM good)
SELECT sourceId, objectId,
  CAST(CASE WHEN bb = a THEN 0 ELSE least(floor((ra - a) / (bb - a) * 4), 3) END AS INTEGER) AS cell_ra,
  CAST(CASE WHEN d = c THEN 0 ELSE least(floor((decl - c) / (d - c) * 4), 3) END AS INTEGER) AS cell_decl
FROM good, b"""


def adaptive_quadtree_zones(spark: SparkSession, folder: str, capacity: int = 5000,
                            max_depth: int = 12) -> DataFrame:
    """Quadtree cells: crowded cells split at their midpoints until each holds few enough."""
    good = current_good(spark, folder).select("sourceId", "objectId", "ra", "decl")
    return zones.adaptive_quadtree(good, ext.sky_bounds(good), capacity, max_depth,
                                   key="sourceId", keep=["sourceId", "objectId"])


def objects_straddling_ra_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose planar ra extent exceeds 180 degrees, with their true arc width."""
    good = current_good(spark, folder)
    arcs = wrap.smallest_ra_arcs(good)
    extents = ext.object_extents(good)
    return (extents.where(F.col("max_ra") - F.col("min_ra") > 180.0)
            .join(arcs.select("objectId", F.col("ra_width").alias("true_width")), "objectId")
            .select("objectId", "n_sources", "min_ra", "max_ra", "true_width"))


def object_wrap_safe_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: the smallest ra arc holding all detections, and the decl range."""
    return wrap.smallest_ra_arcs(current_good(spark, folder))


OBJECT_WRAP_SAFE_EXTENTS_SQL = f"""WITH {GOOD_SQL},
per AS (SELECT objectId, count(*) AS n_sources, min(decl) AS min_decl, max(decl) AS max_decl
        FROM good GROUP BY objectId),
g AS (SELECT objectId, ra,
        coalesce(ra - lag(ra) OVER (PARTITION BY objectId ORDER BY ra),
                 ra + 360 - max(ra) OVER (PARTITION BY objectId)) AS gap
      FROM good),
best AS (SELECT objectId, max(gap) AS mg FROM g GROUP BY objectId),
start AS (SELECT g.objectId, min(g.ra) AS ra_start, any_value(best.mg) AS mg
          FROM g JOIN best ON g.objectId = best.objectId AND g.gap = best.mg GROUP BY g.objectId)
SELECT p.objectId, p.n_sources, s.ra_start, (s.ra_start + (360 - s.mg)) % 360 AS ra_end,
       360 - s.mg AS ra_width, p.min_decl, p.max_decl
FROM per p JOIN start s USING (objectId)"""


OBJECTS_STRADDLING_RA_ZERO_SQL = f"""WITH {GOOD_SQL}
SELECT e.objectId, e.n_sources, e.min_ra, e.max_ra, w.ra_width AS true_width
FROM (SELECT objectId, count(*) AS n_sources, min(ra) AS min_ra, max(ra) AS max_ra
      FROM good GROUP BY objectId) e
JOIN ({OBJECT_WRAP_SAFE_EXTENTS_SQL}) w USING (objectId)
WHERE e.max_ra - e.min_ra > 180"""


def sky_density_map(spark: SparkSession, folder: str) -> DataFrame:
    """Detections and distinct objects per one-degree cell of ra and decl."""
    cur = current(spark, folder).where(valid_position("ra", "decl"))
    return (cur.groupBy(F.floor("ra").cast("int").alias("cell_ra"),
                        F.floor("decl").cast("int").alias("cell_decl"))
            .agg(F.count(F.lit(1)).alias("n_sources"),
                 F.count("objectId").alias("n_associated"),
                 F.countDistinct("objectId").alias("n_objects")))


SKY_DENSITY_MAP_SQL = f"""WITH {CURRENT_SQL}
SELECT CAST(floor(ra) AS INTEGER) AS cell_ra, CAST(floor(decl) AS INTEGER) AS cell_decl,
       count(*) AS n_sources, count(objectId) AS n_associated,
       count(DISTINCT objectId) AS n_objects
FROM cur WHERE {VALID_SQL} GROUP BY 1, 2"""


def survey_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Detections and estimated distinct objects by night, filter and one-degree sky cell, with all subtotals.

    Null means all values. The detections are aggregated once, to the finest cells with a mergeable
    sketch of their objects each; all subtotals add up those cells.
    """
    cell = F.struct(F.floor("ra").cast("int").alias("ra"), F.floor("decl").cast("int").alias("decl"))
    finest = (current(spark, folder).where(valid_position("ra", "decl"))
              .groupBy(F.floor("taiMidPoint").cast("long").alias("night"), "filterId", cell.alias("cell"))
              .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("objectId", F.lit(12)).alias("objects")))
    return (finest.cube("night", "filterId", "cell")
            .agg(F.sum("n").alias("n_sources"), F.hll_sketch_estimate(F.hll_union_agg("objects")).alias("n_objects_est"))
            .select("night", "filterId", F.col("cell.ra").alias("cell_ra"), F.col("cell.decl").alias("cell_decl"), "n_sources", "n_objects_est"))


# Exact counts; the job estimates n_objects.
SURVEY_CUBE_EXACT_SQL = f"""WITH {CURRENT_SQL},
d AS (SELECT CAST(floor(taiMidPoint) AS BIGINT) AS night, filterId, CAST(floor(ra) AS INTEGER) AS cell_ra,
             CAST(floor(decl) AS INTEGER) AS cell_decl, objectId FROM cur WHERE {VALID_SQL})
SELECT night, filterId, cell_ra, cell_decl, count(*) AS n_sources, count(DISTINCT objectId) AS n_objects
FROM d GROUP BY CUBE (night, filterId, (cell_ra, cell_decl))"""
