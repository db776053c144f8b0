"""Per-object statistics of current detections, and joins with the object catalog.

Counts, extremes, sums and distinct counts are combined map-side. Jobs that
need each object's detections in time order use the balanced ordered scan of
:mod:`skyframe.operators.ordered`, or reduce first to one row per object and
night (a table bounded by the number of nights per object) when that suffices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.sky import (MAS_PER_DEG, angular_separation, unit_vector, valid_position,
                                    wrapped_delta)
from skyframe.operators.extents import top_ranked
from skyframe.operators.ordered import ordered_scan
from skyframe.operators.skew import join_spread
from skyframe.plans.common import (CURRENT_SQL, GOOD_SQL, OBJECTS_SQL, VALID_SQL, catalogued,
                                   current, current_good, current_matched)
from skyframe.sources import tables

# DuckDB: current associated detections, positions unchecked.
MATCHED_SQL = CURRENT_SQL + """,
m AS (SELECT * FROM cur WHERE objectId IS NOT NULL)"""


def object_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: first and last observation, nights and filters."""
    m = current_matched(spark, folder)
    return m.groupBy("objectId").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.min("taiMidPoint").alias("first_mjd"), F.max("taiMidPoint").alias("last_mjd"),
        (F.max("taiMidPoint") - F.min("taiMidPoint")).alias("span_days"),
        F.countDistinct(F.floor("taiMidPoint")).alias("n_nights"),
        F.countDistinct("filterId").alias("n_filters"))


OBJECT_FIRST_LAST_SEEN_SQL = f"""WITH {MATCHED_SQL}
SELECT objectId, count(*) AS n_sources, min(taiMidPoint) AS first_mjd, max(taiMidPoint) AS last_mjd,
       max(taiMidPoint) - min(taiMidPoint) AS span_days,
       count(DISTINCT floor(taiMidPoint)) AS n_nights, count(DISTINCT filterId) AS n_filters
FROM m GROUP BY objectId"""


def observing_seasons(detections: DataFrame, gap_days: float = 30.0, key: str = "objectId",
                      t: str = "taiMidPoint") -> DataFrame:
    """Seasons per key: runs of detections separated by gaps longer than gap_days.

    Detections within one night (floor of t) are less than a day apart, so a
    season can only start at the first detection of a night. The work is
    therefore done on one row per key and night (count, first and last time),
    a table whose size per key is bounded by the number of nights, however
    many detections a key has.
    """
    if gap_days < 1.0:
        raise ValueError("gap_days must be at least one day")
    nights = detections.groupBy(key, F.floor(t).alias("_night")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_first"), F.max(t).alias("_last"))
    w = Window.partitionBy(key).orderBy("_night")
    starts = nights.withColumn("_start", F.when(
        F.lag("_last").over(w).isNull() | (F.col("_first") - F.lag("_last").over(w) > gap_days), 1)
        .otherwise(0))
    seasons = starts.withColumn("season", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return seasons.groupBy(key, "season").agg(F.min("_first").alias("start_mjd"),
                                              F.max("_last").alias("end_mjd"),
                                              F.sum("_n").cast("bigint").alias("n_sources"))


def object_observing_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, observing seasons separated by gaps longer than thirty days."""
    return observing_seasons(current_matched(spark, folder).select("objectId", "taiMidPoint"))


OBJECT_OBSERVING_SEASONS_SQL = f"""WITH {MATCHED_SQL},
o AS (SELECT objectId, taiMidPoint AS t,
             CASE WHEN lag(taiMidPoint) OVER w IS NULL OR taiMidPoint - lag(taiMidPoint) OVER w > 30.0
                  THEN 1 ELSE 0 END AS st
      FROM m WINDOW w AS (PARTITION BY objectId ORDER BY taiMidPoint)),
s AS (SELECT objectId, t, sum(st) OVER (PARTITION BY objectId ORDER BY t, st DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS season
      FROM o)
SELECT objectId, CAST(season AS INTEGER) AS season, min(t) AS start_mjd, max(t) AS end_mjd,
       count(*) AS n_sources
FROM s GROUP BY objectId, season"""


# Filter names in their fixed order, used to spell band sets.
BAND_ORDER = ["u", "g", "r", "i", "z", "y"]


def object_band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, the filters it was detected in, spelled in u, g, r, i, z, y order."""
    m = current_matched(spark, folder).select("objectId", "filterId")
    per = m.groupBy("objectId", "filterId").count()
    names = F.broadcast(tables.filters(spark, folder).select("filterId", "filterName"))
    order = F.array(*[F.lit(b) for b in BAND_ORDER])
    bands = (per.join(names, "filterId")
             .groupBy("objectId").agg(F.collect_list("filterName").alias("_names")))
    present = F.filter(order, lambda b: F.array_contains(F.col("_names"), b))
    return bands.select("objectId", F.array_join(present, "").alias("bands"),
                        F.size(present).cast("int").alias("n_bands"))


OBJECT_BAND_COVERAGE_SQL = f"""WITH {MATCHED_SQL},
b AS (SELECT DISTINCT objectId, filterName,
             CASE filterName WHEN 'u' THEN 0 WHEN 'g' THEN 1 WHEN 'r' THEN 2 WHEN 'i' THEN 3
                             WHEN 'z' THEN 4 WHEN 'y' THEN 5 END AS k
      FROM m JOIN photo_filter USING (filterId))
SELECT objectId, string_agg(filterName, '' ORDER BY k) AS bands, CAST(count(*) AS INTEGER) AS n_bands
FROM b GROUP BY objectId"""


def detections_per_object_band(spark: SparkSession, folder: str) -> DataFrame:
    """Per object and filter: detections, time range and detections with a flux."""
    m = current_matched(spark, folder)
    names = F.broadcast(tables.filters(spark, folder).select("filterId", "filterName"))
    per = m.groupBy("objectId", "filterId").agg(
        F.count(F.lit(1)).alias("n_sources"), F.min("taiMidPoint").alias("first_mjd"),
        F.max("taiMidPoint").alias("last_mjd"), F.count("psfFlux").alias("n_flux"))
    return per.join(names, "filterId").select("objectId", "filterName", "n_sources", "first_mjd",
                                              "last_mjd", "n_flux")


DETECTIONS_PER_OBJECT_BAND_SQL = f"""WITH {MATCHED_SQL}
SELECT objectId, filterName, count(*) AS n_sources, min(taiMidPoint) AS first_mjd,
       max(taiMidPoint) AS last_mjd, count(psfFlux) AS n_flux
FROM m JOIN photo_filter USING (filterId) GROUP BY objectId, filterName"""


def top_observed_objects(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k objects with the most current detections, with their share of all."""
    m = current_matched(spark, folder).select("objectId")
    counts = m.groupBy("objectId").agg(F.count(F.lit(1)).alias("n_sources"))
    total = m.agg(F.count(F.lit(1)).alias("_total")).scalar()
    top = top_ranked(counts, k, [F.col("n_sources").desc(), F.col("objectId").asc()])
    return top.select("rank", "objectId", "n_sources", (F.col("n_sources") / total).alias("share"))


TOP_OBSERVED_OBJECTS_SQL = f"""WITH {MATCHED_SQL},
c AS (SELECT objectId, count(*) AS n_sources FROM m GROUP BY objectId)
SELECT CAST(row_number() OVER (ORDER BY n_sources DESC, objectId) AS INTEGER) AS rank, objectId,
       n_sources, n_sources / (SELECT count(*) FROM m) AS share
FROM c ORDER BY n_sources DESC, objectId LIMIT 100"""


def object_catalog_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued object with its detection count and time range (zero if none)."""
    stats = (current(spark, folder).where(F.col("objectId").isNotNull())
             .groupBy("objectId").agg(F.count(F.lit(1)).alias("n_sources"),
                                      F.min("taiMidPoint").alias("first_mjd"),
                                      F.max("taiMidPoint").alias("last_mjd")))
    objs = catalogued(spark, folder).select("objectId", "extendedness")
    return (objs.join(stats, "objectId", "left")
            .select("objectId", "extendedness",
                    F.coalesce("n_sources", F.lit(0)).cast("bigint").alias("n_sources"),
                    "first_mjd", "last_mjd"))


OBJECT_CATALOG_ENRICHMENT_SQL = f"""WITH {CURRENT_SQL}, {OBJECTS_SQL},
s AS (SELECT objectId, count(*) AS n, min(taiMidPoint) AS a, max(taiMidPoint) AS b
      FROM cur WHERE objectId IS NOT NULL GROUP BY objectId)
SELECT obj.objectId, obj.extendedness, coalesce(s.n, 0) AS n_sources, s.a AS first_mjd, s.b AS last_mjd
FROM obj LEFT JOIN s USING (objectId)"""


def orphan_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Current detections naming an object absent from the catalog."""
    ids = tables.objects(spark, folder).select("objectId")
    return (current(spark, folder).where(F.col("objectId").isNotNull())
            .select("sourceId", "objectId", "shard", "loadedAt")
            .join(ids, "objectId", "left_anti")
            .select("sourceId", "objectId", "shard", "loadedAt"))


ORPHAN_DETECTIONS_SQL = f"""WITH {CURRENT_SQL}
SELECT sourceId, objectId, shard, loadedAt FROM cur
WHERE objectId IS NOT NULL AND objectId NOT IN (SELECT objectId FROM catalog_object)"""


def objects_without_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued objects that no current detection refers to."""
    used = current(spark, folder).where(F.col("objectId").isNotNull()).select("objectId").distinct()
    return (catalogued(spark, folder).select("objectId", "ra_PS", "decl_PS", "extendedness")
            .join(used, "objectId", "left_anti"))


OBJECTS_WITHOUT_DETECTIONS_SQL = f"""WITH {CURRENT_SQL}, {OBJECTS_SQL}
SELECT objectId, ra_PS, decl_PS, extendedness FROM obj
WHERE objectId NOT IN (SELECT objectId FROM cur WHERE objectId IS NOT NULL)"""


def detection_sequence_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's detections numbered in time order, with the gap since the previous one."""
    m = current_matched(spark, folder).select("sourceId", "objectId", "taiMidPoint")
    s = ordered_scan(m, "objectId", ["taiMidPoint", "sourceId"], carry=["taiMidPoint"])
    return s.select("sourceId", "objectId", "seq",
                    (F.col("taiMidPoint") - F.col("prev_taiMidPoint")).alias("gap_days"))


DETECTION_SEQUENCE_NUMBERS_SQL = f"""WITH {MATCHED_SQL}
SELECT sourceId, objectId,
       row_number() OVER (PARTITION BY objectId ORDER BY taiMidPoint, sourceId) AS seq,
       taiMidPoint - lag(taiMidPoint) OVER (PARTITION BY objectId ORDER BY taiMidPoint, sourceId)
         AS gap_days
FROM m"""


def object_mean_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, the direction of the summed unit vectors, and its offset from the catalog."""
    g = current_good(spark, folder)
    x, y, z = unit_vector("ra", "decl")
    sums = g.groupBy("objectId").agg(F.count(F.lit(1)).alias("n_sources"),
                                     F.sum(x).alias("_x"), F.sum(y).alias("_y"), F.sum(z).alias("_z"))
    mean = sums.select(
        "objectId", "n_sources",
        F.pmod(F.degrees(F.atan2("_y", "_x")), F.lit(360.0)).alias("mean_ra"),
        F.degrees(F.atan2("_z", F.sqrt(F.col("_x") * F.col("_x") + F.col("_y") * F.col("_y"))))
        .alias("mean_decl"))
    objs = catalogued(spark, folder).select("objectId", "ra_PS", "decl_PS")
    return (mean.join(objs, "objectId", "left")
            .select("objectId", "n_sources", "mean_ra", "mean_decl",
                    (angular_separation("mean_ra", "mean_decl", "ra_PS", "decl_PS") * 3600.0)
                    .alias("offset_arcsec")))


OBJECT_MEAN_POSITION_SQL = f"""WITH {GOOD_SQL}, {OBJECTS_SQL},
s AS (SELECT objectId, count(*) AS n_sources,
             sum(cos(radians(decl)) * cos(radians(ra))) AS x,
             sum(cos(radians(decl)) * sin(radians(ra))) AS y, sum(sin(radians(decl))) AS z
      FROM good GROUP BY objectId),
p AS (SELECT objectId, n_sources,
             CASE WHEN degrees(atan2(y, x)) < 0 THEN degrees(atan2(y, x)) + 360
                  ELSE degrees(atan2(y, x)) END AS mean_ra,
             degrees(atan2(z, sqrt(x * x + y * y))) AS mean_decl FROM s)
SELECT p.objectId, n_sources, mean_ra, mean_decl,
       3600 * degrees(2 * asin(sqrt(least(1.0,
         pow(sin(radians(obj.decl_PS - mean_decl) / 2), 2)
         + cos(radians(mean_decl)) * cos(radians(obj.decl_PS))
           * pow(sin(radians(obj.ra_PS - mean_ra) / 2), 2))))) AS offset_arcsec
FROM p LEFT JOIN obj USING (objectId)"""


def object_proper_motion_fit(spark: SparkSession, folder: str, epoch_mjd: float = 60127.5,
                             min_points: int = 3, min_span_days: float = 30.0) -> DataFrame:
    """Per object, least-squares proper motion (mas/yr) of its positions over time.

    The reference detection (smallest taiMidPoint, sourceId) comes from an
    algebraic min over a struct; the slopes come from per-object sums of
    t, x, y, t*t, t*x and t*y, all combined map-side.
    """
    g = current_good(spark, folder).select("objectId", "sourceId", "taiMidPoint", "ra", "decl")
    ref = g.groupBy("objectId").agg(
        F.min(F.struct("taiMidPoint", "sourceId", "ra", "decl")).alias("_ref"),
        F.count(F.lit(1)).alias("n"), F.min("taiMidPoint").alias("_t0"),
        F.max("taiMidPoint").alias("_t1"))
    ref = ref.where((F.col("n") >= min_points) & (F.col("_t1") - F.col("_t0") >= min_span_days))
    j = join_spread(g, ref.select("objectId", "n", F.col("_ref.ra").alias("ra0"),
                                  F.col("_ref.decl").alias("decl0")), ["objectId"], "sourceId")
    t = (F.col("taiMidPoint") - F.lit(epoch_mjd)) / F.lit(365.25)
    xx = wrapped_delta("ra", "ra0") * F.cos(F.radians("decl0")) * F.lit(MAS_PER_DEG)
    yy = (F.col("decl") - F.col("decl0")) * F.lit(MAS_PER_DEG)
    pts = j.select("objectId", "n", t.alias("t"), xx.alias("x"), yy.alias("y"))
    return pts.groupBy("objectId").agg(F.first("n").alias("n"),
                                       F.regr_slope("x", "t").alias("mu_ra"),
                                       F.regr_slope("y", "t").alias("mu_decl"))


OBJECT_PROPER_MOTION_FIT_SQL = f"""WITH {GOOD_SQL},
r AS (SELECT objectId, arg_min(ra, (taiMidPoint, sourceId)) AS ra0,
             arg_min(decl, (taiMidPoint, sourceId)) AS decl0, count(*) AS n
      FROM good GROUP BY objectId
      HAVING count(*) >= 3 AND max(taiMidPoint) - min(taiMidPoint) >= 30.0),
p AS (SELECT g.objectId, (taiMidPoint - 60127.5) / 365.25 AS t,
             (CASE WHEN ra - ra0 >= 180 THEN ra - ra0 - 360 WHEN ra - ra0 < -180 THEN ra - ra0 + 360
              ELSE ra - ra0 END) * cos(radians(decl0)) * 3.6e6 AS x,
             (decl - decl0) * 3.6e6 AS y
      FROM good g JOIN r USING (objectId))
SELECT objectId, count(*) AS n, regr_slope(x, t) AS mu_ra, regr_slope(y, t) AS mu_decl
FROM p GROUP BY objectId"""


def object_light_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per object and filter, the time-ordered (taiMidPoint, psfFlux, psfFluxSigma, sourceId) list."""
    m = current_matched(spark, folder).where(F.col("psfFlux").isNotNull())
    keyed = F.struct("taiMidPoint", "sourceId", "psfFlux", "psfFluxSigma")
    ordered = F.array_sort(F.collect_list(keyed))
    points = F.transform(ordered, lambda p: F.struct(
        p["taiMidPoint"].alias("taiMidPoint"), p["psfFlux"].alias("psfFlux"),
        p["psfFluxSigma"].alias("psfFluxSigma"), p["sourceId"].alias("sourceId")))
    return (m.groupBy("objectId", "filterId")
            .agg(points.alias("points"))
            .select("objectId", "filterId", F.size("points").alias("n_points"), "points"))


OBJECT_LIGHT_CURVES_SQL = f"""WITH {MATCHED_SQL}
SELECT objectId, filterId, CAST(count(*) AS INTEGER) AS n_points,
       list({{'taiMidPoint': taiMidPoint, 'psfFlux': psfFlux, 'psfFluxSigma': psfFluxSigma,
             'sourceId': sourceId}} ORDER BY taiMidPoint, sourceId) AS points
FROM m WHERE psfFlux IS NOT NULL GROUP BY objectId, filterId"""


def object_light_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Light-curve points in long form: one row per point, numbered per object and filter.

    The numbering comes from the balanced ordered scan, so a very long series
    is spread over many tasks instead of being gathered into one row.
    """
    m = (current_matched(spark, folder).where(F.col("psfFlux").isNotNull())
         .select("objectId", "filterId", "taiMidPoint", "psfFlux", "psfFluxSigma", "sourceId")
         .withColumn("_series", F.struct("objectId", "filterId")))
    s = ordered_scan(m, "_series", ["taiMidPoint", "sourceId"])
    return s.select("objectId", "filterId", "seq", "taiMidPoint", "psfFlux", "psfFluxSigma", "sourceId")


OBJECT_LIGHT_CURVE_POINTS_SQL = f"""WITH {MATCHED_SQL}
SELECT objectId, filterId,
       row_number() OVER (PARTITION BY objectId, filterId ORDER BY taiMidPoint, sourceId) AS seq,
       taiMidPoint, psfFlux, psfFluxSigma, sourceId
FROM m WHERE psfFlux IS NOT NULL"""


def flux_variability(detections: DataFrame, min_points: int = 2) -> DataFrame:
    """Weighted mean flux and constant-flux chi-square per object and filter.

    Two passes joined on (objectId, filterId): the weighted mean first, then
    the residual sum, which is exact where a one-pass formula would cancel.
    The join spreads the detections of each pair over several tasks.
    """
    d = (detections.where(F.col("psfFlux").isNotNull() & (F.col("psfFluxSigma") > 0))
         .select("sourceId", "objectId", "filterId", "psfFlux", "psfFluxSigma"))
    w = F.lit(1.0) / (F.col("psfFluxSigma") * F.col("psfFluxSigma"))
    means = (d.groupBy("objectId", "filterId")
             .agg(F.count(F.lit(1)).alias("n"), (F.sum(F.col("psfFlux") * w) / F.sum(w)).alias("mean_flux"))
             .where(F.col("n") >= min_points))
    r = (F.col("psfFlux") - F.col("mean_flux")) / F.col("psfFluxSigma")
    chi = (join_spread(d, means, ["objectId", "filterId"], "sourceId")
           .groupBy("objectId", "filterId")
           .agg(F.first("n").alias("n"), F.first("mean_flux").alias("mean_flux"),
                F.sum(r * r).alias("chi2")))
    return chi.select("objectId", "filterId", "n", "mean_flux", "chi2",
                      (F.col("chi2") / (F.col("n") - 1)).alias("reduced_chi2"))


def object_flux_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Per object and filter, weighted mean flux and chi-square of a constant model."""
    return flux_variability(current_matched(spark, folder))


OBJECT_FLUX_VARIABILITY_SQL = f"""WITH {MATCHED_SQL},
d AS (SELECT * FROM m WHERE psfFlux IS NOT NULL AND psfFluxSigma > 0),
mu AS (SELECT objectId, filterId, count(*) AS n,
              sum(psfFlux / (psfFluxSigma * psfFluxSigma)) / sum(1.0 / (psfFluxSigma * psfFluxSigma)) AS mean_flux
       FROM d GROUP BY objectId, filterId HAVING count(*) >= 2)
SELECT objectId, filterId, any_value(n) AS n, any_value(mean_flux) AS mean_flux,
       sum(((psfFlux - mean_flux) / psfFluxSigma) * ((psfFlux - mean_flux) / psfFluxSigma)) AS chi2,
       sum(((psfFlux - mean_flux) / psfFluxSigma) * ((psfFlux - mean_flux) / psfFluxSigma))
         / (any_value(n) - 1) AS reduced_chi2
FROM d JOIN mu USING (objectId, filterId) GROUP BY objectId, filterId"""


def variable_object_candidates(spark: SparkSession, folder: str, min_points: int = 5,
                               threshold: float = 5.0, min_filters: int = 2) -> DataFrame:
    """Objects whose flux is inconsistent with a constant in at least two filters."""
    v = object_flux_variability(spark, folder).where(
        (F.col("n") >= min_points) & (F.col("reduced_chi2") > threshold))
    return (v.groupBy("objectId").agg(F.count(F.lit(1)).cast("int").alias("n_variable_filters"),
                                      F.max("reduced_chi2").alias("max_reduced_chi2"))
            .where(F.col("n_variable_filters") >= min_filters))


VARIABLE_OBJECT_CANDIDATES_SQL = f"""WITH v AS ({OBJECT_FLUX_VARIABILITY_SQL})
SELECT objectId, CAST(count(*) AS INTEGER) AS n_variable_filters, max(reduced_chi2) AS max_reduced_chi2
FROM v WHERE n >= 5 AND reduced_chi2 > 5.0 GROUP BY objectId HAVING count(*) >= 2"""


def moving_object_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Per solar-system track: detections, time span, path length and mean speed."""
    d = (current(spark, folder).where(F.col("movingObjectId").isNotNull())
         .select("movingObjectId", "sourceId", "taiMidPoint", "ra", "decl"))
    d = d.where(valid_position("ra", "decl"))
    s = ordered_scan(d, "movingObjectId", ["taiMidPoint", "sourceId"], carry=["ra", "decl"])
    step = F.coalesce(angular_separation("prev_ra", "prev_decl", "ra", "decl"), F.lit(0.0))
    agg = s.groupBy("movingObjectId").agg(
        F.count(F.lit(1)).alias("n_sources"), F.min("taiMidPoint").alias("first_mjd"),
        F.max("taiMidPoint").alias("last_mjd"), F.sum(step).alias("path_deg"))
    span = F.col("last_mjd") - F.col("first_mjd")
    return agg.select("movingObjectId", "n_sources", "first_mjd", "last_mjd", "path_deg",
                      F.when(span > 0, F.col("path_deg") / span).alias("speed_deg_per_day"))


MOVING_OBJECT_TRACKS_SQL = f"""WITH {CURRENT_SQL},
d AS (SELECT * FROM cur WHERE movingObjectId IS NOT NULL AND {VALID_SQL}),
s AS (SELECT movingObjectId, taiMidPoint, ra, decl,
             lag(ra) OVER w AS pra, lag(decl) OVER w AS pdecl
      FROM d WINDOW w AS (PARTITION BY movingObjectId ORDER BY taiMidPoint, sourceId))
SELECT movingObjectId, count(*) AS n_sources, min(taiMidPoint) AS first_mjd, max(taiMidPoint) AS last_mjd,
       sum(coalesce(degrees(2 * asin(sqrt(least(1.0,
         pow(sin(radians(decl - pdecl) / 2), 2)
         + cos(radians(pdecl)) * cos(radians(decl)) * pow(sin(radians(ra - pra) / 2), 2))))), 0.0)) AS path_deg,
       CASE WHEN max(taiMidPoint) > min(taiMidPoint)
            THEN sum(coalesce(degrees(2 * asin(sqrt(least(1.0,
                   pow(sin(radians(decl - pdecl) / 2), 2)
                   + cos(radians(pdecl)) * cos(radians(decl)) * pow(sin(radians(ra - pra) / 2), 2))))), 0.0))
                 / (max(taiMidPoint) - min(taiMidPoint)) END AS speed_deg_per_day
FROM s GROUP BY movingObjectId"""
