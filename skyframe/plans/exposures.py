"""Exposure summaries, calibration offsets, photometry and signal-to-noise percentiles.

An exposure is one image, whose detections fit in a task, so its medians are plain
aggregates. A filter holds a sixth of all detections: its exact percentiles use
:func:`skyframe.operators.ordered.exact_quantiles`, a balanced distributed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.sky import flux_to_ab_mag, valid_position, wrapped_delta
from skyframe.operators.ordered import exact_quantiles
from skyframe.operators.skew import join_spread
from skyframe.plans.common import CURRENT_SQL, OBJECTS_SQL, VALID_SQL, catalogued, current
from skyframe.sources import tables

# Band letters in filterId order (0..5), and the catalogued flux column of each.
BANDS = ["u", "g", "r", "i", "z", "y"]


def exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per exposure: filter, time, detections, associated detections, median and max snr."""
    d = current(spark, folder).where(F.col("scienceCcdExposureId").isNotNull())
    return d.groupBy("scienceCcdExposureId").agg(
        F.min("filterId").alias("filterId"), F.min("taiMidPoint").alias("taiMidPoint"),
        F.count(F.lit(1)).alias("n_sources"), F.count("objectId").alias("n_associated"),
        F.median("snr").alias("median_snr"), F.max("snr").alias("max_snr"))


EXPOSURE_SUMMARY_SQL = f"""WITH {CURRENT_SQL}
SELECT scienceCcdExposureId, min(filterId) AS filterId, min(taiMidPoint) AS taiMidPoint,
       count(*) AS n_sources, count(objectId) AS n_associated, median(snr) AS median_snr,
       max(snr) AS max_snr
FROM cur WHERE scienceCcdExposureId IS NOT NULL GROUP BY scienceCcdExposureId"""


def _catalog_flux(band_id) -> "F.Column":
    """The catalogued flux column matching a detection's filterId."""
    expr = None
    for i, b in enumerate(BANDS):
        expr = (F.when(band_id == i, F.col(f"{b}Flux_PS")) if expr is None
                else expr.when(band_id == i, F.col(f"{b}Flux_PS")))
    return expr


def star_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Current detections with an exposure whose object is a catalogued star (extendedness 0)."""
    stars = (catalogued(spark, folder).where(F.col("extendedness") == 0)
             .select("objectId", F.col("ra_PS"), F.col("decl_PS"),
                     *[f"{b}Flux_PS" for b in BANDS]))
    d = (current(spark, folder).where(F.col("scienceCcdExposureId").isNotNull())
         .select("sourceId", "scienceCcdExposureId", "objectId", "filterId", "psfFlux", "ra", "decl"))
    return join_spread(d, stars, ["objectId"], "sourceId")


def exposure_zero_points(spark: SparkSession, folder: str, min_stars: int = 3) -> DataFrame:
    """Per exposure: -2.5 log10 of the median ratio of measured to catalogued star flux."""
    s = star_detections(spark, folder)
    cat_flux = _catalog_flux(F.col("filterId"))
    r = (s.where((F.col("psfFlux") > 0) & (cat_flux > 0))
         .select("scienceCcdExposureId", (F.col("psfFlux") / cat_flux).alias("r")))
    return (r.groupBy("scienceCcdExposureId")
            .agg(F.count("r").alias("n_stars"), (F.lit(-2.5) * F.log10(F.median("r"))).alias("zero_point"))
            .where(F.col("n_stars") >= min_stars))


EXPOSURE_ZERO_POINTS_SQL = f"""WITH {CURRENT_SQL}, {OBJECTS_SQL},
r AS (SELECT scienceCcdExposureId,
             psfFlux / (CASE filterId WHEN 0 THEN uFlux_PS WHEN 1 THEN gFlux_PS WHEN 2 THEN rFlux_PS
                                      WHEN 3 THEN iFlux_PS WHEN 4 THEN zFlux_PS WHEN 5 THEN yFlux_PS END) AS r
      FROM cur JOIN obj USING (objectId)
      WHERE scienceCcdExposureId IS NOT NULL AND obj.extendedness = 0 AND psfFlux > 0
        AND (CASE filterId WHEN 0 THEN uFlux_PS WHEN 1 THEN gFlux_PS WHEN 2 THEN rFlux_PS
                           WHEN 3 THEN iFlux_PS WHEN 4 THEN zFlux_PS WHEN 5 THEN yFlux_PS END) > 0)
SELECT scienceCcdExposureId, count(*) AS n_stars, -2.5 * log10(median(r)) AS zero_point
FROM r GROUP BY scienceCcdExposureId HAVING count(*) >= 3"""


def exposure_astrometric_offsets(spark: SparkSession, folder: str, min_stars: int = 3) -> DataFrame:
    """Per exposure: median ra and decl offsets (arcsec) of star detections from the catalog."""
    s = star_detections(spark, folder).where(valid_position("ra", "decl"))
    d = s.select("scienceCcdExposureId",
                 (wrapped_delta("ra", "ra_PS") * F.cos(F.radians("decl_PS")) * 3600.0).alias("d_ra"),
                 ((F.col("decl") - F.col("decl_PS")) * 3600.0).alias("d_decl"))
    return (d.groupBy("scienceCcdExposureId")
            .agg(F.count("d_ra").alias("n_stars"), F.median("d_ra").alias("median_d_ra"),
                 F.median("d_decl").alias("median_d_decl"))
            .where(F.col("n_stars") >= min_stars))


EXPOSURE_ASTROMETRIC_OFFSETS_SQL = f"""WITH {CURRENT_SQL}, {OBJECTS_SQL},
d AS (SELECT scienceCcdExposureId,
             (CASE WHEN ra - ra_PS >= 180 THEN ra - ra_PS - 360 WHEN ra - ra_PS < -180 THEN ra - ra_PS + 360
                   ELSE ra - ra_PS END) * cos(radians(decl_PS)) * 3600 AS d_ra,
             (decl - decl_PS) * 3600 AS d_decl
      FROM cur JOIN obj USING (objectId)
      WHERE scienceCcdExposureId IS NOT NULL AND obj.extendedness = 0 AND {VALID_SQL})
SELECT scienceCcdExposureId, count(*) AS n_stars, median(d_ra) AS median_d_ra,
       median(d_decl) AS median_d_decl
FROM d GROUP BY scienceCcdExposureId HAVING count(*) >= 3"""


def _with_filter_names(spark: SparkSession, folder: str, d: DataFrame) -> DataFrame:
    names = F.broadcast(tables.filters(spark, folder).select("filterId", "filterName"))
    return d.join(names, "filterId")


def snr_percentiles_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p10, p50 and p90 of snr per filter, with n and the maximum."""
    d = _with_filter_names(spark, folder, current(spark, folder).select("filterId", "snr"))
    ranks = {"p10": F.ceil(F.col("n") * 0.1), "p50": F.ceil(F.col("n") * 0.5),
             "p90": F.ceil(F.col("n") * 0.9), "max_snr": F.col("n")}
    q = exact_quantiles(d.select("filterName", "snr"), "filterName", "snr", ranks)
    return q.select("filterName", "n", "p10", "p50", "p90", "max_snr")


SNR_PERCENTILES_BY_FILTER_SQL = f"""WITH {CURRENT_SQL},
d AS (SELECT filterName, snr, row_number() OVER (PARTITION BY filterName ORDER BY snr) AS k,
             count(*) OVER (PARTITION BY filterName) AS n
      FROM cur JOIN photo_filter USING (filterId))
SELECT filterName, any_value(n) AS n,
       max(snr) FILTER (WHERE k = greatest(1, ceil(n * 0.1))) AS p10,
       max(snr) FILTER (WHERE k = greatest(1, ceil(n * 0.5))) AS p50,
       max(snr) FILTER (WHERE k = greatest(1, ceil(n * 0.9))) AS p90,
       max(snr) AS max_snr
FROM d GROUP BY filterName"""


def approx_snr_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p10, p50, p90 of snr per filter (rank error at most n / accuracy)."""
    d = _with_filter_names(spark, folder, current(spark, folder).select("filterId", "snr"))
    q = F.percentile_approx("snr", [0.1, 0.5, 0.9], accuracy)
    return (d.groupBy("filterName").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("filterName", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def object_color_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogued object: AB magnitudes in six bands and the five adjacent colors."""
    o = catalogued(spark, folder)
    mags = [flux_to_ab_mag(f"{b}Flux_PS").alias(f"mag_{b}") for b in BANDS]
    m = o.select("objectId", "extendedness", *mags)
    colors = [(F.col(f"mag_{a}") - F.col(f"mag_{b}")).alias(f"{a}_{b}")
              for a, b in zip(BANDS, BANDS[1:])]
    return m.select("objectId", "extendedness", *[f"mag_{b}" for b in BANDS], *colors)


OBJECT_COLOR_CATALOG_SQL = f"""WITH {OBJECTS_SQL},
m AS (SELECT objectId, extendedness,
        CASE WHEN uFlux_PS > 0 THEN -2.5 * log10(uFlux_PS) - 48.6 END AS mag_u,
        CASE WHEN gFlux_PS > 0 THEN -2.5 * log10(gFlux_PS) - 48.6 END AS mag_g,
        CASE WHEN rFlux_PS > 0 THEN -2.5 * log10(rFlux_PS) - 48.6 END AS mag_r,
        CASE WHEN iFlux_PS > 0 THEN -2.5 * log10(iFlux_PS) - 48.6 END AS mag_i,
        CASE WHEN zFlux_PS > 0 THEN -2.5 * log10(zFlux_PS) - 48.6 END AS mag_z,
        CASE WHEN yFlux_PS > 0 THEN -2.5 * log10(yFlux_PS) - 48.6 END AS mag_y
      FROM obj)
SELECT *, mag_u - mag_g AS u_g, mag_g - mag_r AS g_r, mag_r - mag_i AS r_i, mag_i - mag_z AS i_z,
       mag_z - mag_y AS z_y FROM m"""


def color_magnitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of catalogued objects per r magnitude and g-r color bin, by extendedness."""
    c = object_color_catalog(spark, folder).where(F.col("mag_r").isNotNull() & F.col("g_r").isNotNull())
    return (c.groupBy("extendedness", (F.floor(F.col("mag_r") * 4) / 4.0).alias("r_bin"),
                      (F.floor(F.col("g_r") * 10) / 10.0).alias("gr_bin"))
            .agg(F.count(F.lit(1)).alias("n_objects")))


COLOR_MAGNITUDE_HISTOGRAM_SQL = f"""WITH c AS ({OBJECT_COLOR_CATALOG_SQL})
SELECT extendedness, floor(mag_r * 4) / 4 AS r_bin, floor(g_r * 10) / 10 AS gr_bin,
       count(*) AS n_objects
FROM c WHERE mag_r IS NOT NULL AND g_r IS NOT NULL GROUP BY 1, 2, 3"""
