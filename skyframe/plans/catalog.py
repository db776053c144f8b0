"""Tables derived from the full detection history: version validity and a rebuilt object catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.sky import finite, unit_vector, valid_position
from skyframe.operators.versions import current_associated
from skyframe.plans.common import CURRENT_SQL, VALID_SQL, current_matched
from skyframe.plans.exposures import BANDS
from skyframe.plans.quality import MJD_UNIX_EPOCH
from skyframe.session import saved
from skyframe.sources import tables


def version_periods(dets: DataFrame) -> DataFrame:
    """Each version of each detection that ever was current, with ``valid_from`` and ``valid_to`` (null: still current)."""
    versions = dets.dropDuplicates(["sourceId", "procHistoryId"])
    arrival = Window.partitionBy("sourceId").orderBy("loadedAt", F.col("procHistoryId").desc())
    highest_before = F.max("procHistoryId").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    became_current = (versions.withColumn("_before", highest_before)
                      .where(F.col("_before").isNull() | (F.col("procHistoryId") > F.col("_before"))))
    return became_current.withColumn("valid_from", F.col("loadedAt")).withColumn("valid_to", F.lead("loadedAt").over(arrival)).drop("_before")


def detection_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each version of each detection was the current one.

    Filter on ``valid_from <= t AND (valid_to IS NULL OR t < valid_to)`` to read the
    catalogue as it stood at instant t. A version that arrived after a higher one never
    was current and is absent.
    """
    columns = ["sourceId", "procHistoryId", "objectId", "ra", "decl", "psfFlux"]
    return version_periods(tables.detections(spark, folder).select(*columns, "loadedAt")).select(*columns, "valid_from", "valid_to")


DETECTION_VERSION_HISTORY_SQL = """WITH v AS (
  SELECT DISTINCT sourceId, procHistoryId, objectId, ra, decl, psfFlux, loadedAt FROM catalog_source)
SELECT sourceId, procHistoryId, objectId, ra, decl, psfFlux, loadedAt AS valid_from,
       lead(loadedAt) OVER (PARTITION BY sourceId ORDER BY loadedAt) AS valid_to
FROM v WHERE NOT EXISTS (SELECT 1 FROM v AS o WHERE o.sourceId = v.sourceId
                         AND o.procHistoryId > v.procHistoryId AND o.loadedAt <= v.loadedAt)"""


def known_when_observed(dets: DataFrame, versions: DataFrame) -> DataFrame:
    """For each of ``dets`` (``sourceId, objectId, filterId, taiMidPoint``) what was known of its object in its filter when it was observed.

    ``versions`` are those of :func:`version_periods`. Adds ``n_known, mean_flux, last_mjd``. Time is cut into days.
    Versions valid throughout a day enter as one sum per day: those that were never replaced by a running
    sum over the days, the others (few) in each day they cover. Only versions that begin or end
    on a detection's own day are compared with it one by one, so an object with a long history costs no more per detection.
    """
    key = ["objectId", "filterId"]

    def seconds(column: str) -> Column:
        return F.unix_micros(column) / 1e6

    def day(instant: Column) -> Column:
        return F.floor(instant / 86400).cast("int")

    dets = saved(dets, "observed")
    asked = dets.withColumn("instant", (F.col("taiMidPoint") - MJD_UNIX_EPOCH) * 86400.0).withColumn("day", day(F.col("instant")))
    known = saved(versions.where(finite("psfFlux") & F.col("objectId").isNotNull())
                  .select(*key, "psfFlux", "taiMidPoint", seconds("valid_from").alias("start"), seconds("valid_to").alias("stop"))
                  .withColumn("first", day(F.col("start"))).withColumn("last", day(F.col("stop"))), "known-versions")
    sums = [F.count("psfFlux").alias("n"), F.sum("psfFlux").alias("flux"), F.max("taiMidPoint").alias("mjd")]
    lasting = known.where(F.col("last").isNull()).groupBy(*key, (F.col("first") + 1).alias("day")).agg(*sums)
    ended = (known.where(F.col("last") - F.col("first") > 1).withColumn("day", F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1)))
             .groupBy(*key, "day").agg(*sums))
    so_far = Window.partitionBy(*key).orderBy("day")
    days = (asked.select(*key, "day").distinct().join(lasting, [*key, "day"], "full")  # one row for each day of an object
            .select(*key, "day", F.sum("n").over(so_far).alias("n"), F.sum("flux").over(so_far).alias("flux"), F.max("mjd").over(so_far).alias("mjd")))
    whole = days.unionByName(ended)
    edges = known.select(*key, "psfFlux", "taiMidPoint", "start", "stop", F.explode(F.array_distinct(F.array_compact(F.array("first", "last")))).alias("day"))
    partly = (asked.select("sourceId", *key, "day", "instant").join(edges, [*key, "day"])
              .where((F.col("start") <= F.col("instant")) & (F.col("stop").isNull() | (F.col("instant") < F.col("stop"))))
              .groupBy("sourceId").agg(*sums))
    found = (asked.select("sourceId", *key, "day").join(whole, [*key, "day"]).select("sourceId", "n", "flux", "mjd").unionByName(partly)
             .groupBy("sourceId").agg(F.sum("n").alias("n_known"), F.sum("flux").alias("flux"), F.max("mjd").alias("last_mjd")))
    return (dets.join(found, "sourceId", "left")
            .select(*dets.columns, F.coalesce("n_known", F.lit(0)).alias("n_known"), F.try_divide("flux", "n_known").alias("mean_flux"), "last_mjd"))


def detection_known_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every current detection, how often and how bright its object was already known in its filter when it was observed.

    Classifiers can be trained on this without hindsight.
    """
    dets = tables.detections(spark, folder).select("sourceId", "procHistoryId", "objectId", "filterId", "taiMidPoint", "psfFlux", "loadedAt")
    asked = current_associated(dets, positions=False).select("sourceId", "objectId", "filterId", "taiMidPoint")
    return known_when_observed(asked, version_periods(dets)).drop("taiMidPoint")


DETECTION_KNOWN_HISTORY_SQL = f"""WITH {CURRENT_SQL},
v AS (SELECT DISTINCT sourceId, procHistoryId, objectId, filterId, taiMidPoint, psfFlux, loadedAt FROM catalog_source),
h AS (SELECT *, lead(loadedAt) OVER (PARTITION BY sourceId ORDER BY loadedAt) AS valid_to
      FROM v WHERE NOT EXISTS (SELECT 1 FROM v AS o WHERE o.sourceId = v.sourceId
                               AND o.procHistoryId > v.procHistoryId AND o.loadedAt <= v.loadedAt))
SELECT c.sourceId, c.objectId, c.filterId, count(h.sourceId) AS n_known, avg(h.psfFlux) AS mean_flux, max(h.taiMidPoint) AS last_mjd
FROM (SELECT *, (taiMidPoint - 40587.0) * 86400.0 AS instant FROM cur WHERE objectId IS NOT NULL) AS c
LEFT JOIN h ON h.objectId = c.objectId AND h.filterId = c.filterId AND isfinite(h.psfFlux)
           AND epoch_us(h.loadedAt) / 1e6 <= c.instant AND (h.valid_to IS NULL OR c.instant < epoch_us(h.valid_to) / 1e6)
GROUP BY ALL"""


def object_catalog_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The object catalogue computed anew from current detections, saved as a table.

    Per object: mean direction, observation times, and per band the number of detections
    and the inverse-variance weighted mean flux with its error. One aggregation, combined
    before the shuffle, so an object with very many detections costs no more than others.
    """
    placed = valid_position("ra", "decl")
    x, y, z = (F.sum(F.when(placed, part)) for part in unit_vector("ra", "decl"))
    weight = F.when(finite("psfFlux") & finite("psfFluxSigma") & (F.col("psfFluxSigma") > 0),
                    F.try_divide(F.lit(1.0), F.col("psfFluxSigma") * F.col("psfFluxSigma")))
    per_band = []
    for filter_id, band in enumerate(BANDS):
        here = F.col("filterId") == filter_id
        w = F.when(here, weight)
        per_band += [F.count_if(here).alias(f"{band}NumObs"), F.sum(w).alias(f"{band}_w"),
                     F.sum(w * F.col("psfFlux")).alias(f"{band}_wf")]
    sums = current_matched(spark, folder).groupBy("objectId").agg(
        x.alias("x"), y.alias("y"), z.alias("z"), F.min("taiMidPoint").alias("earliestObsTime"),
        F.max("taiMidPoint").alias("latestObsTime"), F.avg("taiMidPoint").alias("meanObsTime"), *per_band)
    fluxes = [column for b in BANDS for column in (
        F.try_divide(F.col(f"{b}_wf"), F.col(f"{b}_w")).alias(f"{b}Flux_PS"),
        F.try_divide(F.lit(1.0), F.sqrt(f"{b}_w")).alias(f"{b}Flux_PS_Sigma"))]
    return saved(sums.select(
        "objectId", F.pmod(F.degrees(F.atan2("y", "x")), F.lit(360.0)).alias("ra_PS"),
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("decl_PS"),
        "earliestObsTime", "latestObsTime", "meanObsTime", *[f"{b}NumObs" for b in BANDS], *fluxes), "rebuilt-objects")


def _band_sql(filter_id: int, band: str) -> str:
    ok = f"filterId = {filter_id} AND isfinite(psfFlux) AND isfinite(psfFluxSigma) AND psfFluxSigma > 0"
    weight = "1.0 / (psfFluxSigma * psfFluxSigma)"
    return (f"sum(psfFlux * {weight}) FILTER ({ok}) / sum({weight}) FILTER ({ok}) AS {band}Flux_PS, "
            f"1.0 / sqrt(sum({weight}) FILTER ({ok})) AS {band}Flux_PS_Sigma")


OBJECT_CATALOG_REBUILD_SQL = f"""WITH {CURRENT_SQL},
p AS (SELECT objectId, avg(cos(radians(decl)) * cos(radians(ra))) AS x,
             avg(cos(radians(decl)) * sin(radians(ra))) AS y, avg(sin(radians(decl))) AS z
      FROM cur WHERE {VALID_SQL} GROUP BY objectId),
s AS (SELECT objectId, min(taiMidPoint) AS earliestObsTime, max(taiMidPoint) AS latestObsTime,
             avg(taiMidPoint) AS meanObsTime,
             {', '.join(f"count(*) FILTER (filterId = {i}) AS {b}NumObs" for i, b in enumerate(BANDS))},
             {', '.join(_band_sql(i, b) for i, b in enumerate(BANDS))}
      FROM cur WHERE objectId IS NOT NULL GROUP BY objectId)
SELECT objectId, CASE WHEN y < 0 THEN degrees(atan2(y, x)) + 360 ELSE degrees(atan2(y, x)) END AS ra_PS,
       degrees(atan2(z, sqrt(x * x + y * y))) AS decl_PS, s.* EXCLUDE (objectId)
FROM s LEFT JOIN p USING (objectId)"""


# Columns of the object catalogue that two deliveries are compared in.
COMPARED = ["iauId", "ra_PS", "decl_PS", "muRa_PS", "muDecl_PS", "extendedness", "rFlux_PS"]


def table_diff(old: DataFrame, new: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Keys that differ between two states of a table: ``key, change, n_old, n_new, changed_columns``.

    Rows with the same key are copies. Each state is reduced to one row per key in every task
    before anything is shuffled, and both meet in one shuffle.
    """
    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(key, F.lit(is_new).alias("_new"), F.struct(*compared).alias("_values"))

    both = side(old, False).unionByName(side(new, True))
    states = both.groupBy(key).agg(
        F.count_if(~F.col("_new")).alias("n_old"), F.count_if("_new").alias("n_new"),
        F.max(F.when(~F.col("_new"), F.col("_values"))).alias("_a"), F.max(F.when(F.col("_new"), F.col("_values"))).alias("_b"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in compared]))
    change = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
              .when(F.size("_differing") > 0, "changed").when(F.col("n_old") != F.col("n_new"), "copies"))
    return (states.withColumn("_differing", differing).withColumn("change", change).where(F.col("change").isNotNull())
            .select(key, "change", "n_old", "n_new", F.when(F.col("change") == "changed", F.col("_differing"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def object_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Objects added, removed, changed or repeated a different number of times since the catalogue was last delivered."""
    def state(name: str) -> DataFrame:
        return tables.read_table(spark, folder, name).select("objectId", F.rtrim("iauId").alias("iauId"), *COMPARED[1:])

    return table_diff(state(tables.OBJECTS), state(tables.DELIVERY), "objectId", COMPARED)


def _state_sql(table: str) -> str:
    return (f"SELECT objectId, count(*) AS n, any_value({{'iauId': rtrim(iauId, ' '), {', '.join(repr(c) + ': ' + c for c in COMPARED[1:])}}}) AS v "
            f"FROM {table} GROUP BY objectId")


OBJECT_RELEASE_DIFF_SQL = f"""WITH a AS ({_state_sql('catalog_object')}), b AS ({_state_sql('object_delivery')}),
j AS (SELECT coalesce(a.objectId, b.objectId) AS objectId, coalesce(a.n, 0) AS n_old, coalesce(b.n, 0) AS n_new,
        list_filter([{', '.join(f"CASE WHEN a.v.{c} IS DISTINCT FROM b.v.{c} THEN '{c}' END" for c in COMPARED)}], lambda x: x IS NOT NULL) AS differing
      FROM a FULL JOIN b ON a.objectId = b.objectId),
k AS (SELECT *, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' WHEN len(differing) > 0 THEN 'changed'
                     WHEN n_old <> n_new THEN 'copies' END AS change FROM j)
SELECT objectId, change, n_old, n_new, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM k WHERE change IS NOT NULL"""
