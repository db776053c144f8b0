"""Flux scale of every night, from repeated measurements of the same objects.

Catalogued fluxes play no part. Per filter, the logarithm of a flux is modelled as
a number for the object plus one for the night, fitted by least squares over all
detections. Eliminating the objects leaves one equation per night, whose
coefficients are sums over objects: every task adds up those of its own objects,
so what is shuffled and solved depends on the number of nights alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.sky import finite
from skyframe.operators.asof import latest_before
from skyframe.plans.common import current
from skyframe.session import saved


def night_equations(nights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow: a task's share of the equations of all nights (sorted in ``nights``).

    Takes (filterId, seen), an object's nights as structs (night, n, total), and gives
    (filterId, night, other, value): the coefficient of night ``other`` in the equation of
    ``night``, or its right-hand side where ``other`` is null. A task holds one number
    for each pair of nights and filter.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            seen = batch.column(1)
            ends, parts = seen.offsets.to_numpy(), seen.values
            at = np.searchsorted(nights, parts.field("night").to_numpy())
            n, total = parts.field("n").to_numpy().astype(float), parts.field("total").to_numpy()
            for filter_id, low, high in zip(batch.column(0).to_pylist(), ends[:-1], ends[1:]):
                if filter_id not in sums:
                    sums[filter_id] = np.zeros((len(nights), len(nights) + 1))
                table, rows, count = sums[filter_id], at[low:high], n[low:high]
                share = count / count.sum()
                table[rows, rows] += count
                table[rows[:, None], rows] -= np.outer(count, share)
                table[rows, -1] += total[low:high] - count * (total[low:high].sum() / count.sum())
        for filter_id, table in sums.items():
            night, other = np.nonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(night), filter_id, np.int32)), pa.array(nights[night]),
                 pa.array(np.append(nights, 0)[other], mask=other == len(nights)), pa.array(table[night, other])],
                names=["filterId", "night", "other", "value"])

    return added


def solve_nights(equations: pd.DataFrame) -> pd.DataFrame:
    """``filterId, night, set_id, flux_scale`` of one filter's nights."""
    nights, row = np.unique(equations["night"].to_numpy(), return_inverse=True)
    linked = equations["other"].notna().to_numpy()
    matrix, right = np.zeros((len(nights), len(nights))), np.zeros(len(nights))
    column = np.searchsorted(nights, equations["other"].to_numpy()[linked].astype(np.int64))
    matrix[row[linked], column] = equations["value"].to_numpy()[linked]
    right[row[~linked]] = equations["value"].to_numpy()[~linked]
    connected, lowest = matrix != 0, np.arange(len(nights))
    while True:
        nearer = np.where(connected, lowest, len(nights)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == lowest).all():
            break
        lowest = nearer
    # Each set's equations leave a constant open; this term makes its mean 0.
    together = lowest[:, None] == lowest
    level = np.linalg.solve(matrix + together * (matrix.diagonal() / together.sum(axis=1)).mean(), right)
    return pd.DataFrame({"filterId": equations["filterId"].iloc[0], "night": nights, "set_id": nights[lowest], "flux_scale": 10.0 ** level})


def night_flux_scales(dets: DataFrame) -> DataFrame:
    """``filterId, night, n_sources, set_id, flux_scale`` from detections with ``objectId`` and positive ``psfFlux``.

    ``flux_scale`` is the factor by which a night's fluxes are too high, relative to the
    nights it is connected with through common objects; ``set_id`` is the first of them.
    The mean logarithm over a connected set is 0, so a night without common objects has scale 1.
    """
    sums = saved(dets.groupBy("filterId", "objectId", F.floor("taiMidPoint").cast("long").alias("night"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log10("psfFlux")).alias("total")), "object-nights")
    totals = saved(sums.groupBy("filterId", "night").agg(F.sum("n").alias("n_sources")), "nights")
    nights = np.array(sorted(row["night"] for row in totals.select("night").distinct().collect()), np.int64)
    seen = (sums.groupBy("filterId", "objectId").agg(F.collect_list(F.struct("night", "n", "total")).alias("seen"))
            .where(F.size("seen") > 1).select("filterId", "seen"))
    equations = (seen.mapInArrow(night_equations(nights), "filterId int, night long, other long, value double")
                 .groupBy("filterId", "night", "other").agg(F.sum("value").alias("value")))
    solved = equations.groupBy("filterId").applyInPandas(solve_nights, "filterId int, night long, set_id long, flux_scale double")
    return (totals.join(solved, ["filterId", "night"], "left")
            .select("filterId", "night", "n_sources", F.coalesce("set_id", "night").alias("set_id"),
                    F.coalesce("flux_scale", F.lit(1.0)).alias("flux_scale")))


def night_flux_calibration(spark: SparkSession, folder: str, min_snr: float = 10.0) -> DataFrame:
    """Flux scale of every night and filter, from current detections of objects measured well."""
    good = (F.col("objectId").isNotNull() & F.col("filterId").isNotNull() & finite("psfFlux")
            & finite("psfFluxSigma") & (F.col("psfFluxSigma") > 0) & (F.col("psfFlux") >= min_snr * F.col("psfFluxSigma")))
    return night_flux_scales(current(spark, folder).where(good).select("filterId", "objectId", "taiMidPoint", "psfFlux"))


def calibrate_from_earlier_nights(dets: DataFrame, scales: DataFrame) -> DataFrame:
    """``dets`` (with ``filterId, taiMidPoint, psfFlux``) with ``calibration_night, flux_scale, calibrated_flux``.

    ``scales`` are the rows of :func:`night_flux_scales`. Scales of nights that have no objects in
    common can't be compared, so each filter uses its largest set of connected nights.
    """
    sets = scales.groupBy("filterId", "set_id").agg(F.count(F.lit(1)).alias("nights"))
    largest = Window.partitionBy("filterId").orderBy(F.desc("nights"), "set_id")
    used = sets.withColumn("place", F.row_number().over(largest)).where(F.col("place") == 1).select("filterId", "set_id")
    known = scales.join(used, ["filterId", "set_id"]).select("filterId", "night", F.col("night").alias("calibration_night"), "flux_scale")
    nightly = dets.withColumn("night", F.floor("taiMidPoint").cast("long"))
    return (latest_before(nightly, known, "filterId", "night", ["calibration_night", "flux_scale"]).drop("night")
            .withColumn("calibrated_flux", F.try_divide("psfFlux", "flux_scale")))


def prompt_flux_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Every current detection's flux by the scale of the latest calibrated night before its own.

    A night's own scale is known only after later nights have measured its objects again.
    """
    scales = saved(night_flux_calibration(spark, folder), "night-scales")
    dets = current(spark, folder).select("sourceId", "filterId", "taiMidPoint", "psfFlux")
    return calibrate_from_earlier_nights(dets, scales).select("sourceId", "filterId", "calibration_night", "flux_scale", "calibrated_flux")
