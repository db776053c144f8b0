"""Periods of variable stars from unevenly spaced flux measurements.

For every frequency of an even grid a constant and a sine wave are fitted by weighted
least squares. The fit needs only sums of w exp(2 pi i v t) and w f exp(2 pi i v t) over
the measurements, so the sums of parts of a star add up to those of the whole star.
Ordinary stars are finished by the task that holds them. The measurements of a star with
very many are dealt over several tasks, whose sums are then added frequency by frequency.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.sky import finite
from skyframe.operators.skew import join_spread
from skyframe.session import saved
from skyframe.sources import tables

KEY = ["objectId", "filterId"]
FINE = 64  # the waves of 64 neighbouring frequencies come from one product of matrices
BLOCK = 4096  # measurements at a time, which bounds a task's memory
TIE = 1e-10  # powers closer than this count as equal
PERIOD_SCHEMA = "objectId bigint, filterId int, n_points bigint, period_days double, power double, log10_chance double"
SUM_SCHEMA = ("objectId bigint, filterId int, n_points bigint, k int, w_cos double, w_sin double, wf_cos double, "
              "wf_sin double, wff double")


def wave_sums(t: np.ndarray, w: np.ndarray, f: np.ndarray, steps: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of w exp(i a) and w f exp(i a), a = 2 pi k t / steps, for k from 0 to at least 2 ``last``.

    With k = 64 a + b each wave is a product of a coarse and a fine one, so all sums
    are one matrix product for each block of measurements.
    """
    coarse, fine = np.arange(2 * last // FINE + 1) * FINE, np.arange(FINE)
    sums = np.zeros((2, len(coarse) * FINE), complex)
    for low in range(0, len(t), BLOCK):
        part = slice(low, low + BLOCK)
        turn = 2j * np.pi * (np.mod(t[part], steps) / steps)[:, None]  # whole turns of every wave are left out
        slow, fast = np.exp(turn * coarse), np.exp(turn * fine)
        for row, weight in enumerate((w[part], w[part] * f[part])):
            sums[row] += ((slow * weight[:, None]).T @ fast).ravel()
    return sums[0], sums[1]


def powers(ws: np.ndarray, fs: np.ndarray, wff: float, first: int, last: int) -> np.ndarray:
    """Share of the scatter about the best constant that a wave removes, for every k from ``first`` to ``last``."""
    k = np.arange(first, last + 1)
    total, mean = ws[0].real, fs[0].real / ws[0].real
    one, two, flux = ws[k], ws[2 * k], fs[k] - mean * ws[k]
    # Normal equations of the cosine and the sine after taking out the constant.
    cc = (total + two.real) / 2 - one.real ** 2 / total
    ss = (total - two.real) / 2 - one.imag ** 2 / total
    cs = two.imag / 2 - one.real * one.imag / total
    # In their own axes the two equations are independent; one without content (times that
    # all have the same phase) adds nothing.
    angle, spread = np.arctan2(2 * cs, cc - ss) / 2, np.hypot((cc - ss) / 2, cs)
    removed = np.zeros(len(k))
    for size, part in (((cc + ss) / 2 + spread, flux.real * np.cos(angle) + flux.imag * np.sin(angle)),
                       ((cc + ss) / 2 - spread, flux.imag * np.cos(angle) - flux.real * np.sin(angle))):
        usable = size > 1e-12 * total
        removed[usable] += part[usable] ** 2 / size[usable]
    return np.clip(removed / (wff - mean * fs[0].real), 0.0, 1.0)


def best_period(key: tuple, n: int, power: np.ndarray, first: int, steps: int) -> pd.DataFrame:
    """The result row of one star and filter; of equal powers the one with the longest period counts."""
    at = int(np.argmax(power >= power.max() - TIE))
    best = float(power[at])
    chance = (n - 3) / 2 * np.log1p(-best) / np.log(10) if best < 1 else -np.inf
    return pd.DataFrame([(*key, n, steps / (first + at), best, chance)],
                        columns=["objectId", "filterId", "n_points", "period_days", "power", "log10_chance"])


def star_periods(measurements: DataFrame, steps: int = 2000, first: int = 20, last: int = 4000, least_points: int = 10,
                 task_points: int = 100_000) -> DataFrame:
    """Best period of every star and filter, and the chance that noise alone gives one as good.

    ``measurements`` has objectId, filterId, taiMidPoint, psfFlux and psfFluxSigma. Tried
    are the frequencies k / ``steps`` per day for k from ``first`` to ``last``. Repeated rows
    count once; rows without a finite flux or a finite positive error don't count. Stars with fewer than
    ``least_points`` measurements or a single flux value are left out. A wave that fits
    perfectly has power 1 and a chance of 0 (logarithm minus infinity). At most about
    ``task_points`` measurements of a star are handled by one task.
    """
    flux, sigma = F.col("psfFlux"), F.col("psfFluxSigma")
    usable = saved(measurements.where(finite(flux) & finite(sigma) & (sigma > 0) & finite("taiMidPoint"))
                   .select(*KEY, "taiMidPoint", "psfFlux", "psfFluxSigma").distinct(), "measurements")
    stars = (usable.where(F.col("objectId").isNotNull() & F.col("filterId").isNotNull()).groupBy(*KEY)
             .agg(F.count(F.lit(1)).alias("n_points"), F.min(sigma).alias("unit"), F.min(flux).alias("low"), F.max(flux).alias("high"),
                  (F.sum(flux / sigma / sigma) / F.sum(1 / sigma / sigma)).alias("mean"))
             .where((F.col("n_points") >= least_points) & (F.col("low") < F.col("high"))))
    # Fluxes from their weighted mean in units of the star's smallest error: no factor changes the result.
    points = join_spread(usable, stars, KEY, "taiMidPoint").select(
        *KEY, "n_points", "taiMidPoint", F.pow(F.col("unit") / sigma, F.lit(2)).alias("w"),
        ((flux - F.nanvl("mean", "low")) / F.col("unit")).alias("f"))
    points = saved(points, "star-points")

    def whole(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        w, f = rows["w"].to_numpy(), rows["f"].to_numpy()
        ws, fs = wave_sums(rows["taiMidPoint"].to_numpy(), w, f, steps, last)
        return best_period(key, len(rows), powers(ws, fs, float(w @ f ** 2), first, last), first, steps)

    def part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        w, f = rows["w"].to_numpy(), rows["f"].to_numpy()
        ws, fs = wave_sums(rows["taiMidPoint"].to_numpy(), w, f, steps, last)
        return pd.DataFrame({"objectId": key[0], "filterId": key[1], "n_points": len(rows), "k": np.arange(len(ws)), "w_cos": ws.real,
                             "w_sin": ws.imag, "wf_cos": fs.real, "wf_sin": fs.imag, "wff": float(w @ f ** 2)})

    def joined(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("k")
        ws = sums["w_cos"].to_numpy() + 1j * sums["w_sin"].to_numpy()
        fs = sums["wf_cos"].to_numpy() + 1j * sums["wf_sin"].to_numpy()
        return best_period(key, int(sums["n_points"].iloc[0]), powers(ws, fs, float(sums["wff"].iloc[0]), first, last), first, steps)

    small = points.where(F.col("n_points") <= task_points).groupBy(*KEY).applyInPandas(whole, PERIOD_SCHEMA)
    share = F.pmod(F.xxhash64("taiMidPoint", "f", "w"), F.ceil(F.col("n_points") / task_points)).alias("share")
    added = [F.sum(c).alias(c) for c in ("n_points", "w_cos", "w_sin", "wf_cos", "wf_sin", "wff")]
    large = (points.where(F.col("n_points") > task_points).groupBy(*KEY, share).applyInPandas(part, SUM_SCHEMA)
             .groupBy(*KEY, "k").agg(*added).groupBy(*KEY).applyInPandas(joined, PERIOD_SCHEMA))
    return small.unionByName(large)


def variable_star_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Best period, up to 100 days, of every monitored star in each filter."""
    return star_periods(tables.monitored(spark, folder))
