"""Periods of stars against a direct least-squares fit at every frequency."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.plans import periods
from tests.compare import duck

USABLE_SQL = """SELECT DISTINCT objectId, filterId, taiMidPoint AS t, psfFlux AS f, psfFluxSigma AS s FROM star_monitor
WHERE isfinite(psfFlux) AND isfinite(psfFluxSigma) AND psfFluxSigma > 0"""


def direct_powers(t, f, s, ks, steps=2000):
    def left(design):
        fit = np.linalg.lstsq(design / s[:, None], f / s, rcond=None)[0]
        return (((f - design @ fit) / s) ** 2).sum()

    ones = np.ones(len(t))
    constant = left(ones[:, None])
    phases = [2 * np.pi * k / steps * t for k in ks]
    return np.array([1 - left(np.stack([ones, np.sin(a), np.cos(a)], axis=1)) / constant for a in phases])


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_matches_a_direct_fit(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.objectId, r.filterId): r for r in periods.variable_star_periods(spark, folder).collect()}
    stars = {k: d for k, d in duck(folder, USABLE_SQL).groupby(["objectId", "filterId"]) if len(d) >= 10 and d["f"].nunique() > 1}
    assert set(got) == set(stars) and stars
    for key in sorted(stars, key=lambda k: len(stars[k]))[:12]:
        d, row = stars[key], got[key]
        expected = direct_powers(d["t"].to_numpy(), d["f"].to_numpy() * 1e28, d["s"].to_numpy() * 1e28, range(20, 4001))
        assert row.n_points == len(d) and row.power == pytest.approx(expected.max(), rel=1e-7)
        assert expected[round(2000 / row.period_days) - 20] == pytest.approx(expected.max(), abs=1e-8)
        assert row.log10_chance == pytest.approx((len(d) - 3) / 2 * np.log10(1 - row.power), rel=1e-6)


def made_up_stars(spark, factor=1.0):
    """Made-up stars: 1 varies in 2.5 days, 2 is steady, 3 is measured nine times, 4 always once a day at one phase."""
    rng = np.random.default_rng(5)
    rows = []
    for star, n in ((1, 300), (2, 40), (3, 9), (4, 30)):
        t = 50000 + np.sort(rng.uniform(0, 900, n)) if star != 4 else 50000.25 + np.arange(n)
        wave = 5 * np.sin(2 * np.pi * t / 2.5) if star == 1 else np.zeros(n)
        f = 100 + wave + (rng.normal(0, 1, n) if star != 2 else 0)
        rows += [(star, 1, float(a), float(b) * factor, factor) for a, b in zip(t, f)]
    rows += rows[:50] + [(1, 1, 50001.0, float("nan"), 1.0), (1, 1, 50001.0, 5.0, 0.0), (1, 1, 50001.0, None, 1.0)]
    return spark.createDataFrame(rows, "objectId long, filterId int, taiMidPoint double, psfFlux double, psfFluxSigma double")


def test_finds_a_known_period_whatever_the_split_and_the_unit(spark):
    whole = {r.objectId: r for r in periods.star_periods(made_up_stars(spark)).collect()}
    assert set(whole) == {1, 4}
    assert whole[1].n_points == 300 and whole[1].period_days == pytest.approx(2.5, rel=1e-12) and whole[1].log10_chance < -50
    split = {r.objectId: r for r in periods.star_periods(made_up_stars(spark), task_points=20).collect()}
    scaled = {r.objectId: r for r in periods.star_periods(made_up_stars(spark, 1e-28)).collect()}
    for other in (split, scaled):
        assert set(other) == set(whole)
        for star, row in whole.items():
            assert tuple(other[star]) == pytest.approx(tuple(row), rel=1e-7)
    assert periods.star_periods(made_up_stars(spark).limit(0)).count() == 0
