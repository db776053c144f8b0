"""Night flux scales against a direct least-squares fit of all detections."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.plans import calibration
from skyframe.plans.common import CURRENT_SQL
from tests.compare import duck

DETECTIONS_SQL = f"""WITH {CURRENT_SQL}
SELECT filterId, objectId, CAST(floor(taiMidPoint) AS BIGINT) AS night, log10(psfFlux) AS brightness FROM cur
WHERE objectId IS NOT NULL AND isfinite(psfFlux) AND isfinite(psfFluxSigma) AND psfFluxSigma > 0
  AND psfFlux >= 10 * psfFluxSigma"""


def fitted(d):
    """{night: (detections, first night of its set, scale)} for one filter, by brute force."""
    nights, night = np.unique(d["night"], return_inverse=True)
    objects, thing = np.unique(d["objectId"], return_inverse=True)
    first = {n: n for n in nights}
    changed = True
    while changed:
        changed = False
        for _, group in d.groupby("objectId")["night"]:
            low = min(first[n] for n in group)
            for n in group:
                changed |= first[n] != low
                first[n] = low
    design = np.zeros((len(d), len(nights) + len(objects)))
    design[np.arange(len(d)), night] = design[np.arange(len(d)), len(nights) + thing] = 1
    level = np.linalg.lstsq(design, d["brightness"].to_numpy(), rcond=None)[0][:len(nights)]
    sets = np.array([first[n] for n in nights])
    return {int(n): (int((night == k).sum()), int(sets[k]), 10 ** (level[k] - level[sets == sets[k]].mean()))
            for k, n in enumerate(nights)}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_a_direct_fit(spark, request, which):
    folder = request.getfixturevalue(which)
    got = calibration.night_flux_calibration(spark, folder).toPandas()
    expected = {int(f): fitted(d) for f, d in duck(folder, DETECTIONS_SQL).groupby("filterId")}
    assert len(got) == sum(map(len, expected.values())) > 0
    for row in got.itertuples():
        n, set_id, scale = expected[row.filterId][row.night]
        assert (row.n_sources, row.set_id) == (n, set_id)
        assert row.flux_scale == pytest.approx(scale, rel=1e-6)


def test_recovers_known_scales(spark):
    """Made-up fluxes: three connected nights with set scales, one night on its own."""
    scales = {100: 0.5, 101: 1.0, 102: 2.0}
    rows = [(1, star, night + 0.3, 1e-28 * star * scale) for night, scale in scales.items()
            for star in (1, 2, 3) if (star, night) != (3, 100)]
    rows += [(1, 9, 105.2, 3e-28), (1, 9, 105.4, 5e-28)]
    d = spark.createDataFrame(rows, "filterId int, objectId long, taiMidPoint double, psfFlux double")
    got = {r.night: r for r in calibration.night_flux_scales(d).collect()}
    for night, scale in scales.items():
        assert got[night].set_id == 100 and got[night].flux_scale == pytest.approx(scale, rel=1e-9)
    assert (got[105].n_sources, got[105].set_id, got[105].flux_scale) == (2, 105, 1.0)
    assert calibration.night_flux_scales(d.limit(0)).count() == 0
