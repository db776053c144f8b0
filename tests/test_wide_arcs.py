"""Smallest right-ascension arcs of objects spread all around the sky, against all their gaps in order."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.operators.wrap import smallest_ra_arcs


def test_arcs_of_widely_spread_objects(spark):
    rng = np.random.default_rng(11)
    made_up = {1: [0.0, 120.0, 240.0], 2: [10.5, 100.25, 190.5, 280.5], 3: rng.uniform(0, 360, 3000), 4: rng.uniform(0, 360, 40),
               5: np.repeat(rng.uniform(0, 360, 12), 3), 6: [0.0, 180.0], 7: np.append(np.arange(0, 360, 0.5), 200.1)}
    rows = [(key, float(ra), 89.0) for key, values in made_up.items() for ra in values]
    got = {r.objectId: r for r in smallest_ra_arcs(spark.createDataFrame(rows, "objectId long, ra double, decl double")).collect()}
    assert set(got) == set(made_up)
    for key, values in made_up.items():
        ra = np.unique(values)
        gaps = np.append(ra[0] + 360 - ra[-1], np.diff(ra))
        assert got[key].n_sources == len(values) and got[key].ra_start == ra[gaps.argmax()]
        assert got[key].ra_width == pytest.approx(360 - gaps.max(), abs=1e-12)
