"""Exposure, photometry and quality jobs against their reference SQL, and sketch error bounds."""

from __future__ import annotations

import math

import pytest

from skyframe.plans import exposures as e
from skyframe.plans.common import CURRENT_SQL
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_snr_quantiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    snr = duck(folder, f"WITH {CURRENT_SQL} SELECT filterName, snr FROM cur JOIN photo_filter USING (filterId)")
    got = {r["filterName"]: r for r in e.approx_snr_quantiles(spark, folder).collect()}
    for name, grp in snr.groupby("filterName"):
        values = sorted(grp["snr"])
        n = len(values)
        row = got[name]
        assert row["n"] == n
        assert row["p10"] <= row["p50"] <= row["p90"]
        for qv, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = max(1, math.ceil(qv * n))
            positions = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert positions, f"{col} is not a value of {name}"
            assert min(abs(p - target) for p in positions) <= 0.01 * n
