"""As-of joins against DuckDB's, with one key that holds most rows."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from skyframe.operators.asof import latest_before
from skyframe.plans.calibration import calibrate_from_earlier_nights, night_flux_calibration, prompt_flux_calibration
from skyframe.plans.common import CURRENT_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_latest_before(spark, partitions):
    rng = random.Random(partitions)

    def key():
        return 1 if rng.random() < 0.7 else rng.choice([2, 3, None])

    row_list = [(k, key(), rng.choice([*range(60), None])) for k in range(700)]
    value_list = list({(key(), t, t * 10) for t in rng.sample(range(80), 25) for _ in range(2)})
    got = latest_before(spark.createDataFrame(row_list, "id long, k long, t long"), spark.createDataFrame(value_list, "k long, t long, v long"), "k", "t", ["v"], partitions)
    rows, values = pd.DataFrame(row_list, columns=["id", "k", "t"]).astype("Int64"), pd.DataFrame(value_list, columns=["k", "t", "v"]).astype("Int64")
    want = duckdb.sql("SELECT rows.id, rows.k, rows.t, values_.v FROM rows ASOF LEFT JOIN values AS values_ ON rows.k = values_.k AND rows.t > values_.t").df()
    assert_same(got, want, rel=0.0)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_prompt_flux_calibration(spark, request, which):
    folder = request.getfixturevalue(which)
    scales = night_flux_calibration(spark, folder).toPandas()
    known = {}
    for filter_id, group in scales.groupby("filterId"):
        sizes = group.groupby("set_id").size()
        best = min(sizes.index, key=lambda s: (-sizes[s], s))
        known[filter_id] = group[group["set_id"] == best].set_index("night")["flux_scale"].sort_index()
    dets = duck(folder, f"WITH {CURRENT_SQL} SELECT sourceId, filterId, CAST(floor(taiMidPoint) AS BIGINT) AS night, psfFlux FROM cur")
    got = prompt_flux_calibration(spark, folder).toPandas().set_index("sourceId")
    assert len(got) == len(dets) and got.index.is_unique and got["flux_scale"].notna().any()
    for row in dets.itertuples():
        earlier = known.get(row.filterId, pd.Series(dtype=float)).loc[:row.night - 1]
        found = got.loc[row.sourceId]
        if earlier.empty:
            assert pd.isna(found["calibration_night"]) and pd.isna(found["flux_scale"]) and pd.isna(found["calibrated_flux"])
        else:
            assert found["calibration_night"] == earlier.index[-1] and abs(found["flux_scale"] / earlier.iloc[-1] - 1) < 1e-9
            assert pd.isna(row.psfFlux) == pd.isna(found["calibrated_flux"]) and not abs(found["calibrated_flux"] * earlier.iloc[-1] - row.psfFlux) > 1e-9 * abs(row.psfFlux)


def test_largest_connected_set_counts(spark):
    scales = spark.createDataFrame([(1, 10, 10, 2.0), (1, 11, 11, 4.0), (1, 13, 11, 5.0)], "filterId int, night long, set_id long, flux_scale double")
    dets = spark.createDataFrame([(1, 1, 11.5, 8.0), (2, 1, 12.0, 8.0), (3, 1, 13.9, 8.0), (4, 1, 14.0, None), (5, 2, 14.0, 1.0)], "sourceId long, filterId int, taiMidPoint double, psfFlux double")
    got = {r["sourceId"]: (r["calibration_night"], r["calibrated_flux"]) for r in calibrate_from_earlier_nights(dets, scales).collect()}
    assert got == {1: (None, None), 2: (11, 2.0), 3: (11, 2.0), 4: (13, None), 5: (None, None)}
