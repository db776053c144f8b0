"""What was known when, differences between deliveries, and the survey cube, against reference SQL."""

from __future__ import annotations

import pytest

from skyframe.plans import catalog, extents
from skyframe.plans.catalog import table_diff
from skyframe.sources import tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [(catalog.detection_known_history, catalog.DETECTION_KNOWN_HISTORY_SQL),
                                     (catalog.object_release_diff, catalog.OBJECT_RELEASE_DIFF_SQL),
                                     (catalog.detection_version_history, catalog.DETECTION_VERSION_HISTORY_SQL)], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=1e-9)


def test_a_state_does_not_differ_from_itself(spark, odd_dir):
    objects = tables.objects(spark, odd_dir)
    assert table_diff(objects, objects, "objectId", catalog.COMPARED).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_survey_cube(spark, request, which):
    folder = request.getfixturevalue(which)
    got, exact = extents.survey_cube(spark, folder).toPandas(), duck(folder, extents.SURVEY_CUBE_EXACT_SQL)
    key = ["night", "filterId", "cell_ra", "cell_decl"]
    both = got.fillna({c: -999 for c in key}).merge(exact.fillna({c: -999 for c in key}), on=key, how="outer")
    assert len(both) == len(got) == len(exact) and (both["n_sources_x"] == both["n_sources_y"]).all()
    off = (both["n_objects_est"] - both["n_objects"]).abs()
    assert (off <= (0.15 * both["n_objects"]).clip(lower=2)).all() and (off <= (0.05 * both["n_objects"]).clip(lower=1)).mean() >= 0.95
