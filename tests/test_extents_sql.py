"""Detection extent, bound and zone jobs against their reference SQL."""

from __future__ import annotations

import pytest

from skyframe.plans import extents as p
from tests.compare import assert_same, duck

CASES = [
    (p.current_object_extents, p.CURRENT_OBJECT_EXTENTS_SQL),
    (p.sky_bounds, p.SKY_BOUNDS_SQL),
    (p.enclosing_box, p.ENCLOSING_BOX_SQL),
    (p.object_displacement, p.OBJECT_DISPLACEMENT_SQL),
    (p.top_movers, p.TOP_MOVERS_SQL),
    (p.matched_positions, p.MATCHED_POSITIONS_SQL),
    (p.matched_positions_report, p.MATCHED_POSITIONS_REPORT_SQL),
    (p.grid_splits, p.GRID_SPLITS_SQL),
    (p.zone_labels, p.ZONE_LABELS_SQL),
    (p.zone_occupancy, p.ZONE_OCCUPANCY_SQL),
    (p.objects_spanning_zones, p.OBJECTS_SPANNING_ZONES_SQL),
    (p.nested_grid_zones, p.NESTED_GRID_ZONES_SQL),
    (p.object_wrap_safe_extents, p.OBJECT_WRAP_SAFE_EXTENTS_SQL),
    (p.objects_straddling_ra_zero, p.OBJECTS_STRADDLING_RA_ZERO_SQL),
    (p.sky_density_map, p.SKY_DENSITY_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matched_positions_reports_rejections_in_the_same_pass(spark, request, which):
    folder = request.getfixturevalue(which)
    rows, observation = p.matched_positions_observed(spark, folder)
    n_rows = rows.count()
    metrics = observation.get
    expected = duck(folder, p.MATCHED_POSITIONS_REPORT_SQL).iloc[0]
    assert metrics["n_rejected"] == expected["n_rejected"]
    assert metrics["n_associated"] == expected["n_associated"] == n_rows + metrics["n_rejected"]
