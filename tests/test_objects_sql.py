"""Per-object jobs against their reference SQL."""

from __future__ import annotations

import pytest

from skyframe.plans import objects as p
from tests.compare import assert_same, duck

CASES = [
    (p.object_first_last_seen, p.OBJECT_FIRST_LAST_SEEN_SQL),
    (p.object_observing_seasons, p.OBJECT_OBSERVING_SEASONS_SQL),
    (p.object_band_coverage, p.OBJECT_BAND_COVERAGE_SQL),
    (p.detections_per_object_band, p.DETECTIONS_PER_OBJECT_BAND_SQL),
    (p.top_observed_objects, p.TOP_OBSERVED_OBJECTS_SQL),
    (p.object_catalog_enrichment, p.OBJECT_CATALOG_ENRICHMENT_SQL),
    (p.orphan_detections, p.ORPHAN_DETECTIONS_SQL),
    (p.objects_without_detections, p.OBJECTS_WITHOUT_DETECTIONS_SQL),
    (p.detection_sequence_numbers, p.DETECTION_SEQUENCE_NUMBERS_SQL),
    (p.object_mean_position, p.OBJECT_MEAN_POSITION_SQL),
    (p.object_proper_motion_fit, p.OBJECT_PROPER_MOTION_FIT_SQL),
    (p.object_light_curves, p.OBJECT_LIGHT_CURVES_SQL),
    (p.object_light_curve_points, p.OBJECT_LIGHT_CURVE_POINTS_SQL),
    (p.object_flux_variability, p.OBJECT_FLUX_VARIABILITY_SQL),
    (p.variable_object_candidates, p.VARIABLE_OBJECT_CANDIDATES_SQL),
    (p.moving_object_tracks, p.MOVING_OBJECT_TRACKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=1e-9)
