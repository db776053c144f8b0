"""Catalog jobs over raw shards against their reference SQL."""

from __future__ import annotations

import pytest

from skyframe.plans import shards as p
from tests.compare import assert_same, duck

CASES = [
    (p.detections_per_object, p.DETECTIONS_PER_OBJECT_SQL),
    (p.source_line_report, p.SOURCE_LINE_REPORT_SQL),
    (p.object_extents, p.OBJECT_EXTENTS_SQL),
    (p.extents_round_trip, p.EXTENTS_ROUND_TRIP_SQL),
    (p.largest_mover, p.LARGEST_MOVER_SQL),
    (p.quadrant_zones, p.QUADRANT_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=0.0)
