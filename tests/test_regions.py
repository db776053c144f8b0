"""Counts in sky regions against a test of every detection with every region."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.plans import regions
from skyframe.plans.common import CURRENT_SQL, VALID_SQL
from tests.compare import duck

REGION_SCHEMA = "regionId long, ra array<double>, decl array<double>"


def inside_flat(ra, decl, corner_ra, corner_decl):
    """Even-odd rule in the plane touching the sphere amid the corners, where great circles are straight lines."""
    def vector(r, d):
        r, d = np.radians(r), np.radians(d)
        return np.stack([np.cos(d) * np.cos(r), np.cos(d) * np.sin(r), np.sin(d)])

    corners, points = vector(np.array(corner_ra), np.array(corner_decl)), vector(ra, decl)
    up = corners.mean(axis=1) / np.linalg.norm(corners.mean(axis=1))
    east = np.cross([0.0, 0.0, 1.0] if abs(up[2]) < 0.9 else [1.0, 0.0, 0.0], up)
    axes = np.stack([east, np.cross(up, east)])
    front = up @ points > 0.5
    (x, y), (px, py) = axes @ corners / (up @ corners), axes @ points / np.where(front, up @ points, 1)
    odd = np.zeros(len(px), bool)
    for x1, y1, x2, y2 in zip(x, y, np.roll(x, -1), np.roll(y, -1)):
        if y1 != y2:
            odd ^= ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)
    return odd & front


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_every_detection_with_every_region(spark, request, which):
    folder = request.getfixturevalue(which)
    d = duck(folder, f"WITH {CURRENT_SQL} SELECT objectId, ra, decl FROM cur WHERE {VALID_SQL}")
    expected = {}
    for r in duck(folder, "SELECT * FROM sky_region").itertuples():
        found = d[inside_flat(d["ra"].to_numpy(), d["decl"].to_numpy(), r.ra, r.decl)]
        expected[r.regionId] = (len(found), found["objectId"].nunique())
    got = {r.regionId: (r.n_sources, r.n_objects) for r in regions.region_detection_report(spark, folder).collect()}
    assert got == expected and max(expected.values()) > (100, 10)


def test_poles_dents_turns_and_outlines(spark):
    """Made-up regions: around either pole, and across ra = 0 with a dent."""
    rng = np.random.default_rng(3)
    z = rng.uniform(-1, 1, 20000)
    ra, decl = rng.uniform(0, 360, 20000), np.degrees(np.arcsin(z))
    shapes = {1: ([0.0, 90.0, 180.0, 270.0], [80.0] * 4), 2: ([350.0, 10.0, 0.0, 10.0, 350.0], [-10.0, -10.0, 0.0, 10.0, 10.0]),
              3: ([10.0, 130.0, 250.0], [-70.0, -75.0, -80.0])}
    rows = []
    for k, (r, d) in shapes.items():
        rows += [(k, r, d), (k + 10, r[::-1], d[::-1]), (k + 20, r[2:] + r[:2] + r[2:3], d[2:] + d[:2] + d[2:3])]
    points = spark.createDataFrame([(i % 50, float(a), float(b)) for i, (a, b) in enumerate(zip(ra, decl))], "objectId long, ra double, decl double")
    got = {r.regionId: (r.n_sources, r.n_objects) for r in regions.count_in_regions(points, spark.createDataFrame(rows, REGION_SCHEMA), 5).collect()}
    for k, (r, d) in shapes.items():
        hit = inside_flat(ra, decl, r, d)
        want = (hit.sum(), len(set(np.arange(20000)[hit] % 50)))
        assert got[k] == got[k + 10] == got[k + 20] == want and want[0] > 50


def test_corners_sides_and_unusable_outlines(spark):
    nan = float("nan")
    rows = [(1, [10.0, 11.0, 11.0, 10.0], [0.0, 0.0, 1.0, 1.0]), (2, [10.0, 11.0, 10.0], [0.0, 0.0, 0.0]), (3, None, [1.0]),
            (4, [1.0, 2.0, 3.0], [1.0, 2.0]), (5, [1.0, 2.0, None], [1.0, 2.0, 1.0]), (6, [1.0, 2.0, 400.0], [1.0, 2.0, 1.0]),
            (7, [1.0, 2.0, nan], [1.0, 2.0, 1.0]), (8, [50.0, 51.0, 50.5], [0.0, 0.0, 1.0]), (9, [], [])]
    points = [(1, 10.0, 0.0), (1, 11.0, 1.0), (2, 10.0, 0.5), (None, 10.5, 0.0), (3, 10.5, 0.5), (4, 9.9999999, 0.5), (5, 190.5, -0.5)]
    detections = spark.createDataFrame(points, "objectId long, ra double, decl double")
    outlines = spark.createDataFrame(rows, REGION_SCHEMA)
    assert sorted(map(tuple, regions.count_in_regions(detections, outlines).collect())) == [(1, 5, 3), (8, 0, 0)]
    assert sorted(map(tuple, regions.count_in_regions(detections.limit(0), outlines).collect())) == [(1, 0, 0), (8, 0, 0)]
