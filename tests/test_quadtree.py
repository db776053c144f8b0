"""Adaptive quadtree cells against a direct recursive construction."""

from __future__ import annotations

import random

from skyframe.operators.extents import sky_bounds
from skyframe.operators.zones import adaptive_quadtree


def _brute(points, box, capacity, max_depth):
    out = {}

    def split(ids, lo_ra, hi_ra, lo_de, hi_de, label, depth):
        if len(ids) <= capacity or depth >= max_depth:
            for i in ids:
                out[i] = (label, depth)
            return
        mr, md = (lo_ra + hi_ra) / 2, (lo_de + hi_de) / 2
        kids = {"00": [], "01": [], "10": [], "11": []}
        for i in ids:
            ra, de = points[i]
            kids[("0" if ra < mr else "1") + ("0" if de < md else "1")].append(i)
        for k, sub in kids.items():
            r0, r1 = (lo_ra, mr) if k[0] == "0" else (mr, hi_ra)
            d0, d1 = (lo_de, md) if k[1] == "0" else (md, hi_de)
            if sub:
                split(sub, r0, r1, d0, d1, label + k, depth + 1)
    split(list(points), *box, "", 0)
    return out


def test_quadtree_matches_recursion(spark):
    rng = random.Random(5)
    # Made-up positions: a dense clump, a uniform background and exact repeats on a cut.
    pts = {}
    for i in range(600):
        pts[i] = (10 + rng.random() * 0.01, -3 + rng.random() * 0.01)
    for i in range(600, 1000):
        pts[i] = (rng.random() * 40, rng.random() * 10 - 5)
    for i in range(1000, 1040):
        pts[i] = (20.0, 0.0)
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()], "sourceId long, ra double, decl double")
    b = sky_bounds(df).first()
    for capacity, depth in [(50, 12), (100, 3), (2000, 12)]:
        got = {r["sourceId"]: (r["cell"], r["depth"])
               for r in adaptive_quadtree(df, sky_bounds(df), capacity, depth).collect()}
        want = _brute(pts, (b["min_ra"], b["max_ra"], b["min_decl"], b["max_decl"]), capacity, depth)
        assert got == want
