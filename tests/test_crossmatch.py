"""Positional matching against reference SQL, brute force and made-up edge cases."""

from __future__ import annotations


import numpy as np
import pytest

from skyframe.operators.components import connected_components
from skyframe.operators.spatial import ARCSEC, pairs_within
from skyframe.plans import crossmatch as p
from skyframe.plans.common import CURRENT_SQL
from skyframe.session import saved
from tests.compare import assert_same, duck

CASES = [
    (p.detection_offsets_from_object, p.DETECTION_OFFSETS_FROM_OBJECT_SQL),
    (p.association_outliers, p.ASSOCIATION_OUTLIERS_SQL),
    (p.crossmatch_unassociated, p.CROSSMATCH_UNASSOCIATED_SQL),
    (p.object_neighbor_counts, p.OBJECT_NEIGHBOR_COUNTS_SQL),
    (p.nearest_object_neighbor, p.NEAREST_OBJECT_NEIGHBOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=1e-9)


def _haversine_deg(ra1, d1, ra2, d2):
    dd, dr = np.radians(np.subtract(d2, d1)), np.radians(np.subtract(ra2, ra1))
    h = np.sin(dd / 2) ** 2 + np.cos(np.radians(d1)) * np.cos(np.radians(d2)) * np.sin(dr / 2) ** 2
    return np.degrees(2 * np.arcsin(np.sqrt(np.minimum(h, 1.0))))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_friends_of_friends_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    d = duck(folder, f"""WITH {CURRENT_SQL} SELECT sourceId, ra, decl FROM cur
             WHERE objectId IS NULL AND movingObjectId IS NULL AND isfinite(ra) AND isfinite(decl)
               AND ra >= 0 AND ra < 360 AND decl >= -90 AND decl <= 90""")
    ids, ra, de = d["sourceId"].to_numpy(), d["ra"].to_numpy(), d["decl"].to_numpy()
    parent = {int(i): int(i) for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i in range(len(ids)):
        sep = _haversine_deg(ra[i], de[i], ra, de)
        for j in np.nonzero(sep <= ARCSEC)[0]:
            a, b = find(int(ids[i])), find(int(ids[j]))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r["sourceId"]: (r["group_id"], r["group_size"])
           for r in p.friends_of_friends_groups(spark, folder).collect()}
    assert got == expected


def test_pairs_across_ra_zero_and_near_pole(spark):
    # Made-up positions: a pair straddling ra = 0, a pair near the pole, one far point.
    pts = spark.createDataFrame(
        [(1, 359.99995, 10.0), (2, 0.00005, 10.0), (3, 10.0, 89.99995), (4, 190.0, 89.99995),
         (5, 100.0, 0.0)], "id long, ra double, decl double")
    got = {(r["a"], r["b"]) for r in pairs_within(pts, pts, 1.0 * ARCSEC, {"a": "id"}, {"b": "id"})
           .where("a < b").collect()}
    seps = {(1, 2): _haversine_deg(359.99995, 10.0, 0.00005, 10.0) * 3600,
            (3, 4): _haversine_deg(10.0, 89.99995, 190.0, 89.99995) * 3600}
    assert seps[(1, 2)] < 1.0 and seps[(3, 4)] < 1.0
    assert got == {(1, 2), (3, 4)}


def test_neighbour_search_broadcasts_no_table(spark, capsys):
    """Tables read from files look small to the optimizer, but grow when points are copied to the cells around them."""
    from skyframe.operators.groups import with_partner_elsewhere
    rows = [(i, 10.0 + i, 5.0, i % 3) for i in range(20)]  # made-up positions
    pts = saved(spark.createDataFrame(rows, "sourceId long, ra double, decl double, night long"), "test-points")
    for found in (pairs_within(pts, pts, ARCSEC, {"a": "sourceId"}, {"b": "sourceId"}),
                  with_partner_elsewhere(pts, ARCSEC, "night")):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_chain(spark):
    # A chain 1-2-3-...-40 plus an isolated vertex and a separate pair.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "src long, dst long")
    verts = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [50, 100, 101]], "id long")
    got = {r["id"]: r["component"] for r in connected_components(verts, edges).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[50] == 50 and got[100] == 100 and got[101] == 100


def _brute_groups(rows, radius_deg):
    ids = [r[0] for r in rows]
    ra = np.array([r[1] for r in rows])
    de = np.array([r[2] for r in rows])
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for i in range(len(ids)):
        for j in np.nonzero(_haversine_deg(ra[i], de[i], ra, de) <= radius_deg)[0]:
            a, b = find(ids[i]), find(ids[int(j)])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_friends_of_friends_crowded_spots(spark):
    from skyframe.operators.groups import friends_of_friends
    rng = np.random.default_rng(3)
    rows = []
    # Made-up positions: a crowded spot, a chain across ra = 0, a spot near the pole, a loose field.
    for i in range(1500):
        rows.append((i, 10.0 + rng.normal(0, 0.1) / 3600, -2.0 + rng.normal(0, 0.1) / 3600))
    for k in range(40):
        rows.append((2000 + k, (359.9998 + k * 0.8 / 3600) % 360.0, 1.0))
    for i in range(300):
        rows.append((3000 + i, rng.uniform(0, 360), 89.9997 + rng.uniform(0, 0.0002)))
    for i in range(800):
        rows.append((5000 + i, 20 + rng.uniform(0, 0.02), rng.uniform(0, 0.02)))
    df = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in rows],
                               "sourceId long, ra double, decl double")
    got = {r["sourceId"]: (r["group_id"], r["group_size"])
           for r in friends_of_friends(df, ARCSEC).collect()}
    assert got == _brute_groups(rows, ARCSEC)


def test_neighbor_counts_crowded_spot(spark):
    from skyframe.operators.groups import neighbor_counts
    rng = np.random.default_rng(9)
    # Made-up positions: a crowded spot, a ring of 20" neighbours around it, a sparse field.
    rows = [(i, 30.0 + rng.normal(0, 0.5) / 3600, 5.0 + rng.normal(0, 0.5) / 3600) for i in range(800)]
    rows += [(1000 + k, 30.0 + 20 * np.cos(k) / 3600, 5.0 + 20 * np.sin(k) / 3600) for k in range(60)]
    rows += [(2000 + i, 30 + rng.uniform(0, 0.05), 5 + rng.uniform(0, 0.05)) for i in range(400)]
    df = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in rows],
                               "objectId long, ra double, decl double")
    got = {r["objectId"]: r["n_neighbors"] for r in neighbor_counts(df, 30 * ARCSEC).collect()}
    ra = np.array([r[1] for r in rows])
    de = np.array([r[2] for r in rows])
    want = {rows[i][0]: int((_haversine_deg(ra[i], de[i], ra, de) <= 30 * ARCSEC).sum()) - 1
            for i in range(len(rows))}
    assert got == want


def test_partner_elsewhere_matches_brute_force(spark):
    from skyframe.operators.groups import with_partner_elsewhere
    rng = np.random.default_rng(4)
    # Made-up detections: a crowded static spot seen on many nights, a one-night spot, scattered singles.
    rows = [(i, 50 + rng.normal(0, 0.2) / 3600, 1 + rng.normal(0, 0.2) / 3600, int(rng.integers(0, 30)))
            for i in range(700)]
    rows += [(1000 + i, 51 + rng.normal(0, 0.2) / 3600, 1.0, 7) for i in range(200)]
    rows += [(2000 + i, 52 + rng.uniform(0, 0.01), 1 + rng.uniform(0, 0.01), int(rng.integers(0, 3)))
             for i in range(500)]
    df = spark.createDataFrame([(int(a), float(b), float(c), int(d)) for a, b, c, d in rows],
                               "sourceId long, ra double, decl double, night long")
    got = {r["sourceId"] for r in with_partner_elsewhere(df, 2 * ARCSEC, "night").collect()}
    ra = np.array([r[1] for r in rows])
    de = np.array([r[2] for r in rows])
    nt = np.array([r[3] for r in rows])
    want = {rows[i][0] for i in range(len(rows))
            if ((_haversine_deg(ra[i], de[i], ra, de) <= 2 * ARCSEC) & (nt != nt[i])).any()}
    assert got == want


def test_nearest_neighbors_brute_force(spark):
    from skyframe.plans.crossmatch import nearest_neighbors
    rng = np.random.default_rng(12)
    # Made-up positions: a clump, exact ties, a pair across ra = 0, isolated points.
    rows = [(i, 40 + rng.normal(0, 2) / 3600, 3 + rng.normal(0, 2) / 3600) for i in range(150)]
    rows += [(500, 10.0, 0.0), (501, 10.0 + 30 / 3600, 0.0), (502, 10.0 - 30 / 3600, 0.0)]
    rows += [(600, 359.99, 2.0), (601, 0.01, 2.0)]
    rows += [(700 + i, rng.uniform(0, 360), rng.uniform(-60, 60)) for i in range(60)]
    df = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in rows],
                               "objectId long, ra double, decl double")
    radius = 600 * ARCSEC
    got = {r["objectId"]: (r["neighbor_id"], r["sep_deg"]) for r in nearest_neighbors(df, radius).collect()}
    ra = np.array([r[1] for r in rows])
    de = np.array([r[2] for r in rows])
    ids = np.array([r[0] for r in rows])
    want = {}
    for i in range(len(rows)):
        sep = _haversine_deg(ra[i], de[i], ra, de)
        sep[i] = np.inf
        ok = np.nonzero(sep <= radius)[0]
        if len(ok):
            best = min(ok, key=lambda j: (sep[j], ids[j]))
            want[int(ids[i])] = (int(ids[best]), float(sep[best]))
    assert set(got) == set(want)
    for k, (nid, sep) in want.items():
        assert got[k][0] == nid and abs(got[k][1] - sep) <= 1e-12
    assert got[600][0] == 601 and got[500][0] in (501, 502)
