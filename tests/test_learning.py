"""Star/galaxy classifier held-out accuracy, and k-means assignments against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.plans import learning as p
from skyframe.plans.common import CURRENT_SQL
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf_small"])
def test_classifier_held_out_accuracy(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["objectId"]: (r["p_galaxy"], r["predicted"]) for r in p.star_galaxy_classifier(spark, folder).collect()}
    labels = duck(folder, f"""WITH {CURRENT_SQL},
        o AS (SELECT DISTINCT objectId, extendedness FROM catalog_object),
        d AS (SELECT objectId, count(*) FILTER (WHERE Ixx IS NOT NULL AND Iyy IS NOT NULL) AS n FROM cur
              WHERE objectId IS NOT NULL GROUP BY objectId)
        SELECT o.objectId, o.extendedness, coalesce(d.n, 0) AS n FROM o LEFT JOIN d USING (objectId)""")
    assert set(got) == set(labels["objectId"])
    assert all(0.0 <= v[0] <= 1.0 and v[1] == int(v[0] >= 0.5) for v in got.values())
    held = labels[(labels["objectId"] % 5 == 0) & labels["extendedness"].notna()]
    right = np.array([got[o][1] == int(e) for o, e in zip(held["objectId"], held["extendedness"])])
    shaped = (held["n"] >= 3).to_numpy()
    if len(held) >= 50:
        assert right.mean() >= 0.80
    if shaped.sum() >= 50:
        assert right[shaped].mean() >= 0.95


def test_kmeans_assigns_nearest_center(spark, sf_small):
    rows = p.color_kmeans_clusters(spark, sf_small, k=4).collect()
    assert rows
    pts = np.array([[r[c] for c in p.COLOR_FEATURES] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    centers = np.array([pts[lab == i].mean(axis=0) for i in sorted(set(lab))])
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == np.searchsorted(sorted(set(lab)), lab)).mean() >= 0.99
