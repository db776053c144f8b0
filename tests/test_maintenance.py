"""Association of all detections and withdrawal of a processing run."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.operators.extents import object_extents
from skyframe.operators.versions import current_associated
from skyframe.plans import maintenance as m
from skyframe.plans.common import CURRENT_SQL, OBJECTS_SQL, VALID_SQL
from skyframe.session import new_output_dir
from skyframe.sources import tables
from tests.compare import assert_same, duck

ARCSEC = np.radians(1 / 3600)


def unit(ra, decl):
    r, d = np.radians(np.asarray(ra, float)), np.radians(np.asarray(decl, float))
    return np.stack([np.cos(d) * np.cos(r), np.cos(d) * np.sin(r), np.sin(d)], axis=1)


def chord(a, b):
    return np.linalg.norm(a[:, None] - b[None], axis=2)


def associated_by_hand(d, objects):
    """{sourceId: (objectId, kind)} by comparing every free detection with every object and every other one."""
    given = d[d["objectId"].notna()]
    out = {int(s): (int(o), "given") for s, o in zip(given["sourceId"], given["objectId"])}
    free = d[d["objectId"].isna()].sort_values("sourceId")
    ids, places = free["sourceId"].to_numpy(), unit(free["ra"], free["decl"])
    far = chord(places, unit(objects["ra_PS"], objects["decl_PS"]))
    near = far.min(axis=1) <= ARCSEC
    out |= {int(s): (int(objects["objectId"].iloc[o]), "matched") for s, o in zip(ids[near], far.argmin(axis=1)[near])}
    ids, linked = ids[~near], chord(places[~near], places[~near]) <= ARCSEC
    label = np.arange(len(ids))
    while True:
        lower = np.where(linked, label[None], len(ids)).min(axis=1, initial=len(ids))
        if (lower == label).all():
            break
        label = lower
    return out | {int(s): (int(ids[g]), "new") for s, g in zip(ids, label)}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_every_detection_gets_the_object_found_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    d = duck(folder, f"WITH {CURRENT_SQL} SELECT sourceId, objectId::BIGINT AS objectId, ra, decl FROM cur "
                     f"WHERE {VALID_SQL} AND (objectId IS NOT NULL OR movingObjectId IS NULL)")
    d["objectId"] = d["objectId"].astype("Int64")
    objects = duck(folder, f"WITH {OBJECTS_SQL} SELECT objectId, ra_PS, decl_PS FROM obj ORDER BY objectId")
    expected = associated_by_hand(d, objects)
    dets_path, objects_path = new_output_dir(spark, "d"), new_output_dir(spark, "o")
    got = m.associate(tables.detections(spark, folder), tables.objects(spark, folder), dets_path, objects_path).collect()
    stored = {r.sourceId: (r.objectId, r.association) for r in spark.read.parquet(dets_path).collect()}
    assert stored == expected and {k for _, k in expected.values()} == {"given", "matched", "new"}
    assert sum(r.n_given + r.n_matched + r.n_new for r in got) == len(d)
    assert all(r.n_new == 0 or r.n_given == r.n_matched == 0 for r in got)
    place = dict(zip(d["sourceId"], unit(d["ra"], d["decl"])))
    means = {}
    for source, (thing, _) in expected.items():
        means[thing] = means.get(thing, 0) + place[source]
    at = unit([r.ra_PS for r in got], [r.decl_PS for r in got])
    want = np.stack([means[r.objectId] / np.linalg.norm(means[r.objectId]) for r in got])
    assert np.abs(at - want).max() < 1e-12
    new = {r.objectId for r in got if r.n_new}
    assert {r.objectId for r in spark.read.parquet(objects_path).collect()} == set(objects["objectId"]) | new


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_withdrawal_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(m.processing_run_rollback(spark, folder), duck(folder, m.PROCESSING_RUN_ROLLBACK_SQL), rel=0.0)


def test_repaired_extents_are_those_of_the_table_without_the_run(spark, sf_small):
    dets = tables.detections(spark, sf_small)
    run = dets.agg({"procHistoryId": "max"}).first()[0]
    extents = m.saved_extents(spark, new_output_dir(spark, "extents"))
    extents.merge(object_extents(current_associated(dets)).selectExpr("*", "0L AS revision"))

    def state():
        return sorted(tuple(r)[:-1] for r in extents.rows().where("n_sources > 0").collect())

    before = state()
    first = m.withdraw_run(dets, run, extents, new_output_dir(spark, "current"))
    rest = dets.where(dets.procHistoryId != run)
    repaired = state()
    assert repaired == sorted(map(tuple, object_extents(current_associated(rest)).collect())) != before
    for again in (dets, rest):
        m.withdraw_run(again, run, extents, new_output_dir(spark, "current"))
        assert state() == repaired
    assert first.count() > 0 and m.withdraw_run(rest, run, extents, new_output_dir(spark, "current")).count() == 0
