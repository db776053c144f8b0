"""Shard validation, Object scan and Source ingest against their reference SQL."""

from __future__ import annotations

import pytest

from skyframe.plans import ingest as p
from tests.compare import assert_same, duck

CASES = [
    (p.shard_inventory, p.SHARD_INVENTORY_SQL),
    (p.object_catalog_scan, p.OBJECT_CATALOG_SCAN_SQL),
    (p.source_shard_ingest, p.SOURCE_SHARD_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=0.0)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ingest_accounts_for_every_line(spark, request, which):
    folder = request.getfixturevalue(which)
    loaded = p.source_shard_ingest(spark, folder).toPandas()
    quarantined = p.source_shard_quarantine(spark, folder).toPandas()
    inv = duck(folder, p.SHARD_INVENTORY_SQL)
    source = inv[inv["catalog"] == "Source"]
    extra_copies = int((loaded["n_copies"] - 1).sum())
    assert len(loaded) + len(quarantined) + int(source["n_blank"].sum()) + extra_copies \
        == int(source["n_lines"].sum())
    assert quarantined["reason"].notna().all()
    assert set(quarantined["reason"].str.split(" ").str[0]) <= {"expected", "bad", "null"}
