"""Command-line jobs on folders of text shards (plain and gzip) with a DDL text file."""

from __future__ import annotations

import io
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skyframe import cli
from skyframe.plans import ingest
from skyframe.plans import shards as jobs
from skyframe.session import new_output_dir
from skyframe.sources import csv_io, tables
from skyframe.sources.shards import read_text_shards
from tests.compare import assert_same


@pytest.fixture(scope="module")
def delivered(spark, sf_small, tmp_path_factory):
    """The Source lines of the test tables as text shards, and the Source DDL as a text file."""
    root = tmp_path_factory.mktemp("delivery")
    lines = tables.raw_lines(spark, sf_small).where(F.col("catalog") == "Source")
    shard_names = sorted(r[0] for r in lines.select("shard").distinct().collect())
    for i, name in enumerate(shard_names):
        part = lines.where(F.col("shard") == name).orderBy("line_no").select("value").coalesce(1)
        if i % 2:
            part.write.text(str(root / "shards" / f"s{i}"), compression="gzip")
        else:
            part.write.text(str(root / "shards" / f"s{i}"))
    ddl_rows = (tables.ddl_lines(spark, sf_small).where(F.col("catalog") == "Source")
                .orderBy("line_no").select("line").collect())
    ddl_path = root / "Source.sql"
    ddl_path.write_text("\n".join(r["line"] for r in ddl_rows) + "\n")
    return str(root / "shards"), str(ddl_path)


def test_detections_per_object_writes_once(spark, sf_small, delivered):
    shards_dir, ddl = delivered
    out = new_output_dir(spark, "counts")
    log = io.StringIO()
    assert cli.run(["detections-per-object", shards_dir, out, "--ddl", ddl], spark, log) == 0
    report = jobs.source_line_report(spark, sf_small).first()
    assert log.getvalue() == f"lines: {report['n_lines']}, skipped: {report['n_skipped']}\n" and report["n_skipped"] > 0
    assert_same(csv_io.read_counts(spark, out), jobs.detections_per_object(spark, sf_small).toPandas(), rel=0.0)
    with pytest.raises(AnalysisException):
        cli.run(["detections-per-object", shards_dir, out, "--ddl", ddl], spark, io.StringIO())


def test_detections_per_object_prints_without_output(spark, delivered):
    shards_dir, ddl = delivered
    log = io.StringIO()
    cli.run(["detections-per-object", shards_dir, "--ddl", ddl], spark, log)
    printed = [line for line in log.getvalue().splitlines() if not line.startswith("lines:")]
    assert printed and all(len(line.split(",")) == 2 for line in printed)
    assert log.getvalue().splitlines()[-1].startswith("lines: ")


def test_extents_then_largest_mover(spark, sf_small, delivered):
    shards_dir, ddl = delivered
    out = new_output_dir(spark, "extents")
    cli.run(["object-extents", shards_dir, out, "--ddl", ddl], spark, io.StringIO())
    back = csv_io.read_extents(spark, out)
    assert_same(back, jobs.object_extents(spark, sf_small).toPandas(), rel=0.0)
    log = io.StringIO()
    cli.run(["largest-mover", out], spark, log)
    best = jobs.largest_mover(spark, sf_small).first()
    assert log.getvalue().strip() == f"{best['objectId']},{best['displacement']!r}"


def test_quadrant_zones(spark, sf_small, delivered):
    shards_dir, ddl = delivered
    out = new_output_dir(spark, "zones")
    cli.run(["quadrant-zones", shards_dir, out, "--ddl", ddl], spark, io.StringIO())
    back = csv_io.read_csv(spark, out, csv_io.ZONES_SCHEMA)
    assert_same(back, jobs.quadrant_zones(spark, sf_small).toPandas(), rel=0.0)


def test_line_counts(spark, sf_small, tmp_path):
    text = tables.text_lines(spark, sf_small)
    # Lines holding a line break would be split by a text file, so keep the others.
    simple = text.where(~F.col("value").rlike("[\\r\\n]"))
    simple.select("value").write.text(str(tmp_path / "notes"))
    log = io.StringIO()
    cli.run(["line-counts", str(tmp_path / "notes")], spark, log)
    r = simple.agg(F.count_if(F.col("value").contains("a")), F.count_if(F.col("value").contains("b"))).first()
    assert log.getvalue().strip() == f"lines with a: {r[0]}, lines with b: {r[1]}"
    assert os.path.isdir(str(tmp_path / "notes"))


def test_inventory_and_ingest_of_text_shards(spark, sf_small, delivered):
    shards_dir, ddl = delivered
    counts, loaded, bad = (new_output_dir(spark, n) for n in ("inventory", "loaded", "quarantine"))
    cli.run(["shard-inventory", shards_dir, counts, "--ddl", ddl], spark, io.StringIO())
    names = ["n_lines", "n_blank", "n_valid", "n_invalid", "n_repeated"]
    got = csv_io.read_csv(spark, counts, "shard string, catalog string, " + ", ".join(f"{n} long" for n in names))
    want = ingest.shard_inventory(spark, sf_small).where("catalog = 'Source'")
    assert sorted(map(tuple, got.select(*names).collect())) == sorted(map(tuple, want.select(*names).collect()))
    cli.run(["ingest", shards_dir, loaded, bad, "--ddl", ddl], spark, io.StringIO())
    columns = [c for c in ingest.INGEST_COLUMNS if c != "shard"]
    assert_same(spark.read.parquet(loaded).select(*columns),
                ingest.source_shard_ingest(spark, sf_small).select(*columns).toPandas(), rel=0.0)
    assert spark.read.parquet(bad).count() == ingest.source_shard_quarantine(spark, sf_small).count()


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, tmp_path):
    (tmp_path / "shard.csv").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lines = read_text_shards(spark, str(tmp_path), "Source", numbered=True)
        assert lines.where("line_no = CAST(value AS BIGINT)").count() == lines.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_survey_folder_given_as_uri(spark, sf_small):
    log = io.StringIO()
    cli.run(["detections-per-object", f"file:{sf_small}", "--ddl", f"file:{sf_small}"], spark, log)
    assert len(log.getvalue().splitlines()) == 1 + jobs.detections_per_object(spark, sf_small).count()
