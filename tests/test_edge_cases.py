"""Small made-up inputs for the catalog jobs: a sample delivery with known values, and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyframe.operators import extents as ext
from skyframe.operators import zones
from skyframe.plans import shards as jobs
from skyframe.sources import csv_io, tables
from skyframe.sources.ddl import layout_from_table
from skyframe.session import new_output_dir

SAMPLE = [  # sourceId, objectId, ra, decl: one unmatched row and six rows of one object
    ("29710725217517768", "NULL", "358.08941191498536", "3.039583881799817"),
    ("29763766344221737", "430209694171136", "357.9894247846484", "2.5647499658249684"),
    ("29802387832177414", "430209694171136", "357.9893337673741", "2.5647270888481044"),
    ("29805244653896544", "430209694171136", "357.98939334966167", "2.5646291352701804"),
    ("29809054426727266", "430209694171136", "357.9894411124743", "2.564762701468148"),
    ("29809076908196029", "430209694171136", "357.9894040528639", "2.564740568538354"),
    ("29809086638981597", "430209694171136", "357.9893987514448", "2.5647478857199935"),
]


@pytest.fixture(scope="module")
def layout(spark, sf_tiny):
    return layout_from_table(tables.ddl_lines(spark, sf_tiny), "Source")


def _line(layout, sid, oid, ra, decl, pad=""):
    fields = ["0"] * len(layout.columns)
    for name, v in (("sourceId", sid), ("objectId", oid), ("ra", ra), ("decl", decl)):
        fields[layout.position(name)] = pad + v + pad
    return ",".join(fields)


def _lines(spark, values):
    return spark.createDataFrame([("Source", "s", i + 1, v) for i, v in enumerate(values)],
                                 "catalog string, shard string, line_no long, value string")


def test_reference_sample_values(spark, layout):
    lines = _lines(spark, [_line(layout, *r) for r in SAMPLE])
    counts = jobs.count_by_object(lines, layout).collect()
    assert [(r["objectId"], r["n_sources"]) for r in counts] == [(430209694171136, 6)]
    e = jobs.extents_from_lines(lines, layout).first()
    assert e["max_source_id"] == 29809086638981597
    assert (e["min_ra"], e["max_ra"]) == (357.9893337673741, 357.9894411124743)
    assert (e["min_decl"], e["max_decl"]) == (2.5646291352701804, 2.564762701468148)
    mover = jobs.largest_mover_of(jobs.extents_from_lines(lines, layout)).first()
    assert mover["displacement"] == pytest.approx(0.00017135606140555797, rel=1e-12)
    z = {r["zone"] for r in jobs.zones_from_lines(lines, layout).collect()}
    assert z <= {"00", "01", "10", "11"}
    rows = jobs.usable_source_rows(lines, layout).where("objectId IS NOT NULL")
    cuts = zones.grid_splits(ext.sky_bounds(rows)).first()
    assert cuts["split_ra"] == pytest.approx(357.9893874399242, rel=1e-15)
    assert cuts["split_decl"] == pytest.approx(2.564695918369164, rel=1e-15)


def test_text_id_order_differs_from_numeric(spark, layout):
    lines = _lines(spark, [_line(layout, "9", "1", "1.0", "1.0"), _line(layout, "10", "1", "2.0", "2.0")])
    assert jobs.extents_from_lines(lines, layout).first()["max_source_id"] == 10
    assert jobs.extents_from_lines(lines, layout, id_order="text").first()["max_source_id"] == 9


def test_points_on_cuts_go_up(spark, layout):
    pts = [("1", "1", "0", "0"), ("2", "2", "0", "2"), ("3", "3", "2", "0"), ("4", "4", "2", "2"),
           ("5", "5", "1", "1"), ("6", "NULL", "100", "80")]
    got = {r["objectId"]: r["zone"] for r in jobs.zones_from_lines(
        _lines(spark, [_line(layout, *p) for p in pts]), layout).collect()}
    assert got == {1: "00", 2: "01", 3: "10", 4: "11", 5: "11"}


def test_enclosing_box_takes_max_of_upper_bounds(spark):
    boxes = spark.createDataFrame([(0.0, 1.0, 0.0, 1.0), (2.0, 3.0, -1.0, 5.0)],
                                  "min_ra double, max_ra double, min_decl double, max_decl double")
    assert tuple(ext.enclosing_box(boxes).first()) == (0.0, 3.0, -1.0, 5.0)


def test_ties_and_wrap(spark, layout):
    lines = _lines(spark, [_line(layout, "1", "2", "0", "0"), _line(layout, "2", "2", "3", "4"),
                           _line(layout, "3", "1", "10", "10"), _line(layout, "4", "1", "13", "14"),
                           _line(layout, "5", "7", "359.5", "1"), _line(layout, "6", "7", "0.5", "1")])
    e = jobs.extents_from_lines(lines, layout)
    d = {r["objectId"]: r["displacement"] for r in ext.object_displacement(e).collect()}
    assert d[7] == 359.0 and d[1] == d[2] == 5.0
    top = jobs.largest_mover_of(e.where("objectId <> 7")).first()
    assert (top["objectId"], top["displacement"]) == (1, 5.0)


def test_empty_input(spark, layout):
    lines = _lines(spark, [_line(layout, "1", "NULL", "1", "1")])
    assert jobs.count_by_object(lines, layout).count() == 0
    assert jobs.largest_mover_of(jobs.extents_from_lines(lines, layout)).count() == 0
    assert jobs.zones_from_lines(lines, layout).count() == 0
    rows = jobs.usable_source_rows(lines, layout).where("objectId IS NOT NULL")
    b = ext.sky_bounds(rows).first()
    assert (b["min_ra"], b["n_sources"]) == (None, 0)


def test_keys_are_typed_and_padding_trimmed(spark, layout):
    values = [_line(layout, "1", "007", "1", "1"), _line(layout, "2", "7", "1", "1"),
              _line(layout, "3", "", "1", "1"), _line(layout, "4", "NULL", "1", "1", pad="  ")]
    got = [(r["objectId"], r["n_sources"]) for r in jobs.count_by_object(_lines(spark, values), layout).collect()]
    assert got == [(7, 2)]


def test_truncated_and_odd_lines_are_skipped(spark, layout):
    good = _line(layout, "1", "5", "1.5", "2.5")
    values = [good, good[: good.index(",", 30)], good + ",extra", "", good + "\r", "sourceId,x",
              _line(layout, "2", "5", "nan", "1"), _line(layout, "3", "5", "1.2.3", "1"),
              _line(layout, "4", "5", "-", "1"), _line(layout, "6", "5", "1e999", "1")]
    lines = _lines(spark, values)
    assert jobs.count_by_object(lines, layout).first()["n_sources"] == 2
    r = jobs.skipped_line_count(lines, layout).first()
    assert (r["n_lines"], r["n_skipped"]) == (10, 8)


def test_extents_round_trip_is_exact(spark, layout):
    lines = _lines(spark, [_line(layout, *r) for r in SAMPLE] + [_line(layout, "9", "3", "1e-05", "-0.0")])
    e = jobs.extents_from_lines(lines, layout)
    path = new_output_dir(spark, "round-trip")
    csv_io.write_csv(e.select(*ext.EXTENTS_COLUMNS), path)
    back = csv_io.read_extents(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, e.select(*ext.EXTENTS_COLUMNS).collect()))
    assert back.schema == csv_io.read_extents(spark, path).schema
    assert back.where(F.col("objectId") == 3).first()["min_ra"] == 1e-05


def test_single_positions_have_no_width(spark):
    from skyframe.operators.wrap import smallest_ra_arcs

    points = spark.createDataFrame([(1, 0.1 + 0.2, 0.0), (2, 359.7, 0.0), (3, 359.9, 0.0), (3, 0.1, 0.0)], "objectId long, ra double, decl double")
    width = {r["objectId"]: r["ra_width"] for r in smallest_ra_arcs(points).collect()}
    assert width[1] == width[2] == 0.0 and abs(width[3] - 0.2) < 1e-9


def test_ordered_scan_survives_unshared_shuffles(spark):
    from skyframe.operators.ordered import ordered_scan

    options = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 5000, 1, 16).selectExpr("if(id % 3 = 0, 1, id % 50) as k", "(id * 7919) % 5003 as v", "repeat('x', 20) as pad")
        got = ordered_scan(rows, "k", ["v"], carry=["v"], partitions=32).select("k", "v", "seq").toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == 5000
    assert (got.sort_values(["k", "v"]).groupby("k").cumcount() + 1 == got.sort_values(["k", "v"])["seq"]).all()
