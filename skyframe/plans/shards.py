"""The catalog jobs over raw delivered shards.

The per-object catalog jobs (counts, extents, largest mover, quadrants) read
``Source`` shards whose layout comes from the ``CREATE TABLE`` text; only sourceId, objectId, ra and decl are parsed and checked,
so the typed projection touches four of the 107 fields. A line is *usable*
when it has exactly as many fields as the layout, sourceId is an integer,
objectId is NULL or an integer, and ra and decl are finite numbers; blank,
header, short, long and unparseable lines are skipped.

Each job is a function of a lines DataFrame (``catalog, shard, line_no,
value``) and a :class:`~skyframe.sources.ddl.Layout`; ``*_job(spark,
folder)`` wrappers read both from a survey folder, and :mod:`skyframe.cli`
runs them on folders of text shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyframe.operators import extents as ext
from skyframe.operators import zones
from skyframe.session import new_output_dir
from skyframe.sources import csv_io, shards, tables
from skyframe.sources.ddl import Layout, layout_from_table

SOURCE = "Source"
OBJECT = "Object"
USED_FIELDS = ["sourceId", "objectId", "ra", "decl"]


# --- inputs -----------------------------------------------------------------

def catalog_inputs(spark: SparkSession, folder: str, catalog: str) -> tuple[DataFrame, Layout]:
    """Lines of one catalog and its layout from a survey folder."""
    layout = layout_from_table(tables.ddl_lines(spark, folder), catalog)
    lines = tables.raw_lines(spark, folder).where(F.col("catalog") == catalog)
    return lines, layout


def line_usable(layout: Layout) -> Column:
    """True for a parsed Source line that the per-object jobs can use."""
    return F.coalesce(shards.width_ok(layout) & shards.typed_field(layout, "sourceId").isNotNull()
                      & shards.field_ok(layout, "objectId", required=False)
                      & shards.typed_field(layout, "ra").isNotNull()
                      & shards.typed_field(layout, "decl").isNotNull(), F.lit(False))


def line_counts(layout: Layout) -> list[Column]:
    """n_lines and n_skipped (lines that are not usable) over parsed lines."""
    return [F.count(F.lit(1)).alias("n_lines"), F.count_if(~line_usable(layout)).alias("n_skipped")]


def usable_source_rows(lines: DataFrame, layout: Layout, counted: Observation | None = None) -> DataFrame:
    """sourceId, objectId, ra, decl of the usable Source lines (repeats kept).

    ``counted`` receives ``line_counts`` from the pass that reads the lines.
    """
    parsed = shards.with_fields(lines, layout, USED_FIELDS)
    if counted is not None:
        parsed = parsed.observe(counted, *line_counts(layout))
    return parsed.where(line_usable(layout)).select(*shards.typed_columns(layout, USED_FIELDS))


def skipped_line_count(lines: DataFrame, layout: Layout) -> DataFrame:
    """One row: n_lines and n_skipped (lines that are not usable)."""
    return shards.with_fields(lines, layout, USED_FIELDS).agg(*line_counts(layout))


def source_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: Source lines delivered, and how many the per-object jobs skip as unusable."""
    return skipped_line_count(*catalog_inputs(spark, folder, SOURCE))


# --- detections per object -----------------------------------------------------

def count_by_object(lines: DataFrame, layout: Layout, counted: Observation | None = None) -> DataFrame:
    """Usable lines per non-null objectId, repeats included."""
    rows = usable_source_rows(lines, layout, counted).where(F.col("objectId").isNotNull())
    return rows.groupBy("objectId").agg(F.count(F.lit(1)).alias("n_sources"))


def detections_per_object(spark: SparkSession, folder: str) -> DataFrame:
    """Detections per associated object, over the Source shards of a survey folder."""
    return count_by_object(*catalog_inputs(spark, folder, SOURCE))


USABLE_SOURCE_LINES_SQL = """WITH l AS (
  SELECT CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v
  FROM catalog_lines WHERE catalog = 'Source'),
f AS (SELECT list_transform(string_split(v, ','), lambda x: trim(x, ' ')) AS a FROM l),
p AS (SELECT TRY_CAST(CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+') THEN a[1] END AS BIGINT) AS sid,
             a[4] AS o,
             TRY_CAST(CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN a[4] END AS BIGINT) AS oid,
             TRY_CAST(CASE WHEN regexp_full_match(a[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN a[7] END AS DOUBLE) AS ra,
             TRY_CAST(CASE WHEN regexp_full_match(a[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN a[10] END AS DOUBLE) AS decl
      FROM f WHERE len(a) = 107),
u AS (SELECT sid AS sourceId, oid AS objectId, ra, decl FROM p
      WHERE sid IS NOT NULL AND (o = 'NULL' OR oid IS NOT NULL)
        AND isfinite(ra) AND isfinite(decl))"""

SOURCE_LINE_REPORT_SQL = USABLE_SOURCE_LINES_SQL + """
SELECT (SELECT count(*) FROM catalog_lines WHERE catalog = 'Source') AS n_lines,
       (SELECT count(*) FROM catalog_lines WHERE catalog = 'Source') - (SELECT count(*) FROM u) AS n_skipped"""

DETECTIONS_PER_OBJECT_SQL = USABLE_SOURCE_LINES_SQL + """
SELECT objectId, count(*) AS n_sources FROM u WHERE objectId IS NOT NULL GROUP BY objectId"""


# --- object extents ----------------------------------------------------------------

def extents_from_lines(lines: DataFrame, layout: Layout, id_order: str = "numeric",
                       counted: Observation | None = None) -> DataFrame:
    """Per non-null objectId of usable lines: count, largest sourceId, extents."""
    rows = usable_source_rows(lines, layout, counted).where(F.col("objectId").isNotNull())
    return ext.object_extents(rows, id_order=id_order)


def object_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Per-object count, largest sourceId and extents, over the Source shards of a survey folder."""
    return extents_from_lines(*catalog_inputs(spark, folder, SOURCE))


OBJECT_EXTENTS_SQL = USABLE_SOURCE_LINES_SQL + """
SELECT objectId, count(*) AS n_sources, max(sourceId) AS max_source_id,
       min(ra) AS min_ra, max(ra) AS max_ra, min(decl) AS min_decl, max(decl) AS max_decl
FROM u WHERE objectId IS NOT NULL GROUP BY objectId"""


def save_and_reload_extents(spark: SparkSession, extents: DataFrame) -> DataFrame:
    """Write extents as headerless CSV into a new work folder and read them back by position."""
    path = new_output_dir(spark, "object-extents")
    csv_io.write_csv(extents.select(*ext.EXTENTS_COLUMNS), path)
    return csv_io.read_extents(spark, path)


def extents_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Object extents after a CSV write and positional read-back."""
    return save_and_reload_extents(spark, object_extents(spark, folder))


EXTENTS_ROUND_TRIP_SQL = OBJECT_EXTENTS_SQL


# --- largest mover -----------------------------------------------------------------

def largest_mover_of(extents: DataFrame) -> DataFrame:
    """The object with the largest planar box diagonal; ties to the smallest id."""
    return ext.largest_mover(ext.object_displacement(extents))


def largest_mover(spark: SparkSession, folder: str) -> DataFrame:
    """Largest mover: object extents are saved, read back by position, and searched."""
    return largest_mover_of(save_and_reload_extents(spark, object_extents(spark, folder)))


LARGEST_MOVER_SQL = USABLE_SOURCE_LINES_SQL + """,
e AS (SELECT objectId, min(ra) AS min_ra, max(ra) AS max_ra, min(decl) AS min_decl,
             max(decl) AS max_decl
      FROM u WHERE objectId IS NOT NULL GROUP BY objectId)
SELECT objectId,
       sqrt((max_ra - min_ra) * (max_ra - min_ra) + (max_decl - min_decl) * (max_decl - min_decl))
       AS displacement
FROM e ORDER BY displacement DESC, objectId LIMIT 1"""


# --- quadrant zones ------------------------------------------------------------------

def zones_from_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """objectId and quadrant of every usable associated line, bounds over all of them."""
    rows = usable_source_rows(lines, layout).where(F.col("objectId").isNotNull())
    splits = zones.grid_splits(ext.sky_bounds(rows))
    return zones.assign_zones(rows, splits, ["objectId"])


def quadrant_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrant of every usable associated Source line of a survey folder."""
    return zones_from_lines(*catalog_inputs(spark, folder, SOURCE))


QUADRANT_ZONES_SQL = USABLE_SOURCE_LINES_SQL + """,
g AS (SELECT * FROM u WHERE objectId IS NOT NULL),
s AS (SELECT (min(ra) + max(ra)) / 2 AS sr, (min(decl) + max(decl)) / 2 AS sd FROM g)
SELECT objectId,
       (CASE WHEN ra < sr THEN '0' ELSE '1' END) || (CASE WHEN decl < sd THEN '0' ELSE '1' END) AS zone
FROM g, s"""
