"""Validation, inventory and loading of raw catalog shards against their DDL.

Full validation of a line: after dropping one final CR and trimming spaces
around fields, it has as many comma-separated fields as the DDL declares,
and every field is ``NULL`` or parses as its declared type (see
:mod:`skyframe.sources.shards`); NOT NULL columns must be non-null where a job
says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.plans.shards import OBJECT, SOURCE
from skyframe.session import new_output_dir
from skyframe.sources import shards, tables
from skyframe.sources.ddl import Layout, layouts_from_table


def layouts(spark: SparkSession, folder: str) -> dict[str, Layout]:
    """Every catalog's layout from the DDL table (a few hundred rows, read once)."""
    return layouts_from_table(tables.ddl_lines(spark, folder))


# --- shard inventory ---------------------------------------------------------

def inventory(lines: DataFrame, layout_by_catalog: dict[str, Layout]) -> DataFrame:
    """Per shard: lines, blank, valid, invalid and repeated-line counts.

    Lines of a catalog without a layout are never valid. Equal lines of a shard have equal
    outcomes, so one pass gathers lines by a digest of their text, and a text seen k times
    counts k - 1 repeats.
    """
    valid = F.lit(False)
    for cat, layout in layout_by_catalog.items():
        valid = F.when(F.col("catalog") == cat, shards.all_fields_ok(layout)).otherwise(valid)
    flags = shards.with_fields(lines).select("shard", "catalog", F.sha2(shards.cleaned(), 256).alias("digest"),
                                             shards.is_blank().alias("blank"), F.coalesce(valid, F.lit(False)).alias("valid"))
    texts = flags.groupBy("shard", "catalog", "digest", "blank", "valid").agg(F.count(F.lit(1)).alias("n"))

    def total(condition: Column, less: int = 0) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n") - less)), F.lit(0))

    blank, good = F.col("blank"), F.col("valid")
    return texts.groupBy("shard", "catalog").agg(
        F.sum("n").alias("n_lines"), total(blank).alias("n_blank"), total(~blank & good).alias("n_valid"),
        total(~blank & ~good).alias("n_invalid"), total(~blank, less=1).alias("n_repeated"))


def shard_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered shard, its lines by validation outcome."""
    return inventory(tables.raw_lines(spark, folder), layouts(spark, folder))


# Declared columns of both statements, with their 1-based position.
DDL_COLUMNS_SQL = r"""cols AS (
  SELECT catalog, row_number() OVER (PARTITION BY catalog ORDER BY line_no) AS pos,
         regexp_extract(line, '^\s*(\S+)', 1) AS name,
         lower(regexp_replace(regexp_extract(line, '^\s*\S+\s+(.*?)\s*(NOT\s+NULL|DEFAULT\s+NULL)', 1),
                              '\s', '', 'g')) AS t,
         regexp_matches(line, 'NOT\s+NULL') AS nn
  FROM catalog_ddl
  WHERE NOT starts_with(upper(trim(line)), 'CREATE') AND NOT starts_with(trim(line), ')')
    AND trim(line) <> ''),
ncols AS (SELECT catalog, count(*) AS n FROM cols GROUP BY catalog),
l AS (SELECT catalog, shard, line_no,
             CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v
      FROM catalog_lines),
f AS (SELECT catalog, shard, line_no, v,
             list_transform(string_split(v, ','), lambda x: trim(x, ' ')) AS a FROM l),
fe AS (SELECT catalog, shard, line_no, unnest(a) AS x, generate_subscripts(a, 1) AS pos FROM f),
chk AS (
  SELECT fe.catalog, fe.shard, fe.line_no,
    bool_and(CASE
      WHEN x = 'NULL' THEN true
      WHEN c.t LIKE 'number%' AND CAST(regexp_extract(c.t, 'number\((\d+)', 1) AS INTEGER) >= 10
        THEN regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
      WHEN c.t LIKE 'number%'
        THEN regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL
      WHEN c.t LIKE 'float%'
        THEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(x AS DOUBLE))
      ELSE true END) AS parse_ok,
    bool_and(NOT (x = 'NULL' AND c.nn)) AS nn_ok
  FROM fe JOIN cols c ON fe.catalog = c.catalog AND fe.pos = c.pos
  GROUP BY ALL),
lv AS (SELECT f.catalog, f.shard, f.line_no, f.v, len(f.a) AS width,
              trim(f.v, ' ') = '' AS blank,
              coalesce(len(f.a) = n.n AND chk.parse_ok, false) AS parse_ok,
              coalesce(len(f.a) = n.n AND chk.parse_ok AND chk.nn_ok, false) AS valid
       FROM f LEFT JOIN ncols n ON f.catalog = n.catalog
       LEFT JOIN chk ON f.catalog = chk.catalog AND f.shard = chk.shard AND f.line_no = chk.line_no)"""

SHARD_INVENTORY_SQL = "WITH " + DDL_COLUMNS_SQL + """,
rep AS (SELECT shard, sum(c - 1) AS n_repeated FROM
          (SELECT shard, v, count(*) AS c FROM lv WHERE NOT blank GROUP BY shard, v) GROUP BY shard)
SELECT shard, catalog, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE valid AND NOT blank) AS n_valid,
       count(*) - count(*) FILTER (WHERE blank) - count(*) FILTER (WHERE valid AND NOT blank) AS n_invalid,
       CAST(coalesce(any_value(rep.n_repeated), 0) AS BIGINT) AS n_repeated
FROM lv LEFT JOIN rep USING (shard) GROUP BY shard, catalog"""


# --- Object catalog scan -------------------------------------------------------

OBJECT_KEY_COLUMNS = ["objectId", "iauId", "ra_PS", "decl_PS", "chunkId", "subChunkId"]


def scan_objects(lines: DataFrame, layout: Layout, columns: list[str] | None = None) -> DataFrame:
    """Typed rows of valid Object lines, repeats kept.

    Valid: the declared width, every field NULL or parseable, and objectId,
    ra_PS and decl_PS present (finite, since only finite numbers parse).
    """
    parsed = shards.with_fields(lines)
    ok = shards.all_fields_ok(layout, enforce_not_null=False)
    for name in ("objectId", "ra_PS", "decl_PS"):
        ok = ok & shards.typed_field(layout, name).isNotNull()
    return parsed.where(ok).select(*shards.typed_columns(layout, columns or layout.names))


def object_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of the Object shards, typed from the Object DDL."""
    lines = tables.raw_lines(spark, folder).where(F.col("catalog") == OBJECT)
    return scan_objects(lines, layouts(spark, folder)[OBJECT], OBJECT_KEY_COLUMNS)


OBJECT_CATALOG_SCAN_SQL = "WITH " + DDL_COLUMNS_SQL + """
SELECT TRY_CAST(f.a[1] AS BIGINT) AS objectId,
       CASE WHEN f.a[2] = 'NULL' THEN NULL ELSE f.a[2] END AS iauId,
       TRY_CAST(f.a[3] AS DOUBLE) AS ra_PS, TRY_CAST(f.a[5] AS DOUBLE) AS decl_PS,
       TRY_CAST(CASE WHEN f.a[228] = 'NULL' THEN NULL ELSE f.a[228] END AS BIGINT) AS chunkId,
       TRY_CAST(CASE WHEN f.a[229] = 'NULL' THEN NULL ELSE f.a[229] END AS BIGINT) AS subChunkId
FROM lv JOIN f USING (catalog, shard, line_no)
WHERE lv.catalog = 'Object' AND lv.parse_ok AND f.a[1] <> 'NULL' AND f.a[3] <> 'NULL'
  AND f.a[5] <> 'NULL'"""


# --- Source shard ingest ---------------------------------------------------------

INGEST_COLUMNS = ["sourceId", "objectId", "filterId", "procHistoryId", "ra", "decl",
                  "taiMidPoint", "snr", "shard", "line_no", "n_copies"]


def check_source_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Non-blank Source lines with their fields and ``_ok``: fully valid, NOT NULL enforced, ra and decl finite."""
    ok = shards.all_fields_ok(layout) & shards.typed_field(layout, "ra").isNotNull() \
        & shards.typed_field(layout, "decl").isNotNull()
    return (shards.with_fields(lines).where(~shards.is_blank())
            .withColumn("_ok", F.coalesce(ok, F.lit(False))))


def typed_lines(checked: DataFrame, layout: Layout) -> DataFrame:
    """The valid ones of checked lines: all declared columns, ``shard`` and ``line_no``."""
    return checked.where("_ok").select(*shards.typed_columns(layout), "shard", "line_no")


def refused_lines(checked: DataFrame, layout: Layout) -> DataFrame:
    """The other ones of checked lines: ``shard``, ``line_no``, the line and a reason."""
    return (checked.where(~F.col("_ok"))
            .select("shard", "line_no", F.col("value").alias("line"),
                    F.coalesce(shards.first_problem(layout), F.lit("unusable")).alias("reason")))


def load_source_lines(lines: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Split Source lines into loaded rows and quarantined lines.

    Loaded: one row per distinct sourceId among valid lines, taken from its smallest
    (shard, line_no), with all declared columns, ``shard``, ``line_no`` and ``n_copies``.
    Quarantined: every other non-blank line with a reason. Blank lines are neither.
    """
    checked = check_source_lines(lines, layout)
    w = Window.partitionBy("sourceId")
    first = Window.partitionBy("sourceId").orderBy("shard", "line_no")
    loaded = (typed_lines(checked, layout).withColumn("n_copies", F.count(F.lit(1)).over(w))
              .withColumn("_rank", F.row_number().over(first))
              .where(F.col("_rank") == 1).drop("_rank"))
    return loaded, refused_lines(checked, layout)


def ingest_source_shards(lines: DataFrame, layout: Layout, target: str, quarantine: str) -> None:
    """Write loaded rows and quarantined lines as Parquet tables.

    Both outputs are a deterministic function of the shards. Both folders must be new:
    nothing that exists is replaced, and a failed run is repeated into other folders.
    """
    loaded, quarantined = load_source_lines(lines, layout)
    loaded.write.parquet(target)
    quarantined.write.parquet(quarantine)


def source_shard_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Source shards into a typed table (quarantining bad lines) and show key columns."""
    lines = tables.raw_lines(spark, folder).where(F.col("catalog") == SOURCE)
    target = new_output_dir(spark, "source-loaded")
    quarantine = new_output_dir(spark, "source-quarantine")
    ingest_source_shards(lines, layouts(spark, folder)[SOURCE], target, quarantine)
    return spark.read.parquet(target).select(*INGEST_COLUMNS)


def source_shard_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Source lines that fail validation (blank lines excluded), with shard, line_no and a reason."""
    lines = tables.raw_lines(spark, folder).where(F.col("catalog") == SOURCE)
    return load_source_lines(lines, layouts(spark, folder)[SOURCE])[1]


VALID_SOURCE_LINES_SQL = "WITH " + DDL_COLUMNS_SQL + """,
ok AS (SELECT f.shard, f.line_no,
              TRY_CAST(f.a[1] AS BIGINT) AS sourceId,
              TRY_CAST(CASE WHEN f.a[4] = 'NULL' THEN NULL ELSE f.a[4] END AS BIGINT) AS objectId,
              TRY_CAST(f.a[3] AS INTEGER) AS filterId, TRY_CAST(f.a[6] AS BIGINT) AS procHistoryId,
              TRY_CAST(f.a[7] AS DOUBLE) AS ra, TRY_CAST(f.a[10] AS DOUBLE) AS decl,
              TRY_CAST(f.a[36] AS DOUBLE) AS taiMidPoint, TRY_CAST(f.a[77] AS DOUBLE) AS snr
       FROM lv JOIN f USING (catalog, shard, line_no)
       WHERE lv.catalog = 'Source' AND lv.valid AND f.a[7] <> 'NULL' AND f.a[10] <> 'NULL')"""

SOURCE_SHARD_INGEST_SQL = VALID_SOURCE_LINES_SQL + """
SELECT sourceId, objectId, filterId, procHistoryId, ra, decl, taiMidPoint, snr, shard, line_no,
       count(*) OVER (PARTITION BY sourceId) AS n_copies
FROM ok QUALIFY row_number() OVER (PARTITION BY sourceId ORDER BY shard, line_no) = 1"""
