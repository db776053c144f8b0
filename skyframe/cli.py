"""Command-line entry points for the catalog jobs over delivered shards.

    python -m skyframe.cli line-counts TEXT_PATH
    python -m skyframe.cli detections-per-object SHARDS [OUTPUT] --ddl DDL
    python -m skyframe.cli object-extents SHARDS OUTPUT --ddl DDL [--id-order text]
    python -m skyframe.cli largest-mover EXTENTS
    python -m skyframe.cli quadrant-zones SHARDS OUTPUT --ddl DDL
    python -m skyframe.cli shard-inventory SHARDS OUTPUT --ddl DDL
    python -m skyframe.cli ingest SHARDS OUTPUT QUARANTINE --ddl DDL
    python -m skyframe.cli load-new DELIVERIES STORE --ddl DDL

SHARDS is a folder (or glob) of headerless CSV text shards, plain or
compressed, or a survey folder holding ``catalog_lines.parquet``. DDL is a
``CREATE TABLE`` text file, or a survey folder holding ``catalog_ddl.parquet``.
Outputs are new folders of headerless CSV part files (of Parquet for ``ingest``);
an existing folder is an error. ``load-new`` adds the text shards that have come to
the folder DELIVERIES since its last run to the tables in STORE, and prints what each
loaded shard added. Set ``spark.checkpoint.dir`` through spark-submit for the jobs that
need scratch space.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from skyframe.operators.merge import table_exists
from skyframe.plans import ingest
from skyframe.plans import shards as jobs
from skyframe.plans.text import substring_line_counts
from skyframe.session import build_session, saved
from skyframe.sources import csv_io, tables
from skyframe.sources.ddl import Layout, layout_from_file, layout_from_table
from skyframe.sources.shards import read_text_shards
from skyframe.streaming.shards import load_log, load_new_shards


def _is_survey_folder(spark: SparkSession, path: str, table: str) -> bool:
    """Asked through Spark, so that it also holds for folders in cluster storage."""
    return table_exists(spark, f"{path.rstrip('/')}/{table}.parquet")


def load_layout(spark: SparkSession, ddl: str, catalog: str) -> Layout:
    if _is_survey_folder(spark, ddl, tables.DDL):
        return layout_from_table(tables.ddl_lines(spark, ddl), catalog)
    return layout_from_file(spark, ddl, catalog)


def load_lines(spark: SparkSession, path: str, catalog: str, numbered: bool = False) -> DataFrame:
    if _is_survey_folder(spark, path, tables.RAW_LINES):
        return tables.raw_lines(spark, path).where(F.col("catalog") == catalog)
    return read_text_shards(spark, path, catalog, numbered)


def _print_rows(df: DataFrame, out) -> None:
    for row in df.toLocalIterator():
        print(",".join("NULL" if v is None else str(v) for v in row), file=out)


def _report_skipped(counts: Row | dict, out) -> None:
    print(f"lines: {counts['n_lines']}, skipped: {counts['n_skipped']}", file=out)


def run(argv: list[str], spark: SparkSession | None = None, out=None) -> int:
    out = out or sys.stdout
    parser = argparse.ArgumentParser(prog="skyframe")
    sub = parser.add_subparsers(dest="job", required=True)
    p1 = sub.add_parser("line-counts", help="lines containing 'a' and lines containing 'b'")
    p1.add_argument("text")
    p2 = sub.add_parser("detections-per-object", help="detections per associated object")
    p2.add_argument("shards")
    p2.add_argument("output", nargs="?")
    p2.add_argument("--ddl", required=True)
    p3 = sub.add_parser("object-extents", help="per-object count, largest id and extents")
    p3.add_argument("shards")
    p3.add_argument("output")
    p3.add_argument("--ddl", required=True)
    p3.add_argument("--id-order", choices=["numeric", "text"], default="numeric")
    p4 = sub.add_parser("largest-mover", help="object with the largest box diagonal")
    p4.add_argument("extents")
    p5 = sub.add_parser("quadrant-zones", help="quadrant of every associated detection")
    p5.add_argument("shards")
    p5.add_argument("output")
    p5.add_argument("--ddl", required=True)
    p6 = sub.add_parser("shard-inventory", help="lines of each shard by outcome of validation")
    p6.add_argument("shards")
    p6.add_argument("output")
    p6.add_argument("--ddl", required=True)
    p7 = sub.add_parser("ingest", help="load valid lines into a typed table and quarantine the others")
    p7.add_argument("shards")
    p7.add_argument("output")
    p7.add_argument("quarantine")
    p7.add_argument("--ddl", required=True)
    p8 = sub.add_parser("load-new", help="load the shards that no earlier run has loaded")
    p8.add_argument("deliveries")
    p8.add_argument("store")
    p8.add_argument("--ddl", required=True)
    args = parser.parse_args(argv)

    spark = spark or build_session(app_name=f"skyframe-{args.job}")
    if args.job == "line-counts":
        lines = spark.read.text(args.text)
        r = substring_line_counts(lines, {"lines_with_a": "a", "lines_with_b": "b"}).first()
        print(f"lines with a: {r['lines_with_a']}, lines with b: {r['lines_with_b']}", file=out)
        return 0
    if args.job == "largest-mover":
        best = jobs.largest_mover_of(csv_io.read_extents(spark, args.extents)).first()
        print("no associated detection" if best is None
              else f"{best['objectId']},{best['displacement']!r}", file=out)
        return 0
    layout = load_layout(spark, args.ddl, jobs.SOURCE)
    if args.job == "ingest":
        ingest.ingest_source_shards(load_lines(spark, args.shards, jobs.SOURCE, numbered=True), layout,
                                    args.output, args.quarantine)
        return 0
    if args.job == "load-new":
        load_new_shards(spark, args.deliveries, args.store, layout)
        _print_rows(load_log(spark, args.store, layout).orderBy("shard"), out)
        return 0
    lines = load_lines(spark, args.shards, jobs.SOURCE)
    if args.job == "shard-inventory":
        csv_io.write_csv(ingest.inventory(lines, {jobs.SOURCE: layout}), args.output)
        return 0
    if args.job == "quadrant-zones":  # reads the lines for the bounds and again for the labels
        _report_skipped(jobs.skipped_line_count(lines, layout).first(), out)
        csv_io.write_csv(jobs.zones_from_lines(lines, layout), args.output)
        return 0
    counted = Observation("source_lines")
    if args.job == "detections-per-object":
        counts = jobs.count_by_object(lines, layout, counted)
        if args.output:
            csv_io.write_csv(counts, args.output)
        else:
            _print_rows(saved(counts, "counts"), out)
    elif args.job == "object-extents":
        csv_io.write_csv(jobs.extents_from_lines(lines, layout, args.id_order, counted)
                         .select("objectId", "n_sources", "max_source_id", "min_ra", "max_ra",
                                 "min_decl", "max_decl"), args.output)
    _report_skipped(counted.get, out)
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
