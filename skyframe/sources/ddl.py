"""Column layouts taken from SQL ``CREATE TABLE`` text.

Catalog deliveries are headerless CSV whose column names, order and types are
given only by a ``CREATE TABLE`` statement such as::

    CREATE TABLE Source (
      sourceId NUMBER(19, 0) NOT NULL,
      ra FLOAT (24) NOT NULL,
      iauId char(34) DEFAULT NULL,
    );

The statement lines are parsed with Spark expressions; the resulting column
list (a few hundred entries at most) is the schema, which Spark's driver needs
to plan the typed projection.

Type mapping: ``NUMBER(p, 0)`` is bigint when p >= 10, else int; ``FLOAT (n)``,
``float`` and ``double`` are double; ``char``/``varchar`` are string.
Spaces inside types and trailing spaces are tolerated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# name, type text, then NOT NULL / DEFAULT NULL, then an optional comma.
_COLUMN_LINE = r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s+(.*?)\s*(NOT\s+NULL|DEFAULT\s+NULL|NULL)?\s*,?\s*$"


@dataclass(frozen=True)
class Column:
    """One declared column: its name, Spark type name and NOT NULL flag."""
    name: str
    sql_type: str
    spark_type: str
    not_null: bool


@dataclass(frozen=True)
class Layout:
    """The ordered columns of one catalog."""
    table: str
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def position(self, name: str) -> int:
        for i, c in enumerate(self.columns):
            if c.name == name:
                return i
        raise KeyError(f"{self.table} has no column {name!r}")

    def column(self, name: str) -> Column:
        return self.columns[self.position(name)]

    def ddl_string(self) -> str:
        """The layout as a Spark DDL schema string."""
        return ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)


def spark_type_of(sql_type: str) -> str:
    """Spark type name for a declared SQL type."""
    t = "".join(sql_type.lower().split())
    if t.startswith("number") or t.startswith("numeric") or t.startswith("decimal"):
        inside = t[t.find("(") + 1: t.find(")")] if "(" in t else ""
        parts = [p for p in inside.split(",") if p]
        precision = int(parts[0]) if parts else 19
        scale = int(parts[1]) if len(parts) > 1 else 0
        if scale != 0:
            return "double"
        return "bigint" if precision >= 10 else "int"
    if t.startswith("float") or t.startswith("double") or t.startswith("real"):
        return "double"
    if t.startswith("bigint"):
        return "bigint"
    if t.startswith("int") or t.startswith("smallint") or t.startswith("tinyint"):
        return "int"
    if t.startswith("char") or t.startswith("varchar") or t.startswith("text") or t.startswith("string"):
        return "string"
    raise ValueError(f"unsupported column type {sql_type!r}")


def column_rows(statement: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Declared columns of one statement as rows: position, name, sql_type, not_null.

    The ``CREATE TABLE`` line and the closing ``);`` carry no column.
    """
    text = F.col(line)
    is_column = ~F.upper(F.trim(text)).startswith("CREATE") & ~F.trim(text).startswith(")") \
        & (F.trim(text) != "")
    keep = [F.col("catalog")] if "catalog" in statement.columns else []
    cols = statement.where(is_column).select(
        *keep, F.col(line_no).alias("line_no"),
        F.regexp_extract(text, _COLUMN_LINE, 1).alias("name"),
        F.regexp_extract(text, _COLUMN_LINE, 2).alias("sql_type"),
        F.upper(F.regexp_extract(text, _COLUMN_LINE, 3)).alias("constraint"))
    return cols.select(*keep, "line_no", "name", "sql_type",
                       F.regexp_replace("constraint", r"\s+", " ").eqNullSafe("NOT NULL").alias("not_null"))


def layout_from_rows(table: str, rows) -> Layout:
    cols = []
    for r in sorted(rows, key=lambda r: r["line_no"]):
        if not r["name"]:
            raise ValueError(f"cannot read a column from line {r['line_no']} of {table}")
        cols.append(Column(r["name"], r["sql_type"], spark_type_of(r["sql_type"]), bool(r["not_null"])))
    if not cols:
        raise ValueError(f"no columns declared for {table}")
    return Layout(table, tuple(cols))


def layout_from_table(ddl: DataFrame, catalog: str) -> Layout:
    """Layout of one catalog from a table of statement lines (catalog, line_no, line)."""
    rows = column_rows(ddl.where(F.col("catalog") == catalog)).collect()
    return layout_from_rows(catalog, rows)


def layouts_from_table(ddl: DataFrame) -> dict[str, Layout]:
    """Layouts of every catalog in a table of statement lines, read with one job."""
    by_catalog: dict[str, list] = {}
    for r in column_rows(ddl).collect():
        by_catalog.setdefault(r["catalog"], []).append(r)
    return {cat: layout_from_rows(cat, rows) for cat, rows in by_catalog.items()}


def layout_from_file(spark: SparkSession, path: str, table: str | None = None) -> Layout:
    """Layout from a ``CREATE TABLE`` text file (one statement)."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    rows = column_rows(lines).collect()
    if table is None:
        first = spark.read.text(path).first()
        words = (first["value"] if first else "").split()
        table = words[2].rstrip("(") if len(words) >= 3 else "table"
    return layout_from_rows(table, rows)
