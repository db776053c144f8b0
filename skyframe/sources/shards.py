"""Raw catalog shards: headerless, comma separated, no quoting, ``NULL`` for null.

A delivered line is cleaned (one final CR dropped), split on commas and each
field trimmed of surrounding spaces. A field is then ``NULL`` (null) or must
parse as its declared type:

* integer types: an optional sign and digits, within the type's range;
* double: a decimal number with optional exponent, finite once parsed
  ("nan", "inf", "1.2.3", "-" and "" are not numbers);
* string: any text.

Everything is built from Spark expressions (split, regex, try_cast) on the
lines DataFrame, so validation and typing run inside generated code and the
text is split once per line. Lines are rows ``(catalog, shard, line_no,
value)``; :func:`read_text_shards` builds that shape from a folder of text
files.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.sources.ddl import Layout

NULL_TOKEN = "NULL"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def cleaned(value: str = "value") -> SparkColumn:
    """The line without one final carriage return."""
    v = F.col(value)
    return F.when(v.endswith("\r"), F.expr(f"substring({value}, 1, length({value}) - 1)")).otherwise(v)


def is_blank(value: str = "value") -> SparkColumn:
    """Empty once the final CR and surrounding spaces are removed."""
    return F.trim(cleaned(value)) == ""


def with_fields(lines: DataFrame, layout: Layout | None = None, names: list[str] | None = None,
                value: str = "value") -> DataFrame:
    """Add ``_fields``, the trimmed comma-separated fields of the cleaned line, and their number, ``_width``.

    Given a layout and names, the line is split only as far as the last named field;
    its width comes from counting commas.
    The array is produced by a one-element ``explode`` so that it is computed
    once per line: the optimizer cannot push filters on ``_fields`` below a
    generator, and would otherwise inline the split into every field check.
    """
    width = F.length(cleaned(value)) - F.length(F.replace(cleaned(value), F.lit(","), F.lit(""))) + 1
    fields = F.split(cleaned(value), ",", -1)
    if names:
        needed = max(layout.position(name) for name in names) + 1
        fields = F.slice(F.split(cleaned(value), ",", needed + 1), 1, needed)
    trimmed = F.transform(fields, lambda x: F.trim(x))
    return lines.select("*", width.alias("_width"), F.explode(F.array(trimmed)).alias("_fields"))


def _raw(i: int) -> SparkColumn:
    return F.get(F.col("_fields"), i)


def typed_field(layout: Layout, name: str) -> SparkColumn:
    """The typed value of a named field; null for NULL and for unparseable text."""
    i = layout.position(name)
    raw = _raw(i)
    t = layout.columns[i].spark_type
    if t == "string":
        return F.when(raw != NULL_TOKEN, raw)
    if t in ("bigint", "int"):
        return F.when(raw.rlike(_INTEGER), raw.try_cast(t))
    value = F.when(raw.rlike(_DECIMAL), raw.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def field_ok(layout: Layout, name: str, required: bool | None = None) -> SparkColumn:
    """The field is NULL (allowed unless required) or parses as its type.

    ``required`` defaults to the column's NOT NULL flag.
    """
    i = layout.position(name)
    col = layout.columns[i]
    raw = _raw(i)
    req = col.not_null if required is None else required
    is_null = raw == NULL_TOKEN
    parsed = typed_field(layout, name).isNotNull() if col.spark_type != "string" else F.lit(True)
    return F.when(is_null, F.lit(not req)).otherwise(parsed)


def width_ok(layout: Layout) -> SparkColumn:
    return F.col("_width") == len(layout.columns)


_CODES = {"bigint": "L", "int": "I", "double": "D", "string": "S"}


def _codes(layout: Layout, enforce_not_null: bool) -> SparkColumn:
    """Per-position check codes: type letter, then '!' when the field is required."""
    return F.array(*[F.lit(_CODES[c.spark_type] + ("!" if enforce_not_null and c.not_null else ""))
                     for c in layout.columns])


def _field_check(x: SparkColumn, code: SparkColumn) -> SparkColumn:
    """One field against its code: NULL (if not required) or parseable as the type."""
    t = F.substring(code, 1, 1)
    number = x.try_cast("double")
    return (F.when(x == NULL_TOKEN, ~code.endswith("!"))
             .when(t == "S", F.lit(True))
             .when(t == "L", x.rlike(_INTEGER) & x.try_cast("bigint").isNotNull())
             .when(t == "I", x.rlike(_INTEGER) & x.try_cast("int").isNotNull())
             .otherwise(x.rlike(_DECIMAL) & ~F.isnan(number)
                        & (F.abs(number) < F.lit(float("inf")))))


def field_checks(layout: Layout, enforce_not_null: bool = True) -> SparkColumn:
    """Array of per-field booleans (one expression whatever the width)."""
    return F.zip_with("_fields", _codes(layout, enforce_not_null), _field_check)


def all_fields_ok(layout: Layout, enforce_not_null: bool = True) -> SparkColumn:
    """Right width and every field NULL-or-parseable (NOT NULL enforced if asked)."""
    return width_ok(layout) & F.forall(field_checks(layout, enforce_not_null), lambda b: b)


def first_problem(layout: Layout, enforce_not_null: bool = True) -> SparkColumn:
    """A short reason for the first failed check, null when the line is valid."""
    n = len(layout.columns)
    names = F.array(*[F.lit(c.name) for c in layout.columns])
    pos = F.array_position(field_checks(layout, enforce_not_null), False)
    bad_name = F.get(names, (pos - 1).cast("int"))
    bad_raw = F.get(F.col("_fields"), (pos - 1).cast("int"))
    return (F.when(~width_ok(layout), F.concat(F.lit(f"expected {n} fields, found "),
                                               F.col("_width").cast("string")))
             .when(pos > 0, F.concat(F.when(bad_raw == NULL_TOKEN, F.lit("null "))
                                      .otherwise(F.lit("bad ")), bad_name)))


def typed_columns(layout: Layout, names: list[str] | None = None) -> list[SparkColumn]:
    """Typed values of the named fields (all fields by default), named as declared."""
    return [typed_field(layout, n).alias(n) for n in (names or layout.names)]


def number_lines(lines: DataFrame) -> DataFrame:
    """``shard, line_no, value`` from file lines as read, with the start of their block as ``_block``.

    A large plain file is read in several blocks; each is numbered on its own and moved by
    the lines of the blocks before it. The numbers count from 1 and cost a shuffle.
    """
    lines = lines.withColumn("_order", F.monotonically_increasing_id())
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("shard", "_block").count()
              .select("shard", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_order"))
    return (lines.withColumn("_within", within).join(blocks, ["shard", "_block"])
            .select("shard", (F.col("_before") + F.col("_within")).alias("line_no"), "value"))


def file_lines(files: DataFrame, shard: SparkColumn | None = None) -> DataFrame:
    """Lines of a text source, batch or stream, with ``shard`` (by default the file's path) and ``_block``."""
    name = F.col("_metadata.file_path") if shard is None else shard
    return files.select("value", name.alias("shard"), F.col("_metadata.file_block_start").alias("_block"))


def read_text_shards(spark: SparkSession, path: str, catalog: str, numbered: bool = False) -> DataFrame:
    """A folder (or glob) of text shards, plain or compressed, as catalog lines.

    ``shard`` is the file each line came from, ``line_no`` its number there if
    ``numbered``, else null.
    """
    lines = file_lines(spark.read.option("recursiveFileLookup", "true").text(path))
    lines = number_lines(lines) if numbered else lines.withColumn("line_no", F.lit(None).cast("bigint"))
    return lines.select(F.lit(catalog).alias("catalog"), "shard", "line_no", "value")
