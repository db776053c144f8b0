"""Joins that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, per_key: DataFrame, key: list[str], spread: str, parts: int = 16) -> DataFrame:
    """Inner join of many rows per key with a table of one narrow row per key.

    The rows of each key are dealt over ``parts`` tasks by a hash of ``spread``, and
    ``per_key`` is repeated for each part. Its repeats are shuffled anew, so adaptive
    execution can split a part that is still too large, which it can't do when a side
    comes straight from an aggregation.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*key, "_part"]).drop("_part")
