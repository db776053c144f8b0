"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. A document's expected number of
copies is target / source size: its whole part is taken for certain, its fraction
is an inclusion probability. The cube method moves the probabilities of three
documents at a time along the direction that changes neither the number of
documents nor the number of words, until one of them is 0 or 1. Two documents at
most stay open at the end; with a few kept back, of all sizes, they are the landing
problem, solved by trying every choice.

A source is split over blocks by a hash of the document, so no source is held by
one task; what stays open in the blocks is balanced again over fewer blocks, until
one is left for each source, where the landing follows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.llm.rows import ROW, row_key
from skyframe.session import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 4096
# Units that each block leaves open beside the two of the flight.
SPARE = 12
EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """``source, source_size, rows, target``: shares of ``total`` times all words by weight, capped per source.

    Sources in code point order (null last) take the weights in turn. A target
    stops at ``most`` times its source's size and the excess goes to the others by
    weight. That is one water level for all: target = min(cap, level * weight),
    and the level is the largest of (goal - caps so far) / (weights left) over the
    sources in order of cap / weight. One row per source is all this orders.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighed = by_source.withColumn("weight", turn.cast("double")).withColumn("cap", most * F.col("source_size"))
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    level = ((total * F.sum("source_size").over(every) - F.sum("cap").over(rest) + F.col("cap"))
             / (F.sum("weight").over(every) - F.sum("weight").over(rest) + F.col("weight")))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", "rows", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def flight(chance: list[float], size: list[float], units: list[int]) -> list[int]:
    """Move the chances of ``units`` in place until two at most lie between 0 and 1; returns those."""
    held: list[int] = []
    for unit in units:
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        step = min((1 - chance[i] if m > 0 else chance[i]) / abs(m) for i, m in zip(held, move) if m)
        for i, m in zip(held, move):
            moved = chance[i] + step * m
            chance[i] = 0.0 if moved < EPS else 1.0 if moved > 1 - EPS else moved
        held = [i for i in held if 0 < chance[i] < 1]
    return held


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The choice of units whose size, then number, is nearest to what their chances expect."""
    takes = (np.arange(1 << len(size))[:, None] >> np.arange(len(size))) & 1
    words, units = np.abs(takes @ size - chance @ size), np.abs(takes.sum(1) - chance.sum())
    return takes[np.lexsort((units, words))[0]]


def balance(chance: list[float], size: list[float], last: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the expected size.

    ``SPARE`` units spread over the sizes and up to two others stay as they are
    between; with ``last`` these take part in the landing.
    """
    out = list(chance)
    order = sorted(range(len(out)), key=lambda i: (-size[i], i))
    spare = sorted({order[round(k * (len(order) - 1) / (SPARE - 1))] for k in range(SPARE)})
    kept_back = set(spare)
    open_units = spare + flight(out, size, [i for i in order if i not in kept_back])
    if last:
        for i, taken in zip(open_units, landing(np.array([out[i] for i in open_units]), np.array([size[i] for i in open_units]))):
            out[i] = float(taken)
    return out


def balanced_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "chance"], kind="stable").reset_index(drop=True)
    rows["chance"] = balance(rows["chance"].tolist(), rows["size"].astype(float).tolist(), bool((rows["blocks"] == 1).all()))
    return rows


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per row of ``docs``: ``_row`` (its key), id, size, source_size, target, ``copies``.

    ``size`` counts words between ASCII white space (null text: 0); ``copies`` is
    how often the mix takes the document, ``most`` rounded up at the most. Null is
    a source of its own. The choice depends on the documents alone, so reruns agree.
    Rows that repeat wholly are separate documents of the mix.
    """
    sized = saved(docs.select(row_key(docs, id_col).alias(ROW), F.col(source_col).cast("string").alias("source"),
                              F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sized, weights, total, most), "targets")
    named = targets.withColumnRenamed("source", "name")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("whole", F.floor(expected + EPS)).withColumn("chance", F.greatest(expected - F.col("whole"), F.lit(0.0)))
             .withColumn("chance", F.when((F.col("chance") < EPS) | (F.col("size") == 0), 0.0).otherwise(F.col("chance")))
             .withColumn("order", F.xxhash64(ROW)).withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS)))
    done, is_open = [], (F.col("chance") > 0) & (F.col("chance") < 1)
    blocks = targets.agg(F.ceil(F.max("rows") / BLOCK_ROWS)).first()[0] or 0
    done.append(units.where(~is_open))
    while blocks:
        moved = saved(units.where(is_open).withColumn("block", F.pmod(F.xxhash64("order", "blocks"), F.col("blocks")))
                      .groupBy("source", "block")
                      .applyInPandas(balanced_block, units.withColumn("block", F.lit(0).cast("long")).schema)
                      .drop("block"), "balanced")
        done.append(moved.where(~is_open))
        units = moved.withColumn("blocks", F.ceil(F.col("blocks") * (SPARE + 2) / BLOCK_ROWS))
        blocks = 0 if blocks == 1 else -(-(SPARE + 2) * blocks // BLOCK_ROWS)
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return every.select(ROW, F.col(f"{ROW}.id").alias(id_col), "size", "source_size", "target",
                        (F.col("whole") + F.col("chance")).cast("int").alias("copies"))
