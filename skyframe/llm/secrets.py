"""Secrets in text: known forms, and tokens that pass a battery of randomness tests.

Known forms are found by pattern. Any other long token with a letter is a candidate: its
encoding is inferred (hex, base32, base64), its symbols become ranks in that
alphabet, and three tests measure how far they are from random ones: chi-squared
for a uniform alphabet, the number of runs around the median, and the
correlation of neighbours. Their squared normal scores add up to its strangeness.

For random tokens of any length the strangeness is spread alike, so it ranks them
as a p-value would. Long plain words serve as decoys: the limit is the largest at
which decoys are at most a set share of what is accepted, over tokens of all lengths
together. A length whose own tokens allow a wider limit gets that one, since long
words hardly look random. Only a small table of counts leaves the executors, and the
texts are never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which they are listed where two start at the same place.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]{16,}(?![\p{L}\p{N}])"
MIN_VALUE = 6
NAME_END = "(?i)(password|passwd|secret|token|api_?key)$"
# Matches of a text are placed in portions, so that the work grows in line with their number.
PORTION = 64

ALPHABETS = (("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"), ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
NUMBER = "^[0-9+/_-]+$"  # in decimal; random digits are as likely an order or a telephone number
PLAIN_WORD = "^[A-Z]?[a-z]+([-/_][A-Za-z]?[a-z]*)*$"
# Steps of strangeness counted for the limits; three squared normal scores exceed 16 once in a thousand.
STEPS, MOST = 64, 16.0
USUAL = 7.75  # 19 of 20 random tokens are less strange


SPANS = "array<struct<start:bigint,stop:bigint,value:string>>"


def spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Matches of ``pattern`` as structs (start, stop, value); code points, ``stop`` exclusive.

    The text between matches and the matches themselves add up to the positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.char_length(part["gap"])
        stop = begin + F.char_length(part["found"])
        return state(stop, F.array_append(so_far["spans"], F.struct(begin.alias("start"), stop.alias("stop"), part["value"].alias("value"))))

    def add_portion(so_far: Column, portion: Column) -> Column:
        return F.aggregate(portion, state(so_far["at"], F.array().cast(SPANS)), add,
                           lambda done: state(done["at"], F.array_append(so_far["spans"], done["spans"])))

    def placed(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(PORTION))
        return F.aggregate(F.transform(starts, lambda n: F.slice(matches, n, F.lit(PORTION))), state(F.lit(0).cast("long"), F.array().cast(f"array<{SPANS}>")),
                           add_portion, lambda done: F.flatten(done["spans"]))

    # As the one element of an array the matches are found once, however many portions are cut from them.
    found = F.transform(F.array(F.filter(parts, lambda p: p["found"].isNotNull())), placed)[0]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def labelled(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["stop"].alias("stop")))


def strangeness(token: Column) -> Column:
    """Sum of the squared normal scores of the three tests over the token's inferred encoding."""
    (is_hex, hex_symbols), (is_32, symbols_32) = ALPHABETS
    coded = F.when(token.rlike(is_hex), F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
    alphabet = F.when(token.rlike(is_hex), hex_symbols).when(token.rlike(is_32), symbols_32).otherwise(BASE64)
    symbols = F.filter(F.split(coded, ""), lambda c: c != "")
    places = F.transform(symbols, lambda c: F.position(c, alphabet) - 1)
    return F.aggregate(
        F.array(F.struct(F.transform(places, lambda p: (p + 0.5) / F.char_length(alphabet)).alias("u"))), F.lit(0.0),
        lambda total, x: total + _scores(x["u"]))


def _scores(u: Column) -> Column:
    n = F.size(u).cast("double")
    groups = 8
    group = F.transform(u, lambda x: F.floor(x * groups))
    counts = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.size(F.filter(group, lambda x: x == g)))
    chi = F.aggregate(counts, F.lit(0.0), lambda s, c: s + F.pow(c - n / groups, F.lit(2))) / (n / groups)
    spread = 2 / (9 * (groups - 1))
    uneven = F.greatest(F.lit(0.0), (F.pow(chi / (groups - 1), F.lit(1 / 3)) - (1 - spread)) / spread ** 0.5)
    pairs = F.arrays_zip(F.slice(u, F.lit(1), F.size(u) - 1).alias("a"), F.slice(u, F.lit(2), F.size(u) - 1).alias("b"))
    high = F.size(F.filter(u, lambda x: x >= 0.5)).cast("double")
    turns = F.size(F.filter(pairs, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
    mean = 2 * high * (n - high) / n
    runs = F.coalesce(F.try_divide(turns - mean, F.sqrt(F.abs(mean * (mean - 1) / (n - 1)))), F.sqrt(n))
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5)) * 12 / F.sqrt(n - 1)
    return uneven * uneven + runs * runs + serial * serial


def length_class(token: Column) -> Column:
    return F.least(F.floor(F.log2(F.char_length(token).cast("double"))), F.lit(10)).cast("int")


def strangeness_limits(texts: DataFrame, false_share: float) -> dict[int, float]:
    """The strangeness up to which a token counts as random, by length class; classes without one are absent."""
    tokens = (texts.where(F.col("text").rlike(TOKEN)).select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
              .where(~F.col("token").rlike(NUMBER)).select(length_class(F.col("token")).alias("class"), F.col("token").rlike(PLAIN_WORD).alias("decoy"),
                      F.floor(strangeness(F.col("token")) * STEPS / MOST).alias("step")).where(F.col("step") < STEPS))
    counts = tokens.groupBy("class", "step").agg(F.count_if("decoy").alias("decoys"), F.count_if(~F.col("decoy")).alias("others"))
    found: dict[int, np.ndarray] = {}
    for row in counts.collect():  # at most seven classes of STEPS rows
        found.setdefault(row["class"], np.zeros((STEPS, 2), np.int64))[row["step"]] = row["decoys"], row["others"]
    together = accepted_steps(sum(found.values(), np.zeros((STEPS, 2), np.int64)), false_share)
    limits = {kind: max(together, accepted_steps(table, false_share)) * MOST / STEPS for kind, table in found.items()}
    return {kind: limit for kind, limit in limits.items() if limit}


def accepted_steps(counts: np.ndarray, false_share: float) -> int:
    """Up to which step tokens count as random, from the (decoys, others) of each step; 0 for none.

    Within the usual range of random tokens the decoys may be the whole allowed share, so that
    a single token can pass. Beyond it there must be one decoy fewer, which takes many tokens.
    """
    decoys, others = counts.cumsum(axis=0).T
    spare = np.arange(1, STEPS + 1) > USUAL * STEPS / MOST
    good = np.flatnonzero((others > 0) & (decoys + spare <= false_share * others))
    return int(good[-1]) + 1 if len(good) else 0


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: its id and the array ``secrets`` of (start, rank, kind, stop), by start, then kind.

    Kinds: ``assign`` (a value of six or more characters given to a name such as
    password), ``access`` (access key ids), ``hex`` (24 or more digits) and
    ``random`` (other random tokens, outside the spans of the rest). Positions are
    code points, ``stop`` exclusive. A null text has no secrets.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    limits = strangeness_limits(texts, false_share)
    text = F.col("text")
    assign = F.filter(spans(text, ASSIGN, 2), lambda s: F.char_length(s["value"]) >= MIN_VALUE)
    known = texts.select("id", "text", F.concat(labelled(assign, 0, "assign"), labelled(spans(text, ACCESS), 1, "access"),
                                                labelled(spans(text, HEX), 2, "hex")).alias("known"))
    if not limits:
        return known.select(F.col("id").alias(id_col), F.array_sort("known").alias("secrets"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    # Values after a name are skipped with it. Other tokens overlap a known span only if they contain it or end with the name.
    known_inside = f"{ACCESS}|{HEX}|{NAME_END}"
    random = F.filter(spans(text, f"{ASSIGN}|{TOKEN}"), lambda s: (
        s["value"].rlike(f"^{TOKEN}$") & ~s["value"].rlike(f"{PLAIN_WORD}|{NUMBER}") & ~s["value"].rlike(known_inside)
        & (strangeness(s["value"]) < F.coalesce(limit[length_class(s["value"])], F.lit(-1.0)))))
    return known.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", labelled(random, 3, "random"))).alias("secrets"))


def of_kind(found: Column, *kinds: str) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(*kinds))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
