"""Line and word statistics over a text table (``doc, line_no, value``).

Every row is one line; blank, repeated and very long lines all count.
Counting jobs are algebraic aggregates combined map-side, so a very frequent
word costs one partial row per partition. Jobs whose output is a list per
word (the inverted index) deduplicate before collecting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.words import is_blank_line, normalized, words
from skyframe.operators.extents import top_ranked
from skyframe.sources import tables


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return tables.text_lines(spark, folder)


# DuckDB: words of each line as a list.
WORDS_SQL = r"""w AS (
  SELECT doc, line_no,
         list_filter(regexp_split_to_array(value, '[ \t\r\n\f\v]+'), lambda x: x <> '') AS ws
  FROM lab_text)"""


# --- line counts -----------------------------------------------------------

def count_lines(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines of the text table."""
    return count_lines(_text(spark, folder))


LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM lab_text"


def filter_contains(lines: DataFrame, s: str, value: str = "value") -> DataFrame:
    """Lines containing a literal, case-sensitive substring (no pattern syntax)."""
    return lines.where(F.col(value).contains(F.lit(s)))


def lines_containing(spark: SparkSession, folder: str, s: str = "b") -> DataFrame:
    """Rows whose value contains the literal s."""
    return filter_contains(_text(spark, folder), s).select("doc", "line_no", "value")


LINES_CONTAINING_SQL = "SELECT doc, line_no, value FROM lab_text WHERE contains(value, 'b')"


def substring_line_counts(lines: DataFrame, subs: dict[str, str], by: list[str] | None = None,
                          value: str = "value") -> DataFrame:
    """Per output name, the number of lines containing its substring, in one pass."""
    aggs = [F.count_if(F.col(value).contains(F.lit(s))).alias(name) for name, s in subs.items()]
    return lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)


def lab_line_counts_ab(spark: SparkSession, folder: str) -> DataFrame:
    """Lines containing 'a' and lines containing 'b'."""
    return substring_line_counts(_text(spark, folder), {"lines_with_a": "a", "lines_with_b": "b"})


LAB_LINE_COUNTS_AB_SQL = """SELECT count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b FROM lab_text"""


def per_doc_substring_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, lines containing 'a' and lines containing 'b'."""
    return substring_line_counts(_text(spark, folder), {"lines_with_a": "a", "lines_with_b": "b"},
                                 by=["doc"])


PER_DOC_SUBSTRING_COUNTS_SQL = """SELECT doc, count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b FROM lab_text GROUP BY doc"""


def per_doc_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, blank lines, longest line and total characters (code points)."""
    t = _text(spark, folder)
    n = F.length("value")
    return t.groupBy("doc").agg(F.count(F.lit(1)).alias("n_lines"),
                                F.count_if(is_blank_line("value")).alias("n_blank"),
                                F.max(n).cast("int").alias("max_chars"),
                                F.sum(n).cast("bigint").alias("total_chars"))


PER_DOC_LINE_STATS_SQL = r"""SELECT doc, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t\r\n\f\v]*')) AS n_blank,
       CAST(max(length(value)) AS INTEGER) AS max_chars, CAST(sum(length(value)) AS BIGINT) AS total_chars
FROM lab_text GROUP BY doc"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank exact line texts that occur on more than one row."""
    t = _text(spark, folder).where(~is_blank_line("value"))
    return (t.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.countDistinct("doc").alias("n_docs"))
            .where(F.col("n_rows") >= 2))


REPEATED_LINES_SQL = r"""SELECT value, count(*) AS n_rows, count(DISTINCT doc) AS n_docs FROM lab_text
WHERE NOT regexp_full_match(value, '[ \t\r\n\f\v]*') GROUP BY value HAVING count(*) >= 2"""


# --- words ---------------------------------------------------------------------

def word_tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence (column ``word``)."""
    return lines.select(*(keep or []), F.explode(words("value")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    return word_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word, taken as it is."""
    return count_words(_text(spark, folder))


WORD_COUNT_SQL = "WITH " + WORDS_SQL + """
SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word"""


def top_words(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k most frequent words, ties by word in code-point order."""
    return top_ranked(word_count(spark, folder), k, [F.col("n").desc(), F.col("word").asc()])


TOP_WORDS_SQL = "WITH " + WORDS_SQL + """,
c AS (SELECT word, count(*) AS n FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 50"""


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: documents it occurs in and total occurrences."""
    per_doc = word_tokens(_text(spark, folder), ["doc"]).groupBy("word", "doc").count()
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"),
                                       F.sum("count").cast("bigint").alias("n"))


WORD_DOCUMENT_FREQUENCY_SQL = "WITH " + WORDS_SQL + """
SELECT word, count(DISTINCT doc) AS n_docs, count(*) AS n
FROM (SELECT doc, unnest(ws) AS word FROM w) GROUP BY word"""


def line_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: the sorted distinct (doc, line_no) of lines containing it."""
    postings = (word_tokens(_text(spark, folder), ["doc", "line_no"])
                .select("word", "doc", "line_no").distinct())
    return (postings.groupBy("word")
            .agg(F.array_sort(F.collect_list(F.struct("doc", "line_no"))).alias("postings"))
            .select("word", F.size("postings").alias("n_lines"), "postings"))


LINE_INVERTED_INDEX_SQL = "WITH " + WORDS_SQL + """,
p AS (SELECT DISTINCT word, doc, line_no FROM (SELECT doc, line_no, unnest(ws) AS word FROM w))
SELECT word, CAST(count(*) AS INTEGER) AS n_lines,
       list({'doc': doc, 'line_no': line_no} ORDER BY doc, line_no) AS postings
FROM p GROUP BY word"""


def word_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent word pairs within lines."""
    ws = _text(spark, folder).select(words("value").alias("ws"))
    n = F.size("ws")
    pairs = ws.where(n >= 2).select(F.explode(F.arrays_zip(
        F.slice("ws", 1, n - 1).alias("first"), F.slice("ws", 2, n - 1).alias("second"))).alias("p"))
    return (pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("n")))


WORD_BIGRAMS_SQL = "WITH " + WORDS_SQL + """,
p AS (SELECT unnest(list_zip(ws[1:len(ws) - 1], ws[2:len(ws)])) AS pr FROM w WHERE len(ws) >= 2)
SELECT pr[1] AS first, pr[2] AS second, count(*) AS n FROM p GROUP BY 1, 2"""


def normalized_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts after NFC, lower-casing and stripping surrounding punctuation.

    Tokens are counted in the JVM first; only distinct tokens cross into
    Python for normalization, and their counts are summed per normal form.
    """
    raw = count_words(_text(spark, folder))
    norm = raw.select(normalized("word").alias("word"), "n").where(F.col("word") != "")
    return norm.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


NORMALIZED_WORD_COUNT_SQL = "WITH " + WORDS_SQL + r""",
t AS (SELECT regexp_replace(lower(nfc_normalize(tok)), '^\p{P}+|\p{P}+$', '', 'g') AS word
      FROM (SELECT unnest(ws) AS tok FROM w))
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word"""


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative std. error rsd)."""
    return (word_tokens(_text(spark, folder))
            .agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_est")))
