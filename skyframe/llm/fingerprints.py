"""Document fingerprints: a Merkle tree over sentences, paragraphs and sections.

Leaves are the SHA-256 digests of sentences; a long sentence, or text without
punctuation, is cut into several leaves at places that its content chooses. A paragraph (a line of the text) is
digested from its leaves, a section from its paragraphs, the root from the
sections. A section ends after a paragraph whose digest says so, so that an edit
moves no boundary elsewhere. Equal texts have equal roots; where roots differ,
only the branches that differ need to be followed down to the edit.

As text, a fingerprint is the root, a colon, and the leaves (8 digits each) with
``,`` after a paragraph and ``/`` after a section. Branches of two fingerprints are equal
when their leaves are, so fingerprints can be compared and edits located without the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.llm.rows import ROW, row_key
from skyframe.operators.ordered import ordered_scan
from skyframe.session import saved

SENTENCE_END = r"(?<=[.!?,;:|]) "
LEAF_DIGITS = 8
LONGEST_LEAF = 96  # characters
# A word with its space, or one character of a run without spaces; group 1 is the text that starts there.
UNIT = r"(?s)(?=(.{1,8}))(?:[^ ]{1,24}+(?: |\z)|.)"
USUAL_CUT = 48  # mean characters between chosen places


def digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def cut(sentence: Column) -> Column:
    """Parts of at most LONGEST_LEAF characters; all but the last end with an added line break.

    A part starts where a hash of the next few characters says so, which an edit elsewhere
    doesn't change. Where no place is chosen for long, the part ends at its full length.
    The line breaks tell these ends from those of sentences, which drop a space.
    """
    units, starts = (F.regexp_extract_all(sentence, F.lit(UNIT), F.lit(group)) for group in (0, 1))
    marked = F.array_join(F.zip_with(units, starts, lambda unit, start: F.concat(
        F.when(F.crc32(start.cast("binary")) % USUAL_CUT < F.char_length(unit), "\n").otherwise(""), unit)), "")
    bounded = F.regexp_replace(F.ltrim(marked, F.lit("\n")), rf"([^\n]{{{LONGEST_LEAF}}})(?=[^\n])", "$1\n")
    return F.split(bounded, r"(?<=\n)", -1)


def leaf_digests(text: Column) -> Column:
    """Digests of the leaves of each paragraph, as an array of arrays."""
    def leaves(paragraph: Column) -> Column:
        return F.flatten(F.transform(F.split(paragraph, SENTENCE_END, -1), lambda s: F.when(
            F.char_length(s) > LONGEST_LEAF, cut(s)).otherwise(F.array(s))))

    return F.transform(F.split(text, "\n", -1), lambda p: F.transform(leaves(p), lambda s: F.sha2(s, 256)))


def tree(leaves: Column) -> Column:
    """Sections as an array of (digest, paragraphs), each paragraph its digest followed by its leaves, as text."""
    paragraphs = F.transform(leaves, lambda p: F.concat(
        digest(p), F.array_join(F.transform(p, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), "")))
    ended = F.transform(paragraphs, lambda p: F.concat(p, F.when(F.substring(p, 1, 1) < "4", "/").otherwise(",")))
    sections = F.filter(F.split(F.array_join(ended, ""), "/", -1), lambda s: s != "")
    return F.transform(sections, lambda s: F.struct(
        digest(F.transform(F.split(s, ",", -1), lambda p: F.substring(p, 1, 64))).alias("digest"),
        F.filter(F.split(s, ",", -1), lambda p: p != "").alias("paragraphs")))


def fingerprint(leaves: Column) -> Column:
    """The tree of ``leaf_digests`` as text."""
    sections = F.aggregate(F.array(tree(leaves)), F.lit(""), lambda s, sections: F.concat(
        digest(F.transform(sections, lambda x: x["digest"])), F.lit(":"),
        F.array_join(F.transform(sections, lambda x: F.array_join(
            F.transform(x["paragraphs"], lambda p: F.substring(p, 65, 1 << 30)), ",")), "/")))
    return sections


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def branches(a: Column, b: Column) -> Column:
    """Branches that two nodes share, and those that only the one or the other has."""
    return F.struct(F.array_intersect(a, b).alias("both"), F.array_except(a, b).alias("a"), F.array_except(b, a).alias("b"))


def sections(fingerprint: Column) -> Column:
    return F.split(F.substring_index(fingerprint, ":", -1), "/", -1)


def paragraphs(sections: Column) -> Column:
    return F.split(F.array_join(sections, ","), ",", -1)


def leaves_under(nodes: Column) -> Column:
    return F.char_length(F.translate(F.array_join(nodes, ""), ",", "")) / LEAF_DIGITS


def likeness(a: Column, b: Column) -> Column:
    """Twice the leaves that two fingerprints share, over the leaves of both: 1 for equal texts, 0 without a common leaf.

    The trees are walked from the top. A section that both have counts with all its leaves
    and isn't opened; of the others the paragraphs are compared in the same way, and only
    of differing paragraphs the single leaves. Equal branches of one text count once.
    """
    def single(nodes: Column) -> Column:
        return F.regexp_extract_all(F.array_join(nodes, ""), F.lit(f"[0-9a-f]{{{LEAF_DIGITS}}}"), F.lit(0))

    def share(top: Column, middle: Column, low: Column) -> Column:
        shared = 2.0 * (leaves_under(top["both"]) + leaves_under(middle["both"]) + F.size(low["both"]))
        return shared / (shared + F.size(low["a"]) + F.size(low["b"]))

    return let(branches(sections(a), sections(b)), lambda top: let(
        branches(paragraphs(top["a"]), paragraphs(top["b"])), lambda middle: let(
            branches(single(middle["a"]), single(middle["b"])), lambda low: share(top, middle, low))))


def first_changed_line(a: Column, b: Column) -> Column:
    """Number, from 1, of the first line (paragraph) in which two texts differ, by their fingerprints; null if they are equal.

    Only the first section that differs is opened.
    """
    def first_difference(a: Column, b: Column) -> Column:
        return F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")

    def within(both: Column, at: Column) -> Column:
        opened = [F.split(F.coalesce(F.get(both[side], at - 1), F.lit("")), ",", -1) for side in "ab"]
        before = F.when(at > 1, F.size(paragraphs(F.slice(both["a"], F.lit(1), F.greatest(at - 1, F.lit(0)))))).otherwise(0)
        return F.when(at > 0, (before + first_difference(*opened)).cast("long"))

    return let(F.struct(sections(a).alias("a"), sections(b).alias("b")), lambda both: let(
        first_difference(both["a"], both["b"]), lambda at: within(both, at)))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, patch, next_fingerprint``: each text with what its next one would put in its second half.

    The next document is the one with the next larger id (null first, equal ids by a
    hash of their content; wholly repeated rows are one document), after the last
    the first. ``patch`` is its first floor(length / 2) characters, or all of it.
    Only ids and lengths are put in order; texts are joined by key.
    """
    rows = docs.select(row_key(docs, id_col).alias(ROW), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    keys = saved(rows.select(F.col(ROW).alias("key"), F.char_length("text").alias("chars"), F.lit(0).alias("all")).distinct(), "ids")
    last = keys.agg(F.max(F.struct("key", "chars")).alias("last")).select("last.*")
    follows = ordered_scan(keys, "all", ["key"], carry=["key", "chars"])
    inner = follows.where(F.col("prev_key").isNotNull()).select(F.col("key").alias(ROW), F.col("prev_key").alias("to"), F.col("prev_chars").alias("chars"))
    first = keys.agg(F.min("key").alias(ROW)).where(F.col(ROW).isNotNull())
    ring = first.select(ROW, *[last.select(F.struct("key", "chars")).scalar()[c].alias(n) for c, n in (("key", "to"), ("chars", "chars"))])
    links = saved(inner.unionByName(ring), "next-ids")
    patches = (rows.join(links, ROW)
               .select(F.col("to").alias(ROW), F.expr("substring(text, 1, cast(floor(chars / 2) as int))").alias("patch"),
                       fingerprint(leaf_digests(F.col("text"))).alias("next_fingerprint"))
               .dropDuplicates([ROW]))  # shuffled by the key of the join that follows, so once
    return rows.join(patches, ROW).select(F.col(f"{ROW}.id").alias("id"), "text", "patch", "next_fingerprint")


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, whose second half comes from the next document.

    One row per row of ``docs``: id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, and edited_line, the first line that the
    edit changed (null if none). A null text counts as empty.
    """
    pairs = with_next_text(docs, id_col, text_col).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = pairs.withColumn("edited", F.concat(F.expr("substring(text, 1, cast(n_chars - floor(n_chars / 2) as int))"), "patch"))
    hashed = edited.select("id", "n_chars", "next_fingerprint", F.sha2("edited", 256).alias("edited_sha256"),
                           fingerprint(leaf_digests(F.col("text"))).alias("fingerprint"),
                           fingerprint(leaf_digests(F.col("edited"))).alias("edited_fingerprint"))
    own, changed = F.col("fingerprint"), F.col("edited_fingerprint")
    return hashed.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(own, changed).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"),
                         first_changed_line(own, changed).alias("edited_line"))
