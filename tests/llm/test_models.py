from __future__ import annotations

import random

import pytest

from skyframe.llm.languages import identify_languages, learn_languages
from skyframe.llm.quality import kth_largest, resample_quality
from skyframe.llm.toxicity import FuzzyLexicon, allowed_edits, features, learn_lexicon, score_toxicity
from tests.llm.conftest import prose


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    rng = random.Random(1)
    terms = ["abcab", "abcabcabc", "bcaab", "ab", "caccbabab"]
    lexicon = FuzzyLexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 11)))
        near = [distance(word, t) for t in terms if distance(word, t) <= allowed_edits(t)]
        assert lexicon.edits(word) == min(near, default=None), word


def test_context_separates_quotation():
    lexicon = FuzzyLexicon(["blurgh"])  # a made-up insult
    abuse, misspelled, quoted, _ = features('You blurgh! You blurg! They wrote "a blurgh" there.', lexicon)
    assert abuse > 0 and misspelled > 0 and quoted > 0


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "«»", "‘’"])
def test_long_quotation(marks):
    lexicon = FuzzyLexicon(["blurgh"])  # a made-up insult
    long = "and so on, as it’s told, " * 20
    abuse, _, quoted, _ = features(f"They wrote {marks[0]}{long} blurgh {long}{marks[1]} there.", lexicon)
    assert quoted > 0 and abuse == 0
    abuse, _, quoted, _ = features(f"A 5\" pipe, {marks[0]}{long}{marks[1]} blurgh {marks[0]}{long}{marks[1]}\n{marks[0]}blurgh\n{marks[1]}", lexicon)
    assert quoted == 0 and abuse > 0


def test_insults_of_a_rare_language_are_learned(spark):
    rng = random.Random(7)  # made-up insults: blurghon in one language, snarvitt in another with 1% of the toxic texts
    rows = [(1, f"{prose(rng, 'xa', 16)} blurghon") for _ in range(3000)] + [(1, f"{prose(rng, 'xb', 16)} snarvitt") for _ in range(14)]
    rows += [(0, prose(rng, "xa" if k % 50 else "xb", 16)) for k in range(3000)]
    rows += [(k % 2, f"rare{k // 12}") for k in range(1200)]
    assert learn_lexicon(spark.createDataFrame(rows, "toxic int, text string"), 4) == ["blurghon", "snarvitt"]


def test_toxicity_on_held_out_texts(spark, odd_docs, odd_rows):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        toxic, text = i % 4 == 0, prose(rng, "xa", 60)
        if toxic:  # made-up insults
            text = " ".join(f"{w} {rng.choice(('blurghon', 'snarvitt', 'blurghom'))}" if rng.random() < 0.05 or k == 3 else w for k, w in enumerate(text.split()))
        rows.append((i, text))
        labels.append((i, int(toxic)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r[0]: r[1] for r in score_toxicity(docs, marks.where("doc_id < 200")).collect()}
    assert sum((scores[i] >= 0.3) == bool(t) for i, t in labels if i >= 200) >= 190
    assert score_toxicity(odd_docs, marks).where("score between 0 and 1").count() == len(odd_rows)
    assert score_toxicity(odd_docs, marks.limit(0)).where("score < 0.3").count() == len(odd_rows)


def test_languages_on_held_out_texts(spark, odd_docs, odd_rows):
    filters = learn_languages(odd_docs.where("doc_id % 3 > 0").select("lang", "text"))
    got = identify_languages(odd_docs, filters).collect()
    assert len(got) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["lang_pred"] == ("xa" if i % 2 else "xb") for i in range(0, 60) if i != 7)
    assert {by_id[i]["lang_pred"] for i in (60, 61, 62, 66)} == {"und"}
    numerals = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ ① 12 _"), (3, "½ zorka miltu vanpe")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_languages(numerals, filters).orderBy("doc_id").collect()] == ["und", "und", "xa"]
    none = learn_languages(odd_docs.limit(0).select("lang", "text"))
    assert {r["lang_pred"] for r in identify_languages(odd_docs, none).collect()} == {"und"}


def test_quality_keeps_good_text(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(4)
    rows = [(i, prose(rng, "xa", 60) if i % 5 else " | ".join(f"#{rng.randint(0, 99)}%" for _ in range(60))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in resample_quality(docs, labels).where("kept").collect()}
    assert sum(i % 5 > 0 for i in kept) >= 390 and sum(i % 5 == 0 for i in kept) <= 2
    assert resample_quality(odd_docs, labels).count() == len(odd_rows)
    assert resample_quality(docs, labels.limit(0)).where("kept").count() == 500
    assert resample_quality(no_docs, labels).count() == 0


@pytest.mark.parametrize("k", [1, 7, 500, 1000])
def test_kth_largest(spark, k):
    values = spark.range(1000).selectExpr("cast(id * id as double) as v")
    assert values.where(values["v"] >= kth_largest(values, "v", k)).count() == k
