"""Text jobs against their reference SQL, and the approximate distinct count's bound."""

from __future__ import annotations

import pytest

from skyframe.plans import text as p
from tests.compare import assert_same, duck

CASES = [
    (p.line_count, p.LINE_COUNT_SQL),
    (p.lines_containing, p.LINES_CONTAINING_SQL),
    (p.lab_line_counts_ab, p.LAB_LINE_COUNTS_AB_SQL),
    (p.per_doc_substring_counts, p.PER_DOC_SUBSTRING_COUNTS_SQL),
    (p.per_doc_line_stats, p.PER_DOC_LINE_STATS_SQL),
    (p.repeated_lines, p.REPEATED_LINES_SQL),
    (p.word_count, p.WORD_COUNT_SQL),
    (p.top_words, p.TOP_WORDS_SQL),
    (p.word_document_frequency, p.WORD_DOCUMENT_FREQUENCY_SQL),
    (p.line_inverted_index, p.LINE_INVERTED_INDEX_SQL),
    (p.word_bigrams, p.WORD_BIGRAMS_SQL),
    (p.normalized_word_count, p.NORMALIZED_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=0.0)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_words_within_three_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = len(duck(folder, p.WORD_COUNT_SQL))
    est = p.approx_distinct_words(spark, folder).first()["n_words_est"]
    assert abs(est - exact) <= 0.03 * exact
