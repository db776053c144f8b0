from __future__ import annotations

import pytest

import corpus_pipeline
from skyframe.llm import pages
from skyframe.llm.pages import extract_text, main_text

PAGE = """<!doctype html><html><head><title>No</title><style>p > a {}</style></head><body class="has-sidebar">
<header>Site</header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><header><h1>A &amp; B</h1></header><p>One
  two&nbsp;<b>three</b>.<p>Four<br>five <script>var x = "</p>";</script>six.<div class=ad>Buy</div>
<ul><li>first<li>second</ul><form><input>Mail</form>
<section id="comments"><p>Reader says</p></section></article><aside>Other</aside><footer>&copy;</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE, set()) == "A & B\n\nOne two three.\n\nFour five six.\n\nfirst\n\nsecond"


@pytest.mark.parametrize("html,text", [(None, ""), ("", ""), ("plain &lt;text&gt;", "plain <text>"), ("<p>a<p>b</div></p>c", "a\n\nb\n\nc"),
                                       ("<div title=\"a>b\">x</div><!-- no", "x"), ("<p a='>x</p>y", "x\n\ny"), ("<" * 3000, "<" * 3000),
                                       ("<div>" * 3000 + "deep", "deep")])
def test_odd_markup(html, text):
    assert main_text(html, set()) == text


def test_recurring_boxes_are_site_templates(spark):
    rows = [(i, f"https://{host}/p{i}", f"<div>Welcome to {host}<p>Call us</div><div><p>Story {i} of its own</div>" + "<p>shared line</p>")
            for host in ("a.example", "b.example") for i in range(20)]
    rows += [(90, None, None), (91, "not a url", "<p>alone</p>"), (91, "not a url", "<p>alone</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as template", "3 as page")
    got = {(r["page_id"], r["url"]): r["text"] for r in extract_text(pages).collect()}
    assert got[3, "https://a.example/p3"] == "Story 3 of its own\n\nshared line"
    assert got[90, None] == "" and got[91, "not a url"] == "alone"
    assert extract_text(pages).count() == len(rows) and extract_text(pages.limit(0)).count() == 0


def test_box_of_one_section_on_a_large_site(spark):
    rows = [(i, f"https://a.example/p{i}", f"<div><p>Story {i}</div>" + "<div>Section news</div>" * (i < 20)) for i in range(300)]
    texts = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Story {i}" for i in range(300)}


@pytest.mark.parametrize("html,text", [
    ('<div class="layout has-sidebar"><article><p>Story</article></div>', "Story"),
    ('<article><h1>A</h1><section id="social-history"><p>B</section><h2 id="related-work">C</h2><section id="search"><p>D</section></article>', "A\n\nB\n\nC\n\nD"),
    ('<div class="sidebar"><article><p>Story</article></div><p>Other', "Story"),
    ('<article><p>Story</article><div class="related"><article><p>Teaser</article></div><aside><article>No</article></aside>', "Story"),
    ('<article><p>Story<div class="site-footer">No</div><div class="cookie-notice">No</div><div class="share-links">No</div></article>', "Story")])
def test_names_of_wrappers_and_sections(html, text):
    assert main_text(html, set()) == text


def test_article_published_on_many_pages(spark):
    rows = [(i, f"https://a.example/p{i}", f"<title>{i}</title><article><h1>Agency {i}</h1><div class='entry'><p>The same story</div></article>") for i in range(6)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {f"Agency {i}\n\nThe same story" for i in range(6)}


@pytest.mark.parametrize("start,stop", [("<article>", "</article>"), ("<div class='story'>", "</div>")])
def test_template_with_changing_words_without_any_names(spark, start, stop):
    def page(i):
        links = "".join(f"<li><a href='/{i + k}'>Topic {i * k}</a></li>" for k in range(2 + i % 3))
        return (f"<body><nav><ul>{links}</ul></nav><div class='x{i}'>Buy {i} now</div>{start}<h1>Story {i}</h1>"
                f"<p>It is told at some length, {i} times over, so that it is most of the page.</p>" + f"<p>More {i}</p>" * (i % 4) + f"{stop}<footer>Seen {i} times</footer></body>")

    rows = [(i, f"https://a.example/p{i}", page(i)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages, names=False).collect()}
    assert got == {i: "\n\n".join([f"Story {i}", f"It is told at some length, {i} times over, so that it is most of the page."] + [f"More {i}"] * (i % 4)) for i in range(12)}


def test_quality_stage_leaves_repeated_rows(spark, odd_docs, odd_rows, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.good_documents(spark, odd_docs, str(tmp_path)).count() == len(odd_rows)


def test_stages_pass_any_column_through(spark, odd_docs, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd_docs.selectExpr("*", "doc_id * 2 as copies", "'x' as copy", "doc_id as _row", "-1 as doc", "n_chars as col", "2 as _hash")
    known = {str(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "test-stage")
        assert 0 < docs.count() and known.issuperset(map(str, docs.collect()))


def test_stages_keep_the_columns(spark, odd_docs, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = corpus_pipeline.saved(out, "test-stage")
    assert 0 < docs.count()
    assert corpus_pipeline.run(spark, folder).count() >= docs.select("doc_id", "text").distinct().count()
    odd_docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


def test_only_the_article_of_a_page_is_moved():
    """Made-up pages: an article needs no menu or box beside it, a page without one keeps all until its template is known."""
    menu = "<div class='x'><p>Home</p><p>News</p></div>"
    blocks, boxes = pages.settled(*pages.read_page(f"{menu}<div><article><p>One</p><p>Two</p></article></div>"))
    assert [b.text for b in blocks] == ["One", "Two"] and not boxes
    whole = pages.read_page(f"{menu}<div><p>One</p></div>")
    assert pages.settled(*whole) == whole
