"""Page text and archive headlines against brute-force Python versions and hand-made pages."""

import datetime as dt
import html
import re
from html.parser import HTMLParser

from marketmood.functions.text import unescape_entities
from marketmood.operators import pages
from marketmood.operators.html_tree import archive_headlines
from marketmood.plans import pages as page_jobs
from marketmood.sources.tables import read_table


class _Visible(HTMLParser):
    """Brute force: walk the page with the standard parser, a line break at every tag."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
        self.out.append("\n")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
        self.out.append("\n")

    def handle_startendtag(self, tag, attrs):
        self.out.append("\n")

    def handle_decl(self, decl):
        self.out.append("\n")

    def handle_data(self, data):
        if not self.hidden:
            self.out.append(data)

    def handle_entityref(self, name):
        if not self.hidden:
            self.out.append(" " if name == "nbsp" else html.unescape(f"&{name};"))

    def handle_charref(self, name):
        if not self.hidden:
            self.out.append(html.unescape(f"&#{name};"))


def visible_lines(body):
    p = _Visible()
    p.feed(body)
    p.close()
    lines = [re.sub(r"^[ \t]+|[ \t]+$", "", s) for s in re.split(r"\r\n|\r|\n", "".join(p.out))]
    return [s for s in lines if s]


def test_page_text_matches_brute_force(spark, sf_dir):
    got = {}
    for r in page_jobs.page_text(spark, sf_dir).collect():
        got.setdefault(r.page_id, []).append((r.pos, r.text))
    raw = read_table(spark, sf_dir, "front_pages").collect()
    want = {}
    for r in raw:
        if r.status == 200 and r.html:
            want[r.page_id] = visible_lines(r.html)
    assert set(got) == set(want)
    for pid, rows in got.items():
        assert [t for _, t in sorted(rows)] == want[pid], pid
        assert [p for p, _ in sorted(rows)] == list(range(1, len(rows) + 1))


def test_failed_fetches_give_no_rows(spark):
    # Made-up pages for the test: a failed fetch, an empty body and one small page.
    df = spark.createDataFrame(
        [(1, "a", "u", dt.datetime(2020, 1, 1, 10), 503, None),
         (2, "a", "u", dt.datetime(2020, 1, 1, 11), 200, ""),
         (3, "a", "u", dt.datetime(2020, 1, 1, 12), 200, "<p>Hola&nbsp;y&aacute;<!-- x --><script>var a='<p>no</p>';</script>\n  dos \t</p>")],
        "page_id long, origin string, url string, fetched_at timestamp, status int, html string",
    )
    rows = pages.page_text(df).orderBy("pos").collect()
    assert [(r.page_id, r.pos, r.text) for r in rows] == [(3, 1, "Hola yá"), (3, 2, "dos")]
    counts = pages.failed_fetches(df).first()
    assert counts.skipped_pages == 2


# A made-up archive page in the stored layout: the lead headline spans lines and holds a
# control character, the grid has unclosed tags and a commented-out headline.
PAGE = """<html><body><nav><ul><li>Uno<li>Dos</ul></nav>
<section class="apertura"><article><div><h2>Primera l&iacute;nea
\t  segunda\x07</h2></div></article></section>
<section id="principales"><div><article><h2><a>Uno</a></h2></article>
<article><div><h2><a> Dos </a></h2><p>texto</div></article></div></section>
<section id="rejilla"><div class="columna"></div><div class="columna"></div>
<div class="columna"><article><h2><a>C3A1</a></h2><p>sin cerrar</article><article><h2>sin enlace</h2></article><article><h2><a>C3A3</a></h2></article></div>
<div class="columna"><article><h2><a>C4A1</a></h2></article><article><h2><a>C4A2</a></h2></article></div></section>
<!-- <h2>Retirado</h2> --></body></html>"""


def test_archive_headlines_rules():
    assert archive_headlines(PAGE) == ["Primera línea segunda", "Dos", "C3A1", "C4A1", "C4A2", "C3A3"]


def test_missing_required_headline_drops_edition():
    broken = PAGE.replace("<article><div><h2><a> Dos </a></h2><p>texto</div></article>", "")
    assert archive_headlines(broken) == []


def test_distinct_headlines_keep_first_repeat(spark):
    rows = [
        (1, "s", dt.date(2020, 1, 1), "m", 1, "A"), (1, "s", dt.date(2020, 1, 1), "m", 2, "B"),
        (2, "s", dt.date(2020, 1, 1), "t", 1, "B"), (2, "s", dt.date(2020, 1, 1), "t", 2, "C"),
        (3, "s", dt.date(2020, 1, 2), "m", 1, "A"),
    ]
    df = spark.createDataFrame(rows, "page_id long, origin string, date date, edition string, pos int, text string")
    got = [tuple(r) for r in pages.distinct_headlines(df).orderBy("date", "pos").collect()]
    assert got == [
        ("s", dt.date(2020, 1, 1), 1, "m", "A"), ("s", dt.date(2020, 1, 1), 2, "m", "B"),
        ("s", dt.date(2020, 1, 1), 3, "t", "C"), ("s", dt.date(2020, 1, 2), 1, "m", "A"),
    ]


def test_manifest_counts_days_and_editions(spark, sf_dir):
    archive = read_table(spark, sf_dir, "archive_pages")
    m = pages.archive_manifest(archive, ["x"], "2020-01-01", "2020-05-01")
    assert m.count() == 366
    assert pages.archive_manifest(archive, ["x"], "2020-05-02", "2020-05-01").count() == 0


def test_only_character_references_leave_the_jvm(spark):
    # Made-up text for the test: odd, unfinished and nested references.
    texts = ["a&amp;b &lt", "&&nbsp;&#160;x", "&notit;&#x41&#10;", "&amp;lt; & ; &#;", "&" + "a" * 40, "sin nada", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    decoded = df.select("i", unescape_entities("text").alias("text"))
    blank = lambda t: t.replace("&nbsp;", " ").replace("&#160;", " ")
    assert [r.text for r in decoded.orderBy("i").collect()] == [None if t is None else html.unescape(blank(t)) for t in texts]
    assert re.search(r"_unescape_batch\(.*regexp_extract_all", decoded._jdf.queryExecution().optimizedPlan().toString())


def test_front_page_corpus_keeps_pages_out_of_python(spark):
    # Made-up pages for the test: two fetches of a day, of which the later one counts.
    df = spark.createDataFrame(
        [(1, "a", dt.datetime(2020, 1, 1, 10), 200, "<p>Uno</p>"), (2, "a", dt.datetime(2020, 1, 1, 11), 200, "<p>Dos &amp; tres</p>")],
        "page_id long, origin string, fetched_at timestamp, status int, html string",
    )
    lines = pages.front_page_corpus(df)
    assert [(r.origin, r.pos, r.text) for r in lines.collect()] == [("a", 1, "Dos & tres")]
    assert re.search(r"_unescape_batch\(.*regexp_extract_all", lines._jdf.queryExecution().optimizedPlan().toString())


def test_repeated_references_reach_python_once(spark):
    # A made-up text for the test.
    df = spark.createDataFrame([("&amp;&eacute; " * 500,)], "text string")
    decoded = df.select(unescape_entities("text").alias("text"))
    assert decoded.first().text == "&\u00e9 " * 500
    assert re.search(r"_unescape_batch\(.*array_distinct\(regexp_extract_all", decoded._jdf.queryExecution().optimizedPlan().toString())
