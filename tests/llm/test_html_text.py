"""Articles out of pages built for the test, with what surrounds them."""

import time

import pytest

from stockroom.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>note</p> --><div class="ad box">Buy {n}</div>
<div class="x1">Written by the same people every day</div><article><h1>Title&nbsp;{n} &amp; more</h1><p><b>First   line<br>{n}
<p>Second &lt;i&gt; 2 < 3<p>Every page has this<div class="comments"><p>reader {n}</div></article>
<form><p>Mail?</p></form><aside>more</aside><footer>&copy; us</footer>"""


def test_articles(spark):
    rows = [(n, "http://a.org/" + str(n), PAGE.format(n=n), "old") for n in range(6)]
    rows += [(10, "http://b.org/", "<body><div class='x1'>plain page<p>two", ""), (11, None, None, ""), (12, "x", "", ""), (13, "http://c.org", "<" * 5000 + "a" * 5000, "")]
    rows += [(14, "http://d.org", "<div>" * 3000 + "deep" + "</div>" * 3000, ""), (15, "http://e.org", "<p a='" + "x" * 90000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    for n in range(6):
        assert got[n] == f"Title {n} & more\n\nFirst line {n}\n\nSecond <i> 2 < 3\n\nEvery page has this"
    assert (got[10], got[11], got[12], got[14]) == ("plain page\n\ntwo", "", "", "deep")
    assert len(got) == len(rows) and html_text.extract_text(pages.limit(0)).count() == 0


def test_repeated_slots_are_left_out_without_an_article_element(spark):
    page = "<body><div class='x1'>The same words</div><div class='x2'>Own words {n}</div>"
    pages = spark.createDataFrame([(n, "http://a.org/", page.format(n=n)) for n in range(4)], "page_id long, url string, html string")
    assert {r["text"] for r in html_text.extract_text(pages).collect()} == {f"Own words {n}" for n in range(4)}


@pytest.mark.parametrize("page", [
    "<body class='single-post with-sidebar'><article><p>One<p>Two</article>",
    "<body class='nav-open'><main class='search'><p>One<p>Two</main><div class='sidebar'>more</div>",
    "<article><section id='related-work'><p>One</section><section id='search-methods'><p>Two</section></article>",
    "<article class='part first'><p>One</article><div class='ad'>Buy</div><article class='part'><p>Two</article><p>more",
    "<form id='page'><nav>Home</nav><article><p>One<p>Two<form>Mail?</form></article></form>",
    "<article><p>One<div class='box cookie-banner'>Agree</div><p>Two<div id='comments'>reader</div></article>",
    "<article><p>One<p class='advert'>Buy<p>Two<article class='comment'><p>reader</article></article><article id='comment-7'>reader</article>",
    "<article><p>One<div class='ad-slot'>Buy</div><div class='ad-container'><p>Buy</div><p>Two<div class='site-notice'>Hear</div></article>",
    "<article><h1 class='header'>One</h1><p title=\"it's > that\" don't>Two</p></article>",
])
def test_only_asides_are_dropped_from_articles(page):
    assert html_text.main_text(page, set()) == "One\n\nTwo"


OWN = "Words that only page {n} has, and enough of them to fill a line or two of its text, as the {n} pages do"


def texts_of(spark, pages):
    rows = [(n, "http://a.org/" + str(n), page) for n, page in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r["page_id"]: r["text"] for r in got}


def test_the_template_is_cut_out_of_articles(spark):
    page = "<body><article id='post-{n}'><h1>Number {n}</h1>{more}<p>" + OWN + "<div class='x7'>Buy our fine hats</div><p>Last {n}</article>"
    pages = [page.format(n=n, more="<p>more" * (n % 3)) for n in range(8)] + ["<article><p>Buy our fine hats</article>"]
    got = texts_of(spark, pages + pages[:1] * 5)
    for n in range(8):
        assert got[n] == "\n\n".join([f"Number {n}", *["more"] * (n % 3), OWN.format(n=n), f"Last {n}"])
    assert got[8] == "Buy our fine hats" and got[9] == got[13] == got[0]


def test_articles_stored_many_times_stay_whole(spark):
    copies = ["<article><p>A passage that is stored again and again, on one page after the other</article><i>" + str(n) for n in range(6)]
    assert set(texts_of(spark, copies).values()) == {"A passage that is stored again and again, on one page after the other"}


def test_classes_have_to_keep_their_order():
    def wrong(page, *names):
        keys = [t.key for t in html_text.tokens(page) if t.text]
        by_text = dict(zip([t.text for t in html_text.tokens(page) if t.text], keys))
        classes = {by_text[c]: (kind, place) for kind, name in enumerate(names) for place, c in enumerate(name)}
        return {t for t, k in by_text.items() if k in html_text.strays(page, classes)}

    assert wrong("<p>a<p>x<p>y<p>x<p>y<p>b", "ab", "xy") == set()
    assert wrong("<p>a<p>x<p>y<p>b", "ab", "xy") == set()
    assert wrong("<p>a<p>x<p>b<p>y", "ab", "xy") == {"y"}
    assert wrong("<p>b<p>a", "ab") == {"b"}


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<script ", "<p a='", "<!--", "<title>", "</div ", "<div><p>x</p></ul>", '<b c="d>'])
def test_broken_pages_take_linear_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_text.main_text(page, set())
    assert time.process_time() - start < 5
