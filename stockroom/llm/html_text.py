"""The main text of web pages, by deducing each site's template from its pages.

The tokens of a page are its elements, each within those around it, and its text blocks. Tokens that
occur equally often on every page of a host, page by page, form an equivalence class. A class is part
of the template if it is on most pages and its tokens keep their order there, each class nested in the
gaps of others. The text blocks of the template are boilerplate, also inside an article; what lies in
the slots between is the page's own. Of that, menus, forms and the like go by their names.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names, send_texts
from stockroom.llm.urls import url_parts
from stockroom.session import materialize

# Every alternative that opens something runs to the end of the page if it is never closed, and is
# never tried again behind its start, so that broken pages cost linear time.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|object)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+>?"
    r"|[^<]++|<",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements that hold blocks, and elements that are a block of text; all others run within a text.
HOLDERS = set("html body main article section div header footer nav aside form menu dialog table ul ol dl figure fieldset details blockquote".split())
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li td th tr dt dd pre figcaption caption hr address summary legend".split())
# Elements and names in class, id or role that mark what is not the article. A name must consist of
# such words and words for boxes: a body "with-sidebar" or a section "related-work" holds text of the article.
# Frames and headings are never asides by their marks, but for the articles that readers' comments are put in.
ASIDE = set("nav header footer aside form menu dialog fieldset".split())
FRAMES = set("html body main article h1 h2 h3 h4 h5 h6".split())
BOX = r"(?:(?:slot|container|wrapper|wrap|box|block|area|unit|widget|site|list|inner|[0-9]+)(?:[_-]+|$))*+"
COMMENT_NAME = re.compile(rf"{BOX}(?:(?:user|reader)[_-]+)?(?:comments?|reply|replies)(?:[_-]+|$){BOX}", re.I)
ASIDE_NAME = re.compile(
    rf"{BOX}(?:(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?"
    rf"|header|footer|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|social|related|comments?|reply|replies|login|search)(?:[_-]+|$){BOX})+",
    re.I,
)
SUPPORT = (4, 0.75)  # a template's tokens are on so many different pages of a host, and on this share of them
ORDERLY = 0.9  # and keep to the order of their class on this share of them


class Token(NamedTuple):
    """A place among elements, and the text of a block there; an element's start has no text."""

    place: int
    text: str | None
    inside: bool  # within an article or main element
    aside: bool

    @property
    def key(self) -> int:
        return self.place if self.text is None else hash_text(f"{self.place} {self.text}")


class Holder(NamedTuple):
    tag: str
    place: int
    inside: bool
    aside: bool
    form: bool  # within a form, which doesn't matter if the article is in it too


def hash_text(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def is_aside(tag: str, marks: str) -> bool:
    """Whether an element's name or marks say that it doesn't hold the article."""
    if tag == "article":
        return any(map(COMMENT_NAME.fullmatch, marks.split()))
    return tag in ASIDE or marks != "" and tag not in FRAMES and any(map(ASIDE_NAME.fullmatch, marks.split()))


def tokens(page: str | None) -> Iterator[Token]:
    """The elements and text blocks of a page in order.

    White space in a block becomes one space and character references are decoded. Missing and
    stray end tags are tolerated; scripts, styles, titles, comments and mark-up give no text.
    """
    around = [Holder("", 0, False, False, False)]
    open_tags: Counter[str] = Counter()
    text: list[str] = []
    block, unwanted = "", False  # the block that the text is in, and whether its own marks rule it out

    def ended() -> Iterator[Token]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            _, place, inside, aside, form = around[-1]
            yield Token(hash_text(f"{place}>{block}"), joined, inside, aside or form or unwanted)

    for found in PIECE.finditer(page or ""):
        _, end, tag, attributes = found.groups()
        tag = (tag or "").lower()
        if not tag:
            if found[0][0] != "<" or found[0] == "<":
                text.append(found[0])
            continue
        if tag == "br":
            text.append(" ")
        if tag not in HOLDERS and tag not in BLOCKS:
            continue
        if text:
            yield from ended()
        block, unwanted = "", False
        marks = " ".join(v.strip("\"'") for _, v in ATTRIBUTE.findall(attributes)).lower() if attributes and not end else ""
        if tag in BLOCKS:
            if not end:
                block, unwanted = tag, is_aside(tag, marks)
        elif not end:
            _, place, inside, aside, form = around[-1]
            if tag in ("article", "main") and not inside:
                inside, form = True, False
            aside, form = aside or tag != "form" and is_aside(tag, marks), form or tag == "form"
            # numbers in marks tell pages apart, not places
            place = hash_text(f"{place}>{tag} {re.sub('[0-9]+', '', marks)}")
            around.append(Holder(tag, place, inside, aside, form))
            open_tags[tag] += 1
            yield Token(place, None, inside, aside or form)
        elif open_tags[tag]:
            closed = ""
            while closed != tag:
                closed = around.pop().tag
                open_tags[closed] -= 1
    yield from ended()


def main_text(page: str | None, template: set[int]) -> str:
    """The article's blocks joined by blank lines: those in all article and main elements, or else in
    the whole page, without asides and without the blocks of the site's template.

    An article that mostly consists of blocks of the template is one that the site repeats, and stays whole.
    """
    wanted = [t for t in tokens(page) if t.text is not None and not t.aside]
    article = [t for t in wanted if t.inside]
    own = [t for t in article or wanted if t.key not in template]
    size = lambda found: sum(len(t.text) for t in found)
    if not own or article and 2 * size(own) < size(article):
        own = article or wanted
    return "\n\n".join(t.text for t in own)


def token_counts(page: str | None) -> list[tuple[int, int, int]]:
    """Every token of a page with the number of its occurrences and the place of the first."""
    found: dict[int, list[int]] = {}
    for at, token in enumerate(tokens(page)):
        found.setdefault(token.key, [0, at])[0] += 1
    return [(key, n, at) for key, (n, at) in found.items()]


def strays(page: str | None, classes: dict[int, tuple[int, int]]) -> set[int]:
    """The tokens of a page that break the order of their class or cross another class.

    classes gives each token's class and its place in it. Open rounds of classes lie on a stack: the
    next token of a class closes the rounds begun since, and a round has to begin with its first token.
    """
    stack: list[list[int]] = []
    opened: Counter[int] = Counter()
    wrong = set()
    for token in tokens(page):
        if token.key not in classes:
            continue
        kind, place = classes[token.key]
        while opened[kind]:
            if stack[-1][0] == kind and stack[-1][1] < place:
                break
            opened[stack.pop()[0]] -= 1
        if opened[kind]:
            stack[-1][1] = place
        else:
            if place:
                wrong.add(token.key)
            stack.append([kind, place])
            opened[kind] += 1
    return wrong


def deduce_templates(pages: DataFrame) -> DataFrame:
    """host and template: the tokens of each host's template.

    pages has host and html; pages with the same html count once. A token's occurrences over a host's
    pages are summed up in one hash, so that equal vectors are equal numbers and no host is gathered in
    one place. Only tokens on most pages are kept together per host, no more than a long page has.
    """
    counted = F.pandas_udf(lambda texts: pd.Series(list(map(token_counts, texts))), "array<struct<token:long,n:int,at:int>>")
    page = F.xxhash64("html").alias("page")
    found = pages.select("host", page, counted("html").alias("tokens")).groupBy("host", "page").agg(F.first("tokens").alias("tokens"))
    found = materialize(found)
    sizes = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= SUPPORT[0])
    vectors = found.select("host", "page", F.inline("tokens")).groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("on"), F.min_by("at", "page").alias("at")
    )
    frequent = vectors.join(sizes, "host").where((F.col("on") >= SUPPORT[0]) & (F.col("on") >= SUPPORT[1] * F.col("pages")))
    classes = materialize(
        frequent.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("vector", "at", "token", "on"))).alias("classes"))
    )

    def broken(texts: pd.Series, candidates: pd.Series) -> pd.Series:
        return pd.Series([sorted(strays(t, places_in_classes(c))) for t, c in zip(texts, candidates)])

    crossing = F.pandas_udf(broken, "array<long>")
    parted = pages.join(classes.select("host", F.transform("classes", lambda c: F.struct(c["vector"], c["token"])).alias("c")), "host")
    strayed = parted.select("host", page, F.explode(crossing("html", "c")).alias("token"))
    wrong = strayed.groupBy("host", "token").agg(F.count_distinct("page").alias("wrong"))
    listed = classes.select("host", F.inline("classes")).join(wrong, ["host", "token"], "left")
    orderly = F.coalesce("wrong", F.lit(0)) <= (1 - ORDERLY) * F.col("on")
    return listed.where(orderly).groupBy("host").agg(F.collect_list("token").alias("template"))


def places_in_classes(sorted_tokens: list[dict]) -> dict[int, tuple[int, int]]:
    """Class and place in it of each token, from tokens sorted by class and place."""
    sizes: Counter[int] = Counter()
    places = {}
    for found in sorted_tokens:
        places[found["token"]] = found["vector"], sizes[found["vector"]]
        sizes[found["vector"]] += 1
    return places


def extract_text(pages: DataFrame) -> DataFrame:
    """All pages and their columns, with text: the article, empty if there is none.

    pages needs url and html. Null and empty html give an empty text; pages without a host share
    one template. An existing column text is replaced.
    """
    send_texts(pages.sparkSession)
    kept = keep_names(pages, "text")
    host = url_parts(F.col("url"))[0].alias("host")
    templates = materialize(deduce_templates(pages.select(host, "html")))
    rows = pages.select(F.struct(*kept).alias("page"), host, F.col("html").alias("html"))
    article = F.pandas_udf(
        lambda texts, found: pd.Series([main_text(t, set(r) if r is not None else set()) for t, r in zip(texts, found)]), "string"
    )
    return rows.join(templates, "host", "left").select("page.*", article("html", "template").alias("text"))
