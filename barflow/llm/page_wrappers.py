"""Main text of web pages, by wrappers that are inferred from the pages of each host.

A wrapper is a regular expression without alternatives over a host's page markup. It
begins as the structure of one page and is aligned with page after page: elements that
follow each other under one name become a repeated group, elements that only some pages
have become optional, and text becomes a slot. A slot knows whether its text was ever
different. Wrappers of the same host align with each other in the same way, so each task
folds its own pages first.

Each page is then matched with the wrapper of its host. The wrapper says where the host
keeps its articles (in its article or main elements, or else in the innermost element with
all text outside menus, adverts and the like), and which slots hold the same text on all
pages. Such text belongs to the site, not to an article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import ensure_checkpoint_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)"
    r"(?P<more>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S)
KIND = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is no text of the page, and where each ends. Tags within them don't count.
UNREAD = {x: re.compile(rf"</{x}(?![^\s/>])[^>]*>", re.I) for x in (
    "script", "style", "title", "noscript", "template", "svg", "iframe", "object", "canvas", "math")}
#: The end of a tag that closes its own element; a slash may also end a value without quotes.
SELF_CLOSING = re.compile(r"[\"']/\s*\Z|(?:\A|\s)[^\s=\"']*/\s*\Z")
#: Elements that stand inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold an article.
AROUND = {"nav", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
#: Words in the class, id or role of elements that surround an article. Some sites also give such names, or a form, to
#: an element that holds the whole page.
AROUND_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|masthead|"
    r"site-?header|page-?header|comments?|commentlist|respond|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|share|sharing|social|related|recommended|widget|pagination|pager|login|search|contentinfo|complementary|"
    r"navigation)(?![a-z])", re.I)
ARTICLE = re.compile(r"(?:article|main)(?![a-z-])")
NEVER, SELDOM = 2, 1  # how an element's name speaks against an article in it
#: Text that is the same on this many different pages of a host belongs to the site. Pages with the same longest block
#: count once, as copies of an article share all of their text.
SITE_PAGES = 5
#: Longer lists of elements become a repeated group of optional elements, one of each name.
MOST_INNER = 64
#: Deeper elements count as part of the one at this depth. Their text stays.
MOST_DEPTH = 100
#: What the finished wrapper says of an element: articles stand in it; its name doesn't count; its text is the site's.
PLACE, FREE, SITE = 1, 2, 4
#: Groups in which partial wrappers of a host are aligned before they all meet.
FOLDS = 32
#: Wrappers of all hosts together are broadcast up to this size.
MOST_BROADCAST_BYTES = 8 << 20
VARIES = -1


class Element:
    """An element of a page, or the part of a wrapper that stands for such elements."""

    __slots__ = ("name", "around", "times", "chars", "text", "pages", "any_order", "inner", "marks", "parent", "into")

    def __init__(self, name: str = "", around: int = 0, parent: Element | None = None):
        self.name, self.around, self.parent = name, around, parent
        self.times = ""  # how often it stands there: '' once, '?', '+' or '*'
        self.chars = 0
        self.text: int | None = None  # hash of the text that its slot always held, or VARIES
        self.pages: list[int] = []  # up to SITE_PAGES different pages with that text
        self.any_order = False
        self.inner: list[Element] = []
        self.marks = 0
        self.into: Element | None = None  # the part that stands for this one since they were aligned

    def stands_for(self) -> Element:
        part = self
        while part.into is not None:
            part = part.into
        return part


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


def words_of_kind(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in KIND.findall(attributes)) if attributes else ""


class Page:
    """A page as elements in page order, and its blocks of text: (element, is it an advert or the like, text)."""

    def __init__(self, html: str):
        self.blocks: list[tuple[Element, bool, str]] = []
        self.elements = [Element()]
        stack: list[tuple[str, Element, bool]] = [("", self.elements[0], False)]
        text: list[str] = []

        def settle() -> None:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                self.blocks.append((*stack[-1][1:], block))

        at, open_ended = 0, set()
        advert: list = []  # an open advert or notice within a line: its tag, where its text begins, and how often it is open
        while found := MARKUP.search(html, at):
            name = (found["name"] or "").lower()
            text.append(html[at:found.start()])
            at = found.end()
            if not name or name == "head":  # a head may lack its end, and holds no text but in elements that aren't read
                continue
            if name in UNREAD:
                if not found["end"] and name not in open_ended and not SELF_CLOSING.search(found["more"]):
                    if closing := UNREAD[name].search(html, at):
                        at = closing.end()
                    elif name in ("script", "style"):
                        at = len(html)
                    else:
                        open_ended.add(name)  # without an end it can't be told from the page
                continue
            kinds = "" if found["end"] else words_of_kind(found["more"])
            if name in INLINE:
                if name == "br":
                    text.append(" ")
                if advert:
                    if name == advert[0]:
                        advert[2] += -1 if found["end"] else 1
                        if not advert[2]:
                            del text[advert[1]:]
                            advert = []
                    continue
                if not found["end"] and name not in VOID and AROUND_WORDS.search(kinds):
                    advert = [name, len(text), 1]
                name = "inline " + name
                if not found["end"] or all(x[0] != name for x in stack):
                    continue
            elif advert:  # it holds blocks, or its block ends
                del text[advert[1]:]
                settle()
                if not found["end"]:
                    one = Element(advert[0], SELDOM, stack[-1][1])
                    one.parent.inner.append(one)
                    self.elements.append(one)
                    stack.append(("inline " + advert[0], one, True))
                advert = []
            settle()
            if found["end"]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
                continue
            if name in VOID:
                continue
            implied = {"p": "p", "li": "li", "td": "td", "th": "td", "tr": "tr", "dd": "dd", "dt": "dd", "option": "option"}.get(name)
            if stack[-1][0] == "p" or implied and stack[-1][0] == implied:
                stack.pop()  # a new block ends an open paragraph, and an item ends the one before
            around = 0
            if name in AROUND:
                around = NEVER
            elif name == "form" or name == "header" and not any(ARTICLE.match(x[0]) for x in stack) or (
                    name not in ("body", "html", "article", "main") and AROUND_WORDS.search(kinds)):
                around = SELDOM
            _, outer, left_out = stack[-1]
            if len(stack) > MOST_DEPTH:
                stack.append((name, outer, left_out or around > 0))
                continue
            key = ".".join([name, *sorted(set(re.findall(r"[A-Za-z][A-Za-z_-]*", kinds)))[:3]])
            one = Element(key, around, outer)
            outer.inner.append(one)
            self.elements.append(one)
            stack.append((name, one, False))
        text.append(html[at:])
        if advert:
            del text[advert[1]:]
        settle()

    def structure(self) -> Element:
        """The page as a wrapper that fits this page."""
        page = text_hash(max((x[2] for x in self.blocks), key=len, default=""))
        for one, _, text in self.blocks:
            one.chars += len(text)
            known = text_hash(text)
            one.text, one.pages = (known, [page]) if one.text in (None, known) else (VARIES, [])
        for one in reversed(self.elements):  # inner elements come after the one that holds them
            fold(one)
        return self.elements[0]


def joined_times(a: str, b: str) -> str:
    optional, repeated = "?" in a + b or "*" in a + b, "+" in a + b or "*" in a + b
    return "*" if optional and repeated else "?" if optional else "+" if repeated else ""


def fold(part: Element) -> None:
    """Turns runs of equal inner elements, of one name or of up to three in turn, into repeated groups."""
    inner: list[Element] = []
    for one in part.inner:
        inner.append(one)
        for width in (1, 2, 3):
            before, last = inner[-2 * width:-width], inner[-width:]
            if len(before) == width and all(a.name == b.name for a, b in zip(before, last)):
                for a, b in zip(before, last):
                    align(a, b)
                    a.times = joined_times(a.times, "+")
                del inner[-width:]
                break
    part.inner = inner
    if part.any_order or len(inner) > MOST_INNER:
        gather(part)


def gather(part: Element) -> None:
    """Turns the inner elements into one repeated group of optional elements, by name or else by tag."""
    part.any_order = True
    for by_tag in (False, True):
        names: dict[str, Element] = {}
        for one in part.inner:
            if by_tag:
                one.name = one.name.partition(".")[0]
            if one.name in names:
                align(names[one.name], one)
            else:
                names[one.name] = one
            names[one.name].times = "*"
        part.inner = [*names.values()]
        if len(names) <= MOST_INNER:
            break


def matches(one: list[Element], two: list[Element]) -> Iterator[tuple[Element | None, Element | None]]:
    """Both lists in order, with as many elements of equal names as possible in pairs."""
    longest = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i in range(len(one) - 1, -1, -1):
        for j in range(len(two) - 1, -1, -1):
            longest[i][j] = (1 + longest[i + 1][j + 1] if one[i].name == two[j].name
                             else max(longest[i + 1][j], longest[i][j + 1]))
    i = j = 0
    while i < len(one) or j < len(two):
        if i < len(one) and j < len(two) and one[i].name == two[j].name:
            yield one[i], two[j]
            i, j = i + 1, j + 1
        elif j == len(two) or i < len(one) and longest[i + 1][j] >= longest[i][j + 1]:
            yield one[i], None
            i += 1
        else:
            yield None, two[j]
            j += 1


def align(a: Element, b: Element) -> None:
    """Widens ``a`` to fit what either fits: inner elements that only one has become optional."""
    b.into = a
    a.times = joined_times(a.times, b.times)
    a.chars += b.chars
    a.around = max(a.around, b.around)
    if a.text is None:
        a.text, a.pages = b.text, b.pages
    elif b.text is not None:
        a.text, a.pages = (a.text, sorted({*a.pages, *b.pages})[:SITE_PAGES]) if a.text == b.text else (VARIES, [])
    if a.any_order or b.any_order:
        a.inner = a.inner + b.inner
        gather(a)
    elif a.inner or b.inner:
        size, inner = max(len(a.inner), len(b.inner)), []
        for x, y in matches(a.inner, b.inner):
            if x and y:
                align(x, y)
            else:
                (x or y).times = joined_times((x or y).times, "?")
            inner.append(x or y)
        a.inner = inner
        if len(inner) > size:
            fold(a)


def written(part: Element) -> str:
    """The wrapper as a regular expression over elements; # is a slot for text."""
    inner = " ".join([*["#"][:bool(part.chars)], *map(written, part.inner)])
    if part.any_order:
        inner = f"({inner})*"
    return f"{part.name}({inner}){part.times}" if inner else part.name + part.times


def mark_articles(wrapper: Element) -> None:
    """Marks the parts that hold a host's articles, and those whose text is the site's."""
    def left_out(part: Element) -> bool:
        return part.around == NEVER or part.around == SELDOM and not part.marks & FREE

    def text(part: Element, out=left_out) -> int:
        return 0 if out(part) else part.chars + sum(text(x, out) for x in part.inner)

    def never(part: Element) -> bool:
        return part.around == NEVER

    def named(part: Element, out, path: tuple[Element, ...] = ()) -> Iterator[tuple[Element, ...]]:
        for x in part.inner:
            if not out(x):
                if ARTICLE.match(x.name) and text(x):
                    yield *path, x
                else:
                    yield from named(x, out, (*path, x))

    def free_holder(part: Element, whole: int) -> None:
        for x in part.inner:
            if 10 * text(x, never) >= 9 * whole:
                if x.around == SELDOM and any(y.name.partition(".")[0] == "p" for y in parts_of(x)):
                    x.marks |= FREE
                free_holder(x, whole)

    articles = [*named(wrapper, left_out)]
    if not articles and (hidden := [*named(wrapper, never)]):
        for x in max(hidden, key=lambda path: text(path[-1])):
            x.marks |= FREE
        articles = [*named(wrapper, left_out)]
    if articles:
        for path in articles:
            path[-1].marks |= PLACE
    else:
        if whole := text(wrapper, never):
            free_holder(wrapper, whole)
        part, whole = wrapper, text(wrapper)
        while part.inner:  # the innermost element with all of the text, but no single paragraph
            best = max(part.inner, key=text)
            if not best.inner or text(best) < whole:
                break
            part = best
        part.marks |= PLACE
    for part in parts_of(wrapper):
        if part.text not in (None, VARIES) and len(part.pages) >= SITE_PAGES:
            part.marks |= SITE


def parts_of(part: Element) -> Iterator[Element]:
    stack = [part]
    while stack:
        part = stack.pop()
        yield part
        stack.extend(part.inner)


def to_json(wrapper: Element) -> str:
    def listed(x: Element) -> list:
        return [x.name, x.around, x.times, x.chars, x.text, x.pages, x.any_order, [*map(listed, x.inner)], x.marks]
    return json.dumps(listed(wrapper), separators=(",", ":"))


def marks_to_json(wrapper: Element) -> str:
    """Only what extraction needs: parts without any mark in them are written without their inner parts."""
    def listed(x: Element) -> tuple[list, bool]:
        inner = [*map(listed, x.inner)]
        marked = any(y[1] for y in inner)
        return [x.name, 0, "", 0, None, [], x.any_order, [y[0] for y in inner] if marked else [], x.marks], marked or x.marks > 0
    return json.dumps(listed(wrapper)[0], separators=(",", ":"))


def from_json(wrapper: str) -> Element:
    def read(values: list) -> Element:
        part = Element(values[0], values[1])
        part.times, part.chars, part.text, part.pages, part.any_order, inner, part.marks = values[2:]
        part.inner = [*map(read, inner)]
        return part
    return read(json.loads(wrapper))


def match_page(wrapper: Element, page: Element) -> None:
    """Lets the parts of the wrapper stand for the elements of a page; the wrapper stays as it is."""
    stack = [(wrapper, page)]
    while stack:
        part, one = stack.pop()
        one.into = part
        if part.any_order or one.any_order:
            names = {x.name: x for x in part.inner}
            pairs = [(names.get(y.name) or names.get(y.name.partition(".")[0]), y) for y in one.inner]
        else:
            pairs = matches(part.inner, one.inner) if part.inner else []
        stack.extend((x, y) for x, y in pairs if x and y)


def article_text(html: str, wrapper: Element | None = None) -> str:
    """The blocks of a page that the wrapper counts as article. Pages without such a place get a wrapper of their own."""
    page = Page(html)
    if not page.blocks:
        return ""
    structure = page.structure()
    for own in (False, True):
        if own:
            structure.into = None
            page = Page(html)
            structure = page.structure()
            mark_articles(structure)
        elif wrapper is None:
            continue
        else:
            match_page(wrapper, structure)
        state: dict[int, tuple[bool, bool]] = {}  # does an element stand in an article, and is it left out
        for one in page.elements:
            within, out = state[id(one.parent)] if one.parent else (False, False)
            marks = one.stands_for().marks
            state[id(one)] = (within or bool(marks & PLACE),
                              out or one.around == NEVER or one.around == SELDOM and not marks & FREE)
        found = [(one, text) for one, out, text in page.blocks if not out and state[id(one)] == (True, False)]
        if found:
            return "\n".join(text for one, text in found if not one.stands_for().marks & SITE)
    return ""


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host, as JSON."""
    def as_batch(wrappers: dict[str, Element]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": [*wrappers], "wrapper": [*map(to_json, wrappers.values())]})

    def fold_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Element] = {}
        for batch in batches:
            for host, html in zip(batch.column(0), batch.column(1)):
                host, page = host.as_py(), from_json(to_json(Page(html.as_py()).structure()))  # lets go of the page's elements
                if host in wrappers:
                    align(wrappers[host], page)
                else:
                    wrappers[host] = page
                if len(wrappers) > 10_000:  # bounds the memory; partial wrappers meet again later
                    yield as_batch(wrappers)
                    wrappers = {}
        if wrappers:
            yield as_batch(wrappers)

    def meet(partial: pd.DataFrame) -> Element:
        whole, *others = sorted(partial["wrapper"])
        whole = from_json(whole)
        for x in others:
            align(whole, from_json(x))
        return whole

    def meet_some(partial: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": partial["host"][:1], "wrapper": [to_json(meet(partial))]})

    def meet_all(partial: pd.DataFrame) -> pd.DataFrame:
        wrapper = meet(partial)
        mark_articles(wrapper)
        return pd.DataFrame({"host": partial["host"][:1], "wrapper": [marks_to_json(wrapper)]})

    schema = "host string, wrapper string"
    partial = pages.where("html is not null").select("host", "html").mapInArrow(fold_pages, schema)
    folds = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(FOLDS)).alias("fold")).applyInPandas(
        lambda _, x: meet_some(x), schema)
    return folds.groupBy("host").applyInPandas(meet_all, schema)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` with a line for each block, and its length ``n_chars``.

    A null or empty page has an empty text. Pages without a usable url share one wrapper,
    repeated rows give equal results, and columns besides page_id, url and html are dropped.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    ensure_checkpoint_dir(spark)
    wrappers = host_wrappers(rows).checkpoint()
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0
    if size <= MOST_BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)  # else pages and wrappers are shuffled by host

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str | None, Element | None] = {None: None}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if wrapper not in wrappers:
                    if len(wrappers) > 1000:
                        wrappers = {None: None}
                    wrappers[wrapper] = from_json(wrapper)
                texts.append(article_text(html or "", wrappers[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    joined = rows.join(wrappers, "host", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every page."""
    return extract_articles(spark.read.parquet(f"{tables}/pages.parquet"))
