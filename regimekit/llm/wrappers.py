"""Main text of web pages from wrappers inferred for each host.

Pages of one host come from few templates. Their token streams are aligned one
after the other into one union-free regular expression, the wrapper: an element
that a page lacks becomes optional, a sequence that comes again becomes a
repeated group, and text that differs becomes a text slot. The slots say where a
host's pages differ: a part with much of that text is the article, whatever its tag
or name, and one without any is template. Names and tags such as ``comments`` or
``nav`` are further evidence. Pages are then read along the wrapper of their host.

Wrappers are learned from all pages, within tasks first. An element is known by
its tag and by those words of its class, id and role that say what it is for, so
a wrapper stays small however many pages it describes.
"""

from __future__ import annotations

import functools
import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.llm.batches import map_batches
from regimekit.sources.tables import materialize

#: Elements that hold no article text, and names for such parts of a page.
ASIDE_TAGS = frozenset("nav footer aside button select dialog menu object form".split())
#: Parts whose text changes from page to page as that of an article does.
OTHER_TEXTS = frozenset(
    "ad ads advert advertisement advertising comment comments disqus promo promotion related replies respond share "
    "sharing social sponsor sponsored subscribe newsletter teaser breadcrumb breadcrumbs pagination pager".split()
)
#: Parts that may as well be a section of an article, such as one about notices.
ASIDE_NAMES = OTHER_TEXTS | frozenset(
    "banner complementary consent contentinfo cookie cookies footer gdpr masthead menu menubar modal nav navbar "
    "navigation notice popup search sidebar signup toolbar widget alert disclaimer copyright overlay".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
#: Share of a host's changing text from which a part is (or holds) the article in
#: spite of its tag or name; for parts named as other texts, and for all others.
NEARLY_ALL, MOST = 0.9, 0.5
#: An article with a link that is shorter than this share of one beside it is a teaser.
TEASER = 0.25
#: Elements whose content is not text of the page.
SKIPPED = frozenset("head script style noscript template textarea svg iframe title math canvas audio video".split())
#: Those that may close themselves, or be left open without taking the rest of the page.
INLINE_SKIPPED = frozenset("svg math canvas audio video iframe noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: What an opening tag ends if it is open, and the elements that shield it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements nested deeper than this are read as part of the one around them, or left
#: out if their tag says that they are no part of an article.
DEEPEST = 150
#: Share of a host's pages, and fewest pages, on which a block outside an article is
#: the same if it is part of the template. The commonest blocks of a host are counted.
SAME_SHARE, SAME_ON, COUNTED = 0.6, 3, 300
#: Share of link text from which a part outside an article is a menu.
LINKS = 0.5
#: Pages of a host meet its wrapper in this many places, so a large host is spread out
#: where the join has to shuffle.
PLACES = 16
#: Hosts that a task describes before it hands their wrappers on.
HOSTS = 2000

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.DOTALL,
)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_NAME = re.compile(r"[^\s\"']+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """A part of one page: a key, its tag, and elements and texts in order.
    ``menu`` tells whether all blocks in it, and its text outside them, are mostly
    links; ``find_menus`` sets it."""

    __slots__ = ("key", "tag", "parts", "menu")

    def __init__(self, tag: str, names: Iterable[str] = ()):
        self.tag, self.parts, self.menu = tag, [], False
        self.key = ".".join([tag, *sorted(names)])


@functools.lru_cache(10_000)
def _purpose(attributes: str) -> frozenset[str]:
    """The names of page parts among class, id and role; 'with-sidebar' and the
    like describe what is inside."""
    found = set()
    if _HIDDEN.search(attributes):
        found.add("hidden")
    for value in _NAMED.findall(attributes):
        for name in _NAME.findall(value):
            words = [w.lower() for w in _WORD.findall(name)]
            if words and words[0] not in ("has", "with", "no", "without"):
                found |= ASIDE_NAMES.intersection(words)
    return frozenset(found)


def parse(page: str) -> Element:
    """The elements of a page. Tags that are not closed end where HTML ends
    them, closing tags without an opening one are left out."""
    root = Element("body")
    stack, at, unclosed = [root], 0, set()
    while found := TOKEN.search(page, at):
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        attributes = found[3] or found[6] or ""
        if tag in SKIPPED or (tag in ASIDE_TAGS and len(stack) >= DEEPEST):
            if tag == "head":  # may be left open; all that it holds is skipped anyway
                continue
            inline = tag in INLINE_SKIPPED or tag not in SKIPPED
            if tag in ("svg", "math") and attributes.endswith("/"):
                continue
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at) if tag not in unclosed else None
            if end is None:
                unclosed.add(tag)
            at = end.end() if end else at if inline else len(page)
            continue
        ended, shields = ({"p"}, {"button", "td", "th"}) if tag in BLOCKS and tag not in ENDS else ENDS.get(tag, ((), ()))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in shields:
                break
            if stack[k].tag in ended:
                del stack[k:]
                break
        if tag in ("html", "body"):
            continue
        child = Element(tag, _purpose(attributes))
        stack[-1].parts.append(child)
        if tag not in VOID and len(stack) < DEEPEST:
            stack.append(child)
    if at < len(page):
        stack[-1].parts.append(page[at:])
    return root


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def find_menus(element: Element, linked: bool = False) -> tuple[int, int, bool]:
    """Mark the menus of a page. Returns the length of the text outside inner
    blocks, that of its links, and whether an inner block holds other text."""
    linked = linked or element.tag == "a"
    size = sum(len(clean(p)) for p in element.parts if isinstance(p, str))
    links, other = size * linked, False
    for part in element.parts:
        if isinstance(part, Element):
            chars, in_links, inner = find_menus(part, linked)
            if part.tag in BLOCKS:
                other = other or not part.menu
            else:
                size, links, other = size + chars, links + in_links, other or inner
    element.menu = not other and links >= LINKS * size
    return size, links, other


class Wrapper:
    """An element of a host's template.

    ``seen`` counts its pages' instances, ``text`` is its own text if that never
    changed, ``chars`` and ``links`` count all text below it and that in links.
    ``loops`` names the first and last element of each repeated group. The wrapper of
    a whole page also has its number of ``pages`` and the ``common`` blocks among them.
    """

    def __init__(self, key: str):
        self.key, self.seen, self.text, self.chars, self.links = key, 0, None, 0, 0
        self.parts: dict[str, Wrapper] = {}
        self.loops: set[tuple[str, str]] = set()
        self.pages, self.common = 0, Counter()

    def _child(self, key: str, after: str | None) -> Wrapper:
        """The part with this key; a new one is placed right after another."""
        if key not in self.parts:
            order = list(self.parts)
            place = order.index(after) + 1 if after else 0
            parts = [(k, self.parts[k]) for k in order]
            self.parts = dict([*parts[:place], (key, Wrapper(key)), *parts[place:]])
        return self.parts[key]

    def learn(self, element: Element, linked: bool = False) -> int:
        """Align one more instance; returns the length of its text."""
        linked = linked or element.tag == "a"
        text = clean(" ".join(p for p in element.parts if isinstance(p, str)))
        size, last, order = len(text), None, {k: i for i, k in enumerate(self.parts)}
        for part in element.parts:
            if isinstance(part, str):
                continue
            if last is not None and part.key in order and order[part.key] <= order.get(last, -1):
                self.loops.add((part.key, last))
            child = self._child(part.key, last)
            if part.key not in order:
                order = {k: i for i, k in enumerate(self.parts)}
            before = child.links
            size += child.learn(part, linked)
            self.links += child.links - before
            last = part.key
        self.text = text if not self.seen or self.text == text else None
        self.seen += 1
        self.chars += size
        if linked:
            self.links += len(text)
        return size

    def count(self, page: Element) -> None:
        """Count the blocks of one more page that stand outside an article."""
        self.pages += 1
        self._add(Counter({digest(text) for text in outer_blocks(page)}))

    def _add(self, blocks: Counter) -> None:
        """Add to the commonest blocks; none that is on over 1 / COUNTED of all is lost."""
        self.common += blocks
        if len(self.common) > 2 * COUNTED:
            least = self.common.most_common(COUNTED + 1)[-1][1]
            self.common = Counter({k: n - least for k, n in self.common.items() if n > least})

    def merge(self, other: Wrapper) -> None:
        """Align the wrapper of other pages of the host."""
        self.pages += other.pages
        self._add(other.common)
        self.text = other.text if not self.seen or self.text == other.text else None
        self.seen, self.chars, self.links = self.seen + other.seen, self.chars + other.chars, self.links + other.links
        self.loops |= other.loops
        last = None
        for key, part in other.parts.items():
            self._child(key, last).merge(part)
            last = key

    def expression(self) -> str:
        """The wrapper as a regular expression over tags; ``#`` is a text slot."""
        keys = list(self.parts)
        opens = {a for a, _ in self.loops}
        closes = {b for _, b in self.loops}
        inner = [] if self.text == "" else [self.text or "#"]
        for key in keys:
            part = self.parts[key].expression()
            part = f"({part})?" if self.parts[key].seen < self.seen else part
            inner.append("(" * (key in opens) + part + ")+" * (key in closes))
        return f"<{self.key}>{' '.join(inner)}</>"

    def dump(self) -> list:
        return [self.key, self.seen, self.text, self.chars, self.links, sorted(self.loops), [p.dump() for p in self.parts.values()], self.pages, self.common]

    @staticmethod
    def load(state: list) -> Wrapper:
        out = Wrapper(state[0])
        out.seen, out.text, out.chars, out.links = state[1:5]
        out.loops = {tuple(x) for x in state[5]}
        out.parts = {p[0]: Wrapper.load(p) for p in state[6]}
        out.pages, out.common = state[7], Counter(state[8])
        return out

    @property
    def fixed(self) -> set[str]:
        """The blocks outside articles that are the same on most pages."""
        often = max(SAME_ON, SAME_SHARE * self.pages)
        return {k for k, n in self.common.items() if n >= often}

    @functools.cached_property
    def varying(self) -> int:
        """Length of the text in it, links aside, that is not the same on all pages."""
        parts = self.parts.values()
        own = self.chars - self.links - sum(p.chars - p.links for p in parts)
        return (max(own, 0) if self.text is None or self.seen == 1 else 0) + sum(p.varying for p in parts)

    def aside(self, inside: bool, whole: int) -> bool:
        """Whether it is no part of the article, ``inside`` an article or not, on a host
        whose pages have this much changing text."""
        tag, *names = self.key.split(".")
        if "hidden" in names:
            return True
        if not names and tag not in ASIDE_TAGS:
            return False
        if OTHER_TEXTS.intersection(names) or tag in ("nav", "footer", "aside"):
            return self.varying < NEARLY_ALL * whole or not whole
        if inside and names and tag not in ASIDE_TAGS:
            return self.chars > 0 and (self.seen > 1 and not self.varying or self.links >= LINKS * self.chars)
        return self.varying < MOST * whole or not whole


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=9).hexdigest()


def own_text(element: Element) -> str:
    """The text of a block outside its inner blocks."""
    pieces = []
    for part in element.parts:
        if isinstance(part, str):
            pieces.append(part)
        elif part.tag not in BLOCKS:
            pieces += [" "] * (part.tag in VOID) + [own_text(part)]
    return "".join(pieces)


def outer_blocks(element: Element) -> Iterator[str]:
    """The texts of the blocks of a page, but for those in an article."""
    if element.tag in ARTICLE_TAGS:
        return
    if (element.tag in BLOCKS or element.tag == "body") and (text := clean(own_text(element))):
        yield text
    for part in element.parts:
        if isinstance(part, Element):
            yield from outer_blocks(part)


def _size(element: Element) -> tuple[int, bool]:
    """Length of all text in an element, and whether there is a link in it."""
    size, link = 0, element.tag == "a"
    for part in element.parts:
        more, linked = (len(part), False) if isinstance(part, str) else _size(part)
        size, link = size + more, link or linked
    return size, link


def teasers(element: Element) -> set[int]:
    """The places of the parts that are articles with a link, much shorter than one beside them."""
    sizes = {k: _size(p) for k, p in enumerate(element.parts) if isinstance(p, Element) and p.tag == "article"}
    longest = max((n for n, _ in sizes.values()), default=0)
    return {k for k, (n, link) in sizes.items() if link and n < TEASER * longest}


def blocks(element: Element, wrapper: Wrapper) -> list[str]:
    """The article's blocks of text of a page, read along its host's wrapper."""
    whole = wrapper.varying

    def has_article(element: Element, wrapper: Wrapper) -> bool:
        for part in element.parts:
            if isinstance(part, Element):
                known = wrapper.parts.get(part.key) or Wrapper(part.key)
                if not known.aside(False, whole) and (part.tag in ARTICLE_TAGS or has_article(part, known)):
                    return True
        return False

    only_article = has_article(element, wrapper)
    if not only_article:
        find_menus(element)
    fixed = set() if only_article else wrapper.fixed

    def read(fixed: set[str]) -> list[str]:
        out: list[list[str]] = [[]]

        def walk(element: Element, wrapper: Wrapper, inside: bool) -> None:
            inside = inside or element.tag in ARTICLE_TAGS
            block = element.tag in BLOCKS
            if block:
                out.append([])
            skipped = teasers(element)
            for k, part in enumerate(element.parts):
                if isinstance(part, str):
                    if inside or not only_article:
                        out[-1].append(part)
                    continue
                if part.tag in VOID or part.tag in ("td", "th"):
                    out[-1].append(" ")
                known = wrapper.parts.get(part.key) or Wrapper(part.key)
                site_header = part.tag == "header" and not inside and known.varying < MOST * whole
                menu = not only_article and part.tag in BLOCKS and part.menu and known.links >= LINKS * known.chars > 0
                if k not in skipped and not site_header and not menu and not known.aside(inside, whole):
                    walk(part, known, inside)
            if block:
                out.append([])

        walk(element, wrapper, False)
        return [text for pieces in out if (text := clean("".join(pieces))) and not (fixed and digest(text) in fixed)]

    return read(fixed) or read(set())  # copies of one page are no template


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all rows of (host, html); the wrapper as JSON."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}

        def rows() -> pa.RecordBatch:
            dumped = [json.dumps(w.dump()) for w in known.values()]
            return pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array(dumped, pa.string())], ["host", "wrapper"])

        for batch in batches:
            for host, page in zip(batch.column("host"), batch.column("html"), strict=True):
                element, wrapper = parse(page.as_py()), known.setdefault(host.as_py(), Wrapper("body"))
                wrapper.learn(element)
                wrapper.count(element)
            if len(known) > HOSTS:
                yield rows()
                known.clear()
        yield rows()

    def merged(frame: pd.DataFrame) -> Wrapper:
        whole = Wrapper("body")
        for state in frame["wrapper"]:
            whole.merge(Wrapper.load(json.loads(state)))
        return whole

    def row(frame: pd.DataFrame, whole: Wrapper) -> pd.DataFrame:
        return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": [json.dumps(whole.dump())]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        return row(frame, merged(frame))

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        whole = merged(frame)
        whole.common = Counter(dict.fromkeys(whole.fixed, whole.pages))  # the others matter no more
        return row(frame, whole)

    kind = "host string, wrapper string"
    parts = map_batches(pages, learn, kind).withColumn("part", F.spark_partition_id() % 64)
    # In two steps, as a large host has a wrapper from nearly every task.
    some = parts.groupBy("host", "part").applyInPandas(merge, kind)
    return materialize(some.groupBy("host").applyInPandas(finish, kind), "wrappers")


@functools.lru_cache(200)
def _loaded(state: str) -> Wrapper:
    return Wrapper.load(json.loads(state))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page: the article's blocks in page order,
    joined by newlines; empty if there is none or the html is null. Pages
    without a host share one wrapper. Repeated rows are kept."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    page = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), page)
    known = wrappers(rows.select("host", "html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                "\n".join(blocks(parse(page.as_py()), _loaded(state.as_py())))
                for page, state in zip(batch.column("html"), batch.column("wrapper"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    known = known.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    rows = rows.withColumn("place", F.pmod(F.xxhash64("page_id", "url"), F.lit(PLACES)).cast("int"))
    joined = rows.join(known, ["host", "place"], "left").select("page_id", "url", "html", "wrapper")
    return map_batches(joined, run, "page_id long, url string, text string")
