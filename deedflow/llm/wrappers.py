"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from one template.  Their token streams (tags and texts) are aligned one
after another, element by element.  Where they differ, texts become slots, what only some pages
have becomes optional, and what comes back becomes a repeated group; elements that change places
become one repeated group of optional ones.  The result is a regular expression without
alternatives, whatever the order in which pages were aligned.  So every task aligns the pages that
it reads, and only these partial wrappers are sent on and aligned for each host.

The main text of a page is what the slots within the host's main element hold.  An ``<article>`` or
``<main>`` names that element outright.
"""

from __future__ import annotations

import html
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.stored import stored

# Fewer pages don't show what belongs to the template.
FEWEST_PAGES = 3
# Elements nested deeper are aligned as part of the one at this depth.
DEEPEST = 64
HELD_TEXTS = 50_000
SLICES = 64
_TAG = re.compile(r"<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?/][^>]*>", re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements within a line of text; any other starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
# Elements whose whole content is no text of the page.
SKIPPED = frozenset("button canvas iframe noscript script select style svg template textarea title".split())
# Open elements that end where one of the given name starts; every block ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
ARTICLE = frozenset(["article", "main"])
# Elements of what surrounds an article.
ASIDE = frozenset("aside dialog footer head header menu nav".split())
# Names (in class, id or role) of what surrounds an article, of reader comments, and words that only say where or how something is shown.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond".split())
PLACE_WORDS = frozenset(
    "area bar block body bottom box buttons container content first fixed google group inner item items last left link links list main mobile page panel primary right row "
    "secondary section site slot sticky thread top unit wrap wrapper zone".split())


class Element:
    """An open element of a page: its parent, its nearest article, and the nearest element named as aside with the size of its text."""

    __slots__ = ("parent", "name", "key", "depth", "hidden", "article", "marked", "size")

    def __init__(self, parent: Element | None, name: str, attributes: str) -> None:
        names = [(kind.lower(), word) for kind, *values in _NAMES.findall(attributes) for word in "".join(values).lower().split()] if "=" in attributes else []
        # Headings and sections often have an id of their own text, which says nothing about the template.
        title = next((word for kind, word in names if kind == "class"), "") or next((word for kind, word in names if kind == "id" and name == "div"), "")
        self.parent, self.name, self.size = parent, name, 0
        self.key = f"{name}.{title}".translate(_WITHOUT_DIGITS) if title else name
        self.depth = parent.depth + 1 if parent else 0
        self.article = self if name in ARTICLE else parent and parent.article
        about = {_about(word) for _, word in names} if name not in ("html", "body", *ARTICLE) else set()
        of_article = self.article and name == "header"
        self.hidden = bool(parent and parent.hidden or name in ASIDE and not of_article or "comment" in {_about(word) for _, word in names} and name not in ("html", "body"))
        self.marked = self if name == "form" or "aside" in about and not of_article else parent and parent.marked

    def up(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent

    def path(self) -> str:
        return "/".join([e.key for e in self.up() if e.depth < DEEPEST][::-1])


_WITHOUT_DIGITS = str.maketrans("", "", "0123456789/")


@lru_cache(100_000)
def _about(name: str) -> str:
    """What a name says of its element: ``comment``, ``aside`` or nothing.  Longer names count only if their other words name a place."""
    words = set(re.findall(r"[a-z0-9]+", name))
    if words & COMMENT_WORDS and words <= COMMENT_WORDS | ASIDE_WORDS | PLACE_WORDS | {"post", "reader", "user"}:
        return "comment"
    return "aside" if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS else ""


def parse(page: str | None) -> list[tuple[Element, str]]:
    """The page's blocks of readable text, each with the element that holds it.

    Names are weak signs: a form or an element named as aside is still read if it holds most of the
    page's text and no article lies outside it.
    """
    page = page or ""
    top = Element(None, "html", "")
    stack, opened, without_end = [top], Counter(["html"]), set()
    blocks: list[tuple[Element, str]] = []
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not stack[-1].hidden:
            blocks.append((stack[-1], text))
            outer = stack[-1].marked
            while outer:
                outer.size += len(text)
                outer = outer.parent and outer.parent.marked

    def close(down_to: int) -> None:
        for element in stack[down_to:]:
            opened[element.name] -= 1
        del stack[down_to:]

    at, end = 0, page.rfind(">") + 1
    while m := _TAG.search(page, at, end):
        parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name, closed = m[2].lower(), m[3].endswith("/")
        if name == "br":
            parts.append(" ")
        elif name in SKIPPED:
            if not m[1] and not closed and name not in without_end:
                rest = _end_of(name).search(page, at)
                if rest:
                    at = rest.end()
                elif name in ("script", "style"):
                    at = end = len(page)
                else:
                    without_end.add(name)
        elif name not in INLINE:
            flush()
            if m[1]:
                if opened[name] and name != "html":
                    close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
            elif name not in VOID and not closed and name != "html":
                while len(stack) > 1 and (stack[-1].name == "p" or name == "body" or stack[-1].name in ENDS.get(name, ())):
                    close(len(stack) - 1)
                stack.append(Element(stack[-1], name, m[3]))
                opened[name] += 1
    parts.append(page[at:])
    flush()

    most = sum(len(text) for _, text in blocks) / 2
    articles = {e.article for e, _ in blocks if e.article and not e.marked}
    aside: dict[Element, bool] = {}

    def is_aside(marked: Element | None) -> bool:
        while marked:
            if marked not in aside:
                aside[marked] = marked.size <= most or not articles <= set(marked.up())
            if aside[marked]:
                return True
            marked = marked.parent and marked.parent.marked
        return False

    return [(e, text) for e, text in blocks if not is_aside(e.marked)]


@lru_cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}\s*>", re.IGNORECASE)


class Part:
    """What an element holds on all pages aligned so far.

    ``order`` lists groups of keys of ``parts``; the keys of a group of several come in any order and again.
    Texts have the key ``#text``; ``fixed`` holds the digests and sizes of those that every page has.
    """

    __slots__ = ("pages", "order", "parts", "repeated", "optional", "fixed", "chars")

    def __init__(self) -> None:
        self.pages, self.order, self.parts, self.repeated, self.optional, self.fixed, self.chars = 1, [], {}, set(), set(), {}, 0

    def _place(self, key: str) -> int:
        return next(k for k in range(len(self.order) - 1, -1, -1) if key in self.order[k])

    def _group(self, first: int, last: int) -> None:
        """Make one group of those from ``first`` to ``last``."""
        self.order[first : last + 1] = [[key for group in self.order[first : last + 1] for key in group]]

    def append(self, key: str, part: Part) -> None:
        """Add the next part of the same page."""
        if key not in self.parts:
            self.parts[key] = part
            self.order.append([key])
            return
        place = self._place(key)
        if place < len(self.order) - 1:
            self._group(place, len(self.order) - 1)
        self.repeated.add(key)
        self.parts[key].align(part, same_page=True)

    def align(self, other: Part, same_page: bool = False) -> None:
        """Widen this part so that it also fits ``other``, which is of the same page or of others."""
        if same_page:
            self.fixed |= other.fixed
        else:
            self.pages += other.pages
            self.fixed = {digest: size for digest, size in self.fixed.items() if digest in other.fixed}
        self.chars += other.chars
        self.optional |= other.optional | (self.parts.keys() ^ other.parts.keys())
        self.repeated |= other.repeated
        after = 0
        for group in other.order:
            places = [self._place(key) for key in group if key in self.parts]
            new = [key for key in group if key not in self.parts]
            if not places:
                self.order.insert(after, new)
                after += 1
            else:
                first, last = min(places), max(places)
                if first < after - 1 or last > first:
                    last = max(last, after - 1)
                    self._group(first, last)
                self.order[first].extend(new)
                after = first + 1
            for key in new:
                self.parts[key] = other.parts[key]
            for key in set(group).difference(new):
                self.parts[key].align(other.parts[key], same_page)


def _digest(path: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def page_wrapper(page: str | None) -> Part:
    """The wrapper that fits this page alone."""
    inside: dict[Element | None, list[Element | str]] = {None: []}
    for element, text in parse(page):
        while element.depth >= DEEPEST:
            element = element.parent
        path = []
        for e in element.up():
            path.append(e)
            if e in inside:
                break
        for e in reversed(path):
            if e not in inside:
                inside[e] = []
                inside[e.parent].append(e)
        inside[element].append(text)

    def build(element: Element | None) -> Part:
        part = Part()
        for child in inside[element]:
            if isinstance(child, str):
                text = Part()
                text.fixed, text.chars = {_digest(element.path(), child): len(child)}, len(child)
                part.append("#text", text)
            else:
                part.append(child.key, build(child))
        return part

    return build(None)


class Wrapper:
    """A host's expression, the path of its main element and the digests of the template's texts, from the aligned pages."""

    def __init__(self, whole: Part) -> None:
        self.pages = whole.pages
        constant = self._constant(whole) if self.pages >= FEWEST_PAGES else 0
        # Pages that differ in less than they share are copies of one article, not of a template.
        self.has_template = 0 < 2 * constant * self.pages <= self._chars(whole, False)
        self.fixed: list[int] = []
        self.expression = self._express(whole)
        self.root = "/".join(self._main(whole))

    def _constant(self, part: Part) -> int:
        return (sum(part.fixed.values()) if part.pages == self.pages else 0) + sum(map(self._constant, part.parts.values()))

    def _chars(self, part: Part, slots: bool = True) -> int:
        own = part.chars - (self.pages * sum(part.fixed.values()) if slots and self.has_template and part.pages == self.pages else 0)
        return own + sum(self._chars(p, slots) for p in part.parts.values())

    def _express(self, part: Part) -> str:
        def item(key: str, loose: bool) -> str:
            inner = part.parts[key]
            if key == "#text":
                template = inner.fixed if self.has_template and inner.pages == self.pages else {}
                self.fixed.extend(template)
                text = "#text" if self._chars(inner) > 0 else "#fixed"
            else:
                text = f"{key} {self._express(inner)} /{key.split('.')[0]}"
            repeated, optional = key in part.repeated and not loose, key in part.optional or loose
            return f"({text}){'*' if repeated and optional else '+' if repeated else '?'}" if repeated or optional else text

        groups = [[item(key, len(group) > 1) for key in group] for group in part.order]
        return " ".join(f"({' '.join(group)})+" if len(group) > 1 else group[0] for group in groups)

    def _headings(self, part: Part) -> int:
        return sum(self._chars(p) if key.split(".")[0] == "h1" else self._headings(p) for key, p in part.parts.items())

    def _main(self, whole: Part) -> list[str]:
        """The deepest element with nearly all text of the slots and with their headings; one with text alone is a block of it."""
        path, most, headings = [], 0.9 * self._chars(whole), self._headings(whole)
        while inner := [(key, p) for key, p in whole.parts.items() if p.parts.keys() - {"#text"} and self._chars(p) >= most and self._headings(p) == headings]:
            key, whole = inner[0]
            path.append(key)
        return path


def align_pages(parts: Iterable[Part]) -> Part | None:
    """One wrapper that fits all pages of ``parts``."""
    whole = None
    for part in parts:
        if whole:
            whole.align(part)
        else:
            whole = part
    return whole


def infer_wrapper(pages: list[str]) -> Wrapper:
    return Wrapper(align_pages(map(page_wrapper, pages)) or Part())


def main_text(page: str | None, root: str | None = None, fixed: Iterable[int] | None = None) -> str:
    """The page's blocks within its articles; without one, those of slots within the element at ``root``, else of all slots."""
    blocks = parse(page)
    inside = [text for e, text in blocks if e.article]
    if not inside and (root or fixed):
        template = set(fixed or ())
        slots = [(path, text) for e, text in blocks if _digest(path := e.path(), text) not in template]
        inside = [text for path, text in slots if root and f"{path}/".startswith(f"{root}/")] or [text for _, text in slots]
    elif not inside:
        inside = [text for _, text in blocks]
    return "\n\n".join(inside)


def host_wrappers(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """One row per host with its ``wrapper``, an expression, and ``root`` and ``fixed`` as ``main_text`` takes them, from all its pages."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Part] = {}
        texts = 0

        def partial() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(map(pickle.dumps, held.values()), pa.binary())], names=["host", "part"])

        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = page_wrapper(page.as_py())
                texts += _size(part)
                if host in held:
                    held[host].align(part)
                else:
                    held[host] = part
                if texts > HELD_TEXTS:
                    yield partial()
                    held.clear()
                    texts = 0
        yield partial()

    def join(rows: pd.DataFrame) -> Part:
        return align_pages(map(pickle.loads, rows["part"].sort_values()))

    def join_some(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"host": rows["host"].iloc[0], "part": pickle.dumps(join(rows))}])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        whole = Wrapper(join(rows))
        return pd.DataFrame([{"host": rows["host"].iloc[0], "wrapper": whole.expression, "root": whole.root, "fixed": whole.fixed}])

    named = pages.select(_host(url).alias("host"), F.col(source).alias("html")).where("host is not null and html is not null")
    parts = named.mapInArrow(learn, "host string, part binary")
    # A host with very many pages has a partial wrapper from every task; these are aligned in slices first.
    some = parts.groupBy("host", F.pmod(F.xxhash64("part"), F.lit(SLICES)).alias("slice")).applyInPandas(join_some, "host string, part binary")
    return some.groupBy("host").applyInPandas(finish, "host string, wrapper string, root string, fixed array<long>")


def _size(part: Part) -> int:
    return 1 + len(part.fixed) + sum(map(_size, part.parts.values()))


def _host(url: str):
    return F.lower(F.nullif(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space within a block is one space, and blocks are two line breaks apart.  A null or empty page
    gives an empty text; one without a host is read without a wrapper.  Repeated rows get the same text, an
    empty table gives no rows, and other columns are not returned.
    """
    wrappers = stored(host_wrappers(pages, url, source).select("host", "root", "fixed"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), root, fixed) for page, root, fixed in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"), _host(url).alias("host"))
    joined = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "root", "fixed")
    return joined.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long").toDF(page_id, url, "text", "n_chars")
