"""The main text of web pages, by wrapper induction.

Pages of one host come from few templates. Their element trees are aligned by simple
tree matching and merged into one tree per host, the wrapper, which tells for every
slot on how many pages it stands and whether its text is always the same. Slots with constant text
belong to the template; slots whose text varies hold content. What HTML or its class names mark as
menus, adverts, comments and the like never enters a tree, and if a page marks its article, only that is read.

Siblings of one kind, such as paragraphs, share a slot, so a tree stays small however long
the page is. Each task merges the pages it reads, and only these small trees travel.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored_once

# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article.
FURNITURE = frozenset(
    "aside button canvas datalist dialog footer form iframe menu nav noscript object script select style svg template textarea title".split())
# Words in class names, ids and roles that mark such elements.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related replies respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that turn the mark beside them into a statement about the page's layout.
LAYOUT = frozenset("has is no with without".split())
# The element on the left ends open ones on the right, besides a paragraph.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"),
        "tbody": ("td", "th", "tr"), "tfoot": ("td", "th", "tr")}
# Elements that such an end reaches through, and those that no end tag inside them reaches out of.
LOOSE, SCOPES = frozenset("address div p".split()), frozenset("table td th".split())
ARTICLE = ("article", "main")

#: Levels and kinds of siblings that a tree tells apart, and slots of a wrapper; deeper or rarer ones share a slot or count as content.
DEPTH, KINDS, SLOTS = 50, 100, 1000
#: Different pages that must share a slot's text before it counts as template.
SUPPORT = 5
#: Fingerprints kept to estimate the number of different pages.
PRINTS = 64
#: Hosts that a task merges at once, and parts in which the trees of one host are merged first.
HOSTS, PARTS = 1000, 64

_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# A tag or comment that the end of the page cuts off.
_UNFINISHED = re.compile("</?[A-Za-z]")


def _finished(html: str) -> str:
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0 and html.find("</script", comment) < 0:
        html = html[:comment]
    tag = _UNFINISHED.search(html, html.rfind(">") + 1)
    return html[: tag.start()] if tag else html


class Slot:
    """A place in the element tree: its kind, the pages that have it, the hash of its text (None if it varies) and its inner slots."""

    __slots__ = ("kind", "pages", "text", "slots")

    def __init__(self, kind: str, pages: int = 1, text: int | None = 0, slots: list[Slot] | None = None):
        self.kind, self.pages, self.text, self.slots = kind, pages, text, slots or []

    def packed(self) -> list:
        return [self.kind, self.pages, self.text, [s.packed() for s in self.slots]]

    @classmethod
    def unpacked(cls, packed: list) -> Slot:
        kind, pages, text, slots = packed
        return cls(kind, pages, text, [cls.unpacked(s) for s in slots])


@lru_cache(maxsize=10_000)
def _marked(names: str, in_article: bool) -> bool:
    """Whether class names, an id or a role mark an element as page furniture."""
    for name in names.split():
        words = {w.lower() for w in _WORD.findall(name)}
        if not words & LAYOUT and (words & MARKS or "header" in words and not in_article):
            return True
    return False


class Page(HTMLParser):
    """A page's element tree and its blocks of text, each with its slot and whether it stands in a marked article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Slot("")
        self.blocks: list[tuple[Slot, str, bool]] = []
        self._open = [("", self.root, {}, False)]
        self._scopes = [Counter()]
        self._hidden = self._article = 0
        self._text: list[str] = []
        self.feed(_finished(html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            slot = self._open[-1][1]
            slot.text = crc32(text.encode("utf-8", "replace"), slot.text)
            self.blocks.append((slot, text, self._article > 0))

    def _pop(self) -> str:
        tag, _, _, hides = self._open.pop()
        if tag in SCOPES:
            self._scopes.pop()
        self._scopes[-1][tag] -= 1
        self._hidden -= hides
        self._article -= tag in ARTICLE
        return tag

    def _close_before(self, ended: tuple[str, ...]) -> None:
        """End the innermost open element of these kinds, and those of them right around it, before a sibling of theirs begins."""
        keep = at = len(self._open)
        while at > 1:
            at -= 1
            tag = self._open[at][0]
            if tag in ended:
                keep = at
            elif tag not in LOOSE or keep < len(self._open):
                break
        while len(self._open) > keep:
            self._pop()

    def _close_open(self, tag: str) -> None:
        """End the innermost open element of this kind, if the current scope has one, and all inside it."""
        if not (any(s[tag] for s in self._scopes) if tag in SCOPES else self._scopes[-1][tag]):
            return
        if not self._hidden:
            self._end_block()
        while self._pop() != tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._text.append(" ")
            return
        block = tag in BLOCKS
        if block and not self._hidden:
            self._end_block()
        if block and self._scopes[-1]["p"]:
            self._close_open("p")
        if tag in ENDS:
            self._close_before(ENDS[tag])
        hides = tag in FURNITURE or tag == "header" and not self._article
        if attrs and not hides and tag not in ("html", "body", "main"):
            hides = any(_marked(value, self._article > 0) for name, value in attrs if value and name in ("class", "id", "role"))
        if not (block or hides or self._hidden):
            return
        _, slot, kinds, _ = self._open[-1]
        if block and not (hides or self._hidden) and len(self._open) < DEPTH:
            kind = ".".join((tag, *sorted(_WORD.findall(dict(attrs).get("class") or "")))) if attrs else tag
            kind = kind if kind in kinds or len(kinds) < KINDS else tag
            if kind not in kinds:
                kinds[kind] = (Slot(kind), {})
                slot.slots.append(kinds[kind][0])
            slot, kinds = kinds[kind]
        self._scopes[-1][tag] += 1
        if tag in SCOPES:
            self._scopes.append(Counter())
        self._open.append((tag, slot, kinds, hides))
        self._hidden += hides
        self._article += tag in ARTICLE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close_open(tag)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)

    def content(self) -> list[tuple[Slot, str]]:
        """The blocks of the marked article, or all blocks of a page that marks none."""
        marked = any(inside for *_, inside in self.blocks)
        return [(slot, text) for slot, text, inside in self.blocks if inside or not marked]


def matched(a: Slot, b: Slot) -> tuple[int, list]:
    """Simple tree matching: the most slots that two trees share in the same order, and the pairs (slot, slot, inner pairs)."""
    xs, ys = a.slots, b.slots
    if [x.kind for x in xs] == [y.kind for y in ys]:
        pairs = [(x, y, *matched(x, y)) for x, y in zip(xs, ys)]
        return 1 + sum(p[2] for p in pairs), [(x, y, inner) for x, y, _, inner in pairs]
    best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    inner = {}
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            both = 0
            if x.kind == y.kind:
                inner[i, j] = matched(x, y)
                both = best[i][j] + inner[i, j][0]
            best[i + 1][j + 1] = max(both, best[i][j + 1], best[i + 1][j])
    pairs, i, j = [], len(xs), len(ys)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((xs[i], ys[j], inner[i, j][1]))
    return 1 + best[-1][-1], pairs[::-1]


def _merge(a: Slot, b: Slot, pairs: list) -> None:
    """Add tree b to tree a; slots that only b has come after those that they follow in b."""
    a.pages += b.pages
    a.text = a.text if a.text == b.text else None
    partner = {id(y): (x, inner) for x, y, inner in pairs}
    if len(pairs) < len(b.slots):
        out, rest = [], list(b.slots)
        for x in a.slots:
            if any(x is p[0] for p in pairs):
                while id(rest[0]) not in partner:
                    out.append(rest.pop(0))
                rest.pop(0)
            out.append(x)
        a.slots = out + rest
    for y in b.slots:
        if id(y) in partner:
            x, inner = partner[id(y)]
            _merge(x, y, inner)


def _every(slot: Slot) -> Iterator[Slot]:
    yield slot
    for inner in slot.slots:
        yield from _every(inner)


class Wrapper:
    """The merged tree of a host's pages and the smallest fingerprints of their texts."""

    def __init__(self, root: Slot, prints: list[int]):
        self.root, self.prints = root, prints

    @classmethod
    def of(cls, page: Page) -> Wrapper:
        words = max((text for _, text in page.content()), key=len, default="").split()
        # The least hash of three words in a row is mostly the same for near copies, which say nothing about a template.
        return cls(page.root, [min((crc32(" ".join(words[i : i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))), default=0)])

    def add(self, other: Wrapper) -> None:
        _merge(self.root, other.root, matched(self.root, other.root)[1])
        self.prints = sorted({*self.prints, *other.prints})[:PRINTS]
        counts = sorted((s.pages for s in _every(self.root)), reverse=True)
        if len(counts) > SLOTS:
            self._prune(self.root, counts[SLOTS])

    def _prune(self, slot: Slot, pages: int) -> None:
        slot.slots = [s for s in slot.slots if s.pages > pages]
        for inner in slot.slots:
            self._prune(inner, pages)

    def different(self) -> float:
        """Estimated number of different texts among the pages."""
        return len(self.prints) if len(self.prints) < PRINTS else (PRINTS - 1) * 2.0**32 / max(1, self.prints[-1])

    def packed(self) -> str:
        return json.dumps([self.root.packed(), self.prints])

    @classmethod
    def unpacked(cls, packed: str) -> Wrapper:
        root, prints = json.loads(packed)
        return cls(Slot.unpacked(root), prints)

    def template_of(self, page: Page) -> set[int]:
        """Identities of the page's slots whose text is the same on all pages of the host."""
        if self.different() < max(SUPPORT, self.root.pages / 2):
            return set()
        found, todo = set(), matched(self.root, page.root)[1]
        while todo:
            known, slot, inner = todo.pop()
            if known.text is not None and known.pages >= SUPPORT:
                found.add(id(slot))
            todo += inner
        return found


def _wrappers_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hosts: dict[str, Wrapper] = {}

    def flushed() -> pa.RecordBatch:
        rows = [list(hosts), [w.packed() for w in hosts.values()]]
        return pa.record_batch([pa.array(r, pa.string()) for r in rows], names=["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            name, seen = host.as_py(), Wrapper.of(Page(html.as_py()))
            if name in hosts:
                hosts[name].add(seen)
            else:
                hosts[name] = seen
        if len(hosts) > HOSTS:
            yield flushed()
            hosts.clear()
    yield flushed()


def _merged_wrappers(table: pa.Table) -> pa.Table:
    first, *rest = map(Wrapper.unpacked, sorted(table["wrapper"].to_pylist()))
    for other in rest:
        first.add(other)
    return pa.table({"host": table["host"][:1], "wrapper": pa.array([first.packed()], pa.string())})


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host, from all its pages: host, wrapper. pages needs host and html, neither null."""
    schema = "host string, wrapper string"
    trees = pages.select("host", "html").mapInArrow(_wrappers_of_task, schema)
    parts = trees.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)).alias("part"))
    return parts.applyInArrow(lambda t: _merged_wrappers(t.select(["host", "wrapper"])), schema).groupBy("host").applyInArrow(_merged_wrappers, schema)


_known = lru_cache(maxsize=HOSTS)(Wrapper.unpacked)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch["html"], batch["wrapper"]):
            page = Page(html.as_py() or "")
            template = _known(wrapper.as_py()).template_of(page) if wrapper.is_valid else ()
            texts.append("\n\n".join(text for slot, text in page.content() if id(slot) not in template))
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text; its blocks are separated by an empty line.

    pages needs page_id, url and html; other columns are ignored. Character references are decoded, and white space within a
    block becomes one space. A slot's text is taken for template if it is the same on all pages of the host that
    have it, at least SUPPORT, and most of the host's pages differ.

    Null or empty html gives an empty text. Pages without a host in their url are read without a wrapper. Repeated rows are
    returned as often as they occur, and an empty table gives no rows.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    sited = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    wrappers = stored_once(induce_wrappers(sited.where("host is not null and html is not null")), "wrappers")
    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    joined = sited.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(_texts, f"page_id {types['page_id']}, url {types['url']}, text string")
