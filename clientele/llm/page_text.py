"""Main text of web pages through wrappers inferred per host.

The pages of a host come from a few templates.  A page is read as a stream of
text slots, each named by the elements around it; repeated slots fold into one.
The streams of a host are aligned into a single expression without
alternatives: a slot that some pages lack becomes optional, one that repeats in
any page becomes repeated.  Where the pages disagree on the text of a slot, it
holds content; text on which they agree belongs to the template and is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.grouping import runs
from clientele.llm.hashing import chunks
from clientele.llm.store import keep
from clientele.sources.tables import load_table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
_MAIN = re.compile(r"<(?:article|main)\b", re.I)
_NUMBER = re.compile(r"[-_]?[0-9]+(?!\S)")

# Elements that run on within a line, and elements that never hold text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements, and whole names in class, id or role, that mark what is not the article.
ASIDE = frozenset("nav header footer aside form button select menu dialog iframe head".split())
ASIDE_NAMES = frozenset("nav navigation navbar menu breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent notice "
                        "banner ad ads advert adverts advertisement sponsored sponsor promo comment comments disqus respond share sharing "
                        "social related newsletter subscribe signup popup modal search login complementary contentinfo "
                        "site-header page-header site-footer page-footer main-nav site-nav nav-menu main-menu navigation-menu "
                        "left-sidebar right-sidebar sidebar-left sidebar-right cookie-banner cookie-notice cookie-consent comment-list "
                        "comments-area comments-section share-buttons social-links related-posts related-articles search-form login-form".split())
MAIN = frozenset(["article", "main"])

TEMPLATE_PAGES = 3
GROUP_PAGES = 500


@dataclass(slots=True)
class _Element:
    tag: str
    hidden: bool
    aside: bool


def text_slots(html: str) -> Iterator[tuple[str, str]]:
    """(names of the elements around it, text) for each block of text in page order.

    ``!`` stands before the name of an element that is set apart.  What holds
    the main element, or the only article of a page without one, is set apart
    only when it is hidden.
    """
    stack: list[_Element] = []
    blocks: list[tuple[list[_Element], str]] = []
    held: list[str] = []
    at = 0

    def block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((stack.copy(), text))

    for token in _TOKEN.finditer(html):
        held.append(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE and not _aside(tag, token[4]) and not _hidden(token[4]):
            if token[2] and any(e.tag == tag for e in stack):  # an inline element that was set apart
                block()
                while stack.pop().tag != tag:
                    pass
            continue
        block()
        if token[2]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag not in EMPTY and not token[4].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1].tag == tag:
                stack.pop()
            elif stack and stack[-1].tag == "p":
                stack.pop()
            stack.append(_Element(tag, _hidden(token[4]), _aside(tag, token[4])))
            if tag == "main" or tag == "article" and any(e.aside for e in stack) and len(_MAIN.findall(html)) == 1:
                for element in stack:
                    element.aside = False
    held.append(html[at:])
    block()
    for around, text in blocks:
        yield "/".join(f"!{e.tag}" if e.hidden or e.aside else e.tag for e in around), text


def _attributes(written: str) -> Iterator[tuple[str, str]]:
    for name, a, b, c in _ATTRIBUTE.findall(written):
        yield name.lower(), (a or b or c).lower()


def _hidden(attributes: str) -> bool:
    """Whether readers do not see the element; ``overflow:hidden`` or ``aria-hidden="false"`` hide nothing."""
    return bool(attributes) and any(name == "hidden" or name == "aria-hidden" and value.strip() == "true" or name == "style" and _UNSEEN.search(unescape(value))
                                    for name, value in _attributes(attributes))


def _aside(tag: str, attributes: str) -> bool:
    """Whether the element, by its kind or a whole name given to it, is not the article; names of the whole page say nothing."""
    if tag in ASIDE or tag in ("html", "body") or not attributes:
        return tag in ASIDE
    return any(name in ("class", "id", "role") and not ASIDE_NAMES.isdisjoint(_NUMBER.sub("", value).replace("_", "-").split())
               for name, value in _attributes(attributes))


@dataclass(frozen=True, slots=True)
class Slot:
    """An entry of a wrapper: ``shared`` names the texts that all ``pages`` with this slot have there."""

    name: str
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    shared: frozenset[str] = frozenset()

    def __str__(self) -> str:
        return self.name + ("", "+", "?", "*")[2 * self.optional + self.repeated]


def _named(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def _in_main(slot: str) -> bool:
    return not MAIN.isdisjoint(slot.split("/"))


def page_wrapper(html: str) -> list[Slot]:
    """The wrapper of a single page.

    A slot that comes again, at once or within a group that repeats, is
    written once as repeated.  Texts are noted only where the wrapper has to
    tell article from frame: neither set apart nor in the main element.
    """
    texts: dict[str, list[str]] = {}
    for slot, text in text_slots(html):
        texts.setdefault(slot, []).append(text)
    return [Slot(slot, repeated=len(found) > 1, shared=frozenset() if "!" in slot or _in_main(slot) else frozenset(map(_named, found)))
            for slot, found in texts.items()]


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """One wrapper that accepts what either accepts.

    What only one of them has becomes optional and keeps its place between its
    neighbours.  Texts that differ in a common slot are content; those that
    agree stay part of the wrapper.
    """
    def both(a: Slot, b: Slot | None) -> Slot:
        if b is None:
            return replace(a, optional=True)
        return Slot(a.name, a.optional or b.optional, a.repeated or b.repeated, a.pages + b.pages, a.shared & b.shared)

    left, right = [s.name for s in wrapper], [s.name for s in other]
    matching = {s.name: s for s in other}
    if left == right:
        return [both(a, b) for a, b in zip(wrapper, other)]
    known, merged = set(left), []
    for kind, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        merged += [both(s, matching.get(s.name)) for s in wrapper[a:b]]
        merged += [both(s, None) for s in other[c:d] if s.name not in known]
    return merged


def write_wrapper(wrapper: list[Slot]) -> str:
    return "\n".join(f"{s.name}\t{int(s.optional)}\t{int(s.repeated)}\t{s.pages}\t{' '.join(sorted(s.shared))}" for s in wrapper)


def read_wrapper(written: str) -> list[Slot]:
    rows = (line.split("\t") for line in written.split("\n") if line)
    return [Slot(name, optional == "1", repeated == "1", int(pages), frozenset(shared.split())) for name, optional, repeated, pages, shared in rows]


def frame_texts(wrapper: list[Slot]) -> frozenset[tuple[str, str]]:
    """(slot, name of the text) of what belongs to the template because enough different pages agree on it."""
    return frozenset((s.name, text) for s in wrapper if s.pages >= TEMPLATE_PAGES for text in s.shared)


def _merge(wrappers: DataFrame, groups: int) -> DataFrame:
    """host and wrapper: those of a host aligned in ``groups`` groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "part"):
            merged = reduce(align, map(read_wrapper, group["wrapper"].to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([group["host"][0].as_py()], pa.string()), pa.array([write_wrapper(merged)], pa.string())],
                                             ["host", "wrapper"])

    part = F.xxhash64("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))
    return wrappers.select(part.alias("part"), "host", "wrapper").repartition("part").sortWithinPartitions("part", "wrapper") \
        .mapInArrow(run, "host string, wrapper string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper, from the columns host and html.

    Pages alike in all that a wrapper notes count once.  The others are aligned
    in groups of bounded size, then the wrappers of the groups, until one is
    left for each host.
    """
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            found = [write_wrapper(page_wrapper(html or "")) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], ["host", "wrapper"])

    wrappers = keep(pages.select("host", "html").mapInArrow(single, "host string, wrapper string").distinct(), "page-wrappers")
    groups = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    while groups > 1:
        groups = -(-groups // GROUP_PAGES)
        wrappers = _merge(wrappers, groups)
    return wrappers


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Blocks of text follow in page order, one space apart; character references
    are decoded.  The article is what the main element holds.  On a page
    without one it is all that is neither set apart nor part of the host's
    template, which is what three or more different pages, and all that have
    that slot, repeat there.  A page that holds nothing else keeps it.  A null
    or empty page has an empty text.  Pages without a url share a wrapper.
    Very long pages are read whole.  Equal rows give equal rows, and an empty
    table an empty result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = []
            for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                found = [(slot, text) for slot, text in text_slots(html or "") if "!" not in slot]
                article = [text for slot, text in found if _in_main(slot)]
                if not article:
                    frame = frame_texts(read_wrapper(wrapper or ""))
                    article = [text for slot, text in found if (slot, _named(text)) not in frame] or [text for _, text in found]
                texts.append(" ".join(article))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host")
    named = pages.select(F.col("page_id").cast("long"), "url", "html", host)
    wrappers = keep(infer_wrappers(named), "wrappers")
    return named.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper") \
        .mapInArrow(read, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(load_table(spark, tables_dir, "pages"))
