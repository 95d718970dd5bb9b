"""The main text of web pages by rules on text blocks: no page is seen by more than one task."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedgate.llm.common import slices, table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his in is it not of on or she that the their they this to was
we were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist mit
nach nicht oder sich sie sind über um und von vor war werden wie wir wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous ou par pas plus pour qu que
qui sa se ses son sont sur un une vous
al como con de del el ella en es esta este fue ha la las lo los más no o para pero por que se sin sobre su sus un una y
""".split())

# Elements whose text is never shown, or belongs to no block.
HIDDEN = "script|style|noscript|template|svg|title|textarea|select|iframe|object|annotation-xml|annotation"
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
                 r"""|<(/?)([a-z][^\s/<>]*+)((?:"[^"<]*"|'[^'<]*'|[^<>"'])*+)>|<[/!?a-z][^>]*>""", re.S | re.I)
# Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   # formulas
                   "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
SECTIONS = frozenset("article aside blockquote body dialog div fieldset footer form header main menu nav ol section "
                     "table ul".split())
OUTSIDE = frozenset("nav footer aside form menu dialog button fieldset".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HINT = re.compile(r"(?<![a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?"
                  r"|complementary|consent|contentinfo|cookies?|copyright|disqus|footer|gdpr|login|menu|modal|nav|navbar"
                  r"|navigation|newsletter|notice|pagination|popup|promo|related|replies|respond|share|sharing|sidebar"
                  r"|signup|social|sponsor\w*|subscribe|widget)(?![a-z])", re.I)
UNSEEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none", re.I)


class Block(NamedTuple):
    text: str
    linked: float
    section: int
    outside: bool
    article: bool
    hints: tuple[tuple[int, frozenset[str]], ...]


def hints_of(attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether a section is surroundings by its attributes, and the names that only hint at it.

    A name like ``sidebar`` says what the section is. One like ``has-sidebar`` or
    ``comments-open`` may as well describe a section around the main text.
    """
    names = {n.lower() for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()}
    found = {n for n in names if HINT.search(n)}
    return bool(UNSEEN.search(attributes)) or any(map(HINT.fullmatch, found)), frozenset(found)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with their share of link text and where they stand.

    A tag that the page ends in the middle of is dropped.
    """
    html += ">"  # closes such a tag
    out: list[Block] = []
    text: list[str] = []
    linked = at = sections = 0
    in_link = False
    # Open sections: element, number, outside the main text, inside an article, sections around with hints.
    stack: list[tuple] = [("", 0, False, False, ())]

    def close():
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            out.append(Block(whole, linked / max(1, sum(map(len, text))), *stack[-1][1:]))
        text.clear()
        linked = 0

    for m in TAG.finditer(html):
        piece, at = html[at:m.start()], m.end()
        text.append(piece)
        linked += len(piece) * in_link
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            text.append(" ")
        if not name or name in INLINE:
            continue
        close()
        if m[2] and name in SECTIONS | OUTSIDE:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
                in_link = False
        elif name in SECTIONS | OUTSIDE:
            sections += 1
            _, _, outside, article, hints = stack[-1]
            sure, names = hints_of(m[4] or "") if name != "body" else (False, frozenset())
            outside = outside or sure or name in OUTSIDE or name == "header" and not article
            if names:
                hints = (*hints, (sections, names))
            stack.append((name, sections, outside, article or name in ("article", "main"), hints))
    text.append(html[at:-1])
    linked += len(text[-1]) * in_link
    close()
    return out


def judge(block: Block, short: int, stop_share: float, link_share: float) -> bool | None:
    """First pass: True for main text, False for surroundings, None where the block alone can't tell."""
    if block.outside or block.linked > link_share and not block.article:
        return False
    if len(block.text) < short or block.linked > link_share:
        return None
    words = [w.strip(".,;:!?\"'()*&%$#|").lower() for w in block.text.split()]
    return True if sum(w in STOP_WORDS for w in words) >= stop_share * len(words) else None


def wrapper_names(found: list[Block], first: list[bool | None]) -> set[str]:
    """Names that hint at surroundings, but stand on sections around the main text of this page.

    They are those of a section that holds more main text than all of the page without hints.
    The names count for the whole page, so other sections of the same kind stay too.
    """
    texts = [(b.hints, len(b.text)) for b, label in zip(found, first) if label]
    inside: Counter[int] = Counter()
    around = {}
    for hints, size in texts:
        if hints:
            inside[hints[-1][0]] += size
            around[hints[-1][0]] = hints
    wrappers: set[str] = set()
    for section, size in inside.most_common():
        if size <= sum(n for hints, n in texts if all(names <= wrappers for _, names in hints)):
            break
        wrappers.update(*(names for _, names in around[section]))
    return wrappers


def main_text(html: str, short: int = 60, stop_share: float = 0.15, link_share: float = 0.5) -> str:
    """The main text of one page, its blocks joined by line feeds.

    First pass: blocks in menus, footers, forms, comments and the like, and blocks outside an
    article that are mostly links, are surroundings; blocks of ``short`` characters or more with a share of
    function words of ``stop_share`` or more are main text. Names of sections that only hint at
    surroundings don't count where they stand around the main text (:func:`wrapper_names`). Second pass: every other block
    takes the label of the nearest decided one in its own section of the page. Without one
    there, it is main text inside an article, and else follows the nearest of the page, the
    next one first; on a page without any main text it counts as main text.
    """
    found = blocks(html)
    first = [judge(b, short, stop_share, link_share) for b in found]
    wrappers = wrapper_names(found, first)
    first = [x if all(names <= wrappers for _, names in b.hints) else False for b, x in zip(found, first)]
    decided = [i for i, x in enumerate(first) if x is not None]
    near: dict[int, list[int]] = {}
    for i in decided:
        near.setdefault(found[i].section, []).append(i)
    any_text = True in first
    kept = []
    for i, (block, label) in enumerate(zip(found, first)):
        if label is None:
            peers = near.get(block.section) or ([] if block.article or not any_text else decided)
            label = first[_nearest(peers, i)] if peers else True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(places: list[int], i: int) -> int:
    """The member of sorted ``places`` closest to ``i``, the later one of two."""
    k = bisect_left(places, i)
    return min(places[max(0, k - 1):k + 1], key=lambda p: (abs(p - i), p < i))


def extract_pages(pages: DataFrame, **settings) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page by :func:`main_text`; NULL pages give ''."""
    source = pages.select("page_id", "url", "html")
    kind = source.schema["page_id"].dataType.simpleString()

    def run(batches):
        for part in slices(batches, "html"):
            texts = [main_text(h or "", **settings) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return source.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_pages(table(spark, folder, "pages"))
