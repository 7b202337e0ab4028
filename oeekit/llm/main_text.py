"""The main text of web pages, by the text that each root-to-leaf tag path carries.

A page becomes a list of text blocks with their tag paths. For each path the characters
outside links and the punctuation per block are fused into one ratio, smoothed over
neighbouring blocks and held against a threshold. Blocks of such paths show where the article
is: in the article or main element around them or, without one, in the smallest element that
holds them all. Every block there belongs to it, such as headings, quotes and lists.
Elements that a page marks as menus, adverts, forms, comments and the like never count. Where a mark
may also be about the article's subject, such as `related-work`, the element's own ratio decides.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.sources.tables import read_table

#: Part of the strongest path's ratio that a path needs to count as content.
THRESHOLD = 0.15

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*>"
    r"|<(?:svg|math)(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*>(?:.*?</(?P=raw)\s*>|.*)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

_HEADING = re.compile(r"\bh[1-6]\b")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line whose content is no text of the page; unclosed ones end with their parent.
_EMBEDDED = set("button select object svg math template noscript".split())
_INLINE = _EMBEDDED | set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br option optgroup".split()
)
_ASIDE_TAGS = _EMBEDDED | set("nav footer aside form head dialog menu".split())
#: Share of the longest article's text that another article element needs to be more than a teaser.
TEASER = 0.25
#: Elements that a new element of the same kind ends.
_SELF_ENDING = {"li": "li", "p": "p", "td": "td th", "th": "td th", "tr": "tr", "dt": "dt dd", "dd": "dt dd", "option": "option"}
_ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Words in the class, id or role of elements that aren't part of the article.
_ASIDE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs footer contentinfo sidebar aside complementary widget cookie cookies consent gdpr notice notices "
    "alert popup modal overlay dialog newsletter subscribe subscription signup login search share sharing social related "
    "recommended recommendations comment comments disqus reply replies respond pagination pager toolbar masthead topbar hidden".split()
)


#: Such words that can also name what an article or a part of it is about.
_SUBJECT_WORDS = set("search share sharing related notice notices banner alert menu widget navigation comment login hidden".split())
#: Words that don't change what a mark means.
_PLAIN_WORDS = set("box list wrapper wrap container bar area section block links link buttons button icons top bottom left right main site page post item items inner outer content group row col form head title text".split())

_NO, _DOUBTFUL, _SURE = range(3)


def _aside(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is outside the article: _NO, _DOUBTFUL or _SURE."""
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return _SURE
    if not attributes or tag in ("html", "body", "article", "main"):
        return _NO
    found = _NO
    for name, *values in _NAMED.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return _SURE
        if name not in ("class", "id", "role"):
            continue
        if name == "class" and "discussion" in value.split():  # an id of that name is a chapter
            return _SURE
        for mark in re.sub(r"\b(has|with|no)[-_]\w+", "", value).split():
            words = {w for w in re.split(r"[^a-z0-9]+", mark) if w and not w.isdigit()}
            if _ASIDE_WORDS.isdisjoint(words) and not ("header" in words and not in_article):
                continue
            subject = words & _ASIDE_WORDS <= _SUBJECT_WORDS and (name == "id" or bool(words - _ASIDE_WORDS - _PLAIN_WORDS))
            if not (in_article and subject):
                return _SURE
            found = _DOUBTFUL if not _HEADING.fullmatch(tag) else found
    return found


def page_blocks(page: str) -> list[tuple[str, str, tuple[int, ...], int, int]]:
    """Text, tag path, numbers of the enclosing elements, link characters and the number of the
    doubtful element around it, or 0, of each block."""
    blocks, parts = [], []
    stack: list[tuple[str, int, bool, int]] = []  # tag, number, whether it is outside the article, doubtful element
    links = linked = number = at = 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not (stack and stack[-1][2]):
            piece = html.unescape(piece)
            parts.append(piece)
            linked += len(piece.strip()) if links else 0

    def end_block() -> None:
        nonlocal linked
        joined = " ".join("".join(parts).split())
        if joined:
            outer = [e for e in stack if e[0] not in _INLINE]
            doubtful = stack[-1][3] if stack else 0
            blocks.append((joined, "/".join(e[0] for e in outer), tuple(e[1] for e in outer), linked, doubtful))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal links
        links -= sum(e[0] == "a" for e in stack[depth:])
        del stack[depth:]

    for m in _MARKUP.finditer(page):
        text(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            if not (stack and stack[-1][2] and any(e[0] in ("svg", "math") for e in stack)):
                end_block()
        elif tag == "br":
            text(" ")
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None and (tag not in _INLINE or tag in _EMBEDDED or all(e[0] in _INLINE for e in stack[depth:])):
                leave(depth)
        elif tag not in _VOID:
            ended = _SELF_ENDING.get(tag, "").split() + ["p"] * (tag in _ENDS_P)
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ended:
                    leave(i)
                    break
                if stack[i][0] not in _INLINE and stack[i][0] != "p":
                    break
            number += 1
            in_article = any(e[0] in ("article", "main") for e in stack)
            aside = _SURE if stack and stack[-1][2] else _aside(tag, m["attributes"], in_article)
            doubtful = stack[-1][3] if stack else 0
            stack.append((tag, number, aside == _SURE, doubtful or (number if aside == _DOUBTFUL else 0)))
            links += tag == "a"
    text(page[at:])
    end_block()
    return blocks


def _article_roots(content: list[tuple[str, tuple[int, ...]]]) -> tuple[set[int], bool]:
    """Numbers of the elements that hold the article, from the paths and elements of its blocks,
    and whether that is the whole page."""
    marked = set()
    for path, elements in content:
        marked.update([e for tag, e in zip(path.split("/"), elements) if tag in ("article", "main")][:1])
    if marked:
        return marked, False
    # A block's own element isn't its container, or a lone paragraph would lose its heading.
    shared = os.path.commonprefix([elements[:-1] for _, elements in content])
    if not shared:
        return {0}, True
    return {shared[-1]}, content[0][0].split("/")[len(shared) - 1] in ("html", "body")


def _teasers(blocks: list[tuple]) -> np.ndarray:
    """Which blocks are in an article element that is short beside the longest one."""
    tags = [dict(zip(elements, path.split("/"))) for _, path, elements, _, _ in blocks]
    article = np.array([next((e for e, tag in own.items() if tag == "article"), 0) for own in tags])
    _, own = np.unique(article, return_inverse=True)
    size = np.bincount(own, [len(text) for text, *_ in blocks])[own]
    return (article > 0) & (size < TEASER * size.max(where=article > 0, initial=0))


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    blocks = [block for block, short in zip(blocks, _teasers(blocks)) if not short]
    paths, path_of = np.unique([block[1] for block in blocks], return_inverse=True)
    plain = np.array([max(0, len(text) - linked) for text, _, _, linked, _ in blocks], float)
    marks = np.array([len(re.findall(r"[.,;:!?…。，、！？]", text)) for text, *_ in blocks], float) * (plain > 0)
    count = np.bincount(path_of)
    # Both grow with a block's length, so the root of their product grows in step with it.
    ratio = np.sqrt(np.bincount(path_of, plain) / count * (1 + np.bincount(path_of, marks) / count))
    around = np.pad(ratio[path_of], 1, mode="edge")
    smooth = np.bincount(path_of, (around[:-2] + 2 * around[1:-1] + around[2:]) / 4) / count
    doubtful, element = np.unique([block[4] for block in blocks], return_inverse=True)
    several = np.bincount(element)
    own_ratio = np.sqrt(np.bincount(element, plain) / several * (1 + np.bincount(element, marks) / several))
    wanted = ((doubtful == 0) | (own_ratio >= THRESHOLD * ratio.max()))[element]
    content = wanted & (smooth >= THRESHOLD * smooth.max())[path_of] & (ratio >= THRESHOLD * ratio.max())[path_of]
    roots, whole_page = _article_roots([(path, elements) for (_, path, elements, _, _), ok in zip(blocks, content) if ok])
    inside = wanted & np.array([not roots.isdisjoint((0, *elements)) for _, _, elements, _, _ in blocks])
    if whole_page:
        # The whole page is the article: links before and after its text are menus, headings aside.
        between = np.logical_or.accumulate(content) & np.logical_or.accumulate(content[::-1])[::-1]
        links = np.array([2 * linked > len(text) and not _HEADING.search(path) for text, path, _, linked, _ in blocks])
        inside &= between | ~links
    kept = [text for (text, *_), ok in zip(blocks, content | inside) if ok]
    return "\n".join(kept)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of `pages` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page and one without an article have the empty text. Repeated rows are read
    each time, null ids and addresses stay, and other columns are ignored.
    """
    source = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return source.mapInArrow(_extracted, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
