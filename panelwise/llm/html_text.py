"""The main text of web pages, by a recurrent labeller of text blocks.

A page is cut into its text blocks, the leaves of its tree.  Each block becomes
a vector: hashed names of the tags, classes and ids above it, hashed words, and
a few measures.  A bidirectional LSTM reads the blocks of a page in order and
back and labels every one by what it and the whole page look like.  Blocks
labelled as article text make the result.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.llm.recurrent import BidirectionalLstm
from panelwise.llm.sample_pages import sample_page

PATH_SLOTS, WORD_SLOTS, MEASURES = 192, 32, 4
HIDDEN = 12
#: Made-up pages that the labeller is trained on, and rounds over them.
TRAINING_PAGES, ROUNDS = 1500, 10
#: Blocks labelled at once: pages are grouped by their number of blocks.
BATCH_BLOCKS = 1 << 14

#: Quotes hide a > only as an attribute's value; a tag that never ends reaches to the end of the page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style head noscript template textarea select option button svg iframe object canvas".split())
#: Silent elements that reach to the end of the page if they have no end tag.
ENDLESS = frozenset("script style textarea".split())
#: What can stand in a head; anything else ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta title style script noscript template noframes".split())
HEAD_TEXTS = frozenset("title style script noscript template noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of the same kind.
SELF_ENDING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


@lru_cache(maxsize=1 << 16)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % slots


@lru_cache(maxsize=1 << 12)
def _path_slots(tag: str, attributes: str) -> tuple[int, ...]:
    names = {tag}
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            names.update((name, *re.split(r"[-_]+", name)))
    return tuple(_slot(n, PATH_SLOTS) for n in names if n)


class EndTags:
    """The next end tag of each kind from a place on; places only move forward, so a page is searched once per kind."""

    def __init__(self, page: str):
        self.page, self.found = page, {}

    def after(self, name: str, at: int) -> int:
        """The place after the end tag of an element whose content starts at ``at``; without one, the rest is its content only if it is endless."""
        if name not in self.found or self.found[name][0] < at:
            end = re.compile(f"</{name}\\b[^>]*>", re.I).search(self.page, at)
            self.found[name] = end.span() if end else (len(self.page) + 1, None)
        end = self.found[name][1]
        return end if end is not None else len(self.page) if name in ENDLESS else at


def _after_head(page: str, at: int, ends: EndTags) -> int:
    """The place where a head ends: after its end tag, or before the first text or element that can't stand in it."""
    while (tag := _TAG.search(page, at)) and not page[at:tag.start()].strip():
        name = (tag[2] or "").lower()
        if tag[1] and name == "head":
            return tag.end()
        if name and not tag[1] and name not in HEAD_PARTS:
            return tag.start()
        at = tag.end()
        if name in HEAD_TEXTS and not tag[1]:
            at = ends.after(name, at)
    return at


def _after_option(page: str, at: int, parent: str) -> int:
    """The place where an option ends: after its end tag, or before the next option or the end tag of what it stands in."""
    end = re.compile(f"</option\\b[^>]*>|(?=<(?:option|optgroup)\\b|</(?:optgroup|select|datalist|{re.escape(parent)})(?![^\\s/>]))", re.I).search(page, at)
    return end.end() if end else at


def blocks(page: str) -> list[tuple[str, tuple[int, ...], int]]:
    """(text, path slots, characters in links) of every text block of a page, in order."""
    out, stack, text = [], [], []
    at, linked, in_link, ends = 0, 0, False, EndTags(page)

    def close() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                out.append((joined, tuple(s for _, slots in stack for s in slots), linked))
            text.clear()
        linked = 0

    silent_until = None
    for tag in _TAG.finditer(page):
        if tag.start() < at:
            continue
        if tag.start() > at:
            text.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = tag[2]
        if not name:
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
        elif name in SILENT:
            if name not in INLINE:
                close()
            if not tag[1] and not tag[3].endswith("/"):
                if name == "head":
                    at = _after_head(page, at, ends)
                elif name == "option":
                    at = _after_option(page, at, stack[-1][0] if stack else "body")
                else:
                    at = ends.after(name, at)
        elif name in INLINE:
            in_link = name == "a" and not tag[1] if name == "a" else in_link
        else:
            close()
            if tag[1]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
            elif name not in VOID:
                if stack and stack[-1][0] in SELF_ENDING.get(name, ()):
                    stack.pop()
                stack.append((name, _path_slots(name, tag[3])))
    if at < len(page):
        text.append(page[at:])
    close()
    return out


def _vectors(pages: list[list]) -> np.ndarray:
    """(block, page, input) of pages, padded to the longest."""
    x = np.zeros((max(map(len, pages)), len(pages), PATH_SLOTS + WORD_SLOTS + MEASURES), np.float32)
    for p, found in enumerate(pages):
        for b, (text, path, linked) in enumerate(found):
            row = x[b, p]
            for slot in path:
                row[slot] = 1
            words = text.lower().split()
            for w in words:
                row[PATH_SLOTS + _slot(w, WORD_SLOTS)] += 1 / len(words)
            row[-4:] = np.log1p(len(words)) / 4, min(1.0, linked / len(text)), text[-1] in ".!?…", "©" in text
    return x


@lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 7) -> BidirectionalLstm:
    """The labeller, fitted to made-up pages; the same seed gives the same model."""
    rng, sample = random.Random(seed), []
    while len(sample) < pages:
        page, labels = sample_page(rng)
        found = blocks(page)
        if found and len(found) == len(labels):
            sample.append((found, labels))
    sample.sort(key=lambda s: len(s[0]))
    batches = []
    for k in range(0, len(sample), 50):
        part = sample[k:k + 50]
        x = _vectors([found for found, _ in part])
        mask, y = np.zeros((2, *x.shape[:2]), np.float32)
        for p, (_, labels) in enumerate(part):
            mask[:len(labels), p], y[:len(labels), p] = 1, labels
        batches.append((x, mask, y))
    rng.shuffle(batches)
    model = BidirectionalLstm(PATH_SLOTS + WORD_SLOTS + MEASURES, HIDDEN)
    model.fit(batches, ROUNDS)
    return model.single()


def main_texts(pages: list[str], model: BidirectionalLstm) -> list[str]:
    """The article text of each page: its blocks joined by a space."""
    found, out = [blocks(p) for p in pages], [""] * len(pages)
    order = [p for p in sorted(range(len(pages)), key=lambda p: len(found[p])) if found[p]]
    while order:
        longest, count = len(found[order[-1]]), 1
        while count < len(order) and (count + 1) * longest <= BATCH_BLOCKS and 2 * len(found[order[-count - 1]]) >= longest:
            count += 1
        part, order = order[-count:], order[:-count]
        x, mask = _vectors([found[p] for p in part]), np.zeros((longest, count), np.float32)
        for k, p in enumerate(part):
            mask[:len(found[p]), k] = 1
        likely = model.probabilities(x, mask) > 0.5
        for k, p in enumerate(part):
            out[p] = " ".join(text for b, (text, _, _) in enumerate(found[p]) if likely[b, k])
    return out


def main_text(page: Column | str) -> Column:
    """The article text of each html page; empty for null pages and pages without an article."""
    model = trained_labeller()

    @F.arrow_udf(T.StringType())
    def texts(pages: pa.Array) -> pa.Array:
        out: list[str] = []
        for k in range(0, len(pages), 500):
            out += main_texts([p or "" for p in pages.slice(k, 500).to_pylist()], model)
        return pa.array(out, pa.string())

    return texts(page)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of (page_id, url, html)."""
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
