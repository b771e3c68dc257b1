"""Extracting the main text of web pages with a recurrent block labeller.

A page is cut into leaf blocks: the text between block-level tags.  Each block
is described by the tags and class names above it, its hashed words and a few
measures.  A bidirectional LSTM reads the blocks in page order and decides for
each one, in the context of the whole page, whether it belongs to the article.

The labeller is trained on pages assembled from known parts (article bodies,
menus, notices, comments and so on), filled with text of the table itself.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import Batches, slices
from chainlake.llm.lstm import Labeller

#: Every name above a block sets three of the path bins, so that no two names look the same.
PATH_BINS, WORD_BINS, MEASURES = 512, 32, 5
TEXT_SAMPLE = 300  # pages whose words fill the training pages
TRAINING_PAGES = 700
EPOCHS = 12

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary
    table tbody td textarea tfoot th thead title tr ul""".split())
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+)>|<[!?/a-z][^>]*>""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int


def leaf_blocks(page: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order, with references decoded and white space collapsed."""
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            path = tuple(name for _, names in stack for name in names) + (f"leaf {stack[-1][0] if stack else ''}",)
            found.append(Block(path, joined, linked))
        text.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        piece = page[at : m.start()]
        at = m.end()
        text.append(piece)
        linked += len(piece) if in_link else 0
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m["end"]
        elif tag in BLOCK_TAGS:
            close_block()
            if m["end"]:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag != "hr":
                if stack and stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or stack and stack[-1][0] == tag == "li":
                    stack.pop()
                values = " ".join("".join(x) for x in _NAMES.findall(m["rest"]))
                stack.append((tag, (tag, *("." + w for w in re.findall(r"[a-z]+", values.lower())))))
    text.append(page[at:])
    close_block()
    return found


@lru_cache(maxsize=100_000)
def _path_bins(name: str) -> list[int]:
    return [xxhash.xxh3_64_intdigest(name, seed) % PATH_BINS for seed in range(3)]


def features(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), PATH_BINS + WORD_BINS + MEASURES), np.float32)
    for i, block in enumerate(blocks):
        for name in block.path:
            out[i, _path_bins(name)] = 1
        words = block.text.lower().split()
        share = 1 / np.sqrt(len(words))
        for word in words:
            out[i, PATH_BINS + xxhash.xxh3_64_intdigest(word) % WORD_BINS] += share * 0.3
        size = len(block.text)
        out[i, -MEASURES:] = (np.log1p(size) / 5, min(block.linked / size, 1), block.text.count(".") / len(words),
                              i / len(blocks), 1)
    return out


#: Ways in which pages mark what is not the article, and the article itself: tag and class names.
AROUND = {
    "menu": ["nav", "header", "div menu", "div nav", "div navbar", "ul navigation", "div breadcrumb", "div header", "div masthead", "div toolbar"],
    "side": ["aside", "div sidebar", "div widget", "div related", "div recommended", "section trending", "div share", "div social", "div tags", "div author-bio"],
    "notice": ["div cookie", "div notice", "div alert", "div consent", "div newsletter", "div popup", "div banner", "dialog", "div gdpr", "div paywall"],
    "advert": ["div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div promo", "aside ad", "section ad-slot"],
    "form": ["form", "form search", "form login", "div subscribe", "form contact", "fieldset"],
    "reply": ["div comments", "section comments", "ol comment-list", "div comment", "div respond", "div discussion", "div disqus", "section replies"],
    "footer": ["footer", "div footer", "div copyright", "div legal", "div bottom"],
}
ARTICLE = ["article", "main", "article post", "div content", "div post", "div entry-content", "div article-body", "div story", "section article",
           "div main", "div text", "div"]


def _element(rng: random.Random, mark: str, inner: str) -> str:
    tag, _, name = mark.partition(" ")
    attribute = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
    return f"<{tag}{attribute}>{inner}</{tag}>"


def training_page(rng: random.Random, words: list[str]) -> tuple[str, list[int]]:
    """A page made up of random parts, and the label of each of its blocks."""
    labels: list[int] = []

    def said(least: int, most: int) -> str:
        return html.escape(" ".join(rng.choices(words, k=rng.randint(least, most))))

    def part(kind: str) -> str:
        count = rng.randint(1, 6 if kind in ("menu", "reply") else 3)
        labels.extend([0] * count)
        item = {"menu": '<li><a href="/x">{}</a></li>', "side": "<li><a href='/x'>{}</a></li>", "form": "<label>{}</label>"}.get(kind, "<p>{}</p>")
        longest = 40 if kind == "reply" else 12
        if count == 1 and rng.random() < 0.6:
            item = "{}"
        return _element(rng, rng.choice(AROUND[kind]), "".join(item.format(said(1, longest)) for _ in range(count)))

    before = "".join(part(k) for k in ("menu", "notice", "advert", "side") if rng.random() < 0.6)
    body = ""
    for i in range(rng.randint(1, 12) if rng.random() < 0.7 else rng.randint(12, 70)):
        if i and rng.random() < 0.08:
            body += part(rng.choice(["advert", "side", "form", "notice"]))
        labels.append(1)
        tag = "h1" if i == 0 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "td", "pre", "div"])
        body += f"<{tag}>{said(1, 12 if tag[0] == 'h' else 80)}</{tag}>"
    if rng.random() < 0.2:
        body += part("reply")
    body = _element(rng, rng.choice(ARTICLE), body)
    after = "".join(part(k) for k in ("side", "reply", "form", "advert", "notice", "footer") if rng.random() < 0.4)
    if rng.random() < 0.3:
        before, after = f"<div class='wrapper'>{before}", f"{after}</div>"
    return f"<html><body>{before}{body}{after}</body></html>", labels


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    x = np.zeros((lengths.max(), len(sequences), *sequences[0].shape[1:]), np.float32)
    for i, s in enumerate(sequences):
        x[: len(s), i] = s
    return x, lengths


def train(pages: DataFrame, seed: int = 3) -> Labeller:
    """Fit a labeller on ``TRAINING_PAGES`` assembled pages with words of at most ``TEXT_SAMPLE`` table rows."""
    rows = pages.where(F.length("html") > 0).select(F.xxhash64("html").alias("key"), F.substring("html", 1, 20_000).alias("html"))
    words = {w for row in rows.orderBy("key").limit(TEXT_SAMPLE).collect() for b in leaf_blocks(row.html) for w in b.text.split()}
    rng = random.Random(seed)
    vocabulary = sorted(words)[:: max(len(words) // 20_000, 1)] or ["text"]
    made = [training_page(rng, vocabulary) for _ in range(TRAINING_PAGES)]
    x, lengths = _padded([features(leaf_blocks(page)) for page, _ in made])
    labels, _ = _padded([np.array(found, np.float32) for _, found in made])
    model = Labeller(x.shape[2])
    model.fit(x, lengths, labels, EPOCHS)
    return model


def label_pages(model: Labeller, pages: list[list[Block]], together: int = 64) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article.  Pages of similar length are read together."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        part, size = [], 0
        while order and (not part or len(part) < together and len(pages[order[-1]]) * (len(part) + 1) <= 20_000):
            part.append(order.pop())
        x, lengths = _padded([features(pages[i]) for i in part])
        odds = model.log_odds(x, lengths)
        for j, i in enumerate(part):
            out[i] = odds[: lengths[j], j] > 0
    return out


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text`` for every row: the blocks of the article, joined by line breaks.

    Null and empty pages and those without an article have an empty text.
    Repeated rows get equal texts, other columns are ignored, and an empty
    table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Batches) -> Batches:
        for batch in slices(batches, 500):
            blocks = [leaf_blocks(page) for page in batch.html]
            chosen = label_pages(shared.value, blocks)
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": [
                "\n".join(b.text for b, keep in zip(found, kept) if keep) for found, kept in zip(blocks, chosen)]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string")
