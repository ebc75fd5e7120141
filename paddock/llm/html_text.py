"""Main text of web pages: a recurrent network labels every block of a page as article or not.

A page is cut into blocks of text, each with the tags (and their classes and ids) above it.  A bidirectional LSTM
reads the blocks in order, as hashed vectors of tag paths and words, so each label draws on the whole page.
It learns from layouts that are put together here from the texts of real pages, since those carry no labels.  Names of
classes are made up in a share of the layouts, so the place in the page has to tell what no known name does.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.words import map_text

#: Elements that stand within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("head script style template noscript iframe object svg canvas select textarea button".split())
#: Elements that can stand in a head; any other one, or text, ends a head without an end tag.
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
#: Open elements that a new block element of the same group ends, as in `<li>one<li>two`.
CLOSED_BY = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 1024, 128, 12
INPUTS = PATH_SIZE + WORD_SIZE + 4
#: Blocks that are labelled at a time, unless a single page has more.
BLOCKS_AT_ONCE = 20_000
#: A word repeated over and over counts as this share of its block.
MOST_SHARE = 0.1
#: Pages whose texts the training layouts are made of, at most, and how many layouts are made.
SAMPLE_PAGES, LAYOUTS = 200, 800
TEXT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


class Block(NamedTuple):
    """A block of text: the hashed names of the elements above it, each once, and the share of it that is in links."""

    path: np.ndarray
    text: str
    linked: float


class _Blocks(HTMLParser):
    """Collects the blocks of a page.

    Names above a block are counted while elements open and close, so deep pages take no more memory than flat ones.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[int]]] = []
        self.tags: defaultdict[str, int] = defaultdict(int)
        self.names: dict[int, int] = {}  # hashed names of open elements, and how many have each
        self.path: np.ndarray | None = None  # of the last block, until an element opens or closes
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0
        self.found: list[Block] = []

    def end_block(self) -> None:
        whole = "".join(self.parts)
        text = " ".join(whole.split())
        if text:
            if self.path is None:
                self.path = np.fromiter(self.names, np.uint16, len(self.names))
            self.found.append(Block(self.path, text, self.linked / len(whole)))
        self.parts, self.linked = [], 0

    def _end_head(self, at: int) -> None:
        if self.open[at][0] == "head":
            self.end_block()
            self._close(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.tags["head"]:  # ends a head even if something in it was left open
            for k in reversed(range(len(self.open))):
                self._end_head(k)
        elif self.open and tag not in IN_HEAD:
            self._end_head(len(self.open) - 1)
        if tag not in INLINE:
            self.end_block()
            self._close_implied(tag)
        if tag in ("br", "img"):
            self.parts.append(" ")
        if tag not in VOID:
            marks = [word for key, value in attrs if key in ("class", "id", "role") for word in _MARK.findall(value or "")]
            slots = _slots([tag, *(mark.lower() for mark in marks)], PATH_SIZE)
            self.open.append((tag, slots))
            self._count(tag, slots, 1)

    def _count(self, tag: str, slots: list[int], by: int) -> None:
        """Notes that an element opened or closed."""
        self.tags[tag] += by
        self.hidden += by * (tag in HIDDEN)
        for slot in slots:
            count = self.names.get(slot, 0) + by
            if count:
                self.names[slot] = count
            else:
                del self.names[slot]
        self.path = None

    def _close_implied(self, tag: str) -> None:
        """Ends what a new block element ends without an end tag."""
        ended = CLOSED_BY.get(tag, {"p"})
        left = sum(map(self.tags.__getitem__, ended))
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if not left:
                break
            if name in ended:
                self._close(k)
                left -= 1
            elif name not in INLINE:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.tags[tag]:
            self._close(next(k for k in reversed(range(len(self.open))) if self.open[k][0] == tag))

    def _close(self, at: int) -> None:
        for tag, slots in self.open[at:]:
            self._count(tag, slots, -1)
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open and data.strip():
            self._end_head(len(self.open) - 1)
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.tags["a"] else 0


_MARK = re.compile(r"[A-Za-z]+")


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(maxsize=1 << 16)
def _hash(name: str) -> int:
    return crc32(name.encode())


def _slots(names: Iterable[str], size: int) -> list[int]:
    return [h % size for h in map(_hash, names)]


def vectors(blocks: list[Block]) -> np.ndarray:
    """For each block: hashed tag path, hashed words as shares, its length, how many full stops it has, and its links."""
    found = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text, linked) in zip(found, blocks, strict=True):
        row[path] = 1
        words = text.lower().split()
        shares = np.bincount(_slots(words, WORD_SIZE), minlength=WORD_SIZE) / len(words)
        row[PATH_SIZE:-4] = np.minimum(shares, MOST_SHARE)
        row[-4:] = np.log1p(len(words)) / 5, text.count(".") / len(words), linked, 1
    return found


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with a logistic output, trained and run in numpy."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 3) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        size = HIDDEN_SIZE
        shapes = {"x0": (INPUTS, 4 * size), "h0": (size, 4 * size), "x1": (INPUTS, 4 * size), "h1": (size, 4 * size),
                  "out": (2 * size + 1, 1)}
        weights = {k: (rng.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes.items()}
        weights["x0"][:PATH_SIZE] = weights["x1"][:PATH_SIZE] = 0  # names that no layout has mean nothing
        return cls(weights)

    def _read(self, gates: np.ndarray, direction: int, steps: list[tuple] | None) -> np.ndarray:
        """Hidden states for the weighted inputs of a batch (pages, blocks, gates).  `steps` takes what training needs."""
        weights = self.weights[f"h{direction}"]
        h = c = np.zeros((len(gates), HIDDEN_SIZE), np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN_SIZE), np.float32)
        for t in range(gates.shape[1]):
            z = gates[:, t] + h @ weights
            i, f, o = np.split(1 / (1 + np.exp(-z[:, :3 * HIDDEN_SIZE])), 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN_SIZE:])
            if steps is not None:
                steps.append((i, f, o, g, c, h))
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
        return states

    def _gates(self, x: np.ndarray) -> np.ndarray:
        return x @ np.concatenate([self.weights["x0"], self.weights["x1"]], 1)

    def _states(self, weighted: np.ndarray, mask: np.ndarray, steps: tuple[list | None, list | None]) -> np.ndarray:
        """Both directions side by side; the backward one reads each page from its own last block."""
        turn = _turned(mask)[..., None]
        gates = np.zeros((*mask.shape, 8 * HIDDEN_SIZE), np.float32)
        gates[mask] = weighted
        ahead = self._read(gates[..., :4 * HIDDEN_SIZE], 0, steps[0])
        back = self._read(np.take_along_axis(gates[..., 4 * HIDDEN_SIZE:], turn, 1), 1, steps[1])
        return np.concatenate([ahead, np.take_along_axis(back, turn, 1), np.ones((*mask.shape, 1), np.float32)], 2)

    def scores(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """The probability that each block belongs to the article, for each page."""
        blocks = [block for page in pages for block in page]
        weighted = np.empty((len(blocks), 8 * HIDDEN_SIZE), np.float32)
        for at in range(0, len(blocks), 2048):
            weighted[at:at + 2048] = self._gates(vectors(blocks[at:at + 2048]))
        states = self._states(weighted, _mask(pages), (None, None))
        found = 1 / (1 + np.exp(-(states @ self.weights["out"])[..., 0]))
        return [row[:len(page)] for row, page in zip(found, pages, strict=True)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks."""
        x, mask = np.concatenate(pages), _mask(pages)
        y = np.zeros(mask.shape, np.float32)
        y[mask] = np.concatenate(labels)
        steps, back_steps, turn = [], [], _turned(mask)
        states = self._states(self._gates(x), mask, (steps, back_steps))
        error = (1 / (1 + np.exp(-(states @ self.weights["out"])[..., 0])) - y) * mask / mask.sum()
        found = {"out": np.einsum("pts,pt->s", states, error)[:, None]}
        down = error[..., None] * self.weights["out"][:-1, 0]
        back_down = np.take_along_axis(down[..., HIDDEN_SIZE:], turn[..., None], 1)
        gates, found["h0"] = self._back(steps, down[..., :HIDDEN_SIZE], 0)
        back_gates, found["h1"] = self._back(back_steps, back_down, 1)
        both = np.concatenate([gates, np.take_along_axis(back_gates, turn[..., None], 1)], 2)
        found["x0"], found["x1"] = np.split(x.T @ both[mask], 2, axis=1)
        return found

    def _back(self, steps: list[tuple], down: np.ndarray, direction: int) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's weighted inputs, in its reading order, and of its weights between states."""
        weights = self.weights[f"h{direction}"]
        dz = np.zeros((len(down), len(steps), 4 * HIDDEN_SIZE), np.float32)
        own = np.zeros_like(weights)
        dh = dc = np.zeros((len(down), HIDDEN_SIZE), np.float32)
        for t in reversed(range(len(steps))):
            i, f, o, g, before, h = steps[t]
            tanh = np.tanh(f * before + i * g)
            dh = dh + down[:, t]
            dc = dc + dh * o * (1 - tanh ** 2)
            dz[:, t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o),
                                       dc * i * (1 - g ** 2)], 1)
            own += h.T @ dz[:, t]
            dh, dc = dz[:, t] @ weights.T, dc * f
        return dz, own

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 10, rate: float = 0.01) -> None:
        """Adam over batches of 16 pages of about the same length, so that little is padded."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        lengths = np.array([len(page) for page in pages])
        for _ in range(rounds):
            order = np.lexsort((rng.random(len(pages)), lengths))
            for at in rng.permutation(range(0, len(order), 16)):
                some = order[at:at + 16]
                step += 1
                for k, g in self.gradients([pages[n] for n in some], [labels[n] for n in some]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


def _mask(pages: list[np.ndarray]) -> np.ndarray:
    """Which places of a batch, as wide as its longest page, hold a block."""
    return np.arange(max(map(len, pages))) < np.array([len(page) for page in pages])[:, None]


def _turned(mask: np.ndarray) -> np.ndarray:
    """Positions that turn the blocks of each page around and leave the padding where it is."""
    at, sizes = np.arange(mask.shape[1]), mask.sum(1)[:, None]
    return np.where(mask, sizes - 1 - at, at)


#: Wrappers of parts that are no article, and wrappers of articles, the usual ones more often; a part may stand in either kind of element.
ASIDE = [
    "nav", "footer", "header", "aside", "form", "dialog",
    *[f'{tag} {key}="{name}"' for tag in ("div", "section", "ul") for key in ("class", "id") for name in (
        "menu", "navbar", "navigation", "breadcrumb", "header", "masthead", "footer", "sidebar", "side-bar", "widget", "ad",
        "ads", "advert", "advertisement", "banner", "sponsored", "promo", "notice", "cookie-notice", "cookie-banner", "consent",
        "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search", "share", "social", "related",
        "recommended", "tags", "pagination", "copyright", "comments", "comment", "comment-list", "reply", "replies",
        "discussion", "disqus", "reader-comments", "responses", "legal", "disclaimer", "imprint")],
]
MAIN = [*["article", "main"] * 8, *[f'div {key}="{name}"' for key in ("class", "id") for name in (
    "content", "article", "post", "entry", "story", "main", "post-content", "entry-content", "article-body")]]


#: Share of the layouts in which the names of other parts than the article, or else of the article, are made up.
UNKNOWN_ASIDE, UNKNOWN_MAIN = 0.45, 0.15


def make_layout(texts: list[str], rng: random.Random) -> tuple[list[Block], np.ndarray]:
    """A made-up page: the blocks of an article among parts of other kinds, and which blocks are the article's."""
    def part(wrapper: str, mark: str) -> str:
        inner, text = [], rng.choice(texts)
        for _ in range(rng.randint(1, 5) if mark else min(60, 1 + int(rng.expovariate(0.1)))):
            text = rng.choice([text, *rng.choices(texts, k=4)])  # some blocks are repeated
            if mark and not rng.randrange(3):
                text = text[:rng.randint(5, 60)]
            tag = rng.choice(["p", "p", "h2", "li", "div", "blockquote"] if not mark else ["p", "li", "a", "div", "h3", "label"])
            inner.append(f"<{tag}>{mark}{text}</{tag}>")
            if not mark and not rng.randrange(6):
                inner.append(part(rng.choice(ASIDE[3:]), "\x01"))  # such parts also stand within articles
        return f"<{wrapper}>{''.join(inner)}</{wrapper.split()[0]}>"

    def unknown() -> str:
        return f'{rng.choice(["div", "section"])} class="{"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))}"'

    kind = rng.random()
    aside = [part(unknown() if kind < UNKNOWN_ASIDE else rng.choice(ASIDE), "\x01") for _ in range(rng.randint(2, 7))]
    cut = rng.randint(0, len(aside))
    body = f"<h1>{rng.choice(texts)[:60]}</h1>" + part("div", "").removeprefix("<div>").removesuffix("</div>")
    wrapper = unknown() if kind > 1 - UNKNOWN_MAIN else rng.choice(MAIN)
    main = f"<{wrapper}>{body}</{wrapper.split()[0]}>"
    blocks = blocks_of(f"<html><body>{''.join(aside[:cut])}{main}{''.join(aside[cut:])}</body></html>")
    labels = np.array([not block.text.startswith("\x01") for block in blocks], np.float32)
    return [block._replace(text=block.text.replace("\x01", "") or "-") for block in blocks], labels


def learn_blocks(pages: DataFrame, html: str = "html", sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> BlockLabeller:
    """Trains a labeller on `layouts` made-up pages with texts of at most `sample` different pages.

    The pages are those whose hashed content comes first, so their order and number do not matter.  Only hashes are
    compared between tasks, and whole pages leave the tasks only if they are in the sample.
    """
    hashed = pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("h")).where("html is not null")
    first = [row.h for row in hashed.select("h").distinct().orderBy("h").limit(sample).collect()]
    rows = hashed.where(F.col("h").isin(first)).groupBy("h").agg(F.first("html").alias("html")).orderBy("h").collect()
    texts = [block.text.replace("<", " ").replace("&", " ") for row in rows for block in blocks_of(row.html)]
    texts = [text for text in texts if text.strip()]
    rng = random.Random(11)
    made = [make_layout(texts or ["text"], rng) for _ in range(layouts)]
    labeller = BlockLabeller.new()
    labeller.train([vectors(blocks) for blocks, _ in made], [labels for _, labels in made])
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller, keep: list[str], html: str = "html") -> DataFrame:
    """`keep` columns of every page with the `text` of its article and `n_chars`.

    Blocks are in page order, one to a line, with their white space reduced to single spaces.  Null and empty pages, and
    pages without an article, have an empty text.  Repeated rows are treated alike.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def start() -> Callable[[list], Iterable[tuple]]:
        known = sent.value

        def rows(found: list) -> Iterable[tuple]:
            blocks = [blocks_of(page.decode()) if page else [] for page in found]
            texts = [""] * len(found)
            for some in _batches([len(own) for own in blocks]):
                for k, scores in zip(some, known.scores([blocks[k] for k in some]), strict=True):
                    texts[k] = "\n".join(block.text for block, score in zip(blocks[k], scores, strict=True) if score > 0.5)
            return ((text, len(text)) for text in texts)
        return rows

    return map_text(pages, start, TEXT, html, keep)


def _batches(sizes: list[int]) -> Iterable[list[int]]:
    """Places of pages that have blocks, with pages of about the same length together and few blocks in each batch."""
    some: list[int] = []
    for k in sorted((k for k, size in enumerate(sizes) if size), key=sizes.__getitem__):
        if some and (len(some) == 64 or (len(some) + 1) * sizes[k] > BLOCKS_AT_ONCE):
            yield some
            some = []
        some.append(k)
    if some:
        yield some
