"""Finds and removes passages of benchmark items in documents with a generalised suffix automaton.

The automaton holds every run of words of the test items.  A document's words stream through
it one by one, and the automaton keeps the longest run that ends at the current word and also
occurs in an item.  Once that run reaches the length of a window (10 words, or a whole item
that is shorter), the words of the window are hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.words import map_text, plain_words, put_back, replace_spans, set_aside, with_text
from paddock.storage import cut_lineage

WINDOW = 10
#: Characters of test items in one automaton; larger sets of items take several passes.
ITEM_CHARS = 1_000_000

SPAN = T.StructType([T.StructField(c, T.IntegerType()) for c in ("first_word", "end_word", "start", "end")])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(SPAN)),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
])


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        own: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            self._mark(name, words, window, own)
        #: For each state: (window length, items) of the windows its runs end with, shortest first.
        self.windows: list[tuple] = [()] * len(self.edges)
        for state in sorted(range(1, len(self.edges)), key=self.longest.__getitem__):
            mine = tuple((size, tuple(sorted(names))) for size, names in sorted(own.get(state, {}).items()))
            self.windows[state] = self.windows[self.link[state]] + mine
        self.least = [found[0][0] if found else 1 << 60 for found in self.windows]

    def _extend(self, last: int, word: bytes) -> int:
        edges, link, longest = self.edges, self.link, self.longest
        known = edges[last].get(word)
        if known is not None and longest[known] == longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._add({}, longest[last] + 1, 0)
        state = last
        while state != -1 and word not in edges[state]:
            edges[state][word] = new
            state = link[state]
        if state != -1:
            target = edges[state][word]
            link[new] = target if longest[target] == longest[state] + 1 else self._split(state, target, word)
        return new

    def _add(self, edges: dict[bytes, int], longest: int, link: int) -> int:
        self.edges.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.edges) - 1

    def _split(self, state: int, target: int, word: bytes) -> int:
        """A state of its own for the shorter runs of `target`, those that `state` leads to."""
        short = self._add(dict(self.edges[target]), self.longest[state] + 1, self.link[target])
        self.link[target] = short
        while state != -1 and self.edges[state].get(word) == target:
            self.edges[state][word] = short
            state = self.link[state]
        return short

    def _mark(self, name: str, words: list[bytes], window: int, own: dict[int, dict[int, set[str]]]) -> None:
        size = min(window, len(words))
        state = 0
        for at, word in enumerate(words, 1):
            state = self.edges[state][word]
            if at >= size:
                end = state
                while self.longest[self.link[end]] >= size:
                    end = self.link[end]
                own.setdefault(end, {}).setdefault(size, set()).add(name)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of the words that lie in a window, and the items whose windows occur."""
        edges, link, longest, least = self.edges, self.link, self.longest, self.least
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            following = edges[state].get(word)
            if following is None:
                while state and following is None:
                    state = link[state]
                    following = edges[state].get(word)
                if following is None:
                    length = 0
                    continue
                length = longest[state]
            state = following
            length += 1
            if length >= least[state]:
                for size, names in self.windows[state]:
                    if size > length:
                        break
                    items.update(names)
                    first = at - size
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, items


def find_benchmark_passages(docs: DataFrame, items: DataFrame, item_id: str = "item_id", window: int = WINDOW,
                            item_chars: int = ITEM_CHARS) -> DataFrame:
    """All rows and columns of `docs`, with `n_words`, `hit_spans` and `hit_items`.

    `hit_spans` are the merged spans inside any window of an item, in words (`first_word`, `end_word`) and in
    characters (`start`, `end`), all from 0 with an exclusive end.  `hit_items` are the ids of the items whose
    windows occur, sorted as strings.  Null and empty texts have no words and no spans, and items without
    words have no windows.  Items without an id are searched for but not named; items that share an id count
    as one.  Repeated documents are treated alike.  Columns of `docs` named like an added one are replaced.

    The automaton is sent to every task, so the items are cut into blocks of about `item_chars`
    characters, and the documents are searched for one block after the other.
    """
    docs = docs.drop(*FOUND.names)
    texts = items.select(F.col(item_id).cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    chars = texts.select(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // item_chars))
    for k in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).collect()
        automaton = ItemAutomaton([(row.name, plain_words(row.text)) for row in block], window)
        if not k:
            docs = _search(docs, automaton)
        else:
            before = docs.drop("n_words").withColumnsRenamed({"hit_spans": "__spans", "hit_items": "__items"})
            docs = _search(before, automaton).withColumns({
                "hit_spans": _union(F.concat("__spans", "hit_spans")),
                "hit_items": F.array_sort(F.array_union("__items", "hit_items")),
            }).drop("__spans", "__items")
        if blocks > 1:
            docs = cut_lineage(docs)
    return docs


def _search(docs: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(automaton)

    def start() -> Callable[[list], Iterable[tuple]]:
        search = sent.value.search

        def rows(texts: list) -> Iterable[tuple]:
            for text in texts:
                words = plain_words(text)
                spans, items = search(words)
                yield len(words), _in_text(text, spans) if spans else [], sorted(items - {None})
        return rows

    return map_text(docs, start, FOUND, "text", docs.columns)


def _in_text(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """The spans of words with the characters that they cover."""
    ends = [m.span() for m in _WORD.finditer(text)]
    return [(first, end, len(text[:ends[first][0]].decode()), len(text[:ends[end - 1][1]].decode()))
            for first, end in spans]


def _union(spans: Column) -> Column:
    """Merges spans that overlap or touch."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"),
                          F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
                          last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touching = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end_word"] >= span["first_word"])
        return F.when(touching, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(T.ArrayType(SPAN)), add)


def hit_words() -> Column:
    """Number of words inside the spans."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, longest: int = WINDOW,
                              coverage: float = 0.5) -> DataFrame:
    """`docs` without the passages of `items`; same columns, with `n_chars` counted anew where a text changes.

    Spans of `longest` words or more are cut out of the text.  A document goes altogether when hit words make
    up more than `coverage` of it, since little of its own would remain.  Rows with null or empty texts stay
    as they are.
    """
    found = find_benchmark_passages(set_aside(docs, "text"), items)
    kept = found.where(hit_words() <= coverage * F.col("n_words"))
    spans = F.filter("hit_spans", lambda s: s["end_word"] - s["first_word"] >= longest)
    cut = with_text(kept, replace_spans(F.col("text"), spans, lambda _: F.lit(None).cast("string")))
    return put_back(cut, docs.columns)


_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
