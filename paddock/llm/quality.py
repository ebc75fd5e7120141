"""Quality rules: repetition, and how far a text's histograms lie from those of its language.

Reference histograms are gathered from the whole corpus for each language: the share of each
class of characters, and the share of each common word.  A document is compared with every
language by Jensen-Shannon distance, and the nearest language counts.  Texts too short for a
histogram to mean anything are not judged by it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.words import ROWS_AT_ONCE, frequent_words, map_text, plain_words, utf8

CLASSES = ("lower", "upper", "digit", "space", "stop", "mark", "symbol", "other")
SYMBOLS = b"#*$%&|<>"
#: A word is common when it makes up this share of the corpus.
COMMON = 0.002
#: Words below which a document is not judged by its characters, and by its common words.
LEAST_FOR_CLASSES = 50
LEAST_FOR_WORDS = 100
#: Largest distances from the nearest language.
MOST_CLASS_DISTANCE = 0.30
MOST_WORD_DISTANCE = 0.60
REPEAT_WINDOW = 5

MEASURES = T.StructType([
    *[T.StructField(c, T.LongType())
      for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    T.StructField("classes", T.ArrayType(T.LongType())),
])


def _class_of_bytes() -> np.ndarray:
    """The class of every byte; continuation bytes of UTF-8 fall in a class of their own, the last."""
    kinds = np.full(256, CLASSES.index("mark"), np.int64)
    for name, members in {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58),
                          "space": [32, *range(9, 14)], "stop": b".,", "symbol": SYMBOLS + b"@\\^_`{}~=+",
                          "other": range(192, 256)}.items():
        kinds[list(members)] = CLASSES.index(name)
    kinds[128:192] = len(CLASSES)
    return kinds


_CLASS = _class_of_bytes()
_SPACES = [32, *range(9, 14)]


def measure(text: bytes | None) -> tuple[int, int, int, int, int, list[int]]:
    """The values of `MEASURES` for one text; zeros for null."""
    if not text:
        return 0, 0, 0, 0, 0, [0] * len(CLASSES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    classes = np.bincount(_CLASS, counts, len(CLASSES) + 1).astype(np.int64)
    points = int(counts.sum() - counts[128:192].sum())
    words = text.split()
    lines = Counter(text.split(b"\n"))
    repeated = sum(n - 1 for line, n in lines.items() if n > 1 and line.split())
    return (len(words), points - int(counts[_SPACES].sum()), int(counts[list(SYMBOLS)].sum()), repeated,
            repeated_words(words), classes[:-1].tolist())


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Number of words inside windows of `window` words that occur more than once."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    runs = ids
    for k in range(1, window):  # each run of k + 1 words gets a number below the number of words
        runs = runs[:-1] * len(words) + ids[k:]
        order = np.unique(runs, return_inverse=True)[1]
        if order.max() == len(order) - 1:
            return 0
        runs = order
    often = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(often), 1)
    np.add.at(covered, np.flatnonzero(often) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of the histogram `a` from each row of `b`, both summing to 1."""
    mean = (a + b) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(mean > 0, mean, 1)), 0).sum(-1)

    return np.sqrt(np.maximum(0, (divergence(np.broadcast_to(a, mean.shape)) + divergence(b)) / 2))


@dataclass
class References:
    """Histograms with a row for each language: over `CLASSES`, and over the common words and all others."""

    place: dict[bytes, int]
    classes: np.ndarray
    words: np.ndarray


def language_references(docs: DataFrame, language: str = "lang", common: float = COMMON) -> References:
    """Character classes and common words of each language, counted over all documents.

    A first pass finds the words that make up `common` of the corpus, of which there are
    2 / `common` at most; a second one counts them in each language.
    """
    frequent = frequent_words(docs, common, plain_words).select("word").orderBy("word").collect()
    place = {row.word: k for k, row in enumerate(frequent)}
    size = len(CLASSES) + len(place) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    found = np.concatenate([measure(text)[-1], word_counts(text, place)])
                    sums[name] = sums.get(name, 0) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))],
            names=["language", "counts"])

    labelled = docs.where(F.col(language).isNotNull() & F.col("text").isNotNull())
    counted = labelled.select(language, utf8("text")).mapInArrow(run, "language string, counts array<bigint>")
    rows = counted.select("language", F.posexplode("counts")).groupBy("language", "pos").agg(F.sum("col")).collect()
    names = {name: k for k, name in enumerate(sorted({row[0] for row in rows}))}
    sums = np.zeros((len(names), size))
    for name, at, n in rows:
        sums[names[name], at] = n
    sums = sums[sums[:, len(CLASSES):].sum(1) > 0]
    classes, words = sums[:, :len(CLASSES)], sums[:, len(CLASSES):]
    return References(place, classes / classes.sum(1, keepdims=True), words / words.sum(1, keepdims=True))


def word_counts(text: bytes | None, place: dict[bytes, int]) -> np.ndarray:
    """How often each common word occurs, and then all other words."""
    words = plain_words(text)
    at = np.fromiter((place.get(w, len(place)) for w in words), np.int64, len(words))
    return np.bincount(at, minlength=len(place) + 1)


def assess_quality(docs: DataFrame, references: References, keep: list[str]) -> DataFrame:
    """`keep` columns of every document with `MEASURES`, `class_distance` and `word_distance`.

    Distances are null for texts under the minimum lengths, for null and empty texts, and where
    the corpus has no labelled text to compare with.
    """
    sent = docs.sparkSession.sparkContext.broadcast(references)
    added = T.StructType([*MEASURES.fields, T.StructField("class_distance", T.DoubleType()),
                          T.StructField("word_distance", T.DoubleType())])

    def start() -> Callable[[list], Iterable[tuple]]:
        known = sent.value

        def rows(texts: list) -> Iterable[tuple]:
            for text in texts:
                found = measure(text)
                by_class = by_word = None
                if found[0] >= LEAST_FOR_CLASSES and len(known.classes):
                    by_class = _nearest(np.array(found[-1], float), known.classes)
                if found[0] >= LEAST_FOR_WORDS and len(known.words):
                    by_word = _nearest(word_counts(text, known.place), known.words)
                yield *found, by_class, by_word
        return rows

    return map_text(docs, start, added, "text", keep)


def _nearest(counts: np.ndarray, references: np.ndarray) -> float | None:
    total = counts.sum()
    return round(float(distance(counts / total, references).min()), 6) if total else None


def repeats_or_is_short() -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def looks_like_its_language() -> Column:
    """Whether no distance that could be measured is too large."""
    return (F.coalesce(F.col("class_distance") <= MOST_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MOST_WORD_DISTANCE, F.lit(True)))
