"""Language identification: known words first, and shorter and shorter character runs for unseen ones.

Each language has a log frequency for every word it was learned from.  A word that no language
knows is scored by its runs of five characters; if none of those is known, by runs of four, and so
on down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paddock.llm.words import map_text, put_back, set_aside

UNKNOWN = "und"
#: Longest character runs; words are padded with a space on either side, so their ends count too.
LONGEST_RUN = 5
#: Labelled documents that each language is learned from, at most.
DOCS_PER_LANGUAGE = 2000
#: Words and runs seen less often than this are left to the backoff.
LEAST_SEEN = 3
#: Words whose scores a task keeps at hand before it starts anew.
REMEMBERED = 200_000
#: Score below which a text counts as being in none of the learned languages.
LEAST_SCORE = 0.35

_WORD = re.compile(r"[^\W\d_]+")
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@dataclass
class LanguageModel:
    """Scores (one for each of `languages`) of words and of character runs by their length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    runs: list[dict[str, np.ndarray]]

    def word_score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for size in range(len(self.runs), 0, -1):
            table = self.runs[size - 1]
            found = [table[r] for k in range(len(padded) - size + 1) if (r := padded[k:k + size]) in table]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


class _Scores(dict):
    """Row numbers of words in a table of scores that fills up as words turn up."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.word_score(word)
        return at


def learn_languages(docs: DataFrame, language: str = "lang", key: str = "doc_id",
                    docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Word and character-run frequencies of each non-null `language` of `docs`.

    A language is learned from `docs_per_language` documents at most, those whose hashed `key` comes first.
    Only keys and labels are read to choose them.  Null texts and texts without letters teach nothing.
    """
    order = F.xxhash64(F.col(key))
    labelled = docs.where(F.col(language).isNotNull())
    sizes = labelled.groupBy(language).count().collect()
    # About 1.5 times the documents wanted pass a threshold on the hash, and the first of those are taken.
    share = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, min(1.0, 1.5 * docs_per_language / n))]
                         ) if sizes else F.lit(None)
    near = labelled.where((F.pmod(order, F.lit(1 << 30)) / (1 << 30)) < share[F.col(language)]) if sizes else labelled
    first = Window.partitionBy(language).orderBy(order, F.xxhash64("text"))
    chosen = near.withColumn("__n", F.row_number().over(first)).where(F.col("__n") <= docs_per_language)
    counted = chosen.select(F.col(language).cast("string").alias("language"), "text").mapInArrow(
        _count_parts, "language string, size int, part string, n bigint")
    totals = counted.groupBy("language", "size", "part").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN)
    return _model(sorted({str(name) for name, _ in sizes}), totals.toPandas())


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words (as size 0) and character runs of each language within a task."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words.setdefault(language, Counter()).update(_WORD.findall((text or "").lower()))
    for language, counts in words.items():
        parts: Counter = Counter()
        for word, n in counts.items():
            parts[0, word] += n
            padded = f" {word} "
            for size in range(1, LONGEST_RUN + 1):
                for k in range(len(padded) - size + 1):
                    parts[size, padded[k:k + size]] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(parts), pa.string()), pa.array([size for size, _ in parts], pa.int32()),
             pa.array([part for _, part in parts], pa.string()), pa.array(parts.values(), pa.int64())],
            names=["language", "size", "part", "n"])


def _model(languages: list[str], counts) -> LanguageModel:
    """Log frequencies, less their mean over the languages, so that a part all share equally says nothing."""
    place = {name: k for k, name in enumerate(languages)}
    tables: list[dict[str, np.ndarray]] = []
    for size in range(LONGEST_RUN + 1):
        own = counts[counts["size"] == size]
        sums: dict[str, np.ndarray] = {}
        for language, part, n in zip(own["language"], own["part"], own["n"], strict=True):
            sums.setdefault(part, np.zeros(len(languages)))[place[language]] = n
        total = sum(sums.values(), np.zeros(len(languages)))
        table = {}
        for part, n in sums.items():
            logs = np.log((n + 0.5) / (total + 0.5 * len(sums)))
            table[part] = logs - logs.mean()
        tables.append(table)
    return LanguageModel(languages, tables[0], tables[1:])


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """`keep` columns of every document with `lang_pred` and its `score` from 0 to 1.

    The score is the probability of the language if each word were as telling as the average word of the
    text, squared by three words or more of evidence; 1 / languages means that nothing tells them apart.
    The first language in alphabetical order wins a tie.  A text without letters, null or empty, is `und`
    with score 0; so is every text if there was nothing to learn from.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list], Iterable[tuple]]:
        known = sent.value
        memory = _Scores(known)

        def rows(texts: list) -> Iterable[tuple]:
            nonlocal memory
            if len(memory) > REMEMBERED:
                memory = _Scores(known)
            for text in texts:
                yield predict(text.decode() if text else "", memory)
        return rows

    return map_text(docs, start, PREDICTION, "text", keep)


def predict(text: str, memory: _Scores) -> tuple[str, float]:
    """Language and score of one text."""
    languages = memory.model.languages
    if not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    words = _WORD.findall(text.lower())
    if not words:
        return languages[0], 1 / len(languages)
    at = np.fromiter(map(memory.__getitem__, words), np.int64, len(words))
    means = memory.rows[at].mean(0)
    odds = np.exp((means - means.max()) * min(len(words), 3))
    best = int(means.argmax())
    return languages[best], round(float(odds[best] / odds.sum()), 6)


def keep_known_languages(docs: DataFrame, language: str = "lang", least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents of `docs` that are in one of its labelled languages, with the same columns.

    Texts without letters go, and so do those that no learned word or character run speaks for.  A null `language` is
    set to the predicted one.  If no document is labelled there is nothing to judge by, and all stay.
    """
    model = learn_languages(docs, language)
    if not model.languages:
        return docs
    packed = set_aside(docs, "text", language)
    found = identify_language(packed, model, packed.columns)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & ((F.col("score") >= least_score) | F.lit(len(model.languages) == 1)))
    return put_back(kept.withColumn(language, F.coalesce(language, "lang_pred")), docs.columns)
