"""Language-model scores: how well a small network predicts each word of a text from the words on both sides.

Words are hidden one at a time, and the network names them from the two words before and the two after.
The sum of the log-probabilities is the pseudo-likelihood of a document.  To be fast, a word is named in two
steps: first its group, and then the word within the group.

The network has numbers of its own for common words only.  It tells the rarer ones apart by their endings, and
the chance of each word among those of its ending comes from counts of all words of the corpus.  These counts
stay a table, which is joined with the words of the texts, so they may grow with the corpus.

The network starts from plain word frequencies and learns what the context adds to them, with every word hidden once.
Documents are dealt into shards of like size by their hash.  In each of several rounds, every shard trains the network on
its next part, and the results are averaged, weighted by words.  So the model depends on the texts alone and not on how
the table is split, and it is drawn from the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from paddock.llm.words import ROWS_AT_ONCE, plain_words, utf8
from paddock.storage import cut_lineage

GROUP = 32
#: Words are numbered up to this; the last group stands for all rarer words, by their endings.
VOCABULARY = GROUP * GROUP
OFFSETS = (-2, -1, 1, 2)
SIZE = 16
#: Words hidden at a time while training, and the length of a step.
HIDDEN, RATE = 4096, 5.0
#: Words that a shard is meant to hold, and the parts in which it is trained.
SHARD_WORDS, ROUNDS = 2_000_000, 4
#: Words whose scores are worked out at a time.
CHUNK = 20_000
#: Distinct words that a task counts before it passes them on, and rarer words of the texts that share a lookup.
COUNTED, LOOKED_UP = 500_000, 1_000_000


class WordIds:
    """Numbers of words: the common ones have their own, others share those of the last group by their ending.

    `common` says how often the corpus has each common word, the most frequent ones first.
    `totals` says how many words of the corpus have each of the endings, without the common ones.
    """

    def __init__(self, common: dict[bytes, int], totals: dict[int, int]):
        self.own = {w: k for k, w in enumerate(common)}
        self.totals = np.array([totals.get(k, 0) for k in range(GROUP)], float)
        n = np.concatenate([[common[w] for w in self.own], np.zeros(VOCABULARY - GROUP - len(self.own)), self.totals]) + 0.5
        n = n.reshape(-1, GROUP)
        #: Logarithms of the frequencies of the groups, and of the words within their groups.
        self.of_groups = np.log(n.sum(1) / n.sum()).astype(np.float32)
        self.in_groups = np.log(n / n.sum(1, keepdims=True)).astype(np.float32)

    def of(self, words: list[bytes]) -> np.ndarray:
        find, rest = self.own.get, VOCABULARY - GROUP
        found = (n if (n := find(w)) is not None else rest + _ending(w) for w in words)
        return np.fromiter(found, np.int64, len(words))


def _ending(word: bytes) -> int:
    return (word[-1] * 7 + len(word)) % GROUP


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares of exp(x) in each row.  The logarithms of frequencies in x keep it far from the bound."""
    x = np.exp(np.minimum(x, 80))
    return x / (x @ np.ones((x.shape[1], 1), x.dtype))  # a product sums short rows fastest


@dataclass
class MaskedModel:
    """Tables of the network, each with rows of `SIZE` numbers, and the word frequencies that it starts from."""

    ids: WordIds
    context: np.ndarray  # for each offset and word, then one for text edges
    groups: np.ndarray
    words: np.ndarray

    @classmethod
    def new(cls, ids: WordIds, seed: int = 1) -> MaskedModel:
        context = np.random.default_rng(seed).standard_normal((len(OFFSETS) * (VOCABULARY + 1), SIZE)) * 0.1
        return cls(ids, context.astype(np.float32), np.zeros((GROUP, SIZE), np.float32), np.zeros((VOCABULARY, SIZE), np.float32))

    def stacked(self) -> np.ndarray:
        return np.concatenate([self.context, self.groups, self.words])

    @classmethod
    def unstacked(cls, ids: WordIds, rows: np.ndarray) -> MaskedModel:
        ends = np.cumsum([len(OFFSETS) * (VOCABULARY + 1), GROUP])
        return cls(ids, *(part.copy() for part in np.split(rows.astype(np.float32), ends)))

    def _hidden(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        padded = np.concatenate([[VOCABULARY] * 2, ids, [VOCABULARY] * 2])
        rows = [padded[at + 2 + o] + k * (VOCABULARY + 1) for k, o in enumerate(OFFSETS)]
        return np.tanh(sum(self.context.take(row, axis=0) for row in rows)), np.concatenate(rows)

    def _by_group(self, hidden: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """For words in the order of their groups: each group, where its words are, and the chances within the group."""
        ends = np.searchsorted(group, np.arange(GROUP + 1))
        for g in np.flatnonzero(np.diff(ends)):
            own = slice(ends[g], ends[g + 1])
            yield g, own, _softmax(hidden[own] @ self.words[g * GROUP:(g + 1) * GROUP].T + self.ids.in_groups[g])

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Of each word, given those on both sides.  `VOCABULARY` marks a text edge, which is not scored."""
        found = np.zeros(len(ids))
        scored = np.flatnonzero(ids < VOCABULARY)
        for start in range(0, len(scored), CHUNK):
            at = _in_order(ids, scored[start:start + CHUNK])
            hidden, group = self._hidden(ids, at)[0], ids[at] // GROUP
            chance = _softmax(hidden @ self.groups.T + self.ids.of_groups)[np.arange(len(at)), group]
            for _, own, chances in self._by_group(hidden, group):
                chance[own] *= chances[np.arange(len(chances)), ids[at[own]] % GROUP]
            found[at] = np.log(chance + 1e-30)
        return found

    def learn(self, ids: np.ndarray, at: np.ndarray) -> None:
        """One step of gradient descent on the hidden words at `at`."""
        at = _in_order(ids, at)
        hidden, rows = self._hidden(ids, at)
        group = ids[at] // GROUP
        error = _softmax(hidden @ self.groups.T + self.ids.of_groups)
        error[np.arange(len(at)), group] -= 1
        down = error @ self.groups
        self.groups -= RATE / len(at) * (error.T @ hidden)
        for g, own, error in self._by_group(hidden, group):
            table = self.words[g * GROUP:(g + 1) * GROUP]
            error[np.arange(len(error)), ids[at[own]] % GROUP] -= 1
            down[own] += error @ table
            table -= RATE / np.sqrt(len(error) * len(at)) * (error.T @ hidden[own])
        down *= 1 - hidden ** 2
        rows = rows.astype(np.uint16)
        order = np.argsort(rows, kind="stable")
        found, starts, counts = np.unique(rows[order], return_index=True, return_counts=True)
        sums = np.add.reduceat(down.take(order % len(at), axis=0), starts)
        self.context[found] -= RATE / 5 * sums / np.sqrt(counts * len(at))[:, None].astype(np.float32)


def _in_order(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The places sorted by the numbers of their words, so that groups lie together."""
    return at[np.argsort(ids[at].astype(np.uint16), kind="stable")]


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other with two edges between them, and where each one starts."""
    edge = np.full(2, VOCABULARY)
    starts = np.cumsum([0, *(len(t) + 2 for t in texts)])
    return np.concatenate([part for t in texts for part in (t, edge)] or [edge[:0]]), starts


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the corpus as (word, ending, n)."""
    def report(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(counts.keys(), pa.binary()), pa.array(map(_ending, counts), pa.int32()),
            pa.array(counts.values(), pa.int64())], names=["word", "ending", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for value in batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist():
                    counts.update(plain_words(value))
                if len(counts) > COUNTED:
                    yield report(counts)
                    counts = Counter()
        yield report(counts)

    counted = docs.select(utf8(text)).mapInArrow(run, "word binary, ending int, n long")
    return cut_lineage(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")))


def learn_masked_model(docs: DataFrame, text: str = "text") -> tuple[MaskedModel, DataFrame]:
    """The network and the word counts of a corpus, learned from all its texts.

    Only the common words, the totals of the endings and the averages of the networks reach the driver, all of a
    fixed size.  The counts of all rarer words stay a table.  Null and empty texts teach nothing; an empty corpus
    leaves the network as it starts.
    """
    counts = count_words(docs, text)
    common = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - GROUP).collect()
    if common:  # the others come after the last of these
        least, last = common[-1].n, F.lit(bytes(common[-1].word))
        counts = counts.where((F.col("n") < least) | ((F.col("n") == least) & (F.col("word") > last)))
    totals = {row.ending: row.n for row in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect()}
    ids = WordIds({bytes(row.word): row.n for row in common}, totals)
    model = MaskedModel.new(ids)
    shards = max(1, round((sum(row.n for row in common) + sum(totals.values())) / SHARD_WORDS))
    numbered = _number_words(docs, text, ids, shards) if common else None
    for part in range(ROUNDS if common else 0):
        model = _train(numbered.where(F.col("part") == part), model)
    return model, counts


def _number_words(docs: DataFrame, text: str, ids: WordIds, shards: int) -> DataFrame:
    """(shard, part, place, words): the numbers of the words of each text, as bytes, dealt into shards in a fixed order."""
    sent = docs.sparkSession.sparkContext.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                words = [sent.value.of(plain_words(t)).astype(np.uint16).tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words, pa.binary())], names=["place", "words"])

    # Copies of a text differ in other columns, which spreads them over shards.
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    placed = docs.select(F.xxhash64(*hashed).alias("place"), utf8(text)).mapInArrow(run, "place long, words binary")
    dealt = placed.where(F.length("words") > 0).select(
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.shiftright("place", 32), F.lit(ROUNDS)).cast("int").alias("part"), "place", "words")
    return cut_lineage(dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "place"))


def _train(numbered: DataFrame, model: MaskedModel) -> MaskedModel:
    """The average of the networks that the shards make of `model`, each from its own texts."""
    sent = numbered.sparkSession.sparkContext.broadcast(model)
    names = ["row", "n", *[f"v{k}" for k in range(SIZE)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _shards(batches):
            own, waiting, total = MaskedModel.unstacked(sent.value.ids, sent.value.stacked()), [], 0
            held = 0
            for words in texts:
                waiting.append(words)
                total += len(words)
                held += len(words)
                if held >= HIDDEN:
                    _learn_all(own, waiting)
                    waiting, held = [], 0
            _learn_all(own, waiting)
            rows = own.stacked().astype(np.float64) * total
            columns = [pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), float(total))), *map(pa.array, rows.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    trained = numbered.select("shard", "words").mapInArrow(run, "row long, n double, " + ", ".join(f"{c} double" for c in names[2:]))
    means = trained.groupBy("row").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in names[2:]]).toPandas()
    return model if means.empty else MaskedModel.unstacked(model.ids, means.sort_values("row")[names[2:]].to_numpy())


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[np.ndarray]]:
    """The texts of one shard after the other, as they come in a task."""
    rows = ((shard, words) for batch in batches for shard, words in zip(
        batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    for _, texts in groupby(rows, key=itemgetter(0)):
        yield (np.frombuffer(words, np.uint16).astype(np.int64) for _, words in texts)


def _learn_all(model: MaskedModel, texts: list[np.ndarray]) -> None:
    """Hides every word of the texts once."""
    line = _joined(texts)[0]
    places = np.flatnonzero(line < VOCABULARY)
    for start in range(0, len(places), HIDDEN):
        model.learn(line, places[start:start + HIDDEN])


def score_text(docs: DataFrame, model: MaskedModel, counts: DataFrame, keep: list[str],
               text: str = "text") -> DataFrame:
    """`keep` columns of every document with `n_words`, `log_likelihood` and its mean over the words.

    The mean is null for null and empty texts and those without words.  Repeated rows are treated alike.  All words
    that the corpus of `counts` does not have share the chance of a word that it has once.

    Stretches of documents look their rarer words up together, each distinct word once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = T.StructType([docs.schema[c] for c in keep])
    row = T.StructType([T.StructField("kept", kept), T.StructField("n_words", T.LongType()),
                        T.StructField("known", T.DoubleType()), T.StructField("places", T.ArrayType(T.IntegerType()))])
    schema = T.StructType([T.StructField("words", T.ArrayType(T.BinaryType())), T.StructField("docs", T.ArrayType(row))])
    kind = to_arrow_type(schema["docs"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = sent.value, sent.value.ids
        rest, chances = VOCABULARY - GROUP, np.log(numbers.totals + 1)
        places: dict[bytes, int] = {}
        rows: list[dict] = []
        looked_up = 0

        def stretch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([list(places)], pa.list_(pa.binary())), pa.array([rows], kind)],
                                              names=["words", "docs"])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [plain_words(t) for t in part.column(1).to_pylist()]
                found = [numbers.of(words) for words in texts]
                line, starts = _joined(found)
                scores = known.log_probabilities(line)
                rare = (line >= rest) & (line < VOCABULARY)
                scores[rare] -= chances[line[rare] - rest]
                sums = np.concatenate([[0], np.cumsum(scores)])
                for kept_values, words, own, a, b in zip(part.column(0).to_pylist(), texts, found, starts, starts[1:],
                                                         strict=False):
                    at = [places.setdefault(words[k], len(places)) for k in np.flatnonzero(own >= rest).tolist()]
                    rows.append({"kept": kept_values, "n_words": len(own), "known": float(sums[b] - sums[a]), "places": at})
                    looked_up += len(at)
                if looked_up > LOOKED_UP:
                    yield stretch()
                    places, rows, looked_up = {}, [], 0
        if rows:
            yield stretch()

    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), utf8(text).alias("t")).mapInArrow(run, schema)
    stretches = cut_lineage(scored.withColumn("stretch", F.monotonically_increasing_id()))
    words = stretches.select("stretch", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    chances = words.groupBy("stretch").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.coalesce(F.log("n"), F.lit(0.0)).alias("chance"))))["chance"].alias("chances"))

    def total(doc: Column) -> Column:
        return F.aggregate(doc["places"], doc["known"], lambda sum_, place: sum_ + F.get("chances", place))

    summed = stretches.drop("words").join(chances, "stretch", "left").select(F.explode(F.transform("docs", lambda doc: F.struct(
        doc["kept"].alias("kept"), doc["n_words"].alias("n_words"), total(doc).alias("total")))).alias("doc"))
    return summed.select(
        *[F.col(f"doc.kept.`{c}`") for c in keep], "doc.n_words", F.round("doc.total", 4).alias("log_likelihood"),
        F.when(F.col("doc.n_words") > 0, F.round(F.col("doc.total") / F.col("doc.n_words"), 6)).alias("mean_log_likelihood"))
