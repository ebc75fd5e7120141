"""Ranks documents for search items by the terms that they share, rare terms first.

Documents are scored in blocks.  Within a block, a bitmap for each term says which documents hold it.  For an item,
the bitmaps of its terms side by side give every document a mask of the terms that it holds, and documents with the
same mask form a group.  No document of a group can score more than the best occurrence of each term in its mask would
give.  Groups are scored from the highest such bound down, until the next bound is below the results found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.words import ROWS_AT_ONCE, plain_words, utf8

#: Characters of item texts that are searched for at a time; they bound what every task holds.
ITEM_CHARS = 400_000
#: Entries of the table of terms and documents that a task scores at a time.
CELLS = 1 << 24

_TOTALS = "term int, n long"
_FOUND = "item int, doc_id long, score long"


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id",
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item, as (item_id, rank, doc_id, score).

    A term of the item with weight w, rarer terms having more, adds w * tf / (tf + 0.008 * m) in thousandths
    for tf occurrences in a document whose relative length is m, in whole numbers throughout.  Terms that an item
    repeats count as often.  Equal scores are ordered by `doc_id`, a whole number, with rows without an id
    last.  Repeated documents are ranked side by side.  Exact copies of an item count once; items that share an id but
    not their text are ranked apart.  Null and empty texts have no terms, so they are never found and find nothing.

    Items are cut into blocks of about `ITEM_CHARS` characters.  The documents are read twice for each block.
    """
    texts = items.select(F.col(item_id).alias("item_id"), utf8(text).alias("text")).distinct()
    chars = texts.select(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // ITEM_CHARS))
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"))
    ranked = []
    for b in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        names = docs.sparkSession.createDataFrame([(n, row.item_id) for n, row in enumerate(block)],
                                                  f"item int, item_id {texts.schema['item_id'].dataType.simpleString()}")
        found = _search(docs, [Counter(plain_words(row.text)) for row in block], k)
        ranked.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    whole = ranked[0]
    for more in ranked[1:]:
        whole = whole.unionByName(more)
    return whole


def _search(docs: DataFrame, items: list[Counter], k: int) -> DataFrame:
    terms = {term: at for at, term in enumerate(sorted(set().union(*items)))}
    holding = np.zeros(len(terms) + 2, np.int64)
    sums = docs.select("text").mapInArrow(_counter(terms), _TOTALS).groupBy("term").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # one row for each term of the items
        holding[row.term] = row.n
    n_docs, n_words = int(holding[-2]), int(holding[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding[:-2]], np.int64)
    queries = [(np.array([terms[t] for t in item], np.int64), np.array(list(item.values()), np.int64)) for item in items]
    queries = [(at, weights[at] * times) for at, times in queries]
    scorer = docs.sparkSession.sparkContext.broadcast((terms, queries, n_docs, n_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _best(batches, *scorer.value, k)

    # Each task leaves at most k documents for each item; they meet in two steps, so that no task gets all of an item.
    found = docs.mapInArrow(run, _FOUND).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    best = _ranked(found, k, "item", "part")
    return _ranked(best, k, "item")


def _ranked(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order: list[Column] = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)


def _counter(terms: dict[bytes, int]):
    """Counts the documents that hold each term, then those with any word, then all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for value in batch.column(0):
                words = plain_words(value.as_py())
                if words:
                    holding[[terms[w] for w in terms.keys() & set(words)]] += 1
                    holding[-2:] += 1, len(words)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(holding[at])], ["term", "n"])
    return run


def _best(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int], queries: list[tuple[np.ndarray, np.ndarray]],
          n_docs: int, n_words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of these batches for each query."""
    found = [np.zeros((3, 0), np.int64) for _ in queries]  # scores, whether the id is null, ids
    rows_at_once = max(64, min(4096, CELLS // max(1, len(terms))))
    at_terms, at_docs, often, sizes, ids = [], [], [], [], []

    def score() -> None:
        relative = 25 + 75 * np.array(sizes, np.int64) * n_docs // n_words
        tf, docs = np.array(often, np.int64), np.array(at_docs, np.int64)
        table = np.zeros((len(terms), len(sizes)), np.int32)  # an entry stays below a million
        table[at_terms, docs] = 1_000_000_000 * tf // (1000 * tf + 8 * relative[docs])
        named = np.array([(i is None, i or 0) for i in ids], np.int64).T
        for q, (at, weights) in enumerate(queries):
            if len(at):
                found[q] = _merge(found[q], table[at], weights, named, k)
        for values in (at_terms, at_docs, often, sizes, ids):
            values.clear()

    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                words = plain_words(text)
                counts = Counter(w for w in words if w in terms)
                if counts:
                    at_terms.extend([terms[w] for w in counts])
                    often.extend(counts.values())
                    at_docs.extend([len(sizes)] * len(counts))
                    sizes.append(len(words))
                    ids.append(doc_id)
                if len(sizes) == rows_at_once:
                    score()
    if sizes:
        score()
    scores, no_id, named = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    item = np.repeat(np.arange(len(found), dtype=np.int32), [f.shape[1] for f in found])
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(named, mask=no_id == 1), pa.array(scores)],
                                     ["item", "doc_id", "score"])


def _merge(best: np.ndarray, table: np.ndarray, weights: np.ndarray, named: np.ndarray, k: int) -> np.ndarray:
    """The best k of `best` and of a block of documents, for a query whose terms are the rows of `table`."""
    first, group = _same_masks(table > 0)
    bounds = weights * table.max(axis=1) @ (table[:, first] > 0)
    order = np.argsort(-bounds, kind="stable")
    by_group = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group))
    done, step = 0, 16
    while done < len(order):
        least = best[0, -1] if best.shape[1] == k else 1
        open_groups = order[done:done + step]
        open_groups = open_groups[bounds[open_groups] >= least]
        if not len(open_groups):
            break
        docs = np.concatenate([by_group[ends[g - 1] if g else 0:ends[g]] for g in open_groups])
        scores = weights @ table[:, docs]
        docs, scores = docs[scores >= least], scores[scores >= least]
        best = np.concatenate([best, np.stack([scores, *named[:, docs]])], axis=1)
        best = best[:, np.lexsort((best[2], best[1], -best[0]))[:k]]
        done, step = done + step, 2 * step
    return best


def _same_masks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups documents by the terms they hold: a document of each group, and the group of each document."""
    bits = np.packbits(held, axis=0)
    bits = np.concatenate([bits, np.zeros((-len(bits) % 8, bits.shape[1]), np.uint8)])
    masks = np.ascontiguousarray(bits.T).view(np.uint64)
    group = np.zeros(len(masks), np.int64)
    for part in masks.T:  # 64 terms at a time
        values, number = np.unique(part, return_inverse=True)
        _, first, group = np.unique(group * len(values) + number, return_index=True, return_inverse=True)
    return first, group
