"""Jaccard join over word n-grams: documents linked by the share of distinct shingles that they have in common.

1. Each text becomes a set of hashed shingles.  Texts with equal sets are one case from here on.
2. Sets that agree on several minimum hashes meet under a key.  The keys join the sets into tiles,
   and sets that are similar enough are in the same tile.
3. A tile holds its sets by size, and a set is compared only with the band of sizes that could
   reach the threshold.  Bitmaps bound the overlap from above, and sorted arrays then give it exactly.
   Sets are visited along their links, so a group of thousands of near copies needs few comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paddock.llm.words import ROWS_AT_ONCE, map_text, spaced_words
from paddock.operators.graphs import connected_components
from paddock.storage import cut_lineage

#: Words of a shingle, and the least similarity of a link: 100 * intersection >= PERCENT * union.
SHINGLE, PERCENT = 4, 85
#: Minimum hashes of a set at most, and how likely two sets just at the threshold may be to share no key.
HASHES, MISSED = 216, 4e-8
#: Bits of a set's bitmap.
BITS = 1024
#: Shingles of all sets that one task compares.
TILE_SHINGLES = 8_000_000

SETS = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()),  # both halves of a 128-bit fingerprint; null without shingles
    T.StructField("set_b", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())),
])

_ODD = (np.random.default_rng(7).integers(0, 1 << 63, size=(3, HASHES), dtype=np.uint64) << 1) | 1


def key_plan(percent: int) -> tuple[int, int]:
    """How many minimum hashes a key holds, and how many keys a set has, for links from `percent` on.

    Two sets share a key of h hashes with a probability of their similarity to the power of h.  Longer keys bring fewer
    unlike sets together but have to be more, so they are as long as `HASHES` allows.
    """
    alike = min(percent, 99) / 100
    plans = [(h, math.ceil(math.log(MISSED) / math.log1p(-alike ** h))) for h in range(1, 13)]
    plans = [(h, keys) for h, keys in plans if h * keys <= HASHES]
    if not plans:
        raise ValueError(f"{percent} per cent is too low a threshold for {HASHES} minimum hashes")
    return max(plans)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> 31)


class WordNumbers(dict):
    """A 64-bit number for each word, kept at hand up to a limit."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


def shingles(text: bytes | None, numbers: WordNumbers, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted; a text of fewer words is a single shingle."""
    words = spaced_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mix(total * _ODD[0, 0] + ids[k:k + len(total)])
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _fingerprint(found: np.ndarray) -> tuple[int, int]:
    halves = [int(_mix(found * _ODD[1, k]).sum(dtype=np.uint64)) for k in (0, 1)]
    return tuple(h - (1 << 64) if h >> 63 else h for h in halves)


def _keys(found: np.ndarray, hashes: int, keys: int) -> list[int]:
    """Each key mixes the minima of `hashes` orders of the shingles."""
    orders = _ODD[2, :hashes * keys]
    least = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):  # long texts in pieces, to bound the table of products
        np.minimum(least, (found[at:at + 4096, None] * orders).min(0), out=least)
    key = np.arange(keys, dtype=np.uint64)
    for row in least.reshape(hashes, keys):
        key = _mix(key * _ODD[0, 1] + row)
    return key.view(np.int64).tolist()


def _describe(size: int, percent: int) -> Callable[[list], Iterable[tuple]]:
    numbers, plan = WordNumbers(), key_plan(percent)

    def rows(texts: list) -> Iterable[tuple]:
        for text in texts:
            found = shingles(text, numbers, size)
            yield (len(found), *_fingerprint(found), _keys(found, *plan)) if len(found) else (0, None, None, None)
    return rows


def link_similar(docs: DataFrame, key: str = "doc_id", tile_shingles: int = TILE_SHINGLES, size: int = SHINGLE,
                 percent: int = PERCENT) -> DataFrame:
    """Per document: `key`, `row` (a hash of key and text), `n_shingles` and `component_id`.

    Documents link when shingles of `size` words are `percent` per cent alike.

    `component_id` is the smallest `key` that can be reached over links.  Null and empty texts have no shingles
    and link with nothing, so each is its own component.  Repeated rows link like any other copies.  A null
    `key` takes part but never names a component unless no other key is there.
    """
    sets, named = _link(docs, key, tile_shingles, size, percent)
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.select("set_a", "set_b", "component").join(least, "component")
    found = sets.join(named, ["set_a", "set_b"], "left")
    return found.select(F.col("key").alias(key), "row", "n_shingles",
                        F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def _link(docs: DataFrame, key: str, tile_shingles: int, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The shingle set of each document, and for each distinct set its smallest `key` and its `component`.

    Components are named by the smallest `row` in them, as keys can be null or belong to several texts.
    """
    row = F.xxhash64(F.col(key), F.col("text"))
    sets = map_text(docs.select(F.col(key).alias("key"), row.alias("row"), "text"),
                    partial(_describe, size, percent), SETS,
                    "text", ["key", "row"])
    sets = cut_lineage(sets)
    cases = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("key").alias("key"), F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"))
    cases = cut_lineage(cases)
    tiles = _tiles(cases)
    linked = _compare(docs.select(row.alias("row"), "text"), cases.drop("keys", "key"), tiles, tile_shingles, size, percent)
    named = cases.select("set_a", "set_b", "key", "row").join(
        linked.select("set_a", "set_b", "component"), ["set_a", "set_b"], "left").select(
        "set_a", "set_b", "key", F.coalesce("component", "row").alias("component"))
    return sets.drop("keys"), named


def _tiles(cases: DataFrame) -> DataFrame:
    """The tile of each case that shares a key with another, as (node, tile); nodes are halves of fingerprints."""
    keys = cases.select(F.col("set_a").alias("node"), F.explode("keys").alias("k"))
    hubs = keys.groupBy("k").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    links = keys.join(hubs, "k").select(F.col("node").alias("a"), "b")
    return connected_components(links).withColumnRenamed("component", "tile")


def _compare(texts: DataFrame, cases: DataFrame, tiles: DataFrame, tile_shingles: int, size: int,
             percent: int) -> DataFrame:
    """The component of each case in a tile, as (set_a, set_b, component).

    A tile beyond `tile_shingles` is cut into parts.  Each part also gets the tile's first case, the hub,
    which near copies link with.  The cases that stay apart from the hub then meet every part.
    """
    held = cases.join(tiles.withColumnRenamed("node", "set_a"), "set_a").select("row", "n_shingles", "tile")
    sizes = cut_lineage(held.groupBy("tile").agg(
        F.min("row").alias("hub"), F.ceil(F.sum("n_shingles") / tile_shingles).alias("parts")))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    rows = texts.join(held.join(sizes, "tile").withColumn("part", part), "row")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    first = rows.withColumn("part", F.explode(F.when(F.col("row") == F.col("hub"), everywhere).otherwise(
        F.array("part")))).withColumn("slice", F.lit(0))
    found = _compare_groups(first, size, percent)
    if sizes.where("parts > 1").isEmpty():
        return found
    found = cut_lineage(found)
    apart = found.where("component <> hub").join(sizes.where("parts > 1").select("tile", "parts"), "tile")
    slices = apart.groupBy("tile").agg(F.ceil(F.sum("n_shingles") / tile_shingles).alias("slices"))
    apart = apart.join(slices, "tile").select(
        "row", F.explode(everywhere).alias("part"), F.pmod(F.xxhash64("row"), F.col("slices")).alias("slice"))
    meeting = rows.drop("part").join(apart, "row").unionByName(rows.join(slices, "tile").withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices"))
    found = found.unionByName(_compare_groups(meeting, size, percent))
    joined = connected_components(found.select(F.col("row").alias("a"), F.col("component").alias("b")))
    return found.groupBy("set_a", "set_b").agg(F.min("row").alias("node")).join(joined, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))


FOUND = T.StructType([T.StructField(c, T.LongType()) for c in (
    "tile", "hub", "row", "n_shingles", "set_a", "set_b", "component")])


def _compare_groups(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Compares the texts of each tile, part and slice, as rows of `FOUND`."""
    sent = rows.select("tile", "part", "slice", "hub", "row", F.col("text").cast("binary").alias("text"))
    return sent.groupBy("tile", "part", "slice").applyInArrow(
        lambda group: _components(group, size, percent), FOUND)


def _components(group: pa.Table, size: int, percent: int) -> pa.Table:
    numbers = WordNumbers()
    cases: dict[tuple[int, int], tuple] = {}  # a repeated row comes more than once
    for batch in group.select(["tile", "hub", "row", "text"]).to_batches(max_chunksize=ROWS_AT_ONCE):
        for *row, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found = shingles(text, numbers, size)
            cases.setdefault(_fingerprint(found), (row, found))
    labels = components_of_sets([found for _, found in cases.values()], percent)
    least: dict[int, int] = {}
    for label, (row, _) in zip(labels, cases.values(), strict=True):
        least[label] = min(row[2], least.get(label, row[2]))
    rows = [(*row, len(found), *halves, least[label])
            for label, (halves, (row, found)) in zip(labels, cases.items(), strict=True)]
    return pa.table([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names=FOUND.names)


def components_of_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """A label for each sorted set, equal for sets that are connected by links."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sets = [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    bitmaps = np.zeros((len(sets), BITS), bool)
    for k, found in enumerate(sets):
        bitmaps[k, (found % BITS).astype(np.int64)] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    labels, open_ = np.full(len(sets), -1), np.ones(len(sets), bool)
    for first in range(len(sets)):
        waiting = [first] if open_[first] else []
        open_[first] = False
        while waiting:
            at = waiting.pop()
            labels[at] = first
            low = np.searchsorted(sizes, -(-percent * sizes[at] // 100))
            high = np.searchsorted(sizes, 100 * sizes[at] // percent, "right")
            band = low + np.flatnonzero(open_[low:high])
            both = sizes[band] + sizes[at]
            most = (both - np.bitwise_count(bitmaps[band] ^ bitmaps[at]).sum(1, dtype=np.int64)) // 2
            near = _enough(most, both, percent)
            linked = _linked(sets, sizes, at, band[near], percent)
            open_[linked] = False
            waiting.extend(linked.tolist())
    named = [0] * len(sets)
    for place, label in zip(order, labels.tolist(), strict=True):
        named[place] = label
    return named


def _enough(common: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Whether `common` shingles of two sets with `both` in all reach the threshold."""
    return (100 + percent) * common >= percent * both


def _linked(sets: list[np.ndarray], sizes: np.ndarray, at: int, others: np.ndarray,
            percent: int) -> np.ndarray:
    """Those of `others` that link with the set `at`, by exact intersection of the sorted arrays."""
    linked = []
    step = max(1, 1_000_000 // max(1, int(sizes[at])))
    for k in range(0, len(others), step):
        some = others[k:k + step]
        joined = np.concatenate([sets[o] for o in some])
        place = np.minimum(np.searchsorted(sets[at], joined), sizes[at] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
        common = np.add.reduceat((sets[at][place] == joined).astype(np.int64), starts)
        linked.append(some[_enough(common, sizes[some] + sizes[at], percent)])
    return np.concatenate(linked) if linked else others[:0]


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each component: the one with the smallest `key`, or any if none has one.

    Documents without shingles all stay.  Of repeated rows one stays.
    """
    row = F.xxhash64(F.col(key), F.col("text"))
    sets, named = _link(docs, key, TILE_SHINGLES, size, percent)
    linked = sets.join(named.select("set_a", "set_b", "component"), ["set_a", "set_b"], "left")
    kept = linked.groupBy(F.coalesce("component", "row").alias("component"), (F.col("n_shingles") == 0).alias("alone")).agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")).alias("first")).select("first.row")
    found = docs.withColumn("__row", row).join(kept.distinct().withColumnRenamed("row", "__row"), "__row", "left_semi")
    repeat = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return found.withColumn("__n", repeat).where("__n = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
