"""Byte-level BPE encoding and decoding with a lexicon of the corpus's frequent words.

The words that occur most, as counted over the whole corpus, are encoded once and compiled into a
minimal acyclic transducer: words share their beginnings and their endings, and the numbers on a
word's path add up to its place in a table of token ids.  Executors get it as a file and map it into memory.  Words
that it lacks are merged pair by pair, so the ids are exact whatever the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.words import ROWS_AT_ONCE, frequent_words, utf8
from paddock.storage import shared_root

#: Share of the corpus from which on a word is in the lexicon; it holds 2 / LEXICON_SHARE words at most.
LEXICON_SHARE = 1e-5
#: Encoded words that a task keeps at hand before it starts anew.
REMEMBERED = 500_000
#: Bytes of a word from which on its pairs are merged with a heap.
LONG_WORD = 100

#: The split pattern of byte-level BPE.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Text with no other white space than these two can be cut before each run of them, as no word crosses such a cut.
_OTHER_SPACE = re.compile(r"[^\S \n]")
_STRETCH = re.compile(rb"[ \n]*[^ \n]+|[ \n]+")
_NO_MERGE, _ID = 1 << 62, (1 << 32) - 1


def stretches(text: bytes | None) -> list[bytes]:
    """Words with the white space before them and the marks around them."""
    return _STRETCH.findall(text) if text else []


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary: the bytes of each id, the merges, and tokens that are matched as whole strings."""

    pieces: dict[int, bytes]
    single: list[int]
    merges: dict[tuple[int, int], int]  # rank of the merge, then the new id in the lower 32 bits
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Reads the JSON file of a tokenizer whose model is byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        shown = {chr(b): b for b in plain}
        shown |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        ids = stored["model"]["vocab"]
        pieces = {n: bytes(shown[c] for c in piece) for piece, n in ids.items()}
        single = [0] * 256
        for c, b in shown.items():
            single[b] = ids[c]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        return cls(pieces | {n: s.encode() for s, n in special.items()}, single, merges, special)

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word: the earliest merge is applied first, from left to right."""
        parts = [self.single[b] for b in word]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        find = self.merges.get
        found = [find(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while found and (best := min(found)) < _NO_MERGE:
            at = found.index(best)
            parts[at:at + 2] = [best & _ID]
            del found[at]
            if at:
                found[at - 1] = find((parts[at - 1], parts[at]), _NO_MERGE)
            if at < len(found):
                found[at] = find((parts[at], parts[at + 1]), _NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        find, end = self.merges.get, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(merge, k) for k in range(end - 1) if (merge := find((parts[k], parts[k + 1])))]
        heapq.heapify(waiting)
        while waiting:
            best, at = heapq.heappop(waiting)
            follows = after[at]
            if parts[at] < 0 or follows >= end or find((parts[at], parts[follows])) != best:
                continue
            parts[at], parts[follows], after[at] = best & _ID, -1, after[follows]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (merge := find((parts[left], parts[after[left]]))):
                    heapq.heappush(waiting, (merge, left))
        return [p for p in parts if p >= 0]

    def encode_plain(self, text: str) -> list[int]:
        """The ids of a text without special tokens."""
        return [n for word in SPLIT.findall(text) for n in self.merge(word.encode())]


def compile_lexicon(words: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The minimal acyclic transducer of sorted, distinct words with their ids, as the bytes of a file.

    States are built along the words.  Once a word leaves a state behind, the state is replaced by an equal one
    if there is any, so endings are shared.  An arc holds how many words come before those that go through it.
    """
    words = list(words)
    known: dict[tuple, int] = {}
    arcs: list[tuple[tuple[int, int], ...]] = []
    ends: list[bool] = []
    path: list[list] = [[False, []]]  # of the current word: whether it ends here, and finished arcs
    labels = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, out = path.pop()
            state = known.setdefault((final, tuple(out)), len(arcs))
            if state == len(arcs):
                arcs.append(tuple(out))
                ends.append(final)
            path[-1][1].append((labels[len(path) - 1], state))

    for word, _ in words:
        shared = len(os.path.commonprefix([labels, word]))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        labels = word
    close(0)
    arcs.append(tuple(path[0][1]))
    ends.append(path[0][0])

    below: list[int] = []  # words from each state on; the states that an arc leads to come first
    starts, letters, targets, skipped = [0], bytearray(), [], []
    for final, out in zip(ends, arcs, strict=True):
        count = int(final)
        for letter, target in out:
            letters.append(letter)
            targets.append(target)
            skipped.append(count)
            count += below[target]
        below.append(count)
        starts.append(len(letters))
    ids = [len(tokens) for _, tokens in words]
    tables = [starts, ends, targets, skipped, [0, *np.cumsum(ids)], list(chain.from_iterable(t for _, t in words))]
    sizes = np.array([len(letters), *map(len, tables)], np.int32)
    return b"".join([sizes.tobytes(), *(np.array(t, np.int32).tobytes() for t in tables), bytes(letters)])


class Lexicon:
    """Looks words up in a compiled lexicon that is mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        whole = memoryview(self.file)
        _, *sizes = whole[:28].cast("i")
        tables, at = [], 28
        for size in sizes:
            tables.append(whole[at:at + 4 * size].cast("i"))
            at += 4 * size
        self.starts, self.ends, self.targets, self.skipped, self.places, self.ids = tables
        self.letters = bytes(whole[at:])  # searched for each letter of a word

    def get(self, word: bytes) -> bytes | None:
        """The ids of a word as 32-bit numbers, or None if it isn't in the lexicon."""
        state, number = len(self.ends) - 1, 0
        starts, targets, skipped, find = self.starts, self.targets, self.skipped, self.letters.find
        for letter in word:
            arc = find(letter, starts[state], starts[state + 1])
            if arc < 0:
                return None
            number += skipped[arc]
            state = targets[arc]
        return self.ids[self.places[number]:self.places[number + 1]].tobytes() if self.ends[state] else None


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, share: float = LEXICON_SHARE) -> str:
    """Compiles the frequent words of all documents and hands the file to every executor; returns its name."""
    words = frequent_words(docs, share, stretches).select("word").collect()
    found = sorted(bytes(row.word) for row in words)
    return share_file(docs.sparkSession, compile_lexicon((w, vocabulary.encode_plain(w.decode())) for w in found))


def share_file(spark: SparkSession, content: bytes) -> str:
    """Writes a file to the shared folder, from which each executor fetches a copy of its own."""
    name = f"lexicon-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/{name}")
    file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    file.write(bytearray(content))
    file.close()
    spark.sparkContext.addFile(path.toString())
    return name


class Encoder(dict):
    """The ids of stretches of text, as bytes of 32-bit numbers, kept at hand as they turn up.

    `lexicon` is the name of a shared file, which is opened where it is first used.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: str | None = None):
        self.vocabulary, self.file = vocabulary, lexicon
        self.words: dict[str, bytes] = {}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    @cached_property
    def lexicon(self) -> Lexicon | None:
        return Lexicon(SparkFiles.get(self.file)) if self.file else None

    def __missing__(self, stretch: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.lexicon.get(stretch) if self.lexicon else None
        found = self[stretch] = self.plain(stretch.decode()) if found is None else found
        return found

    def plain(self, text: str) -> bytes:
        """The ids of any text without special tokens, word by word."""
        bare = text[1:] if text[:1] == " " else text
        return b"".join(map(self.word, [text] if bare.isalpha() else SPLIT.findall(text)))

    def word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            found = self.words[word] = array("i", self.vocabulary.merge(word.encode())).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text; special tokens in it are matched first."""
        if self.special and any(s in text for s in self.vocabulary.special):
            return b"".join(array("i", [self.vocabulary.special[part]]).tobytes() if k % 2 else self.stretched(part)
                            for k, part in enumerate(self.special.split(text)))
        return self.stretched(text)

    def stretched(self, text: str) -> bytes:
        if _OTHER_SPACE.search(text):
            return self.plain(text)
        return b"".join(map(self.__getitem__, stretches(text.encode())))


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], lexicon: str | None = None) -> DataFrame:
    """`keep` columns of every document with `ids`, the token ids of its text.

    `lexicon` names a file from `build_lexicon`; it makes encoding faster and changes no id.  Null and empty
    texts have no ids.  Repeated rows are treated alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary, lexicon))

    def start() -> Callable[[pa.Array], pa.Array]:
        encoder = sent.value  # a worker's tasks share it, and what it remembers

        def rows(texts: pa.Array) -> pa.Array:
            found = [encoder.encode(text.decode()) if text else b"" for text in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = np.frombuffer(b"".join(found), np.int32)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return rows

    return _map_column(docs.select(*keep, utf8("text").alias("ids")), start, T.ArrayType(T.IntegerType()))


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """`keep` columns of every row with `text`, decoded from its `ids`; bytes that aren't UTF-8 become U+FFFD.

    Null or no ids give an empty text, and ids outside the vocabulary give nothing.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> Callable[[pa.Array], pa.Array]:
        known = sent.value.pieces
        pieces = pa.array([known.get(n, b"") for n in range(max(known) + 2)], pa.large_binary())

        def rows(ids: pa.Array) -> pa.Array:
            tokens = ids.flatten().to_numpy(zero_copy_only=False)
            tokens = np.where((tokens >= 0) & (tokens < len(pieces)), tokens, len(pieces) - 1)
            found = pieces.take(pa.array(tokens))  # lies in memory as one text after the other
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            places = np.frombuffer(found.buffers()[1], np.int64)[ends] if len(tokens) else ends
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [
                None, pa.py_buffer(places.astype(np.int64)), found.buffers()[2]])
            try:
                return texts.cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:  # some text isn't UTF-8
                return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
        return rows

    return _map_column(encoded.select(*keep, F.col("ids").alias("text")), start, T.StringType())


def _map_column(df: DataFrame, start: Callable[[], Callable[[pa.Array], pa.Array]], kind: T.DataType) -> DataFrame:
    """Replaces the last column of `df`, a part of each batch at a time."""
    name = df.columns[-1]
    schema = T.StructType([*df.schema.fields[:-1], T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                *kept, last = batch.slice(at, ROWS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([*kept, rows(last)], names=schema.names)

    return df.mapInArrow(run, schema)
