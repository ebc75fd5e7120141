"""Shared steps of the text operators: splitting UTF-8 text into words and mapping rows in Arrow batches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from paddock.storage import cut_lineage

#: Rows handed to the Python code at a time, so that very long texts do not pile up.
ROWS_AT_ONCE = 512

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ALNUM = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in _LOWER)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return text.translate(_ALNUM).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case; none for null."""
    return text.translate(_LOWER).split() if text else []


def utf8(column: str) -> Column:
    """The text column as bytes, which Python receives without decoding it."""
    return F.col(column).cast("binary")


def map_text(df: DataFrame, rows: Callable[[], Callable[[list], Iterable[tuple]]], added: T.StructType,
             text: str, keep: list[str]) -> DataFrame:
    """`keep` columns of every row plus `added` columns computed from the bytes of its `text`.

    `rows()` runs once in each task and returns a function from a list of texts to one
    tuple for each of them.  Columns in `keep` travel as Arrow data and are never unpacked.
    """
    sent = df.select(*[F.col(f"`{c}`") for c in keep], utf8(text).alias("__text"))
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)
    types = [to_arrow_type(field.dataType) for field in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = rows()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = list(compute(part.column(len(keep)).to_pylist()))
                columns = [pa.array([row[k] for row in found], type=kind) for k, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.names)

    return sent.mapInArrow(run, schema)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """`docs` with only the columns `used` and `n_chars`; all others are in one column, where their names cannot clash."""
    used = [c for c in docs.columns if c in (*used, "n_chars")]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*[F.col(f"`{c}`") for c in used], F.struct(*others, F.lit(0).alias("__")).alias("__others"))


def put_back(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original `columns` of a table whose unused ones were set aside."""
    inside = set(df.schema["__others"].dataType.names)
    return df.select(*[F.col(f"__others.`{c}`" if c in inside else f"`{c}`") for c in columns])


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """`text` with each span replaced by `by(span)`.

    `spans` is an array of structs with `start` and `end` in characters (from 0, end exclusive),
    in order and without overlaps.
    """
    def piece(k: Column) -> Column:
        begin = F.coalesce(F.get(spans, k - 1)["end"], F.lit(0))
        until = F.coalesce(F.get(spans, k)["start"], F.length(text))
        return F.concat(F.substring(text, begin + 1, until - begin), F.coalesce(by(F.get(spans, k)), F.lit("")))

    whole = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), "")
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """`docs` with another text; `n_chars`, if there is such a column, is counted anew where the text changes."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    kind = docs.schema["n_chars"].dataType
    changed = docs.withColumn("__new", text)
    count = F.when(F.col("__new") == F.col("text"), F.col("n_chars")).otherwise(F.length("__new").cast(kind))
    return changed.withColumns({"n_chars": F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(count),
                                "text": F.col("__new")}).drop("__new")


def frequent_words(docs: DataFrame, share: float, split: Callable[[bytes | None], list[bytes]],
                   text: str = "text") -> DataFrame:
    """Every word that makes up at least `share` of the corpus, as (word, n), from one pass over all texts.

    Tasks count stretches of about 20 / `share` words and report the words that reach half of
    `share` in a stretch.  The stretches that leave a word out cost it less than half of `share`
    overall, so the reported counts of every frequent word add up to half of `share` or more.
    That is the condition kept here; it bounds the result to 2 / `share` words for any corpus.
    """
    schema = T.StructType([T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())])

    def report(counts: Counter, total: int) -> pa.RecordBatch:
        kept = [(w, n) for w, n in counts.items() if n >= share / 2 * total] + [(None, total)]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())],
            names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for value in batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist():
                    words = split(value)
                    counts.update(words)
                    total += len(words)
                    if total > 20 / share:
                        yield report(counts, total)
                        counts, total = Counter(), 0
        yield report(counts, total)

    counted = docs.select(utf8(text).alias("t")).mapInArrow(run, schema)
    summed = cut_lineage(counted.groupBy("word").agg(F.sum("n").alias("n")))
    total = summed.where("word is null").select(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return summed.where(F.col("word").isNotNull() & (F.col("n") >= share / 2 * total))
