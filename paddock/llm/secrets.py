"""Secret scans: credentials in texts, told apart from examples by how widely they are copied.

A credential that belongs to someone turns up with one owner, a sample key from a manual with
many.  So the candidates of the whole corpus are counted by the distinct repositories and
owners that hold them, before any is called live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.words import map_text, put_back, replace_spans, set_aside, with_text
from paddock.storage import cut_lineage

#: Owners from which on a value counts as a widely copied example, and repositories from which on two owners are enough.
#: What a single owner holds stays live in any number of copies.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 20
#: What replaces a live credential in a text.
MASK = "[secret]"

#: Kinds of candidates in their order: pattern, group with the value, least length of that group.  (Lengths are
#: checked after matching, as a short match still uses up its characters.)
KINDS: dict[str, tuple[re.Pattern, int, int]] = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "provider": (re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,}"
                            r"|AIza[A-Za-z0-9_-]{35})"), 0, 1),
    "jwt": (re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 1),
    "key": (re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"), 0, 60),
}

CANDIDATE = T.StructType([
    T.StructField("start", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value_start", T.IntegerType()),  # the value ends where the candidate does
    T.StructField("value_sha256", T.StringType()),
])


def candidates(text: str) -> list[tuple[int, int, int, str, int, str]]:
    """All candidates as `CANDIDATE` rows, by start and then by kind as listed."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                value = hashlib.sha256(match[group].encode()).hexdigest()
                found.append((match.start(), rank, match.end(), kind, match.start(group), value))
    return sorted(found)


def find_secrets(docs: DataFrame, keep: list[str], repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """`keep` columns of every document with `secrets`: its candidates in order, each with its standing.

    A candidate has `start`, `rank`, `end`, `kind`, `value_start`, `value_sha256`, `repositories` and `owners` (how many distinct
    ones hold the value) and `live`, which is false from `example_owners` owners on, and for several owners from
    `example_repositories` repositories on.  Positions are in characters, with an exclusive end.  A null owner or repository counts as one of its own.  Null and
    empty texts have no candidates; repeated rows each keep theirs.
    """
    def start() -> Callable[[list], Iterable[tuple]]:
        return lambda texts: ((candidates(text.decode()) if text else [],) for text in texts)

    added = T.StructType([T.StructField("secrets", T.ArrayType(CANDIDATE))])
    sent = docs.select(*[F.col(c).alias(f"k{n}") for n, c in enumerate(keep)], F.col(repository).alias("repository"),
                       F.col(owner).alias("owner"), "text")
    names = [*[f"k{n}" for n in range(len(keep))], "repository", "owner"]
    found = map_text(sent, start, added, "text", names).withColumn("row", F.monotonically_increasing_id())
    found = cut_lineage(found)  # fixes the row numbers, and the texts are scanned once
    each = found.where(F.size("secrets") > 0).select("row", "repository", "owner", F.explode("secrets").alias("s"))
    standing = ownership(each.select("s.value_sha256", "repository", "owner"))
    copied = (F.col("owners") >= example_owners) | (F.col("owners") > 1) & (F.col("repositories") >= example_repositories)
    live = F.struct("s.*", "repositories", "owners", (~copied).alias("live"))
    judged = each.select("row", "s", F.col("s.value_sha256").alias("value_sha256")).join(standing, "value_sha256")
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list(live)).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    columns = [F.col(f"k{n}").alias(c) for n, c in enumerate(keep)]
    return found.join(judged, "row", "left").select(*columns, F.coalesce("judged", none).alias("secrets"))


def ownership(values: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each `value_sha256`.

    Rows are first reduced to one for each value, repository and owner, so a value that fills
    the corpus is spread over many tasks until few rows of it remain.
    """
    value = "value_sha256"
    held = values.select(value, F.explode(F.array(
        F.struct(F.lit("owner").alias("what"), F.col("owner").cast("string").alias("who")),
        F.struct(F.lit("repository").alias("what"), F.col("repository").cast("string").alias("who")),
    )).alias("by")).groupBy(value, "by").agg(F.lit(1).alias("one"))
    return held.groupBy(value).agg(
        F.count(F.when(F.col("by.what") == "repository", 1)).alias("repositories"),
        F.count(F.when(F.col("by.what") == "owner", 1)).alias("owners"))


def spans(secrets: Column) -> Column:
    """The candidates as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, key: str = "doc_id", owner: str = "source", mask: str = MASK) -> DataFrame:
    """All rows and columns of `docs` with live credentials in `text` replaced by `mask`.

    Only documents with candidates are shuffled.  `n_chars` is counted anew where a text changes.
    """
    columns, docs = docs.columns, set_aside(docs, key, owner, "text")
    row = F.xxhash64(F.col(key), F.col("text"))
    found = find_secrets(docs.withColumn("row", row).select(key, owner, "text", "row"), ["row"], key, owner)
    live = found.select("row", F.filter("secrets", lambda s: s["live"]).alias("live")).where(F.size("live") > 0)
    live = cut_lineage(live.dropDuplicates(["row"]).select("row", _merged(F.col("live")).alias("live")))
    marked = docs.withColumn("__row", row).join(live.withColumnRenamed("row", "__row"), "__row", "left")
    spans_ = F.coalesce("live", F.array().cast(live.schema["live"].dataType))
    changed = with_text(marked, replace_spans(F.col("text"), spans_, lambda s: F.when(s.isNotNull(), F.lit(mask))))
    return put_back(changed, columns)


def _merged(found: Column) -> Column:
    """The values of the candidates as (start, end) in order, with those that overlap made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] > span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    values = F.array_sort(F.transform(found, lambda s: F.struct(s["value_start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(values, F.array().cast("array<struct<start:int,end:int>>"), add)
