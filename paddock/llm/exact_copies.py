"""Groups equal texts by refining groups step by step: by length, by a hash of the beginning, by a hash of the whole.

A step hashes only texts whose group from the step before has other members.  Which groups those are is kept in a
bitmap of fixed size over their hashed keys, so it can be sent to every task for any size of corpus.  Two keys that
share a bit only cause a text to be hashed in vain.  Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.joins import join_groups
from paddock.storage import cut_lineage

#: Characters of a text that the second step hashes.
BEGINNING = 256
#: Bits of the map of groups with more than one member: 16 MB.
BITS = 1 << 27

ADDED = ("keep_id", "group_size", "kept")


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns `keep` of every row, with `keep_id`, `group_size` and `kept`, by groups of equal texts.

    Texts are equal if they differ in nothing but runs of white space; null texts equal empty ones.  In each group
    the row with the smallest `doc_id` is kept, `keep_id` is its id, and `kept` is true for it alone.  Rows without
    an id come last, and of rows with the same id any one is kept.  Columns in `keep` that are named like an added
    one are replaced.  An empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep if c not in ADDED]).alias("row")
    texts = docs.select(row, F.col(doc_id).alias("id"), one_spaced(F.col(text)).alias("text"))

    texts = texts.withColumn("key", F.length("text").cast("string"))
    texts = _in_groups(texts, "key")
    beginning = F.concat_ws(":", "key", F.sha2(F.left("text", F.lit(BEGINNING)).cast("binary"), 256))
    texts = texts.withColumn("key", F.when(F.col("grouped"), beginning))
    texts = _in_groups(texts, "key")
    whole = F.when(F.col("grouped"), F.sha2(F.col("text").cast("binary"), 256))

    # From here on texts are not needed.  A written table also fixes the numbers of the rows.
    rows = cut_lineage(texts.select("row", "id", whole.alias("key"), F.monotonically_increasing_id().alias("at")))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "at"))
    groups = cut_lineage(rows.where("key is not null").groupBy("key").agg(first.alias("first"), F.count("*").alias("n")))
    shared = join_groups(rows.where("key is not null"), groups, "key", "n").select(
        "row.*", F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("at") == F.col("first.at")).alias("kept"))
    alone = rows.where("key is null").select(
        "row.*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return shared.unionByName(alone)


def _in_groups(texts: DataFrame, key: str) -> DataFrame:
    """`texts` with `grouped`: false only where no other row has the same key; a null key has no group."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    repeated = texts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    maps = repeated.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    return (texts.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(cut_lineage(maps)), "bucket", "left")
            .withColumn("grouped", F.col(key).isNotNull() & F.coalesce(marked, F.lit(False))).drop("bucket", "bits"))
