"""License scans by diagonal voting, in DataFrame operations alone.

Every pair of neighbouring words of a text is hashed and joined with the pairs of the license
templates.  A match votes for its diagonal: the distance between its place in the text and its place in the
template.  A copied template piles its votes up on one diagonal, or on neighbouring ones if words were added or
dropped.  Such diagonals are merged into a span, and the span counts if enough of the template is in it.  A changed
word costs two pairs, so for long templates fewer votes make a candidate, which then has to hold most of the
template's words in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording that shows a license or a variant of it, even with a few words changed.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution": "cc-by",
}

#: Diagonals at most this far apart belong to one copy of a template.
DRIFT = 3
#: Share of a template's pairs that a span needs.
LEAST_SHARE = 0.9
#: Notices of so many pairs can have words changed.  A span of one needs this share of the pairs, and of the words in order.
LONG, LONG_SHARE, IN_ORDER = 10, 0.6, 0.8


def _templates(docs: DataFrame) -> DataFrame:
    """A row for each pair of neighbouring words in a template, with its hash and place."""
    rows = [(k, phrase, label, k < len(PHRASES))
            for k, (phrase, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    listed = docs.sparkSession.createDataFrame(rows, "template int, phrase string, label string, exact boolean")
    words = listed.select("*", F.split("phrase", " ").alias("words"))
    return words.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"),
                        F.posexplode(_pairs(F.col("words"))).alias("place", "hash")).where("place < pairs")


def _pairs(words: Column) -> Column:
    """The hash of each word with the next one; the last has none."""
    following = F.slice(words, F.lit(2), F.size(words))
    return F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))


def find_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: `key`, `n_words`, `n_base`, `first_word`, `last_word`, `base_labels`, `labels` and `score`.

    `n_base` counts the places of `PHRASES`, and `first_word` and `last_word` are the smallest and largest start of
    one, in words from 0.  `labels` adds those of `NOTICES`; labels are distinct, sorted and joined by commas.
    `score` is the largest share of a template that was found, 0 without any.  Null and empty texts have
    no words.  Documents with equal key and text get equal rows.

    Only matches are shuffled.  The templates are a fixed list of a few hundred pairs, so they are broadcast.
    """
    # Other letters than A-Z change as well, but none of them into a letter of a phrase.
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-/:-`{-\x7F]+")
    texts = docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), split.alias("words"))
    before = (F.col("words")[0] == "").cast("int")  # a text that starts with a separator has an empty first word
    after = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    counted = texts.select("key", "text_hash", (F.size("words") - before - after).cast("long").alias("n_words"))
    pairs = texts.select("key", "text_hash", before.alias("before"),
                         F.posexplode(_pairs(F.col("words"))).alias("at", "hash"))
    matches = pairs.join(F.broadcast(_templates(docs)), "hash").withColumn("at", F.col("at") - F.col("before"))
    spans = _spans(matches)
    base = F.col("exact")
    found = spans.groupBy("key", "text_hash").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        _labels(F.when(base, F.col("label"))).alias("base_labels"), _labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"))
    same = counted["key"].eqNullSafe(found["key"]) & counted["text_hash"].eqNullSafe(found["text_hash"])
    return counted.join(found, same, "left").select(
        counted["key"].alias(key), "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word",
        "last_word", *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"))


def _spans(matches: DataFrame) -> DataFrame:
    """Copies of templates: where they start, and the share of the template's pairs that they hold.

    A phrase needs all its pairs on one diagonal.  For a notice, neighbouring diagonals count together: each one is
    added to those within the drift below it, and the first of them stands for all.
    """
    template = ["key", "text_hash", "template", "label", "exact", "pairs"]
    votes = matches.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set(F.struct("at", "place")).alias("votes"), F.min("at").alias("start"))
    lowest = F.col("diagonal") - F.when(F.col("exact"), 0).otherwise(DRIFT)
    spread = votes.withColumn("diagonal", F.explode(F.sequence(lowest, "diagonal")))
    merged = spread.groupBy(*template, "diagonal").agg(
        F.array_sort(F.flatten(F.collect_list("votes"))).alias("votes"), F.min("start").alias("start"))
    share = F.size(F.array_distinct("votes.place")) / F.col("pairs")
    whole = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)
    reworded = ~F.col("exact") & (F.col("pairs") >= LONG) & (F.col("share") >= LONG_SHARE)
    enough = F.when(whole, True).when(reworded, _words_in_order(F.col("votes")) >= IN_ORDER * (F.col("pairs") + 1))
    return merged.withColumn("share", share).where(enough).groupBy(*template, "start").agg(F.max("share").alias("share"))


def _words_in_order(votes: Column) -> Column:
    """How many words of a template follow each other in a text, at most, by its votes in the order of the text.

    A vote stands for two words.  It adds one if it overlaps the vote before it, and two otherwise.
    """
    def words_up_to(chains: Column, vote: Column) -> Column:
        before = F.filter(chains, lambda c: (c["at"] < vote["at"]) & (c["place"] < vote["place"]))
        longest = F.array_max(F.transform(before, lambda c: c["words"] + F.least(
            F.lit(2), vote["at"] - c["at"], vote["place"] - c["place"])))
        return F.struct(vote["at"].alias("at"), vote["place"].alias("place"), F.coalesce(longest, F.lit(2)).alias("words"))

    none = F.array().cast("array<struct<at:int,place:int,words:int>>")
    return F.aggregate(votes, none, lambda chains, vote: F.concat(chains, F.array(words_up_to(chains, vote))),
                       lambda chains: F.array_max(chains["words"]))


def _labels(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")
