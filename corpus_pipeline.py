"""Turns raw documents into token ids: language, copies, benchmark passages, secrets, then encoding.

Each stage takes (spark, docs, sf_dir), works on what the one before it kept, and is written as a table before the
next one starts, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bpe import Vocabulary, build_lexicon, encode
from paddock.llm.decontamination import remove_benchmark_passages
from paddock.llm.jaccard import keep_one_of_each
from paddock.llm.language import keep_known_languages
from paddock.llm.queries import table
from paddock.llm.secrets import mask_secrets
from paddock.storage import shared_root


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in none of the languages of the labelled documents, and sets `lang` where it was null."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that is linked by having 80 per cent of their runs of five words in common."""
    return keep_one_of_each(docs, size=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts."""
    return remove_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials that look live."""
    return mask_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its language and source."""
    vocabulary = Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode(docs, vocabulary, ["doc_id", "lang", "source"], build_lexicon(docs, vocabulary))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of `sf_dir`, with each result written to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
