"""The text operators applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bpe import Vocabulary, build_lexicon, decode, encode
from paddock.llm.decontamination import find_benchmark_passages, hit_words
from paddock.llm.exact_copies import find_copies, one_spaced
from paddock.llm.html_text import extract_text, learn_blocks
from paddock.llm.jaccard import link_similar
from paddock.llm.language import identify_language, learn_languages
from paddock.llm.licenses import find_licenses
from paddock.llm.masked_lm import learn_masked_model, score_text
from paddock.llm.pii import replace_personal_data
from paddock.llm.quality import (
    assess_quality,
    language_references,
    looks_like_its_language,
    repeats_or_is_short,
)
from paddock.llm.ranked_search import rank_documents
from paddock.llm.secrets import find_secrets, spans
from paddock.llm.whitening import learn_whitening, whiten, whole_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _digest(values: Column) -> Column:
    """SHA-256 of an array of strings, joined by commas."""
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words inside passages of benchmark items, and which items those are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        _digest(F.col("hit_items")).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
        "hit_spans")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: measures of repetition and noise, and whether it passes the quality rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    assessed = assess_quality(docs, language_references(docs), ["doc_id"])
    return assessed.withColumn("base_failed", repeats_or_is_short()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & looks_like_its_language()).alias("kept"), "class_distance", "word_distance")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the predicted language, learned from three quarters of the labelled documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    return identify_language(docs, model, ["doc_id", "held_out"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of shingles and the smallest document that links of 85 per cent lead to."""
    linked = link_similar(table(spark, data_dir, "documents").select("doc_id", "text"), size=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id")


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the secrets in its text, and how many of them look live or like widely copied examples."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "source", "text"), ["doc_id"])
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"].isin("assign", "access", "hex"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans(secrets).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).alias("n_live"),
        F.size(F.filter(secrets, lambda s: ~s["live"])).alias("n_examples"))


def token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how many tokens its text has, with digests of their ids and of the text decoded from them.

    `tokenizers` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = Vocabulary.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode(docs, vocabulary, ["doc_id"], build_lexicon(docs, vocabulary))
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                              _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"), "ids")
    return decode(digested, vocabulary, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where licenses are named, and which ones."""
    return find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: the text of its article."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn_blocks(pages), ["page_id", "url"])


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how well a network trained on the whole corpus predicts its words from both sides."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_text(docs, *learn_masked_model(docs), ["doc_id"])


def private_texts(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data.

    `key` keeps surrogates the same from run to run; without one, each run draws its own.
    """
    return replace_personal_data(table(spark, data_dir, "documents"), key or os.urandom(16).hex())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of texts that differ in nothing but white space, and whether it stays for the group."""
    digest = F.sha2(one_spaced(F.col("text")).cast("binary"), 256)
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("text_sha256", digest)
    return find_copies(docs, ["doc_id", "text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark item: the ten documents that share most of its terms, rare terms counting more."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and component: the value on each of the four main components, scaled to a variance of 1."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    model = learn_whitening(vectors)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], names)
    explained = F.array(*[F.lit(float(v) / model.total_variance) for v in model.variances])
    values = F.arrays_zip(F.col("whitened").alias("whitened"), explained.alias("explained"))
    found = whiten(vectors, model, ["vec_id"]).select("vec_id", "deviation", F.posexplode(values).alias("at", "value"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "value.whitened", "value.explained", F.lit(model.identity_error).alias("identity_error"))
