"""Byte-level BPE: ids and texts as the tokenizers library gives them, with and without a lexicon."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from paddock.llm.bpe import (
    Encoder,
    Lexicon,
    Vocabulary,
    build_lexicon,
    compile_lexicon,
    decode,
    encode,
)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(FILE)


def odd_texts():
    """Made-up texts with all kinds of white space, scripts, symbols and special tokens."""
    rng = random.Random(5)
    parts = ["the", "The", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "\x1c", "'ll", "'S", "can't", "é",
             "ß!", "12345", "½", "日本語", "🙂", "👩‍👩‍👧", "<|endoftext|>", "<|endof", "...", "naïve", "\x00", "a" * 150, "-=-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    return [*texts, "", " ", "\n ", "x  ", "<|endoftext|><|endoftext|>", "ab" * 3000, "日本" * 2000, "word " * 5000]


def test_ids_and_texts_match_the_library(spark, vocabulary):
    texts = odd_texts()
    theirs = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, texts[0]])], "doc_id long, text string")
    encoded = encode(docs, vocabulary, ["doc_id"], build_lexicon(docs, vocabulary, share=0.001))
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    back = {r.doc_id: r.text for r in decode(encoded, vocabulary, ["doc_id"]).collect()}
    for k, text in enumerate(texts):
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert ids[k] == expected
        assert back[k] == theirs.decode(expected, skip_special_tokens=False)
    assert ids[len(texts)] == [] and back[len(texts)] == ""
    assert ids[len(texts) + 1] == ids[0]


def test_decoding_replaces_broken_characters(spark, vocabulary):
    theirs = Tokenizer.from_file(FILE)
    broken = theirs.encode("日🙂", add_special_tokens=False).ids[1:-1]
    rows = spark.createDataFrame([(1, broken)], "doc_id long, ids array<int>")
    assert decode(rows, vocabulary, []).first().text == theirs.decode(broken)


def test_lexicon_finds_its_words_and_no_others(tmp_path, vocabulary):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 8))).encode() for _ in range(900)})
    held = {w: [rng.randint(0, 50_000) for _ in range(rng.randint(1, 3))] for w in words[::2]}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(held.items()))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert {w: list(array("i", lexicon.get(w) or b"")) for w in words} == {w: held.get(w, []) for w in words}
    assert len(lexicon.ends) < sum(map(len, held)) / 2  # beginnings and endings are shared


def test_memory_is_given_back(monkeypatch, vocabulary):
    monkeypatch.setattr("paddock.llm.bpe.REMEMBERED", 5)
    encoder = Encoder(vocabulary)
    words = [f" w{k}" for k in range(50)]
    assert list(array("i", encoder.encode("".join(words)))) == vocabulary.encode_plain("".join(words))
    assert len(encoder) <= 6


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode(docs, vocabulary, ["doc_id"], build_lexicon(docs, vocabulary)).count() == 0
