"""Benchmark passages: against a brute-force search, and what removal leaves of a text."""

import random
import re

from paddock.llm.decontamination import (
    find_benchmark_passages,
    hit_words,
    remove_benchmark_passages,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    """Hit positions and item ids, by comparing every window with every place."""
    words = words_of(text)
    hit, names = set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def random_tables(seed):
    """Texts over very few words, so that runs of all lengths repeat, plus odd rows."""
    rng = random.Random(seed)
    text = lambda n, letters="abc": rng.choice([" ", ", "]).join(rng.choice(letters) for _ in range(n))
    items = [(k, text(rng.randint(1, 30))) for k in range(12)] + [(90, None), (91, ""), (92, "?!"), (10, "É x É")]
    docs = [(k, text(rng.randint(1, 400), "abcdé")) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "... !"), (103, items[0][1]), (103, items[0][1]), (None, "X É x É b")]
    return docs, items


def test_matches_brute_force(spark):
    for seed, chars in ((1, 1_000_000), (2, 100)):  # one block of items, and several
        docs, items = random_tables(seed)
        found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"), item_chars=chars)
        rows = found.select("text", "n_words", hit_words().alias("n"), "hit_items").collect()
        assert len(rows) == len(docs)
        for row in rows:
            assert (row.n_words, row.n, row.hit_items) == brute_force(row.text, items)


def test_removal_cuts_passages_and_keeps_clean_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    own = " ".join(f"own{k}" for k in range(40))
    docs = spark.createDataFrame(
        [(1, f"É{own}. {passage}! {own}", 999, "x"), (2, own, 7, "x"), (3, passage.upper(), 1, "x"), (4, None, None, None)],
        "doc_id long, text string, n_chars long, note string")
    items = spark.createDataFrame([(5, f"Zero {passage} and more")], "item_id long, text string")
    result = remove_benchmark_passages(docs, items)
    kept = {r.doc_id: r for r in result.collect()}
    assert result.columns == ["doc_id", "text", "n_chars", "note"]
    assert set(kept) == {1, 2, 4}
    assert kept[1].text == f"É{own}. ! {own}" and kept[1].n_chars == len(kept[1].text)
    assert kept[2].text == own and kept[2].n_chars == 7
    assert kept[4].text is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark_passages(docs, none).first().hit_spans == []
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
