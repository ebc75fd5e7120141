"""Exact copies, ranked search and whitening against brute-force versions.  All texts and vectors are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from helpers import duckdb_rows, assert_same_rows, sf_dir

from paddock.llm import exact_copies, queries, ranked_search
from paddock.llm.exact_copies import find_copies
from paddock.llm.ranked_search import rank_documents
from paddock.llm.whitening import eigenvalues_above, learn_whitening, main_components, whiten, whole_vectors
from paddock.sqlcheck import reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [("exact_copies", "exact_copies"), ("ranked_documents", "ranked_search")])
def test_tables_match_sql(spark, folder, query, sql):
    found = getattr(queries, query)(spark, sf_dir(folder))
    columns, rows = duckdb_rows(sf_dir(folder), reference_sql(sql), ["documents", "benchmark"])
    assert found.columns == columns
    assert_same_rows(found, rows)


def test_one_row_of_each_group_of_copies_is_kept(spark, monkeypatch):
    long = "word " * 5000
    texts = ["a  b", "a b", "a\tb", None, "", " ", "ab ", long + "x", long + "y", long + " x"] + ["many"] * 500
    rows = [(k, t, "old", {"k": "v"}) for k, t in enumerate(texts)] + [(None, "a b", "old", None), (0, "a  b", "old", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, extra map<string,string>")
    for bits in (1 << 27, 1):  # with one bit all keys collide, which must change nothing
        monkeypatch.setattr(exact_copies, "BITS", bits)
        found = find_copies(docs.repartition(5), docs.columns)
        assert found.columns == ["doc_id", "text", "extra", "keep_id", "group_size", "kept"]
        got = found.collect()
        groups = {}
        for r in rows:
            groups.setdefault(re.sub(r"[ \t-\r]+", " ", r[1] or ""), []).append(r[0])
        assert len(got) == len(rows)
        for r in got:
            members = groups[re.sub(r"[ \t-\r]+", " ", r.text or "")]
            least = min((m for m in members if m is not None), default=None)
            assert (r.keep_id, r.group_size) == (least, len(members)) and (not r.kept or r.doc_id == least)
        assert sum(r.kept for r in got) == len(groups)
    assert find_copies(docs.limit(0), ["doc_id"]).count() == 0
    alone = spark.createDataFrame([(None, "x"), (None, "x"), (None, "z")], "doc_id long, text string")
    assert sorted((r.group_size, r.kept) for r in find_copies(alone, ["doc_id"]).collect()) == [
        (1, True), (2, False), (2, True)]


def test_ranks_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(90)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(90)], k=rng.randint(1, 60))) for _ in range(600)]
    texts += ["", None, "...", texts[0], texts[0], "w1 " * 4000]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 5, 40, 200)] + ["W3 é w3", None, "none of them", items_end()]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    asked = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id int, text string")
    counts = [Counter(re.findall(r"[a-z0-9é]+", (t or "").lower())) for t in texts]
    n_docs, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    holding = Counter(w for c in counts for w in c)
    expected = set()
    for item, text in enumerate(items):
        scores = []
        for doc, c in enumerate(counts):
            m = 25 + 75 * sum(c.values()) * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                    for w in re.findall(r"[a-z0-9é]+", (text or "").lower()) if c[w])
            if s > 0:
                scores.append((-s, doc))
        expected |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10], 1)}
    monkeypatch.setattr(ranked_search, "CELLS", 1)  # many small blocks of documents
    assert {tuple(r) for r in rank_documents(docs.repartition(3), asked).collect()} == expected
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 300)  # and several blocks of items
    assert {tuple(r) for r in rank_documents(docs, asked).collect()} == expected
    assert rank_documents(docs.limit(0), asked).count() == 0 and rank_documents(docs, asked.limit(0)).count() == 0


def items_end():
    """An item with terms that no document has, among some that many have."""
    return "w0 w1 unknown w0 other"


def test_whitened_vectors_match_a_dense_solution(spark):
    rows = [r for r in spark.read.parquet(f"{sf_dir('odd')}/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(256 * c) for c in r.embedding] for r in rows], np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = abs((x - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    got = sorted(queries.whitened_vectors(spark, sf_dir("odd")).collect(), key=lambda r: (r.vec_id, r.component, r.deviation))
    want = sorted((r.vec_id, k + 1, int(((n * x[at] - sums) ** 2).sum()), expected[at, k])
                  for at, r in enumerate(rows) for k in range(4))
    assert [(r.vec_id, r.component, r.deviation) for r in got] == [w[:3] for w in want]
    assert np.allclose([abs(r.whitened) for r in got], [w[3] for w in want], atol=1e-8)
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.allclose([r.explained for r in got[:4]], values[:-5:-1] / values.sum())


def test_vectors_that_cannot_be_whitened(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([1.0, 0.0, 2.0],), ([3.0, 0.0, 2.0],), ([3.0, 0.0, 2.0],), ([1.0],), ([],), (None,), ([nan, 1.0, 1.0],),
            ([1.0, None, 1.0],), ([inf, 1.0, 1.0],)]
    vectors = whole_vectors(spark.createDataFrame(rows, "embedding array<float>"))
    model = learn_whitening(vectors)  # they vary in one direction
    got = [(r.deviation, r.whitened) for r in whiten(vectors, model, []).collect()]
    assert model.n == 2 and len(model.variances) == 1
    assert got == [(512**2, [-1]), (512**2, [1]), (512**2, [1]), (None, None), (None, None)]
    wide = whole_vectors(spark.createDataFrame([([1e12],), ([-1e12],)], "embedding array<double>"))
    assert [r.deviation for r in whiten(wide, learn_whitening(wide), []).collect()] == [None, None]  # over 64 bits
    assert learn_whitening(vectors.limit(0)) is None
    assert len(learn_whitening(vectors.limit(1)).variances) == 0


@pytest.mark.parametrize("spectrum", [np.ones(40), np.linspace(1, 1.1, 50), np.r_[3, 3, 3, 3, 3, 1, np.zeros(9)], [7.0]])
def test_components_of_close_and_equal_variance_are_all_found(spectrum):
    q = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))[0]
    matrix = (q * spectrum) @ q.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = main_components(matrix, 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4]) and np.allclose(matrix @ vectors, vectors * values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values))) and eigenvalues_above(matrix, 0.5) == sum(np.array(spectrum) > 0.5)
