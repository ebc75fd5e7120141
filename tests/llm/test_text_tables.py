"""Text operators against brute-force versions and on odd rows.  All texts, names and credentials are made up."""

import ipaddress
import math
import random
import re
from collections import Counter

import numpy as np
from corpus_pipeline import without_copies
from helpers import sf_dir

from paddock.llm import masked_lm
from paddock.llm.decontamination import remove_benchmark_passages
from paddock.llm.html_text import blocks_of, extract_text, learn_blocks, vectors
from paddock.llm.jaccard import keep_one_of_each, key_plan, link_similar
from paddock.llm.language import identify_language, keep_known_languages, learn_languages
from paddock.llm.licenses import find_licenses
from paddock.llm.masked_lm import learn_masked_model, score_text
from paddock.llm.pii import entities, replace_personal_data, surrogate
from paddock.llm.quality import assess_quality, language_references
from paddock.llm.secrets import find_secrets, mask_secrets
from paddock.llm.words import plain_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, lang="en"):
    rows = [(k, t, lang, f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_links_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(30, 120))]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += [None, "", " \n", "one two", "One  two", "two one", texts[0], "word " * 3000]
    sets = []
    for text in texts:
        words = SPACE.findall(lower(text))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    parts = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((parts[a], parts[b]))
                parts = [low if p == high else p for p in parts]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(table(spark, texts)).collect()}
    assert got == {k: (len(s), p) for k, (s, p) in enumerate(zip(sets, parts, strict=True))}
    kept = keep_one_of_each(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(parts)) and kept.columns == table(spark, []).columns


def test_copies_with_a_fifth_more_text_are_dropped_from_the_corpus(spark):
    words = [f"w{k}" for k in range(124)]
    texts = [" ".join(words[:104]), " ".join(words), " ".join(words[:75])]  # 100, 120 and 71 runs of five words
    assert [r.doc_id for r in without_copies(spark, table(spark, texts[:2]), "").collect()] == [0]
    assert without_copies(spark, table(spark, texts[::2]), "").count() == 2
    assert key_plan(85) == (6, 36) and key_plan(80) == (5, 43)


def test_unlike_texts_without_ids_or_with_the_same_id_all_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (7, texts[2]), (7, texts[3]), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text or "")[:1] for r in keep_one_of_each(docs).collect())
    assert kept == ["", "a", "b", "c", "d"]
    # So small a limit cuts every group of similar texts into parts.
    near = [(None, " ".join([*texts[0].split(), *texts[1].split(), f"x{k}"])) for k in range(12)] + [(9, texts[2])]
    near[4] = (5, near[4][1])
    split = link_similar(spark.createDataFrame(near, docs.schema), tile_shingles=200).collect()
    assert sorted(r.component_id for r in split) == [5] * 12 + [9]


def test_license_phrases_match_brute_force(spark):
    phrases = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by",
               ("mit", "license"): "mit"}
    rng = random.Random(4)
    parts = ["GNU", "general", "public", "license", "Apache", "cc", "BY", "mit", "é", "-", "x"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", "...", "MIT license", "(mit)license!"]
    rows = {r.doc_id: r for r in find_licenses(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(at, label) for at in range(len(words)) for phrase, label in phrases.items()
                  if tuple(words[at:at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        r = rows[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places}))), text


def test_reworded_license_notices(spark):
    texts = [
        "Permission is hereby granted, free of charge, to every person obtaining a copy of this software",
        "You may not use these files except in full compliance with the license",
        "you may redistribute it and/or change it under the terms of the GNU General Public License",
        "to any person obtaining a copy. Permission is hereby granted free of charge",  # halves in another order
        "licensed under the gnu general public license version 4",
        "you may not use this file"]
    labels = [r.labels for r in find_licenses(table(spark, texts)).orderBy("doc_id").collect()]
    assert labels == ["mit", "apache-2.0", "gpl", "", "gpl", ""]


def test_owner_specific_credentials_are_masked_and_copied_examples_stay(spark):
    texts = [f"copied: password = example12345 here {k}" for k in range(30)] + ["é token: q8Zr71LmPx0v ok", None, ""]
    rows = [(k, t, "en", f"owner{k}", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r.secrets for r in find_secrets(docs, ["doc_id"]).collect()}
    assert len(found) == len(texts) and not found[31] and not found[32]
    assert [(s.kind, s.start, s.live) for s in found[30] if s.kind == "assign"] == [("assign", 2, True)]
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert "q8Zr71LmPx0v" not in masked[30] and masked[30].startswith("é token") and masked[30].endswith(" ok")
    assert masked[0] == texts[0] and masked[31] is None and masked[32] == ""


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(6)
    texts = [rng.choice(["", "\n"]).join(rng.choice(["ab ", "é ", "#x ", "\n", "a b\n", "\t"]) for _ in range(rng.randint(0, 90)))
             for _ in range(60)] + [None, "", "\n\n"]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in assess_quality(docs, language_references(docs), ["doc_id"]).collect()}
    for k, text in enumerate(texts):
        words, lines = SPACE.findall(text or ""), [x for x in (text or "").split("\n") if SPACE.search(x)]
        places = {}
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at:at + 5]), []).append(at)
        repeated = {at + d for found in places.values() if len(found) > 1 for at in found for d in range(5)}
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated)), text


def test_languages_of_unseen_texts(spark):
    rng = random.Random(7)
    words = {"en": "the house and river with morning light where they walked".split(),
             "de": "das haus und der fluss mit dem morgenlicht wohin sie gingen".split()}
    rows = [(k, " ".join(rng.choice(words[lang]) for _ in range(30)), lang, "s", 1)
            for k, lang in enumerate(["en", "de"] * 40)]
    model = learn_languages(spark.createDataFrame(rows[:60], DOCS))
    odd = [(100, None, None, "s", 1), (101, "", None, "s", 1), (102, "123 !", None, "s", 1)]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows[60:] + odd, DOCS), model, ["doc_id"]).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang, *_ in rows[60:])
    assert all(got[k].lang_pred == "und" for k in (100, 101, 102)) and all(0 <= r.score <= 1 for r in got.values())
    kept = {r.doc_id for r in keep_known_languages(spark.createDataFrame(rows + odd, DOCS)).collect()}
    assert kept == set(range(80))


def test_surrogates_are_consistent_distinct_and_keep_the_rest(spark):
    texts = ["Mrs Anna Smith wrote to anna@mail.org.", "Then Mrs Anna Smith called 555-123-4567.", "Mr Tom Jones, 078-05-1120",
             None, "", "nothing here"]
    rows = {r.doc_id: r for r in replace_personal_data(table(spark, texts), "made-up key").collect()}
    assert [rows[k].n_entities for k in range(6)] == [2, 2, 2, 0, 0, 0]
    assert [rows[k].text for k in (3, 4, 5)] == texts[3:]
    name = [next(v for *_, kind, v in entities(rows[k].text) if kind == "woman") for k in (0, 1)]
    assert name[0] == name[1] != "Anna Smith" and "anna@mail.org" not in rows[0].text
    assert re.fullmatch(r"Mr \w+ \w+, \d{3}-\d{2}-\d{4}", rows[2].text) and "078-05-1120" not in rows[2].text


def test_one_person_keeps_one_surrogate_in_all_forms_of_the_name(spark):
    texts = ["Mrs Anna Smith came. Anna Smith left, and Mrs Smith slept. ANNA SMITH!", "Mrs Smith: A@x.com, a@x.com",
             "Mr John Smith, JOHN SMITH, a smith. Anna"]
    got = [r.text for r in replace_personal_data(table(spark, texts), "made-up key").orderBy("doc_id").collect()]
    first, last = re.match(r"Mrs (\w+) (\w+) came", got[0]).groups()
    assert {first, last}.isdisjoint({"Anna", "Smith"})
    assert got[0] == f"Mrs {first} {last} came. {first} {last} left, and Mrs {last} slept. {first.upper()} {last.upper()}!"
    upper, lower_ = re.fullmatch(rf"Mrs {last}: (\S+), (\S+)", got[1]).groups()
    assert upper.lower() == lower_ != "a@x.com"
    john = re.match(r"Mr (\w+)", got[2])[1]
    assert got[2] == f"Mr {john} {last}, {john.upper()} {last.upper()}, a smith. Anna"


def test_likelihood_is_higher_for_word_order_of_the_corpus(spark):
    usual = "one two three four five six seven eight nine ten"
    texts = [f"{usual} {usual}"] * 300 + ["two nine one ten four seven three six eight five " * 2, None, ""]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in score_text(docs, *learn_masked_model(docs), ["doc_id"]).collect()}
    assert len(rows) == len(texts) and rows[301].n_words == rows[302].n_words == 0
    assert rows[300].log_likelihood < rows[0].log_likelihood <= 0


def test_scores_do_not_depend_on_the_split_and_beat_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "SHARD_WORDS", 100_000)  # several shards
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    found = []
    for parts in (2, 31):
        split = docs.repartition(parts)
        rows = score_text(split, *learn_masked_model(split), ["doc_id"]).collect()
        found.append({r.doc_id: r.mean_log_likelihood for r in rows if r.n_words})
    assert max(abs(found[0][k] - found[1][k]) for k in found[0]) < 0.001
    counts = Counter(w for r in docs.collect() for w in plain_words((r.text or "").encode()))
    total = sum(counts.values())
    frequencies = sum(n * math.log(n / total) for n in counts.values()) / total
    assert sum(r.log_likelihood for r in rows) / total > frequencies + 0.03


def test_word_chances_match_a_plain_sum_over_all_words():
    rng = np.random.default_rng(6)
    ids = masked_lm.WordIds({b"w%d" % k: 2000 - k for k in range(992)}, {3: 70, 9: 5})
    model = masked_lm.MaskedModel.new(ids)
    model.groups, model.words = rng.normal(size=model.groups.shape), rng.normal(size=model.words.shape)
    text = ids.of([b"w5", b"w900", b"unknown", b"w31", b"w32", b"w5"])
    got = model.log_probabilities(text)
    edge, n = masked_lm.VOCABULARY, masked_lm.VOCABULARY + 1
    padded = [edge, edge, *text, edge, edge]
    for at, word in enumerate(text):
        context = (padded[at], padded[at + 1], padded[at + 3], padded[at + 4])
        hidden = np.tanh(sum(model.context[k * n + c] for k, c in enumerate(context)))
        groups = np.exp(model.groups @ hidden + ids.of_groups)
        within = np.exp((model.words @ hidden).reshape(-1, masked_lm.GROUP) + ids.in_groups)
        chances = (groups / groups.sum())[:, None] * within / within.sum(axis=1, keepdims=True)
        assert math.isclose(chances.sum(), 1, rel_tol=1e-6) and math.isclose(got[at], math.log(chances.ravel()[word]), rel_tol=1e-5)


def test_rare_words_are_scored_as_themselves(spark):
    common = " ".join(f"c{k:03}" for k in range(1000))
    texts = [common] * 3 + ["c001 c002 rarely c003 c004"] * 2 + ["c001 c002 qqqqqy c003 c004", "c001 c002 unsaid c003 c004"]
    docs = table(spark, texts)
    learned = learn_masked_model(docs.where("doc_id < 6"))
    rows = {r.doc_id: r.log_likelihood for r in score_text(docs, *learned, ["doc_id"]).collect()}
    other = {r.doc_id: r.log_likelihood for r in score_text(
        table(spark, ["c001 c002 rarely c003 c004", "c001 c002 zzzzzy c003 c004"]), *learned, ["doc_id"]).collect()}
    assert rows[3] == rows[4] == other[0] > rows[5]  # same length and last letter, but said once only
    assert abs(rows[3] - rows[5] - math.log(2)) < 1e-3 and other[1] == rows[5]


def test_article_text_without_menus(spark):
    article = [f"The river rose again in the night, and {who} went down to look at the old bridge &amp; the mill."
               for who in ("the baker", "a teacher", "her brother")]
    page = ("<html><head><title>x</title><script>var a;</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<article>" + "".join(f"<p>{p}</p>" for p in article) + "</article><footer><p>Copyright</p></footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page)], "page_id long, html string")
    rows = {r.page_id: r for r in extract_text(pages, learn_blocks(pages), ["page_id"]).collect()}
    assert rows[1].text == rows[4].text == "\n".join(article).replace("&amp;", "&")
    assert (rows[2].text, rows[3].text) == ("", "") and rows[1].n_chars == len(rows[1].text)


def test_surrogates_keep_formats_and_check_digits():
    # Made-up numbers: two cards and an account with valid check digits, and addresses set aside for documentation.
    text = "4111 1111 1111 1111, 3782 822463 10005, DE89 3704 0044 0532 0130 00, 2001:db8::8a2e:7334, +4915112345678, 12:30:45"
    found = entities(text)
    assert [kind for _, _, kind, _ in found] == ["card", "card", "iban", "ipv6", "phone"]
    assert ", ".join(value for *_, value in found) + ", 12:30:45" == text
    for k in range(50):
        for _, _, kind, value in found:
            made = surrogate(b"key%d" % k, kind, value)
            assert [c.isalnum() for c in made] == [c.isalnum() for c in value] and made != value
            assert surrogate(b"key%d" % k, kind, value.lower()).lower() == made.lower()
            digits = [int(c) for c in made if c.isdigit()]
            if kind == "card":
                doubled = [d if (len(digits) - at) % 2 else 2 * d - 9 * (d > 4) for at, d in enumerate(digits)]
                assert sum(doubled) % 10 == 0
            if kind == "iban":
                plain = made.replace(" ", "")
                assert made[:2] == "DE" and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
            if kind == "ipv6":
                ipaddress.IPv6Address(made)


def test_secrets_of_two_owners_are_examples_once_many_repositories_hold_them(spark):
    # Made-up credentials, each held by some repositories of some owners.
    held = {"aaaa1111bbbb": (30, 2), "cccc2222dddd": (30, 1), "eeee3333ffff": (5, 2), "gggg4444hhhh": (3, 3)}
    rows = [(f"{value}-{k}", f"token={value}", f"o{k % owners}") for value, (n, owners) in held.items() for k in range(n)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id string, text string, source string"), ["doc_id"]).collect()
    live = {r.doc_id.split("-")[0]: r.secrets[0].live for r in found}
    assert live == {"aaaa1111bbbb": False, "cccc2222dddd": True, "eeee3333ffff": True, "gggg4444hhhh": False}


def test_parts_that_are_no_article_go_even_with_unknown_names(spark):
    # Made-up pages: comments, legal lines and adverts under names that may not be in any list.
    lines = [f"The river rose again in the night, and {who} went down to look at the old bridge and the mill."
             for who in ("the baker", "a teacher", "her brother", "nobody")]
    article = "".join(f"<p>{line}</p>" for line in lines)
    comments = "<p>I do not agree at all with this story, it was quite another river.</p><p>Nice read, thank you.</p>"
    menu = "<nav><ul><li><a href=/>Home</a></li></ul></nav>"
    made = [f"<article>{article}</article><div class=responses>{comments}</div>",
            f"<article>{article}</article><div class=zuschriften>{comments}</div>",
            f"<article>{article}<div class=responses>{comments}</div></article>",
            f"<article>{article}</article><div class=legal>All rights reserved by the owner of this site.</div>",
            f"<article>{article}<aside>Advert: buy now</aside></article>"]
    pages = spark.createDataFrame([(k, f"<html><body>{menu}{page}</body></html>") for k, page in enumerate(made)],
                                  "page_id long, html string")
    labeller = learn_blocks(spark.read.parquet(f"{sf_dir('sf0.01')}/pages.parquet"))
    for row in extract_text(pages, labeller, ["page_id"]).collect():
        assert row.text == "\n".join(lines), row.page_id


def test_blocks_of_deep_pages_share_their_memory():
    blocks = blocks_of("".join(f"<div class=c{k % 7}>x" for k in range(20_000)) + "<p>y" * 100)
    assert len(blocks) == 20_100
    assert max(len(block.path) for block in blocks) <= 9


def test_pages_without_the_end_of_the_head_keep_their_text():
    head = "<html><head><title>x</title><noscript><img src=a></noscript><script>var a;</script>"
    for start in ("<body><p>", "<p>", "<b>", "", "</head><body><p>", "<noscript><body><p>"):
        assert [block.text for block in blocks_of(f"{head}{start}The river rose.")] == ["The river rose."], start


def test_all_words_of_a_long_block_count():
    start = " ".join(f"w{k}" for k in range(200))
    one, other = vectors(blocks_of(f"<p>{start} {'river ' * 100}<p>{start} {'login ' * 100}"))
    assert (one != other).any()


def test_stages_leave_columns_of_any_name_alone(spark):
    words = "the river rose again in the night and they went down to look at the old bridge".split()
    texts = [" ".join(words[k % 16:] + words[:k % 16] + [f"no{k}"] * 3) for k in range(12)] + ["token: q8Zr71LmPx0v ok the old bridge", None]
    names = ["score", "lang_pred", "live", "n_words", "hit_items", "hit_spans", "row", "component"]
    rows = [(k, t, "en", f"s{k}", len(t or ""), {"a": str(k)}, *[f"{c}{k}" for c in names]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{DOCS}, extra map<string,string>, " + ", ".join(f"{c} string" for c in names))
    items = spark.createDataFrame([(1, "an item that no text has")], "item_id int, text string")
    given = {r.doc_id: r for r in docs.collect()}
    for stage in (keep_known_languages, keep_one_of_each, lambda d: remove_benchmark_passages(d, items), mask_secrets):
        found = stage(docs)
        assert found.columns == docs.columns
        kept = found.collect()
        assert len(kept) >= 12 and all(r[5:] == given[r.doc_id][5:] for r in kept)
