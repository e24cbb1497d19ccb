"""The text operators on small rows, against brute force, round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storecast.llm import exact_dedup, packing, quality_rules, similar_sets, token_counts, url_filter
from storecast.llm.language import fit_language, language, symbols
from storecast.llm.line_quality import fit_quality, quality
from storecast.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from storecast.llm.tokenizer import ByteBpe
from storecast.llm.toxicity import fit_toxicity, toxicity

SCHEMA = "doc_id long, text string, score double, n long, id long"
VOCABULARY = "river stone lamp garden window paper silver morning travel coffee winter bridge".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


ODD = [None, "", " \n\t", "One", "one", "ONE", "É é", "é É", "a" * 5000, "x y " * 3000, "<|endoftext|> end", "日本語 😀", "  a\x85b"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies and near copies, with columns named like the operators' own."""
    texts = [*ODD, *(prose(i, 40 + i) for i in range(12)), prose(3, 43), prose(5, 45) + " lamp", prose(7, 47).replace("stone", "rock", 1)]
    return spark.createDataFrame([(i, t, 0.5, 1, -1) for i, t in enumerate(texts)], SCHEMA).persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_exact_groups_match_brute_force(docs, texts):
    rows = exact_dedup.exact_groups(docs, hash_all=True).collect()
    folded = {i: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for i, t in texts.items()}
    assert len(rows) == len(texts)
    for row in rows:
        same = [i for i, t in folded.items() if t == folded[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(folded[row.doc_id].encode()).hexdigest()
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_match_brute_force(docs, texts, width, percent):
    sets = {i: set(similar_sets.shingles(t, width).tolist()) for i, t in texts.items()}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if c == old else c for i, c in label.items()}
    rows = similar_sets.similar_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_documents_without_an_id_stand_alone(spark):
    rows = [(1, prose(1, 20)), (None, prose(1, 20)), (None, prose(2, 20)), (None, None)]
    found = similar_sets.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    expected = [(i, len(similar_sets.shingles(text, 3)), i) for i, text in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def edited(text: str, edits: int, seed: int) -> str:
    """The text with words replaced, dropped or put in at random places."""
    rng, words = random.Random(seed), text.split()
    for i in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"new{seed}-{i}"] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_edited_copies_of_one_text_match_brute_force(spark, width, percent):
    """Many copies with more and fewer edits, linked directly, through others, or not at all."""
    base = " ".join(f"w{random.Random(i).randrange(150)}" for i in range(180))
    texts = {i: edited(base, i % 8, i // 3) for i in range(120)}
    texts |= {200 + i: edited(edited(base, 5, 7), i % 5, i) for i in range(40)}
    sets = {}
    for i, text in texts.items():
        words = text.split()
        sets[i] = {tuple(words[j : j + width]) for j in range(len(words) - width + 1)}
    component = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = similar_sets.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width, percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == component
    assert 1 < len(set(component.values())) < len(texts)


def test_copies_cut_at_the_same_place_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up words: one text, whole copies of it and copies that lack its end, each with edits of its own.
    # Other texts have the same end.
    whole = [f"w{i}" for i in range(300)]
    draw, texts = np.random.default_rng(4), {0: " ".join(whole)}
    for i in range(1, 401):
        own = whole[: 300 if i % 2 else 240]
        for place in draw.integers(0, 240, 2):
            own[place] = f"x{i}_{place}"
        texts[i] = " ".join(own)
    texts |= {i: " ".join([*(f"y{i}_{j}" for j in range(60)), *whole[240:]]) for i in range(1000, 1300)}
    compared, linked = [], similar_sets._linked

    def count(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(similar_sets, "_linked", count)
    found = similar_sets.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i >= 1000 else 2 if i and i % 2 == 0 else 0 for i in texts}
    assert sum(compared) < 10 * len(texts)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_rare_difference_from_their_head(percent):
    """Made-up sets: a head, and copies that lose and gain members from small common stocks."""
    draw = np.random.default_rng(percent)
    ranks = draw.integers(0, 50, similar_sets.SLOTS)
    met = 0
    for _ in range(300):
        head = np.arange(draw.integers(20, 80))
        sets = []
        for _ in range(12):
            gone = draw.choice(head[:15], draw.integers(0, 12), replace=False)
            sets.append(np.union1d(np.setdiff1d(head, gone), 1000 + draw.choice(12, draw.integers(0, 12), replace=False)))
        keys = [similar_sets.difference_keys(head, s, max(map(len, sets)), ranks, percent) for s in sets]
        for (a, x), (b, y) in combinations(zip(sets, keys, strict=True), 2):
            shared = len(np.intersect1d(a, b))
            if 100 * shared < percent * (len(a) + len(b) - shared) or (x["linked"] and y["linked"]) or np.array_equal(a, b):
                continue
            less, more = (x, y) if x["d"] <= y["d"] else (y, x)
            assert set(less["rare"][: less["fewer"]]) & set(more["rare"][: more["more"]])
            met += 1
    assert met > 100


def test_repeated_words_match_brute_force(docs, texts):
    found = docs.select("doc_id", quality_rules.repeated_words(quality_rules.words(F.col("text"))).alias("n")).collect()
    for row in found:
        words = (texts[row.doc_id] or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 1000 else dict.fromkeys(windows, 2)
        assert row.n == len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})


def test_url_rules_and_list(spark):
    urls = [None, "no scheme", "https://A.example.org/x?q#f", "http://b.org/es/1", "http://www.bad.net/p/?utm_source=a", "http://bad.net/q", "http://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/p",), (None,)], "url string")
    rules = [("allow", "org/"), ("block", "b.org/es/")]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed, rules).collect()}
    assert rows == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("a.example.org", "/x", "org/", "allow"),
        3: ("b.org", "/es/1", "b.org/es/", "block"),
        4: ("www.bad.net", "/p/", None, "block"),
        5: ("bad.net", "/q", None, "allow"),
        6: ("b.org", "", None, "allow"),
    }


def test_token_counts_come_from_the_cache_the_second_time(docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(path), ByteBpe.from_file(path)
    expected = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    for _ in range(2):
        rows = token_counts.count_tokens(docs, encoder, f"{tmp_path}/cache").collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected
    stored = docs.sparkSession.read.parquet(f"{tmp_path}/cache")
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts.values()})


def test_packing_is_complete_and_gapless(docs, texts):
    encoder = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, encoder, size=64).collect()
    lengths = {i: len(encoder.encode(t)) + 1 for i, t in texts.items()}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in texts} == lengths
    used = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert max(used.values()) <= 64
    assert len(used) >= packing.lower_bound(np.array([r.length for r in rows]), 64)


def test_repeated_rows_leave_one_copy_and_are_packed_one_by_one(spark):
    rows = [(1, prose(1, 90))] * 5 + [(2, prose(2, 8))] * 3 + [(3, prose(2, 8)), (4, "lamp"), (None, "stone"), (None, "stone"), (None, "river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = exact_dedup.drop_exact_copies(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[0], *rows[8:]}, key=str)

    encoder = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, encoder, size=64).collect()
    assert sum(r.length for r in packed) == sum(len(encoder.encode(text)) + 1 for _, text in rows)
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_lower_bound_never_exceeds_a_packing():
    for seed in range(50):
        lengths = np.random.default_rng(seed).integers(1, 101, 60)
        assert -(-lengths.sum() // 100) <= packing.lower_bound(lengths, 100) <= packing.best_fit_decreasing(lengths, 100)[2]


def test_sentence_pieces_equal_the_library_and_come_back(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, codec = SentencePieceProcessor(model_file=path), PieceCodec.from_file(path)
    rows = docs.select("doc_id", encode_pieces(F.col("text"), codec).alias("ids")).withColumn("back", decode_pieces(F.col("ids"), codec))
    for row in rows.collect():
        assert row.ids == model.encode(texts[row.doc_id] or "")
        assert row.back == (texts[row.doc_id] or "")


def test_short_words_are_searched_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, codec = SentencePieceProcessor(model_file=path), PieceCodec.from_file(path)
    letters = np.random.default_rng(0).choice(list("abcdeeinorst  \n\t\0é中▁🙂"), (500, 40))  # made-up words
    texts = ["".join(row) for row in letters] + ["word " * 3 + "x" * 100, "", None]
    assert [ids.tolist() for ids in codec.encode_all(texts)] == [model.encode(text or "") for text in texts]
    alone = []
    monkeypatch.setattr(PieceCodec, "search", lambda self, word: alone.append(word) or [0])
    texts = [prose(i, 50) + f"\nline{i}" for i in range(100)]
    assert [ids.tolist() for ids in codec.encode_all(texts)] == [model.encode(text) for text in texts]
    assert not alone


def test_classifiers_tell_unseen_texts_apart(spark, docs):
    toxic = fit_toxicity([(prose(i, 60) + (f" nastyword {prose(i + 500, 5)}" if i % 2 else ""), i % 2) for i in range(300)])
    assert toxic.score(prose(900, 50) + " nastyword lamp") > 0.7 > 0.3 > toxic.score(prose(901, 50))
    good = fit_quality([("\n".join(prose(i + k, 9) + ("### $$$ &&&" if i % 2 else ".") for k in range(6)), 1 - i % 2) for i in range(60)])
    assert good.score(prose(900, 9) + ".\n" + prose(901, 9) + ".") > 0.7 > 0.3 > good.score("lamp### $$$ &&& river### $$$ &&&")
    spoken = fit_language([(prose(i, 50), "aa") for i in range(20)] + [(prose(i, 50)[::-1], "bb") for i in range(20)])
    assert (spoken.predict(prose(99, 20))[0], spoken.predict(prose(99, 20)[::-1])[0]) == ("aa", "bb")
    scored = docs.select("doc_id", toxicity(F.col("text"), toxic).alias("t"), quality(F.col("text"), good).alias("q"), language(F.col("text"), spoken).alias("l")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 and 0 <= r.l.score <= 1 for r in scored)
    assert [r.l.lang for r in sorted(scored, key=lambda r: r.doc_id)[:3]] == ["und"] * 3


def test_fitting_languages_takes_no_more_memory_for_more_text():
    symbols("")  # the table of letters is made once
    texts = [prose(i, 1000) for i in range(50)]
    peaks = []
    for repeats in (8, 40):
        tracemalloc.start()
        fit_language([(text, "aa") for text in texts * repeats])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_toxic_words_with_chance_uses_in_ordinary_texts_are_learnt():
    """One ordinary text in 75 holds the made-up toxic word, as a wrong label would have it."""
    sample = [(f"{prose(i, 60)} {'nastyword' if i % 2 or i % 150 == 4 else 'lamp'} name{i}", i % 2) for i in range(600)]
    model = fit_toxicity(sample)
    assert model.score(prose(900, 50) + " nastyword lamp") > 0.7 > 0.3 > model.score(prose(901, 50))


def test_ordinary_wording_late_in_long_texts_is_learnt():
    """The toxic word is made up."""
    sample = [(f"{prose(i, 900)} {'nastyword' if i % 2 else 'overleaf'} name{i} " + "overleaf " * 300 * (1 - i % 2), i % 2) for i in range(90)]
    assert b"overleaf" in fit_toxicity(sample).ordinary


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    encoder = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert exact_dedup.exact_groups(none).isEmpty()
    assert similar_sets.similar_groups(none).isEmpty()
    assert packing.pack_documents(none, encoder).isEmpty()
