"""Document operators against brute force, exact round trips and held-out labels."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import sentence
from tarmac.llm import boosted_trees, components, language_id, quality, simhash, source_mix, toxicity, word_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_public_library(spark, docs, no_docs):
    theirs = Tokenizer.from_file(VOCABULARY)
    texts = [sentence(1), "ÉTÉ straße ΟΔΟΣ 12,5", "a<|endoftext|>b", "It's we'll", "\x1c x y", "", "ab" * 3000 + "!!"]
    for text, ids in zip(texts, word_bpe.load(VOCABULARY).encode(texts)):
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids
    encode, decode = word_bpe.codec(spark, VOCABULARY)
    rows = docs.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    for r in rows:
        want = theirs.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want and r["back"] == theirs.decode(want, skip_special_tokens=False)
    assert no_docs.select(encode("text")).count() == 0


def test_words_in_steady_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(word_bpe, "CACHED", 10)
    model, encoded = word_bpe.load(VOCABULARY), []
    encode_new = model.encode_new
    monkeypatch.setattr(model, "encode_new", lambda some: encoded.extend(some) or encode_new(some))
    for i in range(40):
        model.encode([f"common a{i} b{i} c{i}"])  # words made up for the test
    assert encoded.count("common") == 1
    assert len(model.known) + len(model.older) <= 2 * (10 + 4)


def brute_statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(w.count(c) for w in words for c in "#*$%&|<>"), len(again)


def test_quality_statistics_and_limits(spark, docs, no_docs):
    flat = boosted_trees.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0), list(quality.FEATURES.values()))
    judged = quality.judge(docs, flat, "size").select("doc_id", "text", "fingerprint", "size.*").collect()
    assert len(judged) == docs.count()
    for r in judged:
        n, chars, symbols, repeats = brute_statistics(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_repeat_words"]) == (n, chars, symbols, repeats)
        assert r["base_failed"] == (n < 10 or 100 * repeats > 20 * n)
        assert r["fingerprint"] == 7
    assert quality.judge(no_docs, flat).count() == 0


def test_trees_learn_and_keep_to_their_signs():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    y = ((x[:, 0] > 0.5) ^ (rng.random(3000) < 0.05)).astype(float)
    forest = boosted_trees.fit(x[:2000], y[:2000], [1, -1])
    assert ((forest.probability(x[2000:]) > 0.5) == (y[2000:] > 0.5)).mean() > 0.9
    line = np.linspace(0, 1, 200)
    assert (np.diff(forest.probability(np.stack([line, line * 0 + 0.5], 1))) >= -1e-12).all()
    assert (np.diff(forest.probability(np.stack([line * 0 + 0.5, line], 1))) <= 1e-12).all()


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == docs.count()
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        new = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == root:
            break
        root = new
    for r in rows:
        assert r["fingerprint"] & (2 ** 64 - 1) == prints[r["doc_id"]]
        assert r["component_id"] == root[r["doc_id"]]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_crowded_bands_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 40)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 12)
    prints = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (40, 2))})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r["node"]: r["root"] for r in components.connected(simhash.link_fingerprints(frame)).collect()}
    found = {p: roots.get(p, p) for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 4:
                assert found[p] == found[q]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in components.connected(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_mix_meets_its_targets(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 16)
    placed = source_mix.place_documents(docs).cache()
    sizes = source_mix.source_sizes(placed)
    assert list(sizes) == ["s0", "s1", "s2", "s3", None]
    sources = source_mix.set_targets(sizes, {s: i + 1.0 for i, s in enumerate(sizes)})
    assert sum(s.target for s in sources) == pytest.approx(sum(sizes.values()))
    assert all(s.target <= 3 * s.size + 1e-6 for s in sources)
    slots = source_mix.draw_slots(spark, sources)
    taken = source_mix.words_taken(placed, slots)
    by_source = {r["source"]: r["n"] for r in placed.join(taken, ["doc_id", "copy"]).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    for s in sources:
        assert by_source.get(s.name, 0) == pytest.approx(s.target, abs=32)
    size = {(r["doc_id"], r["copy"]): r["size"] for r in placed.collect()}
    rows = {(r["doc_id"], r["copy"]): r["taken"] for r in taken.collect()}
    assert all(n <= 3 * size[k] for k, n in rows.items())
    assert rows == {(r["doc_id"], r["copy"]): r["taken"] for r in source_mix.words_taken(placed, source_mix.draw_slots(spark, sources)).collect()}
    texts = Counter()
    for r in source_mix.mix(docs, placed, slots).select("doc.*").collect():
        texts[r["doc_id"]] += len(WORD.findall(r["text"]))
        assert r["n_chars"] == len(r["text"]) and r["size"] == "mine"
    want = Counter()
    for (i, _), n in rows.items():
        want[i] += n
    assert texts == want
    assert source_mix.set_targets(source_mix.source_sizes(source_mix.place_documents(no_docs)), {}) == []


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutations_are_complete(n):
    index = np.arange(n)
    assert sorted(source_mix.permute(index, np.full(n, n), np.full(n, 5, dtype=np.uint64))) == list(range(n))


def test_forward_algorithm_sums_every_segmentation():
    pieces = ["▁a", "a", "ab", "b", "▁ab", "▁"]
    p = np.array([[0.1], [0.2], [0.05], [0.3], [0.15], [0.2]])
    model = language_id.PieceModel(pieces, ["x"], p)
    # _a+b, _ab, _+a+b, _+ab
    assert np.exp(model.word_logs(["ab"])[0, 0]) == pytest.approx(0.1 * 0.3 + 0.15 + 0.2 * 0.2 * 0.3 + 0.2 * 0.05)


def test_languages_share_the_sample_evenly():
    assert language_id.even_shares({"a": 1000, "b": 10, "c": 500}, 210) == {"b": 1.0, "c": 0.2, "a": 0.1}
    assert language_id.even_shares({"a": 3, "b": 4}, 100) == {"a": 1.0, "b": 1.0}


def test_languages_of_held_out_texts(spark, docs, no_docs):
    # Made-up sentences from the everyday words of two languages.
    words = {"en": "the house and garden with water over there this thing", "de": "das haus und der garten mit wasser über dort dieses ding"}
    rows = [(i, " ".join(words[k].split()[(i * j) % 10] for j in range(1, 12)), k) for i in range(80) for k in words]
    known = spark.createDataFrame([(2 * i + (k == "de"), t, k) for i, t, k in rows], "doc_id long, text string, lang string")
    pieces = language_id.read_pieces(PIECES)
    model = language_id.fit(known, pieces)
    got = language_id.identify(known, model).where(language_id.held_out("doc_id")).collect()
    assert got and sum(r["lang"] == r["language"]["lang_pred"] for r in got) >= 0.95 * len(got)
    odd = {r["doc_id"]: r["language"] for r in language_id.identify(docs, model).collect()}
    assert {odd[i]["lang_pred"] for i in (300, 301, 302)} == {"und"}
    empty = language_id.fit(no_docs, pieces)
    assert {r["language"]["lang_pred"] for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_label_model_learns_how_good_and_how_independent_voters_are():
    rng = np.random.default_rng(8)
    toxic = rng.random(20_000) < 0.3
    rates = [(0.9, 0.05), (0.6, 0.01), (0.5, 0.5)]
    votes = np.array([np.where(toxic, *(rng.random((2, len(toxic))) < np.array(r)[:, None])) for r in rates]).T.astype(float)
    model = toxicity.fit_label_model(np.hstack([votes, votes[:, :1]]), toxic, 0.3)  # the last voter repeats the first
    assert np.abs(np.stack([model.on_toxic, model.on_clean], 1)[:3] - rates).max() < 0.02
    assert model.own[[0, 3]] == pytest.approx([0.5, 0.5], abs=0.03) and model.own[1:3].min() > 0.9
    # Bayes' rule over the first three voters, as the repeated one adds nothing.
    for vote in ((1, 0, 0), (0, 1, 1), (0, 0, 0), (1, 1, 0)):
        odds = 0.3 / 0.7 * np.prod([(a if v else 1 - a) / (b if v else 1 - b) for v, (a, b) in zip(vote, rates)])
        assert model.posterior(np.array([[*vote, vote[0]]], float))[0] == pytest.approx(odds / (1 + odds), abs=0.06)


def test_toxic_texts_of_held_out_rows(spark, docs, no_docs):
    # Insults are made up for the test.
    rows = [(i, sentence(i) + (" you grumblefink and worthless grumbleton" if i % 3 == 0 else "")) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(known, labels)
    got = toxicity.rate(known, model).where(toxicity.held_out("doc_id")).collect()
    assert got and all((r["toxicity"] >= toxicity.TOXIC_SCORE) == (r["doc_id"] % 3 == 0) for r in got)
    assert all(0 <= r["toxicity"] < toxicity.TOXIC_SCORE for r in toxicity.rate(docs, model).collect())
    bare = toxicity.fit(no_docs, labels.where("doc_id < 0"))
    assert bare.score("what an idiot") > 0.5 > bare.score(None)


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    rows = [(None, sentence(1)), (None, sentence(2)), (7, sentence(3)), (7, sentence(4)), (5, sentence(4)), (None, sentence(4))]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    want = Counter([(None, sentence(1)), (None, sentence(2)), (7, sentence(3)), (5, sentence(4))])
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter((r["doc_id"], r["text"]) for r in one.collect()) == want
    assert Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mix_by_weight(spark, one, "").collect()).keys() == want.keys()


def test_the_mix_is_in_training_order(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_SLOTS", 8)
    docs = spark.createDataFrame([(i, sentence(i, 200), f"s{i % 3}") for i in range(40)], "doc_id long, text string, source string")
    placed = source_mix.place_documents(docs)
    sizes = source_mix.source_sizes(placed)
    slots = source_mix.draw_slots(spark, source_mix.set_targets(sizes, corpus_pipeline.repeating_weights(sizes)))
    want = sorted((r["shard"], r["place"], *r["doc"][:2]) for r in source_mix.mix(docs, placed, slots).collect())
    got = [(r["doc_id"], r["text"]) for r in corpus_pipeline.mix_by_weight(spark, docs, "").collect()]
    assert want[-1][0] > 1 and got == [r[2:] for r in want]


def test_draws_of_very_large_sources_stay_small():
    sources = [source_mix.Source("a", 10 ** 15, 1.5e15), source_mix.Source(None, 4 * 10 ** 14, 2e13)]
    plan = source_mix.Plan.of(sources)
    assert sum(plan.wanted) > 5 * 10 ** 12
    for group in (0, 1, plan.groups - 2):
        now, after = plan.draw(group, 42), plan.draw(group + 1, 42)
        assert now.groupby("shard")["n"].sum().between(1, source_mix.SHARD_SLOTS).all() and len(now) <= 2 * plan.shards
        for key in plan.keys:  # a source's slots go on where the group before stopped
            mine = now[now["source_key"] == key]
            assert (mine["first"] + mine["n"]).tolist() == [*mine["first"][1:], after[after["source_key"] == key]["first"].iloc[0]]
    assert plan.draw(0, 42)["first"].min() == 0
    last = plan.draw(plan.groups - 1, 42).groupby("source_key", sort=False).last()
    assert sorted(last["first"] + last["n"]) == sorted(plan.wanted)


def test_stages_keep_columns_that_clash_with_their_own(spark):
    names = ["row", "row_", "copy", "kept", "doc", "shard", "place", "size"]
    docs = spark.createDataFrame([(i, sentence(i % 50, 60), "s", *names) for i in range(60)],
                                 ["doc_id", "text", "source", *names])
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    mixed = corpus_pipeline.mix_by_weight(spark, one, "")
    assert one.columns == mixed.columns == docs.columns
    assert {r[3:] for r in one.union(mixed).collect()} == {tuple(names)} and 0 < one.count() <= 50


def test_jumbles_of_languages_are_left_out(spark):
    # Made-up sentences from the everyday words of three languages.
    words = {"en": "the house and garden with water over there this thing", "de": "das haus und der garten mit wasser über dort dieses",
             "fr": "la maison et le jardin avec eau sur cette chose"}
    rows = [(3 * i + n, " ".join(words[k].split()[(i * j) % 10] for j in range(1, 12)), k) for i in range(80) for n, k in enumerate(words)]
    docs = spark.createDataFrame([*rows, (999, " ".join(words.values()), None)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert 999 not in kept and len(kept) >= 0.95 * len(rows)
