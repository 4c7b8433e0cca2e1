"""MinHash near-duplicates against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from conftest import sentence
from tarmac.llm import minhash


def brute(rows, width, similarity=80):
    """{(doc_id, n_shingles, component_id, kept)} of rows with unique ids."""
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    moved = True
    while moved:
        moved = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and label[b] < label[a] and 100 * len(x & y) >= similarity * len(x | y):
                    label[a], moved = label[b], True
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def edited(i, rng, edits):
    words = sentence(i, 60).split()
    for k in rng.integers(0, len(words), edits):
        words[k] = f"new{rng.integers(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("width, part", [(2, 8192), (5, 20)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, width, part):
    monkeypatch.setattr(minhash, "PART", part)
    rng = np.random.default_rng(width)
    rows = [(1000 - i, edited(i % 7, rng, i % 8)) for i in range(240)]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "Two One"), (8, "É a"), (9, "é a"),
             (10, "word " * 20_000), (11, "word word"), (12, rows[0][1].upper())]
    table = spark.createDataFrame([(*r, "mine", 5) for r in rows], "doc_id long, text string, digest string, node int")
    found = minhash.near_duplicates(table.repartition(4), width).collect()
    assert len(found) == len(rows)
    assert set(map(tuple, found)) == brute(rows, width)


def test_no_documents_repeats_and_missing_ids(spark):
    shape = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], shape)).count() == 0
    rows = [(7, "a b c"), (7, "a b c"), (7, "x y z"), (None, "a b c"), (None, "q r s"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, shape), 2).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (7, 2, 7, True)] * 3 + [(None, 2, 7, False), (None, 2, None, True), (None, 0, None, True)]))


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(1)
    for _ in range(200):
        pool = rng.integers(0, 2 ** 64, 500, dtype=np.uint64)
        a, b, far = pool[:450], pool[50:], pool[300:]  # share 80 % and 30 % of their unions
        bits = [int.from_bytes(sketch) for sketch, _ in sketches([a, b, far])]
        assert (bits[0] ^ bits[1]).bit_count() <= minhash.most_bits() < (bits[0] ^ bits[2]).bit_count()


def sketches(sets):
    least = np.stack([minhash.samples(s) for s in sets])
    return list(zip(minhash.odd_sketches(least), minhash.parities(sets, minhash.SET_BITS)))


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    texts = [None, "", "one TWO\n\x0bthree", " two  ", "one two three", "x", "Éa b\u00a0c", "éa b", "word" * 9, "ab ba"]
    whole = pa.array(texts, pa.string())
    found = [h.tolist() for h in np.split(*minhash.word_hashes(whole))[1:]]
    assert [len(f) for f in found] == [0, 0, 3, 1, 3, 1, 2, 2, 1, 2, 0]
    assert found[2] == found[4] and found[3] == found[4][1:2]
    assert len({h for f in found for h in f}) == 3 + 1 + 2 + 2 + 1 + 2
    monkeypatch.setattr(minhash, "WORDS", 2)
    for at in range(len(texts)):
        hashes, _ = minhash.word_hashes(whole.slice(at, 1))
        assert hashes.tolist() == found[at]


def test_tiles_find_the_same_pairs_as_one_comparison(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [edited(i % 3, rng, i % 5) for i in range(90)]
    sets = minhash.shingles(pa.array(texts), 2)
    cell = minhash.Sets(rng.permutation(90), np.arange(90) // 2, np.array(list(map(len, sets))),
                        *(np.array([np.frombuffer(b, np.uint64) for b in bitmaps]) for bitmaps in zip(*sketches(sets))))
    whole = [set(map(tuple, minhash.similar_pairs(cell, 80, every).tolist())) for every in (False, True)]
    assert whole[0] < whole[1] and len({one for one, _ in whole[1]}) == len(whole[0])
    monkeypatch.setattr(minhash, "TILE", 7)
    for every in (False, True):
        assert set(map(tuple, minhash.similar_pairs(cell, 80, every).tolist())) == whole[every]


def test_cells_that_span_batches_stay_whole(spark):
    rng = np.random.default_rng(3)
    texts = [edited(0, rng, i % 3) for i in range(40)]
    rows = [(i % 7 if i < 30 else 9, i, i, 59, *s) for i, s in enumerate(sketches(minhash.shingles(pa.array(texts), 2)))]
    cells = spark.createDataFrame(rows, "cell long, node long, label long, size long, sketch binary, parity binary")
    found = []
    for size in ("3", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        found.append(sorted(minhash.link_candidates(cells, 80, True).collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[0] == found[1] and len(found[0]) > 40
