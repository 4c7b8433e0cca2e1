"""Merkle manifests against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tarmac.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The root, and for every first node the digests beside its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k - k % fanout
            paths[i] += [n for j, n in enumerate(nodes[run:run + fanout], run) if j != k]
            at[i] = k // fanout
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def brute(rows, fanout):
    """{(doc_id, leaf): (subroot, root, digest of the proof)} of rows (doc_id, lang, text)."""
    leaves = {}
    for doc_id, lang, text in rows:
        leaf = h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id, leaf))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(leaves[lang])], fanout) for lang in langs]
    root, above = climb([subroot for subroot, _ in trees], fanout)
    return sorted((str(doc_id), leaf, subroot, root, h(*path, *upper))
                  for lang, (subroot, paths), upper in zip(langs, trees, above)
                  for (_, doc_id, leaf), path in zip(sorted(leaves[lang]), paths))


def manifest(spark, rows, **how):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    return merkle.manifest(table.select("doc_id", "lang", leaf.alias("leaf"), F.lit(1).alias("node")), "lang", "doc_id", **how)


#: Uneven trees: full ones, ones with a short last block, a single leaf, and a null language.
MADE = ([(i, "en", f"text {i}") for i in range(77)] + [(100 + i, None, None) for i in range(16)] + [(900, "é", "")]
        + [(200 + i, "z", "ß" * i) for i in range(33)] + [(5, "en", "text 5"), (5, "en", "other")])


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 10), (2, 16_384)])
def test_digests_and_proofs_equal_a_plain_tree(spark, fanout, block):
    found = manifest(spark, MADE, fanout=fanout, block=block)
    rows = found.select("row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest("steps").alias("proof"),
                        merkle.fold("row.leaf", "steps").alias("folded"), merkle.fold(F.lit("bad"), "steps").alias("bad"))
    rows = rows.collect()
    assert sorted((str(r["doc_id"]), *r[1:5]) for r in rows) == brute(MADE, fanout)
    assert all(r["folded"] == r["root"] != r["bad"] for r in rows)


def test_single_rows_and_none(spark):
    assert manifest(spark, []).count() == 0
    only = manifest(spark, [(None, None, None)]).first()
    assert only["root"] == only["subroot"] == only["row"]["leaf"] == h("---") and only["steps"] == []
