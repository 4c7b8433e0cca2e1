"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at few differing bits.

Distinct fingerprints are compared exactly, in tiles: numpy takes the exclusive-or of a whole
tile pair and counts its bits, and tile pairs whose population counts lie further apart than the
radius are skipped.  Two fingerprints within the radius agree in at least one of ``radius + 1``
bands of bits, so only fingerprints that share a band meet, and no pair is lost.  A crowded band
is split into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.components import connected
from tarmac.llm.frames import written

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in one side of a comparison, and in a part of a crowded band.
TILE, PART = 512, 8192
UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one whole text as a signed 64-bit number; zero without any word.

    A bit is set if it is set in over half of the shingles' hashes, repeats included.  A text
    shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").translate(UPPER_TO_LOWER).split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in
                       zip(starts[:n].tolist(), ends[-n:].tolist())], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the long column ``into``; a column of that name is replaced."""
    udf = F.pandas_udf(lambda t: pd.Series([fingerprint(x, shingle_words) for x in t], dtype="int64"), "long")
    return docs.withColumn(into, udf.asNondeterministic()("text"))


def close_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within the radius of each other, directly or in steps.

    ``prints`` are distinct.  A fingerprint takes the lowest label around it, and each change of
    label is one link, so a dense group gives about as many links as it has members.
    """
    prints = prints.astype(np.uint64)
    weight = np.bitwise_count(prints)
    order = np.argsort(weight, kind="stable")
    prints, weight = prints[order], weight[order].astype(np.int64)
    label = np.arange(len(prints))
    links: list[tuple[np.ndarray, np.ndarray]] = []

    def lower(at: int, new: np.ndarray) -> bool:
        old = label[at:at + len(new)]
        changed = np.flatnonzero(new < old)
        if len(changed):
            links.extend([(changed + at, new[changed]), (old[changed], new[changed])])
            old[changed] = new[changed]
        return bool(len(changed))

    for a in range(0, len(prints), TILE):
        left = prints[a:a + TILE]
        for b in range(a, len(prints), TILE):
            right = prints[b:b + TILE]
            if weight[b] - weight[a + len(left) - 1] > radius:
                break
            near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
            if np.count_nonzero(near) == (len(left) if a == b else 0):
                continue
            moving = True
            while moving:
                far = len(prints)
                moving = lower(a, np.where(near, label[b:b + TILE][None, :], far).min(axis=1))
                moving |= lower(b, np.where(near, label[a:a + TILE][:, None], far).min(axis=0))
    if not links:
        return prints[:0].view(np.int64), prints[:0].view(np.int64)
    one, other = (np.concatenate(x) for x in zip(*links))
    pairs = np.unique(np.stack([one, other], axis=1)[one != other], axis=0)
    return prints[pairs[:, 0]].view(np.int64), prints[pairs[:, 1]].view(np.int64)


def _compare(radius: int):
    def run(batches):
        """Rows come sorted by cell; a cell's fingerprints may span batches."""
        cell, held = None, []

        def done():
            one, other = close_links(np.concatenate(held), radius) if held else ([], [])
            return pd.DataFrame({"one": one, "other": other}, dtype="int64")

        for batch in batches:
            cells, prints = batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()
            cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
            for key, part in zip(cells[np.concatenate([[0], cuts])] if len(cells) else [], np.split(prints, cuts)):
                if key != cell:
                    if len(held) and sum(map(len, held)) > 1:
                        yield done()
                    cell, held = key, []
                held.append(part)
        if sum(map(len, held)) > 1:
            yield done()
    return run


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (one, other) that connect the distinct fingerprints within ``radius`` bits.

    ``prints`` has one column, ``fingerprint``, without repeats.
    """
    bands = radius + 1
    cuts = [64 * i // bands for i in range(bands + 1)]
    band = F.array(*(F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1) * bands + i
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    by_band = prints.select("fingerprint", F.explode(band).alias("band"))
    # One row for each value that a band can take: bounded by the number of bits, not of documents.
    crowded = (by_band.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > PART)
               .select("band", F.ceil(F.col("n") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    mates = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part),
                        lambda p: F.least(p, part) * F.col("parts") + F.greatest(p, part))
    cells = (by_band.join(F.broadcast(crowded), "band", "left")
             .select("fingerprint", "band", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                                      .otherwise(mates)).alias("pair"))
             .select(F.xxhash64("band", "pair").alias("cell"), "fingerprint"))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_compare(radius), "one long, other long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the document's own
    included.  Documents with equal fingerprints count once in the comparison, so a group of
    copies costs no more than one document.  Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows stay repeated.
    """
    marked = written(add_fingerprints(docs.select("doc_id", "text"), shingle_words)
                     .select("doc_id", "fingerprint"), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(link_fingerprints(first.select("fingerprint"), radius))
    grouped = (first.join(roots, first["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
