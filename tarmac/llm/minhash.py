"""MinHash near-duplicates: documents that share most of their word shingles.

Every distinct set of shingles gets MinHash samples.  Bands of them bring similar sets together,
and an odd sketch, which keeps one parity bit for each value that the samples hash to, tells how
similar two sets are: the more samples differ, the more bits of the sketches do.  Pairs that look
similar enough are confirmed on their full sets.  A parity bitmap of the whole set goes along: two sets differ
in at least as many shingles as their bitmaps do in bits, which rules most other pairs out for certain.

A group of thousands of similar texts has millions of similar pairs, but few are needed to connect
it.  So each set first tries the most similar one before it, twice, and only then are all pairs
tried that still lie in different groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.components import connected
from tarmac.llm.frames import written

SHINGLE_WORDS = 5
#: Least shared part of two sets' union, in percent.
SIMILARITY = 80
#: A pair at 80 % shares none of 32 bands of five samples three times in a million; others rarer still.
BANDS, BAND_SAMPLES = 32, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS, SET_BITS = 512, 1024
#: Sets in one side of a comparison, and in a part of a crowded band.
TILE, PART = 256, 8192
#: Texts, and shingles of a text, worked on at once.
TEXTS, SHINGLES = 64, 1024
#: Words hashed at once.
WORDS = 8192
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_ORDERS = np.random.default_rng(20).integers(0, 2 ** 32, (2, SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A-Z lower-cased, and where each text's words begin and end.

    A word's hash is the sum of a random number for each of its bytes and their places.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[ends < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    cuts = np.searchsorted(starts, ends)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), WORDS):
        own = starts[i:i + WORDS]
        stop = starts[i + WORDS] if i + WORDS < len(starts) else len(data)
        piece = slice(own[0], stop)
        place = np.arange(own[0], stop) - np.repeat(own, np.diff(own, append=stop))
        numbers = _mixed(_mixed((place.astype(np.uint64) << np.uint64(8)) + _LOWER[data[piece]] + _ODD))
        hashes[i:i + WORDS] = np.add.reduceat(numbers * inside[piece], own - own[0])
    return hashes, cuts


def shingles(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, sorted 64-bit hashes of its distinct runs of ``words`` words, A-Z lower-cased.

    A shorter text is one run; a text without words has none.
    """
    hashes, cuts = word_hashes(texts)

    def runs(found: np.ndarray, width: int) -> np.ndarray:
        mixed = np.full(max(0, len(found) - width + 1), width, dtype=np.uint64)
        for k in range(width):
            mixed = _mixed(mixed * _ODD + found[k:k + len(mixed)])
        return mixed

    whole = runs(hashes, words)
    return [np.unique(whole[a:b - words + 1]) if b - a >= words else runs(hashes[a:b], b - a)[:b - a]
            for a, b in zip(cuts[:-1], cuts[1:])]


def samples(hashes: np.ndarray) -> np.ndarray:
    """The rank of the first element of a set in each of ``SAMPLES`` random orders."""
    least = np.full(SAMPLES, 2 ** 32 - 1, dtype=np.uint32)
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(upper), SHINGLES):
        ranks = upper[i:i + SHINGLES] ^ _ORDERS[0]
        ranks *= _ORDERS[1]
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def parities(sets: list[np.ndarray], bits: int) -> list[bytes]:
    """For each set of hashes, a bitmap in which a bit is set if an odd number of them fall on it."""
    places = (np.concatenate(sets) % np.uint64(bits)).astype(np.int64)
    places += np.repeat(np.arange(len(sets)) * bits, [len(s) for s in sets])
    odd = (np.bincount(places, minlength=len(sets) * bits) & 1).astype(bool).reshape(len(sets), bits)
    return [row.tobytes() for row in np.packbits(odd, axis=1)]


def odd_sketches(least: np.ndarray) -> list[bytes]:
    """The parity bitmaps of rows of samples, each sample told apart from equal ranks in other orders."""
    return parities(list(_mixed(least + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))), SKETCH_BITS)


def most_bits(similarity: int = SIMILARITY) -> int:
    """Differing bits of the sketches of two sets at the least similarity, plus five standard deviations."""
    unlike = 1 - similarity / 100
    bits = SKETCH_BITS / 2 * (1 - exp(-4 * SAMPLES * unlike / SKETCH_BITS))
    return int(bits + 5 * sqrt(4 * SAMPLES * unlike * (1 - unlike) + bits / 4))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, few texts at a time."""
    return (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS))


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Of every document: number of shingles, a digest and a parity bitmap of the set, bands and odd sketch."""
    weights = _ODD ** np.arange(1, BAND_SAMPLES + 1, dtype=np.uint64)

    def run(batches):
        for batch in slices(batches):
            sets = shingles(batch.column("text"), words)
            least = np.stack([samples(s) for s in sets])
            bands = (least.reshape(len(sets), BANDS, -1) * weights).sum(axis=2, dtype=np.uint64)
            bands = _mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets]),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]), pa.array(list(bands)),
                 pa.array(odd_sketches(least)), pa.array(parities(sets, SET_BITS))],
                ["doc_id", "n_shingles", "digest", "bands", "sketch", "parity"])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary, "
                             "parity binary"))


def crowds(sets: DataFrame) -> DataFrame:
    """Sets that share a band: ``cell``, ``members`` of the band, ``node``, ``size``, ``sketch`` and ``parity``.

    Bands with the same members count once.  A crowded band is split into parts, and every two
    parts meet in a cell of their own.
    """
    by_band = sets.select("node", F.explode("bands").alias("band"))
    mark = F.xxhash64("node")
    bands = (by_band.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(mark).alias("x"),
                                         F.sum(F.shiftright(mark, 24)).alias("s"))
             .where("n > 1").groupBy("n", "x", "s").agg(F.min("band").alias("band"))
             .select("band", F.col("n").alias("members"), F.ceil(F.col("n") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    mates = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part),
                        lambda p: F.least(p, part) * F.col("parts") + F.greatest(p, part))
    # Spark takes the exploded bands to be as few as the sets and would broadcast them.
    meets = (by_band.hint("merge").join(bands, "band")
             .select("node", "band", "members", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(mates)).alias("pair")))
    return (meets.join(sets.select("node", F.col("n_shingles").alias("size"), "sketch", "parity").hint("merge"), "node")
            .select(F.xxhash64("band", "pair").alias("cell"), "members", "node", "size", "sketch", "parity"))


class Sets(NamedTuple):
    """Columns of the sets in one or more cells."""

    node: np.ndarray
    label: np.ndarray
    size: np.ndarray
    sketch: np.ndarray
    parity: np.ndarray

    def take(self, at) -> Sets:
        return Sets(*(c[at] for c in self))

    def near(self, other: Sets, similarity: int) -> tuple[np.ndarray, np.ndarray]:
        """Differing bits, and whether two sets may be similar and have different labels."""
        bits, unlike = (np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
                        for a, b in ((self.sketch, other.sketch), (self.parity, other.parity)))
        unlike = np.maximum(unlike, np.abs(self.size - other.size))
        return bits, ((bits <= most_bits(similarity)) & (self.label != other.label)
                      & ((100 + similarity) * unlike <= (100 - similarity) * (self.size + other.size)))


def similar_pairs(cell: Sets, similarity: int, every: bool) -> np.ndarray:
    """Pairs of places in a cell that may be similar and have different labels.

    Each set with the most similar one before it, or all pairs if ``every`` is set.
    """
    found = []
    for b in range(0, len(cell.node), TILE):
        right = cell.take(np.s_[b:b + TILE, None])
        nearest = np.full(len(right.node), SKETCH_BITS + 1)
        mate = np.zeros(len(nearest), dtype=np.int64)
        for a in range(0, b + 1, TILE):
            bits, near = right.near(cell.take(np.s_[None, a:a + TILE]), similarity)
            if a == b:
                near &= np.tri(len(nearest), k=-1, dtype=bool)
            if every:
                found.append(np.argwhere(near) + [b, a])
                continue
            bits[~near] = SKETCH_BITS + 1
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(best)), best]
            mate = np.where(least < nearest, best + a, mate)
            nearest = np.minimum(nearest, least)
        has = np.flatnonzero(nearest <= SKETCH_BITS)
        found.append(np.stack([has + b, mate[has]], axis=1))
    return np.concatenate(found)


def pairs_of_cells(frame: pd.DataFrame, similarity: int, every: bool) -> pd.DataFrame:
    """``similar_pairs`` of whole cells, whose rows come sorted; the many cells of two go at once."""
    sets = Sets(*(frame[c].to_numpy() for c in ("node", "label", "size")),
                *(np.frombuffer(b"".join(frame[c]), dtype=np.uint64).reshape(len(frame), -1)
                  for c in ("sketch", "parity")))
    cells = frame["cell"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    counts = np.diff(np.append(starts, len(cells)))
    twos = starts[counts == 2]
    twos = twos[sets.take(twos).near(sets.take(twos + 1), similarity)[1]]
    found = [np.stack([twos + 1, twos], axis=1)]
    mixed = np.minimum.reduceat(sets.label, starts) < np.maximum.reduceat(sets.label, starts)
    for start, count in zip(starts[mixed & (counts > 2)], counts[mixed & (counts > 2)]):
        found.append(similar_pairs(sets.take(slice(start, start + count)), similarity, every) + start)
    one, other = np.concatenate(found).T
    return pd.DataFrame({"one": sets.node[one], "other": sets.node[other]})


def link_candidates(cells: DataFrame, similarity: int, every: bool) -> DataFrame:
    """Similar pairs of nodes in all cells, each pair once."""
    def run(frames):
        held: list[pd.DataFrame] = []
        for frame in frames:
            if len(frame):
                whole = frame["cell"] != frame["cell"].iloc[-1]
                if held and (whole.any() or held[-1]["cell"].iloc[-1] != frame["cell"].iloc[-1]):
                    frame, held = pd.concat([*held, frame]), []
                    whole = frame["cell"] != frame["cell"].iloc[-1]
                if whole.any():
                    yield pairs_of_cells(frame[whole], similarity, every)
                held.append(frame[~whole])
        if held:
            yield pairs_of_cells(pd.concat(held), similarity, every)
    return (cells.repartition("cell").sortWithinPartitions("cell", "node")
            .mapInPandas(run, "one long, other long").distinct())


def confirm(pairs: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets (``node``, ``shingles``) are similar enough.

    Sets of similar texts take far less room on storage than in memory, and Spark would broadcast
    them by their size on storage; so the joins ask for a merge.
    """
    one = full.select(F.col("node").alias("one"), F.col("shingles").alias("a"))
    other = full.select(F.col("node").alias("other"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return (pairs.join(one.hint("merge"), "one").join(other.hint("merge"), "other")
            .where(100 * shared >= similarity * (F.size("a") + F.size("b") - shared)).select("one", "other"))


def full_sets(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of ``sets`` (``node``, ``first_id``, ``digest``), read from the texts again."""
    def run(batches):
        for batch in slices(batches):
            found = shingles(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found]),
                                              pa.array([s.view(np.int64) for s in found])], ["digest", "shingles"])
    ids = sets.select("first_id").distinct()
    read = (docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi").select("text")
            .mapInArrow(run, "digest binary, shingles array<long>"))
    return (read.join(sets.select("node", "digest"), "digest")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of ``words``-word shingles share at least ``similarity``
    percent of their union.  ``component_id`` is the smallest doc_id that links lead to, the
    document's own included, and ``kept`` marks the document that has it.  Equal sets are compared
    once, whatever the number of copies.  Texts that are null or have no words are linked with
    nothing.  Repeated rows stay repeated.  A document without an id takes part like others, and
    is kept if its whole group has no id.
    """
    marked = written(describe(docs, words), "shingle-sketches")
    some = marked.where("n_shingles > 0")
    sets = written(some.groupBy("digest").agg(F.min("doc_id").alias("first_id"), *(
        F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch", "parity")))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    cells = written(crowds(sets), "similar-sets")
    full = written(full_sets(docs.select("doc_id", "text"),
                             sets.join(cells.select("node").distinct(), "node", "left_semi"), words), "full-sets")
    links = written(confirm(link_candidates(cells.withColumn("label", F.col("node")), similarity, False),
                            full, similarity), "confirmed-links")
    labels = connected(links)
    for every in (False, True):
        # Cells of two have nothing left to try.
        labelled = (cells.where("members > 2").join(labels, "node", "left")
                    .withColumn("label", F.coalesce("root", "node")))
        links = links.union(written(confirm(link_candidates(labelled, similarity, every), full, similarity),
                                    "confirmed-links"))
        labels = connected(links)
    grouped = sets.join(labels, "node", "left").select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(lowest, "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (marked.join(found, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
