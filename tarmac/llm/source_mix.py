"""Mix sources of text to target weights.

The words of each source form one long sequence, cut into blocks of a fixed length.  The output
is a row of shards with a fixed number of slots.  For each shard the number of slots per source
is drawn at random (a multinomial draw, given each source's total), a source's slots are mapped
to its blocks by a pseudorandom permutation, a new one for each pass over the source, and blocks
join slots by their index.  Everything follows from the seed, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from tarmac.llm.frames import WORD_PATTERN, shuffle_partitions, written

BLOCK_WORDS = 256
SHARD_SLOTS = 1 << 16
#: Shards whose slots one task draws and lays out at once, and texts that it cuts at once.
GROUP_SHARDS, TEXTS = 16, 128
MAX_PASSES = 3
#: Documents whose places in a source's sequence one task works out.
BUCKET_DOCS = 20_000
SEED = 42


@dataclass
class Source:
    """A source with the words it has and those that the mix should take."""

    name: str | None
    size: int
    target: float


def set_targets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> list[Source]:
    """Share out the words of all sources by weight.

    No source gives more than ``MAX_PASSES`` times its size; what is left over goes to the
    others, again by weight.
    """
    rest, free, target = float(sum(sizes.values())), list(sizes), {}
    while free:
        unit = rest / sum(weights[s] for s in free)
        full = [s for s in free if unit * weights[s] > MAX_PASSES * sizes[s]]
        if not full:
            target |= {s: unit * weights[s] for s in free}
            break
        target |= {s: float(MAX_PASSES * sizes[s]) for s in full}
        rest -= sum(target[s] for s in full)
        free = [s for s in free if s not in target]
    return [Source(s, sizes[s], target[s]) for s in sizes]


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)``, chosen by ``key``, sends each index.

    Four Feistel rounds on the next even number of bits; results beyond ``n`` go round again.
    """
    half = (np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    x, key, out = index.astype(np.uint64), key.astype(np.uint64), index >= 0
    while out.any():
        left, right = x >> half, x & mask
        for turn in range(4):
            mixed = (right + key + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        x = np.where(out, left << half | right, x)
        out = x >= n.astype(np.uint64)
    return x.astype(np.int64)


def _source_key(source: str = "source"):
    """The source as a key that joins null to null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("null"))


def place_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, source_key, copy, size and start of every document.

    ``size`` counts its words and ``start`` the words before it in its source.  Documents with
    the same id are told apart by ``copy``.  A large source is summed in parts, so no task gets
    all of it.
    """
    buckets = docs.count() // BUCKET_DOCS + 1
    same_id = Window.partitionBy("doc_id").orderBy("size", "text_hash")
    sized = written(
        docs.select("doc_id", "source", _source_key().alias("source_key"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64("text", "source").alias("text_hash"))
        .withColumn("copy", F.row_number().over(same_id)).drop("text_hash")
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))), "mix-sizes")
    in_bucket = Window.partitionBy("source_key", "bucket").orderBy("doc_id", "copy")
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source_key", "bucket").agg(F.sum("size").alias("n"))
               .select("source_key", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    ahead = F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (sized.withColumn("ahead", ahead).join(offsets, ["source_key", "bucket"])
            .select("doc_id", "source", "source_key", "copy", "size",
                    (F.col("offset") + F.col("ahead")).alias("start")))


def source_sizes(placed: DataFrame) -> dict[str | None, int]:
    """Words per source, in code point order with null last; one row per source is collected."""
    rows = placed.groupBy("source").agg(F.sum("size").alias("size")).collect()
    return {r["source"]: r["size"] for r in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}


@dataclass
class Plan:
    """Shards of even size, in groups that each hold an even share of every source's slots.

    ``wanted`` counts the slots of each source and ``blocks`` the blocks it has.  Tasks draw the
    slots of one group at a time, so nothing here grows with the sources' sizes.
    """

    keys: list[str]
    blocks: list[int]
    wanted: list[int]
    groups: int
    shards: int

    @classmethod
    def of(cls, sources: list[Source]) -> Plan:
        blocks = [-(-s.size // BLOCK_WORDS) for s in sources]
        wanted = [round(s.target * b / s.size) if s.size else 0 for s, b in zip(sources, blocks)]
        groups = sum(wanted) // (GROUP_SHARDS * SHARD_SLOTS) + 1
        return cls(["null" if s.name is None else "=" + s.name for s in sources], blocks, wanted, groups,
                   -(-sum(wanted) // (groups * SHARD_SLOTS)))

    def draw(self, group: int, seed: int) -> pd.DataFrame:
        """How many slots each source gets in each shard of a group: a multinomial draw, given their sums."""
        first = [w * group // self.groups for w in self.wanted]
        left = np.array([w * (group + 1) // self.groups for w in self.wanted]) - first
        rng, rows = np.random.default_rng([seed, group]), []
        for k in range(self.shards):
            drawn = rng.multivariate_hypergeometric(left, -(-int(left.sum()) // (self.shards - k)), method="marginals")
            rows += [(key, group * self.shards + k, a, int(n), b)
                     for key, a, n, b in zip(self.keys, first, drawn, self.blocks) if n]
            left, first = left - drawn, [a + int(n) for a, n in zip(first, drawn)]
        return pd.DataFrame(rows, columns=["source_key", "shard", "first", "n", "blocks"])


def draw_slots(spark, sources: list[Source], seed: int = SEED) -> DataFrame:
    """shard, place, source_key and block: what stands where in the mix.

    Spark takes the slots to be as few as the groups of shards, so joins with them ask for a merge.
    """
    plan = Plan.of(sources)
    columns = "source_key string, shard long, first long, n long, blocks long"
    if not plan.shards:
        drawn = spark.createDataFrame([], columns)
    else:
        tasks = min(plan.groups, shuffle_partitions(spark))
        drawn = spark.range(0, plan.groups, 1, tasks).mapInPandas(
            lambda frames: (plan.draw(int(g), seed) for frame in frames for g in frame["id"]), columns)

    @F.pandas_udf("long")
    def block_of(index: pd.Series, n: pd.Series, source_key: pd.Series) -> pd.Series:
        index, n = index.to_numpy(), n.to_numpy()
        key = pd.util.hash_array(source_key.to_numpy(dtype=object)) + (index // n + seed).astype(np.uint64)
        return pd.Series(permute(index % n, n, key))

    return (drawn.select("shard", "source_key", "blocks",
                         F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("index"))
            .select("shard", F.xxhash64("shard", "source_key", "index").alias("place"), "source_key",
                    block_of("index", "blocks", "source_key").alias("block")))


def pieces(placed: DataFrame) -> DataFrame:
    """The part of each document that lies in each block: from_word and n_words count in the document."""
    first, last = F.col("start"), F.col("start") + F.col("size") - 1
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return (placed.where("size > 0")
            .withColumn("block", F.explode(F.sequence(F.floor(first / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))))
            .select("doc_id", "copy", "source_key", "block", (begin - F.col("start")).alias("from_word"),
                    (end - begin).alias("n_words")))


def words_taken(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """doc_id, copy and taken: the words that the mix takes of each document, repeats counted."""
    times = slots.groupBy("source_key", "block").agg(F.count("*").alias("times"))
    return (pieces(placed).join(times.hint("merge"), ["source_key", "block"])
            .groupBy("doc_id", "copy").agg(F.sum(F.col("n_words") * F.col("times")).alias("taken")))


def cut_words(text: str, from_word: np.ndarray, n_words: np.ndarray) -> list[str]:
    """Stretches of a text, with the white space inside them."""
    raw = text.encode("utf-8", "replace")
    code = np.frombuffer(raw, dtype=np.uint8)
    solid = np.concatenate([[False], (code != 32) & ((code < 9) | (code > 13)), [False]])
    edge = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edge[::2][from_word], edge[1::2][from_word + n_words - 1]
    return [raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist())]


def _cut(batches):
    """A row for every part of every text; few texts at a time, since each may be taken several times."""
    for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
        parts, texts = batch.column("parts"), batch.column("text").to_pylist()
        flat = parts.flatten()
        counts = parts.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(counts)
        begin, n = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("from_word", "n_words"))
        made = [piece for text, a, b in zip(texts, ends - counts, ends) for piece in cut_words(text, begin[a:b], n[a:b])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("kept").take(pa.array(np.repeat(np.arange(len(counts)), counts))), pa.array(made, pa.string()),
             flat.field("shard"), flat.field("place")], ["kept", "piece", "shard", "place"])


def mix(docs: DataFrame, placed: DataFrame, slots: DataFrame) -> DataFrame:
    """The mixed text: ``doc``, ``shard`` and ``place`` for every piece of a document in a slot.

    ``doc`` has the columns of ``docs``: ``text`` is the piece and ``n_chars`` its length, and the
    others are the document's.  Sorting by shard and place gives the training order.
    """
    taken = (pieces(placed).join(slots.hint("merge"), ["source_key", "block"]).groupBy("doc_id", "copy")
             .agg(F.sort_array(F.collect_list(F.struct("shard", "place", "from_word", "n_words"))).alias("parts")))
    # The documents' own columns stay inside a struct, where no name can clash.
    same_id = Window.partitionBy("doc_id").orderBy("size", "text_hash")
    kept = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    numbered = (docs.select(kept.alias("kept"), "doc_id", "text", F.xxhash64("text", "source").alias("text_hash"),
                            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).alias("size"))
                .withColumn("copy", F.row_number().over(same_id)).drop("size", "text_hash"))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("d.copy") == F.col("t.copy"))
    joined = numbered.alias("d").join(taken.alias("t"), same).select("kept", "text", "parts")
    shape = (StructType([joined.schema["kept"]]).add("piece", "string").add("shard", "long").add("place", "long"))
    made = {"text": F.col("piece"), "n_chars": F.length("piece").cast("long")}
    doc = F.struct(*(made.get(c, F.col("kept")[c]).alias(c) for c in docs.columns))
    return joined.mapInArrow(_cut, shape).select(doc.alias("doc"), "shard", "place")


def in_training_order(mixed: DataFrame, sources: list[Source]) -> DataFrame:
    """``mixed`` sorted by shard and place over all its partitions.

    Places are spread evenly over the longs, so a row's partition follows from its shard and place.
    An ordinary sort would make the whole mix twice, the first time to look for the borders.
    """
    plan, parts = Plan.of(sources), shuffle_partitions(mixed.sparkSession)
    at = (F.col("shard") + F.col("place") / 2.0 ** 64 + 0.5) / max(1, plan.groups * plan.shards)
    return (mixed.repartitionById(parts, F.least(F.floor(at * parts), F.lit(parts - 1)).cast("int"))
            .sortWithinPartitions("shard", "place", "doc.doc_id"))
