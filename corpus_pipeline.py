"""From raw documents to training tokens, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all documents the one before
it kept.  ``run`` writes every stage's result to the shared scratch folder before the next one
reads it, so a lost executor never costs more than the current stage.

Columns beyond the documents' own pass through every stage but the last, whatever their names, and an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm import language_id, quality, simhash, source_mix, word_bpe
from tarmac.llm.frames import free_name, read_table, written
from tarmac.llm.queries import repeating_weights, vocabulary

#: A text with a smaller share of words that favour its language is a jumble of several.
LEAST_WORD_SHARE = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the trees fitted to the labelled ones.

    Texts that are null or have fewer words than the limits ask for go.  Repeated rows are judged alike.
    """
    forest = quality.fit(docs, read_table(spark, data_dir, "labels"))
    verdict = free_name(docs, "quality")
    return quality.judge(docs, forest, verdict).where(F.col(verdict)["kept"]).drop(verdict)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the documents themselves teach, and in which most words are.

    Texts that are null or have no letter go.  Repeated rows are judged alike.
    """
    model = language_id.fit(docs, language_id.read_pieces(vocabulary("piece_bpe_32k.model")))
    found = free_name(docs, "language")
    sure = (F.col(found)["lang_pred"] != language_id.UNDETERMINED) & (F.col(found)["word_share"] >= LEAST_WORD_SHARE)
    return language_id.identify(docs, model, found).where(sure).drop(found)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, in one row.

    Rows are told apart by a key of their own, so texts that share an id, or have none, are kept
    like others.  A document without an id stands for its group only if no other has one.
    """
    row = free_name(docs, "row")
    keyed = written(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    groups = (simhash.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"))
              .select(F.col("doc_id").alias(row), "component_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", row)
    first = (keyed.select(row, "doc_id", F.xxhash64("text").alias("text_hash")).join(groups, row)
             .groupBy("component_id").agg(F.min_by(row, order).alias(row)).select(row))
    return keyed.join(first, row).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that the mix takes, each as often as it takes it, in training order.

    A null source is a source of its own.  Texts without words give no piece, and repeated rows are
    taken like different documents.
    """
    placed = written(source_mix.place_documents(docs), "mix-places")
    sizes = source_mix.source_sizes(placed)
    sources = source_mix.set_targets(sizes, repeating_weights(sizes))
    mixed = source_mix.mix(docs, placed, source_mix.draw_slots(spark, sources))
    return source_mix.in_training_order(mixed, sources).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece, with the document, source and language they come from.

    Null and empty texts have no tokens.
    """
    encode, _ = word_bpe.codec(spark, vocabulary("word_bpe_49k.json"))
    return (docs.select("doc_id", "source", "lang", encode("text").alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_weight),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
