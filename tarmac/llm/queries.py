"""One job per operator over a folder of tables, with production parameters.

Every function takes ``(spark, data_dir)``, runs its operator over the whole table and
returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm import (archives, language_id, main_text, merkle, minhash, quality, simhash, source_mix, toxicity,
                        url_trust, voronoi_knn, whitening, word_bpe)
from tarmac.llm.frames import held_out, read_table, written
from tarmac.session import scratch_path


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    encode, decode = word_bpe.codec(spark, vocabulary("word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", encode("text").alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(word_bpe.text_of_ids("ids"), 256).alias("ids_sha256"),
                    F.sha2(decode("ids"), 256).alias("decoded_sha256")))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, whether they break the fixed limits, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    forest = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return (quality.judge(docs, forest)
            .select("doc_id", *(f"quality.{c}" for c in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "score"))))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with the probability of that language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs, language_id.read_pieces(vocabulary("piece_bpe_32k.model")))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "language.lang_pred", "language.score"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return (toxicity.rate(docs, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest document of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest document of every group whose two-word shingles overlap by 80 % or more."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def repeating_weights(sources) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3 and so on, in the order of the sources."""
    return {s: float(i % 3 + 1) for i, s in enumerate(sources)}


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    placed = written(source_mix.place_documents(read_table(spark, data_dir, "documents")), "mix-places")
    sizes = source_mix.source_sizes(placed)
    sources = source_mix.set_targets(sizes, repeating_weights(sizes))
    taken = source_mix.words_taken(placed, source_mix.draw_slots(spark, sources))
    targets = spark.createDataFrame([(s.name, s.size, s.target) for s in sources],
                                    "source string, source_size long, target double")
    return (placed.join(taken, ["doc_id", "copy"], "left").alias("d")
            .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


#: Which hosts and paths to take pages from.
URL_RULES = (
    url_trust.rule("allow", "com/"),
    url_trust.rule("block", "example.com/en/"),
    url_trust.rule("allow", "www.example.com/en/"),
    url_trust.rule("block", "net/es/"),
    url_trust.rule("block", "net/fr/"),
)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rule or else by the trust in its host."""
    return url_trust.judge(read_table(spark, data_dir, "pages"), list(URL_RULES))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (main_text.extract_pages(pages)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and describe each capture's payload."""
    path = scratch_path(spark, "archives")
    archives.write_archives(read_table(spark, data_dir, "pages"), path, "2024-01-01T00:00:00Z")
    page = archives.metadata_field("page").cast("long")
    return (archives.read_captures(spark, path)
            .select(page.alias("page_id"), "response.payload_bytes", "response.payload_digest",
                    "response.record_type", archives.metadata_field("same-as-page").cast("long").alias("refers_to"),
                    F.regexp_extract("request.http", "^GET (.*) HTTP", 1).alias("requested")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", voronoi_knn.whole_numbers(F.col("embedding")).alias("vector"))
    return voronoi_knn.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four directions in which the vectors vary most, at unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors.select("vec_id", voronoi_knn.whole_numbers(F.col("embedding")).alias("vector")))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of all documents, a proof for each, and whether changed rows are found out.

    One document in seven gets a changed length before it is checked against the root.
    """
    docs = read_table(spark, data_dir, "documents")
    checked = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    told = [merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
            for n in (F.col("n_chars"), checked)]
    rows = docs.select("doc_id", "lang", told[0].alias("leaf"),
                       F.when(checked != F.col("n_chars"), told[1]).alias("changed"))
    return (merkle.manifest(rows, "lang", "doc_id")
            .select("row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest("steps").alias("proof_sha256"),
                    merkle.fold(F.coalesce("row.changed", "row.leaf"), "steps").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
