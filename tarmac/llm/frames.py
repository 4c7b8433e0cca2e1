"""Small helpers that the document operators share."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.session import scratch_path

#: A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def share(spark: SparkSession, model) -> Broadcast:
    """Send a fitted model or a vocabulary to every Python worker once.

    Only models of a fixed size go this way: trees, weights, vocabularies.
    """
    return spark.sparkContext.broadcast(model)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder, which cuts its lineage.

    A lost executor then costs the current step only, not those before it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is in the quarter that no classifier may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                   else doc_id.cast("string")) % 4 == 2


def fit_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents (doc_id, text, ``label``), chosen by a hash of the id.

    The chosen ids are few and bounded, so they travel to the documents rather than the
    documents' texts to them.
    """
    chosen = (labels.where(F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


class Recent(dict):
    """Results of a function of one argument, for the arguments seen lately.

    Two generations of at most ``size`` entries each: when the young one is full it becomes
    the old one, and entries still in use move back as they are asked for.
    """

    def __init__(self, compute, size: int):
        super().__init__()
        self.compute, self.size, self.old = compute, size, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
