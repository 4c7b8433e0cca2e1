"""Quality rules: fixed limits on document statistics, then boosted trees on the same statistics.

The trees learn from a bounded sample of labelled documents.  Features that only ever speak
against a document (symbols, repeats, shouting) carry a monotonic constraint, so no sample can
teach the model to reward them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tarmac.llm import boosted_trees
from tarmac.llm.frames import fit_sample, share

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_distinct_words", "n_capitals", "n_marks")
#: Shares that the trees see, and which way each may move the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "distinct": 0, "capitals": -1, "marks": -1}
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
KEEP_PROBABILITY = 0.5
FIT_ROWS = 20_000


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts in ``STATISTICS`` for one whole text; all zero for a null one."""
    if not text:
        return (0,) * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    words = raw.split()  # bytes split on ASCII white space only
    lines = [x for x in raw.split(b"\n") if x.strip()]
    symbols = sum(map(text.count, SYMBOLS))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), symbols,
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            sum(map(str.isupper, text)) if not text.islower() else 0,
            text.count("!") + text.count("?"))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window that the text has more than once, the first one included."""
    if len(words) <= window:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).astype(np.uint64)
    n = len(h) - window + 1
    key = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + (h[i:i + n] ^ (key >> np.uint64(29)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    step = np.zeros(len(h) + 1, dtype=np.int64)
    step[:n] += again
    step[window:] -= again
    return int(np.count_nonzero(np.cumsum(step)))


@F.pandas_udf(T.StructType([T.StructField(s, T.LongType()) for s in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(statistics, texts)), columns=STATISTICS)


#: ``text_statistics(text)``: a struct of the counts in ``STATISTICS``.
text_statistics = _statistics.asNondeterministic()


def features(stats: pd.DataFrame) -> np.ndarray:
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    chars = np.maximum(stats["word_chars"].to_numpy(float), 1)
    lines = np.maximum(stats["n_lines"].to_numpy(float), 1)
    return np.stack([np.log1p(words), chars / words, stats["n_symbols"] / chars,
                     stats["n_dup_lines"] / lines, stats["n_repeat_words"] / words,
                     stats["n_distinct_words"] / words ** 0.8, stats["n_capitals"] / chars,
                     stats["n_marks"] / chars], axis=1)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> boosted_trees.Forest:
    """Trees for ``labels.quality``, from at most ``max_rows`` labelled documents."""
    sample = (fit_sample(docs, labels, "quality", max_rows)
              .select("doc_id", "label", text_statistics("text").alias("s"))
              .select("doc_id", "label", "s.*").toPandas().sort_values("doc_id"))
    return boosted_trees.fit(features(sample), sample["label"].to_numpy(float),
                             list(FEATURES.values()))


def base_failed(stats: str) -> Column:
    """The fixed limits: too few words, or too many of them repeated."""
    words, repeats = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def judge(docs: DataFrame, forest: boosted_trees.Forest, into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the statistics, base_failed, score and kept.

    A column of that name is replaced; all others stay.  Null and empty texts have no words, so
    the fixed limits reject them.
    """
    model = share(docs.sparkSession, forest)

    @F.pandas_udf("double")
    def score(stats: pd.DataFrame) -> pd.Series:
        return pd.Series(model.value.probability(features(stats)))

    judged = docs.withColumn(into, text_statistics("text"))
    judged = judged.withColumn(into, F.struct(f"{into}.*", base_failed(into).alias("base_failed"),
                                              score(into).alias("score")))
    kept = ~F.col(f"{into}.base_failed") & (F.col(f"{into}.score") >= KEEP_PROBABILITY)
    return judged.withColumn(into, F.col(into).withField("kept", kept))
