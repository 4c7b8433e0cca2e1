"""Toxicity scores by weak supervision.

Many small voters look at a text: public insult words, threatening phrases, and word stems
that labelled toxic documents have and clean ones lack.  A generative label model estimates
from the votes how often each voter fires on toxic and on clean texts, and how far voters
repeat each other.  A linear classifier then learns the label model's posterior.  Labels choose the
stems and tell how good each voter is, but have no vote in what the classifier learns.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.frames import Recent, fit_sample, held_out, share, written

#: Common English insults, as word stems.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "dumbass", "loser", "scum", "worthless",
           "pathetic", "disgusting", "trash", "clown", "bastard", "asshole", "bitch", "retard",
           "vermin", "parasite", "degenerate", "filthy")
#: Threats and dismissals.
PHRASES = ("kill you", "hurt you", "kill yourself", "go to hell", "shut up", "hate you",
           "drop dead", "nobody likes you")
STEM_LENGTHS = (4, 5, 6, 7)
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|/\\-_~`«»“”¿¡"
#: A stem has a voter for each level that it reaches: times in the text, and in how many words once.
LEVELS = ((1, float("inf")), (2, 400), (3, 150))
FIT_ROWS = 12_000
MAX_STEMS = 300
MAX_CLEAN_SHARE = 0.2
TOXIC_SCORE = 0.3
CACHED_WORDS = 100_000


def levels(times: int, n_words: int) -> int:
    """How many of ``LEVELS`` a stem reaches in a text of ``n_words`` words."""
    return sum(times >= least and times * per >= n_words for least, per in LEVELS)


class Voters:
    """The stems, each with a voter for every level, and the phrases, with one voter each."""

    def __init__(self, stems: list[str]):
        self.stems = stems
        self.size = len(LEVELS) * len(stems) + len(PHRASES)
        self.of_stem = {s: i for i, s in enumerate(stems)}
        self.hits = Recent(self._hits, CACHED_WORDS)

    def __reduce__(self):
        return Voters, (self.stems,)

    def _hits(self, word: str) -> tuple[int, ...]:
        word = word.strip(PUNCTUATION)
        return tuple(i for k in range(3, len(word) + 1)
                     if (i := self.of_stem.get(word[:k])) is not None)

    def votes(self, text: str | None) -> list[int]:
        """Voters that fire on a whole text; none on a null one."""
        if not text:
            return []
        text = text.lower()
        words = text.split()
        times = Counter(chain.from_iterable(map(self.hits.__getitem__, words)))
        fired = [len(LEVELS) * i + k for i, n in times.items() for k in range(levels(n, len(words)))]
        return fired + [len(LEVELS) * len(self.stems) + i for i, p in enumerate(PHRASES) if p in text]


def stems_of(text: str | None) -> list[str]:
    """Every stem of a text with each level that it reaches, as ``stem<tab>level``."""
    words = [w.strip(PUNCTUATION) for w in text.lower().split()] if text else []
    times = Counter(w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k)
    return [f"{s}\t{k}" for s, n in times.items() for k in range(levels(n, len(words)))]


def telling_stems(sample: DataFrame) -> list[str]:
    """Stems that mark toxic documents: few that together cover those that any stem can.

    A stem at some level counts only if chance would hardly give it so many toxic documents and
    at most ``MAX_CLEAN_SHARE`` of its documents are clean.  ``sample`` has doc_id, text and
    label, and is bounded.
    """
    cut = F.pandas_udf(lambda t: t.map(stems_of), "array<string>")
    stems = sample.select("doc_id", "label", F.explode(cut("text")).alias("stem"))
    n, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return []
    least = int(np.ceil(np.log(1e7) / np.log(n / toxic)))
    found = (stems.groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= least)
                    & (F.col("n") - F.col("toxic") <= MAX_CLEAN_SHARE * F.col("n")))
             .orderBy(F.desc("toxic"), "stem").limit(20 * MAX_STEMS))
    pairs = stems.join(F.broadcast(found.select("stem")), "stem").toPandas()
    clean = pairs[pairs["label"] == 0].groupby("stem").size().to_dict()
    covers = {s: set(g) for s, g in pairs[pairs["label"] == 1].groupby("stem")["doc_id"]}
    chosen: dict[str, None] = {}
    while covers and len(chosen) < MAX_STEMS:
        best = max(covers, key=lambda s: (len(covers[s]) - 2 * clean.get(s, 0), len(s), s))
        docs = covers[best]
        if len(docs) - clean.get(best, 0) < 2:
            break
        chosen[best.split("\t")[0]] = None
        covers = {s: rest for s, d in covers.items() if (rest := d - docs)}
    return list(chosen)


@dataclass
class LabelModel:
    """How often each voter fires on toxic and clean texts, and how much of its vote is its own."""

    prior: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    own: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fires = np.log(self.on_toxic / self.on_clean) * self.own
        silent = np.log((1 - self.on_toxic) / (1 - self.on_clean)) * self.own
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (fires - silent) + silent.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, toxic: np.ndarray, prior: float) -> LabelModel:
    """Accuracies and correlations of voters over 0/1 votes (texts, voters).

    ``toxic`` is the class of every text while the voters are judged.  Left to find the classes by
    themselves, voters of one language would outvote those of the others, which they never meet.
    Voters that agree more than the class explains share their weight: each one's log-odds are
    divided by one plus its positive correlations with the others within the classes.
    """
    p = toxic.astype(float)
    on_toxic = (p @ votes + 0.1) / (p.sum() + 1)
    on_clean = ((1 - p) @ votes + 0.01) / ((1 - p).sum() + 1)
    rest = votes - np.outer(p, on_toxic) - np.outer(1 - p, on_clean)
    covariance = rest.T @ rest / max(1, len(votes))
    spread = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    correlation = np.clip(covariance / np.outer(spread, spread), 0, 1)
    return LabelModel(prior, on_toxic, on_clean, 1 / (1 + correlation.sum(axis=1) - np.diag(correlation)))


def fit_linear(x: np.ndarray, p: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = 0.05 / len(x)  # as if a twentieth of one text spoke against every weight
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - q) / len(x) - ridge * w
        curve = (x * (q * (1 - q))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return w


@dataclass
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        odds = self.weights[self.voters.votes(text)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-odds)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit to at most ``max_rows`` labelled documents that aren't held out.

    Without any, the public voters stand alone, each with the weight of a clear insult.
    """
    sample = written(fit_sample(docs, labels.where(~held_out("doc_id")), "toxic", max_rows),
                     "toxicity-sample")
    voters = Voters([*dict.fromkeys([*INSULTS, *telling_stems(sample)])])
    shared = share(docs.sparkSession, voters)
    vote = F.pandas_udf(lambda t: t.map(lambda x: shared.value.votes(x)), "array<int>")
    rows = sample.select("doc_id", "label", vote("text").alias("votes")).toPandas().sort_values("doc_id")
    if rows.empty:
        return ToxicityModel(voters, np.array([6.0] * voters.size + [-4.0]))
    votes = np.zeros((len(rows), voters.size))
    for i, fired in enumerate(rows["votes"]):
        votes[i, fired] = 1
    prior = float(np.clip(rows["label"].mean(), 0.01, 0.5))
    believed = fit_label_model(votes, rows["label"].to_numpy() > 0, prior).posterior(votes)
    return ToxicityModel(voters, fit_linear(votes, believed))


def rate(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with a double column ``into``: 0 to 1, higher for toxic texts.

    Null and empty texts get the score of a text without any vote.  A column of that name is
    replaced; all others stay.
    """
    shared = share(docs.sparkSession, model)
    score = F.pandas_udf(lambda t: t.map(shared.value.score, na_action=None).astype("float64"), "double")
    return docs.withColumn(into, score.asNondeterministic()("text"))
