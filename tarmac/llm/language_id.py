"""Language identification by unigram pieces, summed over every segmentation of a word.

Each language has a probability for every piece of a fixed public vocabulary.  The probability
of a word is the sum over all ways to cut it into pieces, which the forward algorithm gives in
one pass; a text's score is the product over its words.  The piece probabilities are fitted by
expectation maximisation on the word counts of a bounded sample of documents.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.frames import held_out, share, written

WORD_START = "▁"
#: Longer words are scored in stretches of this many letters.
STRETCH = 32
LETTERS = r"\p{L}{1,32}"
LONGEST_PIECE = 8
UNKNOWN_LETTER = 1e-7
UNDETERMINED = "und"
FIT_ROWS, FIT_ROUNDS = 8_000, 3
CACHED_WORDS = 200_000
#: Texts scored together.
TEXTS = 256
BASE = np.uint64(1_000_003)


def read_pieces(path: str) -> list[str]:
    """Lower-case pieces of letters from a sentencepiece model; they may begin with a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces
                  if len(p) <= LONGEST_PIECE and p.removeprefix(WORD_START).isalpha())


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


class PieceModel:
    """Piece probabilities by language, and the words scored lately."""

    def __init__(self, pieces: list[str], languages: list[str], probability: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        keys = np.zeros(len(pieces), dtype=np.uint64)
        codes = _codes(pieces, LONGEST_PIECE)
        for i in range(LONGEST_PIECE - 1, -1, -1):
            keys = np.where(codes[:, i] > 0, keys * BASE + codes[:, i], keys)
        order = np.argsort(keys)
        self.keys, self.order = keys[order], order
        if probability is None:
            probability = np.full((len(pieces), len(languages)), 1 / max(1, len(pieces)))
        #: One row more for letters that are no piece, and one for longer strings that are none.
        self.probability = np.vstack([probability[:len(pieces)],
                                      np.full((1, len(languages)), UNKNOWN_LETTER),
                                      np.zeros((1, len(languages)))])
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def __reduce__(self):
        return PieceModel, (self.pieces, self.languages, self.probability[:-2])

    def _spans(self, codes: np.ndarray, lengths: np.ndarray):
        """For each (end, size), the piece that those letters are, in the words that reach the end.

        Words come longest first, so these are the first rows.
        """
        for end in range(1, codes.shape[1] + 1):
            n = int(np.searchsorted(-lengths, -end, side="right"))
            key = np.zeros(n, dtype=np.uint64)
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                key = key * BASE + codes[:n, end - size]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                none = len(self.pieces) + (size > 1)
                yield end, size, n, np.where(self.keys[at] == key, self.order[at], none)

    def word_logs(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language (words, languages)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        codes = _codes([WORD_START + words[i] for i in order], int(lengths[0]))
        forward = np.zeros((codes.shape[1] + 1, len(words), len(self.languages)))
        forward[0] = 1
        for end, size, n, piece in self._spans(codes, lengths):
            forward[end, :n] += forward[end - size, :n] * self.probability[piece]
        out = np.empty((len(words), len(self.languages)))
        out[order] = np.log(forward[lengths, np.arange(len(words))] + 1e-300)
        return out

    def expected_pieces(self, words: list[str], counts: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, over all segmentations (pieces, languages)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-lengths, kind="stable")
        lengths, counts, language = lengths[order], counts[order], language[order]
        codes = _codes([WORD_START + words[i] for i in order], int(lengths[0]))
        forward = np.zeros((codes.shape[1] + 1, len(words)))
        backward = np.zeros_like(forward)
        forward[0] = 1
        spans = []
        for end, size, n, piece in self._spans(codes, lengths):
            p = self.probability[piece, language[:n]]
            forward[end, :n] += forward[end - size, :n] * p
            spans.append((end, size, n, piece, p))
        rows = np.arange(len(words))
        backward[lengths, rows] = 1
        weight = counts / (forward[lengths, rows] + 1e-300)
        total = np.zeros((len(self.pieces) + 2) * len(self.languages))
        for end, size, n, piece, p in reversed(spans):
            after = backward[end, :n] * p
            total += np.bincount(piece * len(self.languages) + language[:n],
                                 forward[end - size, :n] * after * weight[:n], len(total))
            backward[end - size, :n] += after
        return total.reshape(-1, len(self.languages))[:len(self.pieces)]

    def text_logs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-probabilities of whole texts (texts, languages), their numbers of words, and how many
        of these are at least as likely in the text's best language as in any other."""
        found = [regex.findall(LETTERS, t.lower()) if t else [] for t in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        words = list(chain.from_iterable(found))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new and len(self.known) + len(new) > CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
            new = list(dict.fromkeys(words))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.vstack([self.scores, self.word_logs(new)])
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(texts)), sizes)
        logs = np.stack([np.bincount(text, self.scores[rows, k], len(texts))
                         for k in range(len(self.languages))], axis=1)
        if not self.languages:
            return logs, sizes, np.zeros(len(texts))
        scores = self.scores[rows]
        agree = scores[np.arange(len(rows)), logs.argmax(axis=1)[text]] >= scores.max(axis=1)
        return logs, sizes, np.bincount(text, agree, len(texts))


def even_shares(sizes: dict[str, int], max_rows: int) -> dict[str, float]:
    """The part of each language's documents that makes all languages give equally many.

    Small languages give all they have, and the others make up for them.
    """
    shares, left = {}, float(max_rows)
    for i, (language, n) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        quota = min(n, left / (len(sizes) - i))
        shares[language], left = quota / n, left - quota
    return shares


def fit(docs: DataFrame, pieces: list[str], max_rows: int = FIT_ROWS, rounds: int = FIT_ROUNDS) -> PieceModel:
    """Piece probabilities from at most ``max_rows`` documents with a language, about as many from each.

    Held-out documents take no part.  What reaches this process is one number for each language,
    and for each piece and language.
    """
    spark = docs.sparkSession
    known = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id")).select("doc_id", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return PieceModel(pieces, [])
    share_of = F.create_map(*map(F.lit, chain.from_iterable(even_shares(sizes, max_rows).items())))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = (known.where(draw < share_of[F.col("lang")])
              .orderBy(F.xxhash64("doc_id", "lang"), "doc_id").limit(max_rows))
    words = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS),
                                                                   F.lit(0))).alias("word"))
                    .groupBy("lang", "word").agg(F.count("*").cast("double").alias("n")), "word-counts")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    model = PieceModel(pieces, languages)
    for _ in range(rounds):
        current = share(spark, model)

        def expect(batches):
            m, total = current.value, 0
            for b in batches:
                if len(b):
                    language = np.searchsorted(np.array(m.languages, dtype=object), b["lang"].to_numpy())
                    total = total + m.expected_pieces(b["word"].tolist(), b["n"].to_numpy(), language)
            if isinstance(total, np.ndarray):
                piece, language = np.nonzero(total)
                yield pd.DataFrame({"piece": piece, "language": language, "n": total[piece, language]})

        sums = (words.mapInPandas(expect, "piece long, language long, n double")
                .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full((len(pieces), len(languages)), 0.01)
        counts[sums["piece"], sums["language"]] += sums["n"]
        model = PieceModel(pieces, languages, counts / counts.sum(axis=0))
    return model


def identify(docs: DataFrame, model: PieceModel, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang_pred``, ``score``, its posterior probability,
    and ``word_share``, the share of words that no other language makes likelier.

    The score of a long text is close to one even if the text mixes languages; the share is not.
    A text that is null or has no letter is ``und`` with score and share 0, as is every text when the
    model has no language.  A column named ``into`` is replaced; all others stay.
    """
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("lang_pred string, score double, word_share double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m, names, scores, shares = shared.value, [], [], []
        texts = texts.tolist()
        for i in range(0, len(texts) if m.languages else 0, TEXTS):
            logs, sizes, agree = m.text_logs(texts[i:i + TEXTS])
            best = logs.argmax(axis=1)
            share_of_best = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names += [m.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes)]
            scores += np.where(sizes > 0, share_of_best, 0.0).tolist()
            shares += (agree / np.maximum(sizes, 1)).tolist()
        return pd.DataFrame({"lang_pred": names or [UNDETERMINED] * len(texts),
                             "score": scores or [0.0] * len(texts),
                             "word_share": shares or [0.0] * len(texts)})

    return docs.withColumn(into, predict.asNondeterministic()("text"))
