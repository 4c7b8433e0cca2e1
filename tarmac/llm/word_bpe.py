"""Byte-pair encoding and decoding with word ends, from a public vocabulary file.

Each short word keeps a contiguous row of parts and, beside it, the merge rank of every pair of
neighbouring parts.  The lowest rank is found by scanning the row, the boundary there is deleted,
and the two ranks next to it are refreshed, until no pair can merge.  Many words take each step
at once, as rows of one numpy matrix.  Words above ``SHORT_WORD`` bytes use a heap, so that they
don't take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession, functions as F

from tarmac.llm.frames import share

SHORT_WORD = 48
#: Distinct stretches of text after which a Python worker forgets those it hasn't met lately.
CACHED = 120_000
#: Texts encoded together and sent back together, which bounds a worker's memory.
TEXTS = 128
WORD_END = "</w>"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file; it pickles without its cache."""

    def __init__(self, spec: str):
        self.spec = spec
        parts = json.loads(spec)
        vocabulary = parts["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.find_words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        letters = _byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters])
        self.last = np.array([vocabulary[x + WORD_END] for x in letters])
        #: Pairs of token ids as one number, sorted, with the rank of each; one more rank for none.
        pairs = np.array([vocabulary[a] * len(self.tokens) + vocabulary[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], order
        self.no_merge = len(merges)
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        #: Token ids of stretches of text, as the bytes of 32-bit integers: cheap to keep and to join.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __reduce__(self):
        return WordBpe, (self.spec,)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, ``no_merge`` where the vocabulary has none."""
        pair = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.no_merge)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids of short words, all of them merged side by side."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        column = np.arange(size.max())
        inside = column < size[:, None]
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        part = np.zeros(inside.shape, dtype=np.int64)
        part[inside] = self.inner[raw]
        part[np.arange(len(words)), size - 1] = self.last[raw[np.cumsum(size) - 1]]
        rank = np.full(part.shape, self.no_merge)  # of each part with the next one
        pair = inside[:, 1:]
        rank[:, :-1][pair] = self.ranks(part[:, :-1][pair], part[:, 1:][pair])
        going = np.arange(len(words))
        while len(going):
            at = rank[going].argmin(axis=1)
            low = rank[going, at]
            going, at, low = (x[low < self.no_merge] for x in (going, at, low))
            part[going, at] = self.merged[low]
            # Delete the boundary: what stands behind it moves up.
            source = np.minimum(column + (column > at[:, None]), column[-1])
            part[going] = np.take_along_axis(part[going], source, axis=1)
            rank[going] = np.take_along_axis(rank[going], source, axis=1)
            size[going] -= 1
            for i in (at - 1, at):
                fits = (i >= 0) & (i + 1 < size[going])
                rank[going[fits], i[fits]] = self.ranks(part[going[fits], i[fits]], part[going[fits], i[fits] + 1])
            end = at + 1 >= size[going]
            rank[going[end], at[end]] = self.no_merge
        ids = part.astype(np.int32)
        row, raw = ids.strides[0], ids.tobytes()
        return [raw[i:i + n] for i, n in zip(range(0, len(raw), row), (size * ids.itemsize).tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """Token ids of one long word: a heap of pairs over linked parts."""
        part = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        n = len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: list[int]) -> None:
            left, right = (np.array([part[i] for i in x], dtype=np.int64) for x in (at, [after[i] for i in at]))
            for i, r, a, b in zip(at, self.ranks(left, right).tolist(), left.tolist(), right.tolist()):
                if r < self.no_merge:
                    heapq.heappush(heap, (r, i, a, b))

        offer(list(range(n - 1)))
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= n or part[j] != b:
                continue  # one of the two has merged since
            part[i], part[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer([x for x in (before[i], i) if x >= 0 and after[x] < n])
        return np.array([p for p in part if p >= 0], dtype=np.int32).tobytes()

    def stretches(self, text: str) -> list[str]:
        """The lower-cased text between spaces and line feeds, which no token spans.

        Special tokens' names stay whole.
        """
        out: list[str] = []
        for piece in self.split_special(text) if self.split_special else [text]:
            if piece in self.special:
                out.append(piece)
            else:
                # Letter by letter, so a capital sigma at a word's end has no form of its own.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += plain.replace("\n", " ").split(" ")
        return out

    def encode_new(self, stretches: set[str]) -> dict[str, bytes]:
        """Token ids of distinct stretches of text; their words are merged together."""
        found = {s: [s] if s in self.special else self.find_words(s) for s in stretches}
        raw = {w: w.encode("utf-8", "replace") for w in set().union(*found.values())}
        ids = {w: np.int32(i).tobytes() for w, i in self.special.items()}
        for least, most in ((1, 8), (9, 16), (17, SHORT_WORD)):
            some = [w for w, b in raw.items() if least <= len(b) <= most and w not in ids]
            if some:
                ids |= zip(some, self.merge_short([raw[w] for w in some]))
        ids |= {w: self.merge_long(b) for w, b in raw.items() if len(b) > SHORT_WORD}
        return {s: ids[w[0]] if len(w) == 1 else b"".join(map(ids.__getitem__, w)) for s, w in found.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts."""
        found = [self.stretches(t) for t in texts]
        if len(self.known) > CACHED:
            self.known, self.older = {}, self.known
        new = set().union(*found).difference(self.known)
        again = new & self.older.keys()
        self.known |= zip(again, map(self.older.__getitem__, again))
        self.known |= self.encode_new(new - again)
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, x)), dtype=np.int32) for x in found]

    def decode(self, ids) -> str:
        """The tokens joined by spaces, as the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids))


def load(path: str) -> WordBpe:
    """Read a vocabulary file (JSON of the tokenizers library, BPE with word ends)."""
    with open(path, encoding="utf-8") as f:
        return WordBpe(f.read())


def codec(spark: SparkSession, path: str):
    """Column functions ``(encode, decode)`` for the vocabulary at ``path``.

    ``encode(text)`` gives an array of token ids; a null text encodes as an empty one.
    ``decode(ids)`` gives the tokens' text.
    """
    model = share(spark, load(path))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for i in range(0, len(texts), TEXTS):
                some = model.value.encode([t or "" for t in texts[i:i + TEXTS]])
                yield pd.Series(some, dtype=object)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            for i in range(0, len(ids), TEXTS):
                yield pd.Series(["" if x is None else model.value.decode(x.tolist()) for x in ids[i:i + TEXTS]],
                                dtype=object)

    return encode.asNondeterministic(), decode


def text_of_ids(ids: Column | str) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str)
                        else ids.cast("array<string>"), " ")
