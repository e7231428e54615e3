"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of five-character sequences. The sequences of all languages stand in one
array per length, sorted by hash, with one column of log probabilities per language, so one search
scores a character in every language. The language of lowest cross-entropy per character wins; texts
that it still predicts far worse than its own calibration texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.scan import mix, slices, text_bytes

ORDER = 5
#: Documents per language that the models are fitted and calibrated on.
SAMPLE_DOCS = 800
#: How much worse than usual a character may be predicted (in nats) beyond what calibration texts of that length show.
TOLERANCE = 1.0
UNKNOWN = "und"

BATCH_BYTES = 1 << 20  # a character takes some hundred bytes while it is scored
WIDTH = 12  # bits of a character's symbol; five fit in one number
SPACE = 32


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every character: itself if it is a letter up to U+07FF, a hash for later letters,
    and a space for all that is no letter."""
    point = np.arange(0x110000)
    letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    later = 2048 + (mix(point.astype(np.uint64)) % np.uint64(2048)).astype(np.int64)
    return np.where(letter, np.where(point < 2048, point, later), SPACE).astype(np.uint16)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, lower-cased, and where each text's begin (one more entry than texts).

    Runs of other characters than letters become one space. Every text starts with ``ORDER`` spaces
    and ends with one, so that its first letters are predicted as the start of a word.
    """
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    data, _ = text_bytes(lower)
    length = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    symbol = _symbols()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), length)
    keep = symbol != SPACE
    keep[1:] |= symbol[:-1] != SPACE
    first = np.cumsum(length) - length
    keep[first[length > 0]] = symbol[first[length > 0]] != SPACE
    symbol, owner = symbol[keep], owner[keep]
    start = np.searchsorted(owner, np.arange(len(texts) + 1)) + (ORDER + 1) * np.arange(len(texts) + 1)
    out = np.full(start[-1], SPACE, np.uint64)
    out[np.arange(len(symbol)) + (ORDER + 1) * owner + ORDER] = symbol
    return out, start


def grams(symbols: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` symbols up to each position in one number, latest lowest."""
    code = symbols.copy()
    for back in range(1, ORDER):
        code[back:] |= symbols[:-back] << np.uint64(WIDTH * back)
    return code


def _last(code: np.ndarray, n: int) -> np.ndarray:
    return code & np.uint64((1 << WIDTH * n) - 1)


class HashArray:
    """Finds codes in an array sorted by hash, starting from where the hash's leading bits begin."""

    def __init__(self, codes: np.ndarray):
        hashes = mix(codes)
        self.order = np.argsort(hashes)
        self.keys = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self.shift = np.uint64(64 - max(1, int(2 * len(codes)).bit_length()))
        heads = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.head = np.searchsorted(self.keys[:-1], heads).astype(np.int32)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Row of each code, or -1."""
        hashes = mix(codes)
        at = self.head[hashes >> self.shift]
        behind = np.flatnonzero(self.keys[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < hashes[behind]]
        return np.where(self.keys[at] == hashes, at, -1)


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages over shared arrays, shortest sequences first."""

    def __init__(self, texts: Sequence[pa.Array]):
        self.arrays: list[HashArray] = []
        self.log_p: list[np.ndarray] = []      # of a sequence's last character after those before it
        self.log_rest: list[np.ndarray] = []   # what a sequence, as context, leaves to shorter contexts
        counted = [self._counts(t) for t in texts]
        known = [np.unique(np.concatenate([c[-1][0] for c in counted]))]
        for n in range(ORDER - 1, 0, -1):  # whatever a longer sequence needs: what it ends in, and its context
            known.append(np.union1d(_last(known[-1], n), known[-1] >> np.uint64(WIDTH)))
        below = np.full((1, len(texts)), 2.0 ** -WIDTH)
        for n, codes in enumerate(known[::-1], 1):
            context = codes >> np.uint64(WIDTH)
            shorter = self.arrays[-1].find(_last(codes, n - 1)) if n > 1 else np.zeros(len(codes), np.int64)
            before = self.arrays[-1].find(context) if n > 1 else shorter
            p, rest = np.empty((len(codes), len(texts))), np.ones((len(below), len(texts)))
            for k, c in enumerate(counted):
                own, count = c[n - 1]
                at = np.searchsorted(codes, own)
                once, twice = (count == 1).sum(), (count == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                total = np.bincount(before[at], count, len(below))
                kinds = np.bincount(before[at], minlength=len(below))
                seen = total > 0
                rest[seen, k] = discount * kinds[seen] / total[seen]
                p[:, k] = rest[before, k] * below[shorter, k]
                p[at, k] += (count - discount) / total[before[at]]
            array = HashArray(codes)
            if n > 1:
                self.log_rest.append(np.log(rest).astype(np.float32))
            else:
                self.log_unseen = np.log(rest[0] * below[0]).astype(np.float32)
            self.arrays.append(array)
            below = p[array.order]
            self.log_p.append(np.log(below).astype(np.float32))

    @staticmethod
    def _counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sequences of each length with their counts; shorter ones count the different characters before them."""
        symbols, start = characters(texts)
        predicted = np.ones(len(symbols), bool)
        for pad in range(ORDER):
            predicted[start[:-1] + pad] = False
        codes, count = np.unique(grams(symbols)[predicted], return_counts=True)
        out = [(codes, count)]
        for n in range(ORDER - 1, 0, -1):
            codes, count = np.unique(_last(codes, n), return_counts=True)
            out.append((codes, count))
        return out[::-1]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of each code's last character after the others, in every language."""
        out = np.zeros((len(codes), self.log_p[0].shape[1]), np.float32)
        open_ = np.arange(len(codes))
        for n in range(ORDER, 0, -1):
            row = self.arrays[n - 1].find(_last(codes[open_], n))
            known = row >= 0
            out[open_[known]] += self.log_p[n - 1][row[known]]
            open_ = open_[~known]
            if n > 1 and len(open_):
                context = self.arrays[n - 2].find(_last(codes[open_] >> np.uint64(WIDTH), n - 1))
                out[open_[context >= 0]] += self.log_rest[n - 2][context[context >= 0]]
        out[open_] += self.log_unseen
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in every language, and the number of its letters."""
        symbols, start = characters(texts)
        predicted = np.ones(len(symbols), bool)
        for pad in range(ORDER):
            predicted[start[:-1] + pad] = False
        at = np.flatnonzero(predicted)
        if not len(at):
            return np.zeros((0, self.log_p[0].shape[1])), np.zeros(0, np.int64)
        total = np.add.reduceat(self.log_probabilities(grams(symbols)[at]), np.searchsorted(at, start[:-1]), dtype=np.float64)
        letters = np.add.reduceat((symbols != SPACE).astype(np.int64), start[:-1])
        return -total / (np.diff(start) - ORDER)[:, None], letters


class Identifier:
    """The models of all languages, with their calibration."""

    def __init__(self, sample: pa.Table):
        """Fit on three quarters of the sampled documents (text, lang) and calibrate on the rest."""
        sample = sample.combine_chunks()
        self.languages = sorted(pc.unique(sample["lang"]).to_pylist())
        own = [sample.filter(pc.equal(sample["lang"], x))["text"].combine_chunks() for x in self.languages]
        check = [np.arange(len(t)) % 4 == 3 for t in own]
        self.models = LanguageModels([t.filter(pa.array(~c)) for t, c in zip(own, check)])
        entropy, letters = self.models.score(pa.concat_arrays([t.filter(pa.array(c)) for t, c in zip(own, check)]))
        truth = np.repeat(np.arange(len(own)), [c.sum() for c in check])
        some = letters > 0
        entropy, letters, truth = entropy[some], letters[some], truth[some]
        # One factor turns evidence into probability: neighbouring characters are not independent.
        factors = 2.0 ** np.arange(-8, 1)
        fit = [np.log(self._posterior(entropy, letters, f)[np.arange(len(truth)), truth] + 1e-9).sum() for f in factors]
        self.factor = factors[int(np.argmax(fit))] if len(truth) else 1.0
        # Short texts scatter more: the excess shrinks with the root of their length.
        self.usual, self.excess = np.zeros(len(own)), np.full(len(own), np.inf)
        for k in range(len(own)):
            mine = truth == k
            if mine.any():
                self.usual[k] = np.median(entropy[mine, k])
                self.excess[k] = np.quantile((entropy[mine, k] - self.usual[k]) * np.sqrt(letters[mine]), 0.999)

    @staticmethod
    def _posterior(entropy: np.ndarray, letters: np.ndarray, factor: float) -> np.ndarray:
        evidence = -factor * letters[:, None] * (entropy - entropy.min(axis=1, keepdims=True))
        odds = np.exp(evidence)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Language, its probability and whether the text is rejected."""
        entropy, letters = self.models.score(texts)
        best = entropy.argmin(axis=1)
        sure = self._posterior(entropy, letters, self.factor).max(axis=1)
        limit = self.usual[best] + TOLERANCE + self.excess[best] / np.sqrt(np.maximum(letters, 1))
        none = letters == 0
        names = pa.array(np.array([*self.languages, UNKNOWN], object)[np.where(none, len(self.languages), best)], pa.string())
        return names, np.where(none, 0.0, sure), none | (entropy[np.arange(len(best)), best] > limit)


def fit_identifier(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Identifier | None:
    """Fit the models on ``sample_docs`` documents of each language, picked by a hash of doc_id.

    Takes doc_id, text and lang; rows without a text or language are left out. Without any labelled
    text there is no identifier.
    """
    known = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample_docs)
    sample = known.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id").select("doc_id", "text", "lang").toArrow()
    return Identifier(sample.sort_by("doc_id")) if len(sample) else None


def identify(docs: DataFrame, identifier: Identifier | None, carry: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every whole text, from nothing but the text.

    Returns doc_id, the columns named in ``carry``, lang_pred, score (its probability) and rejected.
    A text that is null or has no letter is ``und`` with score 0 and rejected; so is every text if
    there was nothing to learn from.
    """
    kept = docs.select("doc_id", *carry, *(["text"] if "text" not in carry else []))
    names = ["doc_id", *carry]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in names)
    if identifier is None:
        return kept.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                language, score, rejected = identifier.predict(part["text"])
                yield pa.RecordBatch.from_pydict({c: part[c] for c in names}
                                                 | {"lang_pred": language, "score": score, "rejected": rejected})

    return kept.mapInArrow(predict, f"{schema}, lang_pred string, score double, rejected boolean")
