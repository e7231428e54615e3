"""Token ids of whole texts, encoded one Arrow batch at a time.

Byte-level vocabularies never merge across the start of a word, so a batch is cut at the spaces
between words, each distinct word is encoded once, and the ids are laid out again in text order.
Words make up most of a corpus many times over, which makes this several times faster than
encoding every text from its first byte.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter; this maps letters back."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.plain = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_str(tokenizer_json)
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.width[i] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (one more entry than texts).

        A null text has no ids. Texts that spell out a special token go through the full tokenizer.
        """
        texts = pa.array(texts.fill_null("").cast(pa.large_string()))
        start = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or start[-1] == start[0]:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[start[0]:start[-1]]
        start = start - start[0]

        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[_word_starts(data)] = True
        is_cut[start] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                      [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        code = words.indices.to_numpy(zero_copy_only=False)
        ids, first = self._encode_words(words.dictionary)

        count = np.diff(first)[code]
        word_end = np.cumsum(count)
        ids = ids[np.repeat(first[:-1][code] - (word_end - count), count) + np.arange(word_end[-1])]
        text_start = np.concatenate([[0], word_end])[np.searchsorted(cuts, start)]
        return self._respell_special(texts, ids, text_start)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and where each word's ids start."""
        start = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        # A word that starts with one space and ends in a letter keeps its ids whatever stands beside it.
        alone = (np.diff(start) < 2) | (data[start[:-1]] != 32) | ~_ends_word(data)[start[1:] - 1]
        counts = np.zeros(len(words), np.int64)
        joined = words.filter(pa.array(~alone))
        ids = np.zeros(0, np.uint32)
        if len(joined):
            ends = np.frombuffer(joined.buffers()[1], np.int64)[1:len(joined) + 1]
            text = joined.buffers()[2].to_pybytes()[:ends[-1]].decode()
            ids = self.plain.encode_to_numpy(text)
            counts[~alone] = np.diff(np.searchsorted(np.cumsum(self.width[ids]), ends, "right"), prepend=0)
        own = [self.plain.encode_to_numpy(w.decode()) for w in words.filter(pa.array(alone)).to_pylist()]
        counts[alone] = [len(x) for x in own]
        first = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(first[-1], np.uint32)
        of_alone = np.repeat(alone, counts)
        out[~of_alone] = ids
        if own:
            out[of_alone] = np.concatenate(own)
        return out, first

    def _respell_special(self, texts, ids, start):
        """Replace the ids of texts that contain a special token's spelling."""
        import pyarrow.compute as pc
        found = np.zeros(len(texts), bool)
        for token in self.special:
            found |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not found.any():
            return ids, start
        parts = [np.array(self.full.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                 if found[i] else ids[start[i]:start[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _ends_word(data: np.ndarray) -> np.ndarray:
    """Whether each byte surely ends a character that is no white space: printable ASCII or a Latin letter."""
    latin = np.zeros(len(data), bool)
    latin[1:] = data[:-1] == 0xC3
    return ((data > 32) & (data < 127)) | latin


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of spaces that directly follow a word; encoding never crosses them."""
    return np.flatnonzero((data[1:] == 32) & _ends_word(data)[:-1]) + 1


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    return WordEncoder(tokenizer_json)
