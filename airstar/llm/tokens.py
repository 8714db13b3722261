"""Subword ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids an encoder remembers from batch to batch.
REMEMBERED = 300_000
#: White space in a row, where cutting a text at each space could change its ids.
_WIDE_SPACE = r"[\s\x0b\x{85}\p{Z}]{2}"


def ragged(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + length]``, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(start - ends + length, length)]


class SubwordEncoder:
    """Encodes each distinct word of a batch once and lines the ids up again.

    A byte-level BPE vocabulary never joins characters across a single space, so a text's ids are
    those of its words, each with the space before it. Texts with wider white space are encoded
    as they are.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.joinable = self.spaced[self._encode([" a b"])[0]].tolist() == [True, True]
        self.known: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that begin with their only space, many in one text: a word's first
        id, and no other, stands for characters that begin with a space."""
        ids, _ = self._encode(["".join(words[k : k + 256]) for k in range(0, len(words), 256)])
        return ids, np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))

    def encode_distinct(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has. The first words met are remembered."""
        at = np.fromiter((self.known.get(t, -1) for t in texts), np.int64, len(texts))
        new = np.flatnonzero(at < 0)
        fresh = [texts[i] for i in new]
        ids, counts = (self._encode_words if self.joinable else self._encode)(fresh)
        at[new] = len(self.counts) + np.arange(len(new))
        ids, counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        if room := max(0, min(len(fresh), REMEMBERED - len(self.known))):
            self.known.update(zip(fresh[:room], range(len(self.counts), len(self.counts) + room), strict=True))
            self.counts = counts[: len(self.known)].copy()
            self.ids = ids[: self.counts.sum()].copy()
        return ragged(ids, (np.cumsum(counts) - counts)[at], counts[at]), counts[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has; a null text has none."""
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, _WIDE_SPACE)
        parts = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        flat, row = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
        coded = flat.dictionary_encode()
        first = np.diff(row, prepend=-1) > 0
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * 2 + first
        distinct, index = np.unique(code, return_inverse=True)
        words = coded.dictionary.to_pylist()
        opening = distinct & 1 == 1  # words that begin a text have no space before them
        ids, counts = self.encode_distinct([f" {words[c >> 1]}" for c in distinct[~opening]])
        more, more_counts = self._encode([words[c >> 1] for c in distinct[opening]])
        size = np.zeros(len(distinct), np.int64)
        size[~opening], size[opening] = counts, more_counts
        start = np.zeros(len(distinct), np.int64)
        start[~opening], start[opening] = np.cumsum(counts) - counts, len(ids) + np.cumsum(more_counts) - more_counts
        out = ragged(np.concatenate([ids, more]), start[index], size[index])
        lengths = np.bincount(row, size[index], len(texts)).astype(np.int64)
        at = np.flatnonzero(wide.to_numpy(zero_copy_only=False))
        if not len(at):
            return out, lengths
        more, more_lengths = self._encode(texts.take(pa.array(at)).to_pylist())
        start = np.cumsum(lengths) - lengths
        start[at] = len(out) + np.cumsum(more_lengths) - more_lengths
        lengths[at] = more_lengths
        return ragged(np.concatenate([out, more]), start, lengths), lengths


@lru_cache(maxsize=2)
def encoder(path: str) -> SubwordEncoder:
    """One encoder per vocabulary and Python process, so that later tasks know its words."""
    return SubwordEncoder(path)
