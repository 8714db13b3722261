"""Words, word windows and their hashes over Arrow batches of texts.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All functions work on whole texts; long batches are cut between rows only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORD_BREAK = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts of about ``most`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(part)], strict=True):
        yield batch.slice(start, stop - start)


@dataclass
class Words:
    """The words of a batch: distinct ones, each occurrence's index into them, and its row."""

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray
    rows: int

    def counts(self) -> np.ndarray:
        """Number of words of each row."""
        return np.bincount(self.row, minlength=self.rows)


def words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, row = pc.list_flatten(parts), pc.list_parent_indices(parts)
    full = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(full).dictionary_encode()
    return Words(
        coded.dictionary,
        coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        row.filter(full).to_numpy(zero_copy_only=False).astype(np.int64),
        len(texts),
    )


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
        return x ^ (x >> np.uint64(33))


def word_hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of every word occurrence, equal in every process."""
    if not len(found.distinct):
        return np.zeros(0, np.uint64)
    distinct = np.array(found.distinct.to_pylist(), dtype=object)
    return pd.util.hash_array(distinct, categorize=False)[found.index]


def window_hashes(values: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``width`` neighbouring values of one row; returns start positions too."""
    if len(values) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(values) - width + 1
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + values[k : k + n]
    start = np.flatnonzero(row[:n] == row[width - 1 :])
    return mix(total[start]), start


def shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word windows of each text, and the row each belongs to, ordered by row.

    A text of fewer words than ``width`` has one shingle made of all of them; a text without
    words has none.
    """
    found = words(texts)
    hashed = word_hashes(found)
    shingle, start = window_hashes(hashed, found.row, width)
    row = found.row[start]
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(found.row, short)
        whole = np.zeros(len(short), np.uint64)
        with np.errstate(over="ignore"):
            for k in range(width - 1):
                there = counts[short] > k
                whole[there] = whole[there] * np.uint64(0x9E3779B97F4A7C15) + hashed[first[there] + k]
        shingle, row = np.concatenate([shingle, mix(whole)]), np.concatenate([row, short])
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[fresh], row[fresh]
