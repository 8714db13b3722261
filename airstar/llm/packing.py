"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of open windows. A piece goes into
the open window that it fills best. When none has room, the fullest one is filled up with the
head of the piece and emitted, and the rest of the piece is placed anew. What is still open at the
end of a task is joined, first within the task, then among groups of tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.llm.tokens import encoder
from airstar.llm.words import slices

#: Open windows per task; tasks whose last open windows are joined.
OPEN_WINDOWS, TASKS_JOINED = 64, 64

_FIELDS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


@dataclass
class Piece:
    """Consecutive tokens of one document; ``start`` counts the document's tokens before them."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens and the rest."""
        head, tail = self.ids[:at], self.ids[at:]
        return Piece(self.doc_id, self.start, self.doc_tokens, head), Piece(self.doc_id, self.start + at, self.doc_tokens, tail)


@dataclass
class Packer:
    """Fills windows of ``size`` tokens, with at most ``most_open`` partly filled at a time."""

    size: int
    most_open: int
    free: list[tuple[int, int]] = field(default_factory=list)  # tokens of room and window, ascending
    windows: dict[int, list[Piece]] = field(default_factory=dict)
    full: list[list[Piece]] = field(default_factory=list)
    opened: int = 0

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            self.full.append([head])
        while len(piece.ids):
            at = bisect_left(self.free, (len(piece.ids), -1))
            if at < len(self.free):
                return self._put(at, piece)
            if len(self.free) < self.most_open:
                self.opened += 1
                self.windows[self.opened] = []
                self.free.insert(at, (self.size, self.opened))
                return self._put(at, piece)
            head, piece = piece.cut(self.free[0][0])
            self._put(0, head)

    def _put(self, at: int, piece: Piece) -> None:
        room, window = self.free.pop(at)
        self.windows[window].append(piece)
        if room > len(piece.ids):
            insort(self.free, (room - len(piece.ids), window))
        else:
            self.full.append(self.windows.pop(window))

    def close(self) -> list[Piece]:
        """Join the open windows end to end; returns the pieces of the one that stays unfilled."""
        rest, self.windows, self.free, self.most_open = list(self.windows.values()), {}, [], 1
        for piece in (piece for window in rest for piece in window):
            self.add(piece)
        return next(iter(self.windows.values()), [])

    def emitted(self) -> list[list[Piece]]:
        done, self.full = self.full, []
        return done


def _rows(windows: list[list[Piece]], first_id: int, task: int | None = None) -> pa.RecordBatch:
    columns: dict[str, list] = {name: [] for name in (*_FIELDS, "ids")}
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            row = (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, sequence_id, offset)
            for name, value in zip(_FIELDS, row, strict=True):
                columns[name].append(value)
            columns["ids"].append(piece.ids.astype("<u4").tobytes())
            offset += len(piece.ids)
    arrays = [pa.array(columns[name], pa.int64()) for name in _FIELDS]
    tasks = pa.array([task] * len(columns["ids"]), pa.int64())
    return pa.RecordBatch.from_arrays([*arrays, pa.array(columns["ids"], pa.binary()), tasks], [*_FIELDS, "ids", "open_in"])


_SCHEMA = ", ".join(f"{name} long" for name in _FIELDS) + ", ids binary, open_in long"


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    end_id: int = 0,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``size`` tokens.

    Each document is its ids followed by ``end_id``; a null text counts as empty and is the end
    alone. Returns one row per piece: the document's id (``id_col``, an integer), ``start`` (its
    tokens before the piece), ``length``, ``doc_tokens`` (its tokens in all), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Only one
    sequence in each group of 64 tasks is shorter than ``size``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, packer = encoder(tokenizer_path), Packer(size, open_windows)
        task = TaskContext.get().partitionId()
        next_id = task << 36
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = subwords.encode(part["text"])
                ends = np.cumsum(counts)
                for doc_id, start, stop in zip(part["id"].to_pylist(), ends - counts, ends, strict=True):
                    tokens = np.append(ids[start:stop], np.uint32(end_id))
                    packer.add(Piece(doc_id, 0, len(tokens), tokens))
                windows = packer.emitted()
                yield _rows(windows, next_id)
                next_id += len(windows)
        rest = packer.close()
        yield _rows(packer.emitted(), next_id)
        yield _rows([rest], 0, task)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                groups.setdefault(row["open_in"] // TASKS_JOINED, []).append(row)
        for group, rows in sorted(groups.items()):
            packer = Packer(size, 1)
            for r in sorted(rows, key=lambda r: (r["open_in"], r["offset"])):
                packer.add(Piece(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")))
            rest = packer.close()
            yield _rows([*packer.emitted(), *([rest] if rest else [])], (1 << 62) + (group << 20))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = stage(rows.mapInArrow(run, _SCHEMA), "packed")
    unfilled = packed.where(F.col("open_in").isNotNull())
    joined = unfilled.repartition(F.floor(F.col("open_in") / TASKS_JOINED)).mapInArrow(join, _SCHEMA)
    whole = packed.where(F.col("open_in").isNull()).unionByName(joined)
    return whole.drop("open_in").withColumnRenamed("doc_id", id_col)
