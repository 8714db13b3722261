"""Exact deduplication by Grace hashing.

Records are partitioned by a hash of their content into spill files until each partition's
distinct contents fit an open-addressing table, which compares complete contents, never hashes
alone. Spark's shuffle does the partitioning and writes the spill files, so losing an executor
loses no record. What a full table cannot take is set aside whole and partitioned again, into more
parts and by other digits of the hash, until nothing is left over.

Copies are folded inside every input batch first, so a text that makes up a third of all rows
reaches its partition as one record per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.llm.words import WORD_BREAK, slices

#: Bytes of distinct text that one table may hold, and that one batch folds at a time.
TABLE_BYTES, BATCH_BYTES = 96 << 20, 24 << 20


class ContentTable:
    """Open-addressing hash table from complete contents to consecutive group numbers."""

    def __init__(self, most_bytes: int) -> None:
        self.most_bytes, self.bytes = most_bytes, 0
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []

    def place(self, hashed: int, content: bytes) -> int:
        """The content's group, a new one if it is not there; -1 if it is not and does not fit.

        An empty table takes any one content, however long.
        """
        mask = len(self.slots) - 1
        at = hashed & mask
        while (group := self.slots[at]) != -1:
            if self.hashes[group] == hashed and self.contents[group] == content:
                return group
            at = (at + 1) & mask
        if self.contents and self.bytes + len(content) > self.most_bytes:
            return -1
        self.slots[at] = len(self.contents)
        self.hashes.append(hashed)
        self.contents.append(content)
        self.bytes += len(content)
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for group, hashed in enumerate(self.hashes):
            at = hashed & mask
            while self.slots[at] != -1:
                at = (at + 1) & mask
            self.slots[at] = group


def _digits(sha: str) -> int:
    return int(sha[:15], 16)


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point the copies within a batch to their first row, which alone keeps the content."""
    for batch in batches:
        for part in slices(batch, "content", BATCH_BYTES):
            ids, rows, shas = (part[c].to_pylist() for c in ("id", "row", "sha"))
            table = ContentTable(1 << 62)
            contents = part["content"].cast(pa.binary()).to_pylist()
            group = [table.place(_digits(s), c) for s, c in zip(shas, contents, strict=True)]
            size, least, lead = [0] * len(table.contents), [None] * len(table.contents), {}
            for i, r, g in zip(ids, rows, group, strict=True):
                size[g] += 1
                least[g] = _least(least[g], i)
                lead.setdefault(g, r)
            leads = [lead[g] for g in group]
            first = [a == b for a, b in zip(leads, rows, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part["id"],
                    "lead": pa.array(leads, pa.int64()),
                    "sha": part["sha"],
                    "least": pa.array([least[g] for g in group], pa.int64()),
                    "n": pa.array([size[g] for g in group], pa.int64()),
                    "content": pa.array([c if x else None for c, x in zip(contents, first, strict=True)], pa.binary()),
                }
            )


def _merge(table_bytes: int):
    """Merge the records of one partition; those that find the table full pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, group, leads = ContentTable(table_bytes), [], []
        size: list[int] = []
        least: list[int | None] = []
        for batch in batches:
            for part in slices(batch, "content"):
                over = []
                records = zip(*(part[c].to_pylist() for c in ("lead", "sha", "content", "least", "n")), strict=True)
                for at, (lead, sha, content, i, n) in enumerate(records):
                    g = table.place(_digits(sha), content)
                    if g < 0:
                        over.append(at)
                        continue
                    if g == len(size):
                        size.append(0)
                        least.append(None)
                    size[g] += n
                    least[g] = _least(least[g], i)
                    group.append(g)
                    leads.append(lead)
                if over:
                    rest = part.take(pa.array(over)).to_pydict()
                    yield pa.RecordBatch.from_pydict(rest | {"keep": pa.nulls(len(over), pa.int64()), "size": pa.nulls(len(over), pa.int64())}, _SCHEMA)
        for at in range(0, len(leads), 50_000):
            own = group[at : at + 50_000]
            blank = [None] * len(own)
            yield pa.RecordBatch.from_pydict(
                {"lead": leads[at : at + 50_000], "sha": blank, "least": blank, "n": blank, "content": blank, "keep": [least[g] for g in own], "size": [size[g] for g in own]},
                _SCHEMA,
            )

    return run


_FOLDED = "id long, lead long, sha string, least long, n long, content binary"
_MERGED = "lead long, sha string, least long, n long, content binary, keep long, size long"
_SCHEMA = pa.schema(
    [("lead", pa.int64()), ("sha", pa.string()), ("least", pa.int64()), ("n", pa.int64()), ("content", pa.binary()), ("keep", pa.int64()), ("size", pa.int64())]
)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Group texts that are equal once each run of white space is one space.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. A null text counts as
    empty. Ids are integers; a null id stays only if its group has no other, and rows that repeat
    an id are kept or dropped together.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAK, " ")
    records = docs.select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), text.alias("content")
    ).select("*", F.sha2("content", 256).alias("sha"))
    folded = stage(records.mapInArrow(_fold, _FOLDED), "folded")
    left = folded.where(F.col("content").isNotNull()).select("lead", "sha", "least", "n", "content")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = []
    while True:
        total = left.agg(F.sum(F.octet_length("content"))).first()[0]
        if total is None:
            break
        parts = max(parts, ceil(2 * total / table_bytes))
        spilled = left.repartition(parts, F.substring("sha", 16 + 4 * len(merged), 16))
        done = stage(spilled.mapInArrow(_merge(table_bytes), _MERGED), "merged")
        merged.append(done.where(F.col("size").isNotNull()).select("lead", "keep", "size"))
        left = done.where(F.col("size").isNull()).select("lead", "sha", "least", "n", "content")
        parts *= 2
    groups = reduce(DataFrame.union, merged) if merged else folded.selectExpr("lead", "id AS keep", "n AS size")
    return folded.select("id", "lead", "sha").join(groups.hint("merge"), "lead").select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
