"""Hard negatives by maximum inner product, with pruning by length and by coordinate.

Vectors lie in buckets of similar length. A bucket is skipped for an anchor if even its longest
vector could not reach the score still needed. Otherwise that score bounds the angle between the
two, and with it each coordinate of the candidate: for the anchor's focus coordinates, its largest
ones, the bucket's sorted coordinate lists give the stretch of feasible values. Only vectors in all
of these stretches are verified, by their exact integer scores. Where no stretch is short, checking
the whole bucket at once is cheaper than intersecting.

Anchors go out in blocks of bounded size; each block passes over all vectors twice, for its
positives and then for its negatives. The needed scores start from a search within the block, so
tasks return little more than what the result holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.session import workspace

#: Anchors that go out at a time, and those compared with a bucket at a time.
BLOCK, TILE = 4096, 256
#: Vectors of a bucket, and coordinates of an anchor that prune it.
BUCKET, FOCUS = 2048, 3
_NONE = np.iinfo(np.int64).min


@dataclass
class Vectors:
    """Rows of integer vectors with their ids, labels and lengths."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.sqrt((self.values.astype(np.float64) ** 2).sum(axis=1))

    def take(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])


def _vectors(batch: pa.RecordBatch, width: int) -> Vectors:
    """The batch's vectors, shorter ones filled up with zeros."""
    lists = batch["vector"]
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(batch), width), np.int64)
    row = np.repeat(np.arange(len(batch)), sizes)
    values[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return Vectors(batch["id"].to_numpy(), batch["label"].to_numpy(), values)


def _buckets(rows: Vectors) -> Iterator[Vectors]:
    order = np.argsort(-rows.lengths, kind="stable")
    for at in range(0, len(order), BUCKET):
        yield rows.take(order[at : at + BUCKET])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floats are exact, and much faster, below 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2.0**53 else a @ b.T


class Bucket:
    """A bucket's sorted coordinate lists, and the search for vectors that reach a score."""

    def __init__(self, rows: Vectors) -> None:
        self.rows, self.longest = rows, rows.lengths.max(initial=0)
        unit = rows.values / np.maximum(rows.lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.lists = np.take_along_axis(unit, self.order, axis=0)

    def reach(self, anchors: Vectors, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of an anchor and a vector of at least its ``needed`` score, and their scores."""
        # a small margin keeps rounding from pruning a vector that just reaches the score
        cosine = (needed.astype(np.float64) / np.maximum(anchors.lengths * self.longest, 1e-300)) - 1e-9
        open_ = np.flatnonzero(cosine <= 1)
        unit = anchors.values[open_] / np.maximum(anchors.lengths[open_], 1e-300)[:, None]
        least = np.maximum(cosine[open_], 0.0)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        own = np.take_along_axis(unit, focus, axis=1)
        spread = np.sqrt(np.maximum((1 - least**2) * (1 - own**2), 0)) + 1e-9
        # beyond the angle itself a coordinate may take any value up to 1
        low = np.where(-own > least, -1.0, own * least - spread)
        high = np.where(own > least, 1.0, own * least + spread)
        low[cosine[open_] <= 0], high[cosine[open_] <= 0] = -1.1, 1.1
        start, stop = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for c in np.unique(focus):
            at = focus == c
            start[at] = np.searchsorted(self.lists[:, c], low[at] - 1e-9, "left")
            stop[at] = np.searchsorted(self.lists[:, c], high[at] + 1e-9, "right")
        short = (stop - start).min(axis=1, initial=len(self.rows.ids)) < len(self.rows.ids) // 8
        found = []
        whole = open_[~short]
        if len(whole):
            scores = _scores(anchors.values[whole], self.rows.values)
            a, v = np.nonzero(scores >= needed[whole][:, None])
            found.append((whole[a], v, scores[a, v]))
        for k in np.flatnonzero(short):
            hits = np.zeros(len(self.rows.ids), np.int8)
            for c, i, j in zip(focus[k], start[k], stop[k], strict=True):
                hits[self.order[i:j, c]] += 1
            v = np.flatnonzero(hits == focus.shape[1])
            scores = _scores(anchors.values[open_[k]][None], self.rows.values[v])[0]
            v, scores = v[scores >= needed[open_[k]]], scores[scores >= needed[open_[k]]]
            found.append((np.full(len(v), open_[k]), v, scores))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


class Best:
    """The greatest scores found so far for each of many searches, equal ones by smaller id."""

    def __init__(self, searches: int, most: int, needed: np.ndarray | None = None) -> None:
        self.most = most
        self.needed = np.full(searches, _NONE) if needed is None else needed.copy()
        self.search = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        search, ids, scores = (
            np.concatenate(x) for x in ((self.search, search), (self.ids, ids), (self.scores, scores))
        )
        order = np.lexsort((ids, -scores, search))
        search, ids, scores = search[order], ids[order], scores[order]
        first = np.searchsorted(search, search)
        rank = np.arange(len(search)) - first
        last = rank == self.most - 1
        self.needed[search[last]] = np.maximum(self.needed[search[last]], scores[last])
        self.search, self.ids, self.scores = search[rank < self.most], ids[rank < self.most], scores[rank < self.most]


class PositiveSearch:
    """Finds each anchor's best other rows of its own label."""

    def __init__(self, anchors: Vectors, most: int) -> None:
        self.anchors, self.most, self.needed = anchors, most, None

    def start(self) -> Best:
        return Best(len(self.anchors.ids), self.most, self.needed)

    def look(self, bucket: Bucket, best: Best) -> None:
        for at in range(0, len(self.anchors.ids), TILE):
            tile = slice(at, at + TILE)
            a, v, scores = bucket.reach(self.anchors.take(tile), best.needed[tile])
            a += at
            own = (self.anchors.labels[a] == bucket.rows.labels[v]) & (self.anchors.ids[a] != bucket.rows.ids[v])
            best.add(a[own], bucket.rows.ids[v[own]], scores[own])


class NegativeSearch:
    """Finds, for each anchor and positive, the best rows of other labels in a window of scores."""

    def __init__(self, anchors: Vectors, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> None:
        self.anchors, self.anchor, self.high, self.most = anchors, anchor, high, most
        self.needed = low

    def start(self) -> Best:
        return Best(len(self.anchor), self.most, self.needed)

    def look(self, bucket: Bucket, best: Best) -> None:
        possible = np.flatnonzero(best.needed <= self.high)
        for at in range(0, len(possible), TILE):
            tile = possible[at : at + TILE]
            used, own = np.unique(self.anchor[tile], return_inverse=True)
            needed = np.full(len(used), np.iinfo(np.int64).max)
            np.minimum.at(needed, own, best.needed[tile])
            a, v, scores = bucket.reach(self.anchors.take(used), needed)
            other = self.anchors.labels[used[a]] != bucket.rows.labels[v]
            a, v, scores = a[other], v[other], scores[other]
            # pair each anchor's rows with all of its searches
            order = np.argsort(a, kind="stable")
            a, v, scores = a[order], v[order], scores[order]
            first, count = np.searchsorted(a, own), np.bincount(a, minlength=len(used))[own]
            row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
            search = np.repeat(tile, count)
            fits = (scores[row] >= best.needed[search]) & (scores[row] <= self.high[search])
            best.add(search[fits], bucket.rows.ids[v[row[fits]]], scores[row[fits]])


def _seeded(search):
    """Take the scores that the anchors themselves reach as those every task starts from."""
    best = search.start()
    for rows in _buckets(search.anchors):
        search.look(Bucket(rows), best)
    search.needed = best.needed
    return search


def _run(search, width: int):
    """Search all vectors of a task; returns ``search``, ``other`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search.start()
        for batch in batches:
            for rows in _buckets(_vectors(batch, width)):
                search.look(Bucket(rows), best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.search), pa.array(best.ids), pa.array(best.scores)], ["search", "other", "score"]
        )

    return run


def _top(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each search, over all tasks, with their ``rank``."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    table = df.toArrow()
    return [table[n].to_numpy() for n in names]


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id``, ``label`` and the vector in steps of ``1 / scale``, for rows complete in all three."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    complete = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))
    return rows.where(complete).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))).cast("long")).alias("vector"),
    )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256,
) -> DataFrame:
    """Find rows that are near an anchor but have another label.

    ``is_anchor`` is a condition on ``id``. An anchor's positives are the ``positives`` other rows
    of its label with the greatest scores, the inner products of the vectors in steps of
    ``1 / scale``. Its negatives for a positive are the ``negatives`` best rows of other labels
    whose scores are in ``window``, in percent of the positive's. Equal scores go by smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id or label, or a null, missing or infinite component take no part. Shorter
    vectors count as filled up with zeros. Of rows that repeat an id the least, by label and
    vector, counts. A window around a negative score is empty. Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows, id_col, label_col, vector_col, scale)
    least = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = F.desc("square")
    ordered = least.withColumn("square", square).repartitionByRange(longest, "id").sortWithinPartitions(longest)
    vectors = stage(ordered.drop("square"), "vectors")
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 1, 1)

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    anchors = vectors.where(is_anchor)
    count = anchors.count()
    if not count:
        return spark.createDataFrame([], schema)
    path, result = workspace(spark, "anchors"), workspace(spark, "negatives")
    anchors.repartition(ceil(count / BLOCK)).write.option("maxRecordsPerFile", BLOCK).parquet(path)
    for n, file in enumerate(sorted(spark.read.schema(vectors.schema).parquet(path).inputFiles())):
        block = _vectors(spark.read.schema(vectors.schema).parquet(file).toArrow().combine_chunks().to_batches()[0], width)
        _mine_block(vectors, block, width, positives, negatives, window).write.parquet(f"{result}/block={n}")
    return spark.read.schema(schema).parquet(f"{result}/block=*")


def _mine_block(vectors: DataFrame, anchors: Vectors, width: int, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    found = "search long, other long, score long"
    nearest = _seeded(PositiveSearch(anchors, positives))
    top = _top(vectors.mapInArrow(_run(nearest, width), found), positives)
    anchor, positive, score = _columns(top, "search", "other", "score")
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    hardest = _seeded(NegativeSearch(anchors, anchor, low, high, negatives))
    pairs = vectors.sparkSession.createDataFrame(
        pa.table({"pair": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": positive, "positive_score": score})
    )
    top = _top(vectors.mapInArrow(_run(hardest, width), found), negatives)
    return top.join(F.broadcast(pairs), top.search == pairs.pair).select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
