"""Near-duplicate classes by DartMinHash.

Each shingle of a text owns a region as wide as its weight. Darts thrown by a hash of the shingle
land in it at random heights, the same darts in every text that has the shingle. A text keeps, for
each of its signature's coordinates, the lowest dart; two texts agree in a coordinate with
probability equal to their weighted Jaccard similarity. Only darts below a height that depends on
the text's total weight are thrown, so long texts cost little more than reading them.

Bands of coordinates are hashed to keys. Texts that share a key are compared with its two hubs, the
members that share keys with the most texts, as an original does among its edited copies. A pair
counts as linked when its shingle sets really are similar enough. Classes are the connected
components of the links. A key whose texts are then still in several components gets further hubs,
one at a time, for as long as they bring new links. So the work grows with the size of a group, not
with its square.

An exact join finds the links that are then still missing. With the shingles of all texts in one
order, two similar texts share one of each other's first few. Frequent shingles come last, so few
texts share those; of them, only texts in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.graph import components
from airstar.llm.staging import stage
from airstar.llm.words import WORD_BREAK, mix, shingles, slices

COORDINATES, BANDS, BAND_WIDTH = 256, 64, 10
#: Texts signed at a time: each takes about two thousand darts, however short it is.
SIGNED = 500
#: Texts whose shingles are counted to tell which are frequent, and shingles taken as frequent at most.
#: Both only affect how many texts are compared: any order of the shingles gives the same links.
COUNTED, FREQUENT = 20_000, 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signatures(
    element: np.ndarray, row: np.ndarray, rows: int, weight: np.ndarray | None = None, size: int = COORDINATES
) -> np.ndarray:
    """DartMinHash signatures, one row of ``size`` 64-bit values per text.

    ``element`` holds hashed elements with their text's number in ``row`` and their ``weight``
    (default 1). Texts without elements get zeros.
    """
    weight = np.ones(len(element)) if weight is None else weight
    total = np.bincount(row, weight, rows)
    out = np.zeros((rows, size), np.uint64)
    height = (size * log(size) + 2 * size) / np.maximum(total, 1e-300)
    todo = total > 0
    while todo.any():
        # a region wider than 1 is thrown at strip by strip, so equal strips get equal darts
        own = np.flatnonzero(todo[row])
        strips = np.ceil(weight[own]).astype(np.int64)
        source = np.repeat(own, strips)
        strip = np.arange(len(source)) - np.repeat(np.cumsum(strips) - strips, strips)
        text, limit = row[source], height[row[source]]
        with np.errstate(over="ignore"):
            seed = mix(element[source] + strip.astype(np.uint64) * _GOLDEN)
        width = weight[source] - strip
        at = np.zeros(len(source))
        lowest = np.full(rows * size, np.inf)
        slots, darts, heights = [], [], []
        while len(seed):
            seed = mix(seed + _GOLDEN)
            at = at - np.log1p(-((seed >> np.uint64(11)) * 2.0**-53))
            below = at <= limit
            seed, at, text, limit, width = seed[below], at[below], text[below], limit[below], width[below]
            dart = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            hit = (dart >> np.uint64(40)) * 2.0**-24 < width
            slots.append(text[hit] * size + (dart[hit] & np.uint64(0xFFFFFF)).astype(np.int64) % size)
            darts.append(dart[hit])
            heights.append(at[hit])
        slot, dart, at = np.concatenate(slots), np.concatenate(darts), np.concatenate(heights)
        np.minimum.at(lowest, slot, at)
        best = lowest[slot] == at
        flat = out.reshape(-1)
        flat[slot[best]] = dart[best]
        todo &= np.isinf(lowest.reshape(rows, size)).any(axis=1)
        height[todo] *= 2  # a coordinate without a dart: throw again, up to twice the height
    return out


def band_keys(signature: np.ndarray, bands: int = BANDS, width: int = BAND_WIDTH) -> np.ndarray:
    """Hash ``bands`` fixed choices of ``width`` coordinates each."""
    chosen = np.random.default_rng(7).permuted(np.tile(np.arange(signature.shape[1]), (bands, 1)), axis=1)[:, :width]
    keys = np.zeros((len(signature), bands), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            keys = mix(keys * _GOLDEN + signature[:, chosen[:, k]])
        return mix(keys + np.arange(bands, dtype=np.uint64))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _first_rows(part: pa.RecordBatch) -> np.ndarray:
    """The first row of each distinct text of a batch."""
    return np.sort(np.unique(part["content"].to_numpy(zero_copy_only=False), return_index=True)[1])


def first_shingles(
    element: np.ndarray, row: np.ndarray, rows: int, threshold: float, frequent: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each text, and their number: two texts whose sets have a Jaccard
    similarity of ``threshold`` share one.

    The sorted ``frequent`` shingles come last, by how many ``times`` they were seen.
    """
    size = np.bincount(row, minlength=rows)
    at = np.minimum(np.searchsorted(frequent, element), max(0, len(frequent) - 1))
    seen = np.where(frequent[at] == element, times[at], 0) if len(frequent) else np.zeros(len(element), np.int64)
    order = np.lexsort((element, seen, row))
    count = np.where(size > 0, size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1, 0)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    return element[order[place < np.repeat(count, size)]], count


def _sketch(width: int, threshold: float, shared: Broadcast):
    """Band keys, number of shingles and first shingles of each distinct text of a batch; its copies there get none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            few = (batch.slice(at, SIGNED) for at in range(0, len(batch), SIGNED))
            for part in (part for rows in few for part in slices(rows, "text", 2 << 20)):
                first = _first_rows(part)
                element, row = shingles(part["text"].take(pa.array(first)), width)
                counts = np.zeros(len(part), np.int64)
                full = np.unique(row)
                row = np.searchsorted(full, row)
                keys = band_keys(signatures(element, row, len(full)))
                counts[first[full]] = keys.shape[1]
                size, leading = np.zeros((2, len(part)), np.int64)
                size[first[full]] = np.bincount(row, minlength=len(full))
                begin, leading[first[full]] = first_shingles(element, row, len(full), threshold, *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["content"], _lists(keys.ravel(), counts), pa.array(size), _lists(begin, leading)],
                    ["id", "content", "keys", "size", "first"],
                )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.take(pa.array(_first_rows(part)))
                element, row = shingles(part["text"], width)
                counts = np.bincount(row, minlength=len(part))
                yield pa.RecordBatch.from_arrays([part["content"], _lists(element, counts)], ["content", "shingles"])

    return run


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of ``content`` and ``other`` once, as ``a`` and ``b``."""
    return pairs.select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of ``threshold``."""
    side = lambda name: sets.select(F.col("content").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    similar = shared >= F.lit(threshold) * (F.size("a_set") + F.size("b_set") - shared)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")


def _link_rest(members: DataFrame, compared: DataFrame, sets: DataFrame, linked: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Extend the components ``linked`` by comparing ``members`` of a key that are in several.

    ``members`` has each ``key`` with the texts (``content``) that have not yet been compared with
    its whole group, and how many ``neighbours`` they have. Every round compares the one with the
    most neighbours with those in other components, and a key is done when that brings it no new
    link. Returns the components and all pairs ``compared``.
    """
    while True:
        left = _apart(members, linked)
        if left.isEmpty():
            return linked, compared
        hub = F.max(F.struct("neighbours", "content", "component")).alias("hub")
        hubs = left.groupBy("key").agg(hub).select(
            "key", F.col("hub.content").alias("other"), F.col("hub.component").alias("other_component")
        )
        hubs = stage(hubs, "hubs")
        pairs = _ordered(left.join(hubs, "key").where("component <> other_component"))
        pairs = stage(pairs.join(compared.hint("merge"), ["a", "b"], "left_anti"), "pairs")
        links = stage(_similar(pairs, sets, threshold), "similar")
        compared = compared.unionByName(pairs)
        if links.isEmpty():
            return linked, compared
        linked = _extended(linked, links)
        members = left.join(hubs.select("key", F.col("other").alias("content")), ["key", "content"], "left_anti")
        fresh = links.select(F.explode(F.array("a", "b")).alias("other")).distinct()
        members = members.join(hubs.join(fresh, "other").select("key"), "key", "left_semi").select("key", "content", "neighbours")


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """The ``members`` of each ``key`` whose texts are in several components, with their ``component``."""
    labelled = members.join(linked.hint("merge"), members.content == linked.node, "left").select(
        *members.columns, F.coalesce("component", "content").alias("component")
    )
    labelled = stage(labelled, "labelled")
    spread = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stage(labelled.join(spread.where("low <> high").select("key"), "key"), "unsettled")


def _extended(linked: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``links`` join from those of ``linked``."""
    return components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def _shared(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` several texts have, once each."""
    group = Window.partitionBy("key")
    spread = rows.select("*", F.min("content").over(group).alias("low"), F.max("content").over(group).alias("high"))
    return spread.where("low <> high").select(*rows.columns).distinct()


def _first_groups(sketched: DataFrame, linked: DataFrame) -> DataFrame:
    """The texts of each ``group`` that shares a first shingle and is in several components.

    Texts that share one first shingle often share many, so shingles of the same texts make one
    group. ``rest`` is the most that follows any of them in a text.
    """
    texts = sketched.where("size > 0").select("content", "size", "first").join(
        linked.hint("merge"), F.col("content") == F.col("node"), "left"
    )
    texts = texts.select("content", F.coalesce("component", "content").alias("component"), "size", "first")
    texts = texts.dropDuplicates(["content"])
    first = texts.select("content", "component", "size", F.posexplode("first").alias("place", "key"))
    same = Window.partitionBy("key")
    # groups whose hashes happen to be equal are compared as one, which only adds pairs
    groups = first.select(
        "content", "component", "size", (F.col("size") - F.col("place")).alias("rest"),
        F.min("component").over(same).alias("low"), F.max("component").over(same).alias("high"),
        F.bit_xor(F.xxhash64("content")).over(same).alias("group"),
    )
    return groups.where("low <> high").groupBy("group", "content", "component", "size").agg(F.max("rest").alias("rest"))


def _missing_pairs(sketched: DataFrame, compared: DataFrame, linked: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts in different components that can be similar and were not ``compared``.

    Similar texts share their first common shingle, and what follows it in the shorter rest is
    enough for the similarity.
    """
    left = stage(_first_groups(sketched, linked), "first")
    side = lambda name: left.select("group", *(F.col(c).alias(f"{name}_{c}") for c in ("content", "component", "size", "rest")))
    needed = (F.col("a_size") + F.col("b_size")) * F.lit(threshold / (1 + threshold)) - F.lit(1e-6)
    enough = F.least("a_rest", "b_rest") >= needed
    pairs = side("a").join(side("b"), "group").where((F.col("a_content") < F.col("b_content")) & enough)
    pairs = pairs.where("a_component <> b_component").select(F.col("a_content").alias("a"), F.col("b_content").alias("b"))
    return stage(pairs.distinct().join(compared.hint("merge"), ["a", "b"], "left_anti"), "missing")


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of some texts have, in ascending order, and how many have them."""
    some = docs.sample(min(1.0, COUNTED / max(1, docs.count())), 5).select(F.xxhash64("text").alias("content"), "text")
    sets = some.dropDuplicates(["content"]).mapInArrow(_sets(width), "content long, shingles array<long>")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    found = counted.where("n > 1").orderBy(F.desc("n")).limit(FREQUENT).toArrow()
    shingle, n = (found[name].to_numpy() for name in ("shingle", "n"))
    order = np.argsort(shingle.view(np.uint64))
    return shingle.view(np.uint64)[order], n[order]


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, width: int = 5,
    exhaustive: bool = True,
) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold``.

    Returns one row per input row: ``id_col``, ``class_id`` (the smallest id of its class),
    ``class_size`` and ``kept`` (true for that smallest id). Texts equal but for white space are
    in one class. A text of fewer words than ``width`` is one shingle; texts without words, null
    ones too, are each a class of their own. Ids are integers; rows that repeat an id stay or go
    together, and rows without one stay only if no row of their class has one.
    White-space-normalised texts are told apart by a 64-bit hash.

    No link is missed. Without ``exhaustive`` the exact join is left out: a text may then stay apart
    if it shares no key with those it resembles, or none of the key's hubs resembles it.
    """
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAK, " "))
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), words.alias("text")).select(
        "*",
        F.when(F.col("text") == "", F.xxhash64(F.lit("no words"), "id", F.monotonically_increasing_id()))
        .otherwise(F.xxhash64("text"))
        .alias("content"),
    )
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    frequent = docs.sparkSession.sparkContext.broadcast(
        _frequent(docs.select(words.alias("text")), width) if exhaustive else nothing
    )
    schema = "id long, content long, keys array<long>, size long, first array<long>"
    sketched = stage(keyed.select("id", "content", "text").mapInArrow(_sketch(width, threshold, frequent), schema), "sketched")
    members = stage(_shared(sketched.select("content", F.explode("keys").alias("key"))), "members")
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    neighbours = members.join(sizes, "key").groupBy("content").agg(F.sum("n").alias("neighbours"))
    order = Window.partitionBy("key").orderBy(F.desc("neighbours"), F.desc("content"))
    members = stage(members.join(neighbours.hint("merge"), "content"), "known")
    hubs = stage(members.withColumn("nth", F.row_number().over(order)).where("nth <= 2"), "hubs")
    hubs = hubs.select("key", F.col("content").alias("other"))
    pairs = stage(_ordered(members.join(hubs, "key").where("content <> other")), "pairs")

    def shingled(pairs: DataFrame) -> DataFrame:
        """The shingle sets of all texts in ``pairs``."""
        compared = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
        chosen = sketched.where("size > 0").join(compared, "content").groupBy("content").agg(F.min("id").alias("least"))
        texts = keyed.join(chosen.withColumnRenamed("content", "of"), F.expr("content = of AND id <=> least AND text <> ''"))
        sets = texts.select("content", "text").mapInArrow(_sets(width), "content long, shingles array<long>")
        return stage(sets.groupBy("content").agg(F.first("shingles").alias("shingles")), "shingled")

    sets = shingled(pairs)
    linked = components(_similar(pairs, sets, threshold))
    others = members.join(hubs.withColumnRenamed("other", "content"), ["key", "content"], "left_anti")
    linked, pairs = _link_rest(others.select("key", "content", "neighbours"), pairs, sets, linked, threshold)
    if exhaustive:
        missing = _missing_pairs(sketched, pairs, linked, threshold)
        if not missing.isEmpty():
            linked = _extended(linked, _similar(missing, shingled(missing), threshold))

    contents = sketched.groupBy("content").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    labelled = contents.join(linked, contents.content == linked.node, "left").select(
        "content", "least", "n", F.coalesce("component", "content").alias("component")
    )
    classes = labelled.groupBy("component").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    found = labelled.join(classes, "component").select("content", "class_id", "class_size")
    return sketched.select("id", "content").join(found.hint("merge"), "content").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept")
    )
