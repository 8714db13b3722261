"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the total by its weight. A source may be repeated only so many
times; what it can't supply is shared among the others by weight, again and again, until no source
is above its limit. Documents are then taken whole as often as their source's target asks for, and
once more for a seeded part of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.llm.words import WORD_BREAK

#: Groups that a source's documents are dealt into to find where the last, partial pass ends.
DEALS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn, over and over.

    ``sources`` has one row per source, so the one ordered window holds no documents.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target``: what each source gives when the total of all sizes is shared by weight.

    ``sources`` has a source's ``source_size`` and ``weight`` in each row. No target is above
    ``max_epochs`` times the source's size. The loop holds two sums at a time, and every pass but
    the last clamps at least one more source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        now = sources.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if now.n == clamped or not now.weight:
            break
        clamped, level = now.n, (total - now.given) / now.weight
    return sources.withColumn("target", F.least(cap, F.lit(float(level)) * F.col("weight")))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: float = 3,
    seed: int = 17,
) -> DataFrame:
    """Decide how much of each document the mix takes.

    Returns, per input row: ``id_col``, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``repeats`` (times the whole text is taken), ``part`` (first words of it taken once
    more) and ``taken`` (words in all). A source's taken words equal its target to the word: whole
    passes over the source, then documents in an order fixed by ``seed`` and the id until the
    target is met, where one document is taken in part. A null source is a source of its own;
    null and empty texts have size 0 and are never taken. Reruns agree; rows that repeat an id
    and size may change places, which changes no row.
    """
    sized = stage(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        ).withColumn("deal", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(DEALS))),
        "sized",
    )
    dealt = stage(sized.groupBy("source", "deal").agg(F.sum("size").alias("deal_size")), "dealt")
    sources = dealt.groupBy("source").agg(F.sum("deal_size").alias("source_size"))
    filled = stage(water_fill(stage(cycled_weights(sources, weights), "weighted"), max_epochs), "targets")

    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)) + 1e-9)
    rest = F.greatest(F.round(F.col("target") - passes * F.col("source_size")), F.lit(0)).cast("long")
    before = Window.partitionBy("source").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        dealt.withColumn("before", F.coalesce(F.sum("deal_size").over(before), F.lit(0)))
        .join(
            filled.select(F.col("source").alias("of"), "source_size", "target", passes.alias("passes"), rest.alias("rest")),
            F.col("source").eqNullSafe(F.col("of")),
        )
        .withColumn("left", F.col("rest") - F.col("before"))
        .select(F.col("of"), F.col("deal").alias("dealt"), "deal_size", "source_size", "target", "passes", "left")
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("deal") == F.col("dealt")))

    inside = F.col("left").between(1, F.col("deal_size") - 1)
    order = Window.partitionBy("source", "deal").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = placed.where(inside).withColumn(
        "more", F.greatest(F.least(F.col("left") - earlier, F.col("size")), F.lit(0))
    )
    clear = placed.where(~inside).withColumn("more", F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    whole = (F.col("more") == F.col("size")) & (F.col("size") > 0)
    return clear.unionByName(cut).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.when(F.col("size") == 0, 0).otherwise(F.col("passes") + whole.cast("int")).cast("int").alias("repeats"),
        F.when(whole, 0).otherwise(F.col("more")).alias("part"),
        (F.col("passes") * F.col("size") + F.col("more")).cast("long").alias("taken"),
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    skip = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), n.cast("string"), F.lit("}+"))
    return F.regexp_substr(text, skip)


def apply_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus with the columns of ``docs``: texts repeated and cut as ``mixed`` says.

    Documents that the mix doesn't take are left out. Ids must tell the rows apart.
    """
    times = F.array_repeat(F.lit(0).cast("long"), F.col("repeats"))
    cuts = F.concat(times, F.filter(F.array("part"), lambda n: n > 0))
    plan = mixed.where("repeats > 0 OR part > 0").select(F.col(id_col).alias("id"), cuts.alias("cuts"))
    whole = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("doc"))
    copies = whole.join(plan, "id").select("doc", F.explode("cuts").alias("cut"))
    text = F.when(F.col("cut") == 0, F.col("doc")[text_col]).otherwise(first_words(F.col("doc")[text_col], F.col("cut")))
    return copies.select(*(text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
