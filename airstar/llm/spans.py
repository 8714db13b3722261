"""Places of pattern matches in whole texts, with Spark's own functions.

A text is cut at a pattern's matches. The lengths of the parts and of the matches before a match
add up to its place, counted in code points. The sums run over exploded rows, so a text with very
many matches costs no more per match than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.staging import stage

#: Characters kept on either side of a match.
CONTEXT = 48


def find(
    docs: DataFrame, patterns: dict[str, str], id_col: str, text_col: str, *others: Column
) -> tuple[DataFrame, DataFrame]:
    """All leftmost, non-overlapping matches of each pattern.

    Returns the documents without texts (``row``, ``id`` and ``others``; one row per input row)
    and the matches: ``row``, ``kind`` (the pattern's name), ``start`` and ``end`` (exclusive),
    ``value``, and up to 48 characters ``before`` and ``after`` it that are in no other match of
    the pattern. A null text has no matches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def hits(kind: str, pattern: str) -> Column:
        parts = F.split(text, pattern, -1)
        cut = F.transform(
            parts,
            lambda p: F.struct(F.length(p).alias("gap"), F.left(p, F.lit(CONTEXT)).alias("head"), F.right(p, F.lit(CONTEXT)).alias("tail")),
        )
        zipped = F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
            cut.alias("part"),
            F.slice(cut, 2, F.greatest(F.size(cut) - 1, F.lit(1))).alias("next"),
        )
        return F.transform(
            F.filter(zipped, lambda z: z["value"].isNotNull()),
            lambda z, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("nth"),
                z["part"]["gap"].alias("gap"),
                z["value"].alias("value"),
                z["part"]["tail"].alias("before"),
                z["next"]["head"].alias("after"),
            ),
        )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *others, F.col(text_col).alias("text")
    )
    found = stage(rows.withColumn("hits", F.concat(*(hits(k, p) for k, p in patterns.items()))).drop("text"), "spans")
    matches = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return found.drop("hits"), placed.select("row", "kind", "start", "end", "value", "before", "after")


def by_document(docs: DataFrame, spans: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """One row per document with its array of ``spans``, sorted by start, then kind as in ``order``.

    ``spans`` has ``row`` and the fields of a span, ``kind``, ``start`` and ``end`` among them.
    """
    fields = [c for c in spans.columns if c not in ("row", "start")]
    place = F.array_position(F.array(*map(F.lit, order)), F.col("kind")).alias("place")
    gathered = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", place, *fields))).alias("spans"))
    kinds = dict(spans.dtypes)
    empty = "array<struct<start:%s,place:bigint,%s>>" % (kinds["start"], ",".join(f"{c}:{kinds[c]}" for c in fields))
    return docs.join(gathered, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(empty)).alias("spans")
    )


def listed(spans: Column) -> Column:
    """The spans as text, ``kind:start:end`` joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span, given in order, replaced by its kind in square brackets.

    A span that starts inside an earlier one is replaced with it.
    """
    state = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(acc: Column, span: Column) -> Column:
        fresh = span["start"] >= acc["at"]
        between = F.substring(text, acc["at"].cast("int") + 1, (span["start"] - acc["at"]).cast("int"))
        done = F.when(fresh, F.concat(acc["done"], between, F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(
            done.otherwise(acc["done"]).alias("done"), F.greatest(acc["at"], span["end"]).cast("long").alias("at")
        )

    rest = lambda acc: F.concat(acc["done"], F.substring(text, acc["at"].cast("int") + 1, F.length(text)))
    return F.aggregate(spans, state, step, rest)
