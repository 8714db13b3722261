"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form. Words of
the same documents can reveal one as surely as the thing itself. How much a word tells is estimated
over the corpus: the information it gives about an entity (pointwise mutual information) as a share
of all there is to know about that entity. Words above a threshold are reported too, wherever they
stand, to be generalised or removed with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.spans import by_document, find, replace_spans
from airstar.llm.staging import stage

_LOCAL = "A-Za-z0-9._%+-"
#: The guards in front only skip starts inside a run that has already failed as a whole, which
#: keeps the search linear; a match may also begin where the last one ended.
BASE_KINDS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: So many disclosing words are sent to every task; more are joined.
SENT_WORDS = 100_000
KINDS = [*BASE_KINDS, TERM]
#: A word, or an e-mail address, whose letters are not words.
_WORD = rf"(?<![{_LOCAL}])[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++|\p{{L}}++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    back = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    value = F.transform(back, lambda d, i: F.when(i % 2 == 1, F.get(doubled, d)).otherwise(d))
    return F.aggregate(value, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    size = F.length(digits)
    return (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"))
        .when(F.col("kind") == "card", F.when(size.between(16, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", size.between(8, 15))
        .otherwise(True)
    )


def _placed_words(texts: DataFrame) -> DataFrame:
    """Every word of each ``row``'s ``content`` in lower case, with its ``start`` and ``end``."""
    gaps = F.transform(F.split("content", _WORD, -1), F.length)
    parts = F.arrays_zip(F.regexp_extract_all("content", F.lit(_WORD), 0).alias("value"), gaps.alias("gap"))
    words = texts.select("row", F.posexplode(parts).alias("nth", "w")).select("row", "nth", "w.*").where("value IS NOT NULL")
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row").orderBy("nth"))
    placed = words.withColumn("end", end).where(~F.contains("value", F.lit("@")))
    return placed.select("row", F.lower("value").alias("word"), (F.col("end") - F.length("value")).alias("start"), "end")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, min_documents: int = 2
) -> DataFrame:
    """Find personal data in every whole text, and the words near it that disclose it.

    Returns one row per input row: ``id_col`` and ``spans``, an array in order of place whose
    elements have ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``disclosure``
    (1 for an entity itself). A word is reported as ``term`` wherever it stands, also in texts
    without an entity, if it shares ``min_documents`` documents with an entity and gives
    ``threshold`` of the information that identifies it. A null or empty text has no spans.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).alias("content")
    found, matches = find(docs, BASE_KINDS, id_col, text_col, content)
    entities = stage(matches.where(_valid()), "entities")
    held = entities.select("row", F.xxhash64("kind", "value").alias("entity")).distinct()
    n_entity = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= min_documents)

    # all counts are of documents, so a word's repeats in one text don't matter
    plain = F.filter(F.regexp_extract_all("content", F.lit(_WORD), 0), lambda w: ~F.contains(w, F.lit("@")))
    distinct = F.explode(F.array_distinct(F.transform(plain, F.lower))).alias("word")
    words = found.select("row", distinct)
    everywhere = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    n_docs = F.lit(float(max(2, found.count())))
    repeated = held.join(n_entity, "entity").select("row", "entity")
    together = found.join(repeated.hint("merge"), "row").select("entity", distinct).groupBy("entity", "word")
    shared = together.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    # information of the word about the entity, log(n * docs / (n_word * n_entity)), over log(docs / n_entity)
    disclosure = 1 + F.log(F.col("n") / F.greatest("n_word", "n")) / F.log(F.greatest(n_docs / F.col("n_entity"), F.lit(1.01)))
    telling = stage(
        shared.join(everywhere, "word")
        .join(n_entity, "entity")
        .select("word", disclosure.alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
        .groupBy("word")
        .agg(F.max("disclosure").alias("disclosure")),
        "telling",
    )
    telling = F.broadcast(telling) if telling.count() <= SENT_WORDS else telling.hint("merge")
    told = words.join(telling, "word").select("row").distinct()
    terms = _placed_words(found.join(told.hint("merge"), "row").select("row", "content")).join(telling, "word")
    spans = entities.select("row", "start", "end", "kind", F.lit(1.0).alias("disclosure")).unionByName(
        terms.select("row", "start", "end", F.lit(TERM).alias("kind"), "disclosure")
    )
    return by_document(found, spans, id_col, KINDS)


def sanitise(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` replaced by its kind, such as ``[EMAIL]``.

    Ids must be unique; a null text stays null.
    """
    spans = found.where(F.size("spans") > 0).select(F.col(id_col).alias("_id"), F.col("spans").alias("_spans"))
    text = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(replace_spans(F.col(text_col), F.col("_spans")))
    return docs.join(spans, F.col(id_col) == F.col("_id"), "left").withColumn(text_col, text).select(*docs.columns)
