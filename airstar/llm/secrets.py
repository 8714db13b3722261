"""Secrets in texts, judged by who else has them.

Candidates are assigned passwords and tokens, cloud access keys, long hexadecimal strings and
long mixed tokens. Each candidate's value is hashed and counted over the whole corpus: by distinct
repositories and distinct owners. A value that several owners have is a widely copied example; a
value that stays with one owner looks live. Long mixed tokens, which alone say little, are only
reported when they look live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.llm.spans import by_document, find

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
}
_MIXED = {"mixed": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{24,}"}
KINDS = [*BASE_KINDS, *_MIXED]


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str | None = None,
    max_owners: int = 1,
) -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: ``id_col`` and ``spans``, an array in order of place whose
    elements have ``start`` and ``end`` (code points, end exclusive), ``kind``, ``owners`` and
    ``repositories`` (how many have the value) and ``live`` (at most ``max_owners`` owners have
    it). Without ``repository_col`` each document counts as a repository. Null owners count as
    one owner; a null or empty text has no spans.
    """
    repository = F.col(id_col if repository_col is None else repository_col).cast("string")
    others = F.col(owner_col).cast("string").alias("owner"), repository.alias("repository")
    found, matches = find(docs, BASE_KINDS | _MIXED, id_col, text_col, *others)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("value", _ASSIGN, 2)).otherwise(F.col("value"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    valid = F.when(F.col("kind") == "assign", F.length("secret") >= 12).when(F.col("kind") == "mixed", mixed).otherwise(True)
    candidates = (
        matches.withColumn("secret", value).where(valid).select("row", "kind", "start", "end", F.sha2("secret", 256).alias("hash"))
    )
    had = candidates.join(found.drop("id"), "row").select("hash", "owner", "repository").distinct()
    frequency = (
        had.groupBy("hash", "owner")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    )
    judged = candidates.join(frequency, "hash").withColumn("live", F.col("owners") <= max_owners)
    told = judged.where((F.col("kind") != "mixed") | F.col("live")).drop("hash")
    return by_document(found, told, id_col, KINDS)
