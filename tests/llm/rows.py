"""Small made-up documents with the odd cases that every corpus operator must take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, id long, row string, content string, size string"
PROSE = [f"the {a} of {b} was seen by the river and it is said that {b} {c} came" for a, b, c in zip(
    ("house", "garden", "letter", "winter", "bridge"), ("stone", "paper", "summer", "copper", "barley"),
    ("slowly", "later", "twice", "early", "again"), strict=True)]


def documents(spark, texts, sources=None, langs=None):
    """One document per text, with ids from 0 and columns whose names operators also use."""
    sources = sources or ["a"] * len(texts)
    langs = langs or [None] * len(texts)
    rows = [(k, t, g, s, 7, "x", "y", "z") for k, (t, s, g) in enumerate(zip(texts, sources, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, tied, repeated, non-Latin and very long texts.
ODD = [None, "", " \n\t", *PROSE, PROSE[0], PROSE[0].replace(" ", "\n"), "42", " ", "日本語 テキスト", "é \U0001f600 x", "word " * 30_000]
