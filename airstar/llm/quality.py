"""Quality filtering by weak supervision.

Several rules look at each text and vote good, bad or abstain. None is trusted outright:
expectation-maximisation over all documents estimates how often each rule is right, and a text's
posterior probability of being good weighs the votes by those accuracies. The rules' votes form at
most 3^rules patterns, so the model is fitted to exact counts of patterns, however many documents
there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.llm.words import slices, window_hashes, words

GOOD, ABSTAIN, BAD = 1, 0, -1
MEASURES = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_distinct", "n_capitals", "n_marks"),
)


def _per_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, values, rows).astype(np.int64)


def _sum_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(np.int64)


def _repeated(key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which positions have a key that their row holds at least twice."""
    order = np.lexsort((key, row))
    k, r = key[order], row[order]
    same = np.zeros(len(k) + 1, bool)
    same[1:-1] = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    out = np.zeros(len(k), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    rows = len(texts)
    found = words(texts)
    lengths = pc.utf8_length(found.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    n_words = found.counts()

    key, start = window_hashes(found.index.astype(np.uint64) + np.uint64(1), found.row, 5)
    start = start[_repeated(key, found.row[start])]
    cover = np.zeros(len(found.row) + 6, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + 5, -1)
    covered = np.cumsum(cover)[: len(found.row)] > 0

    pair = found.row * (len(found.distinct) + 1) + found.index
    distinct = np.unique(pair) // (len(found.distinct) + 1)

    split = pc.split_pattern(texts, "\n")
    lines, line_row = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    coded = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)[full]
    line_row = line_row.astype(np.int64)[full]
    n_lines = np.bincount(line_row, minlength=rows)
    seen = np.unique(line_row * (len(lines) + 1) + coded) // (len(lines) + 1)
    return {
        "n_words": n_words,
        "word_chars": _per_row(lengths[found.index], found.row, rows),
        "n_symbols": _sum_matches(texts, r"[#*$%&|<>]"),
        "n_dup_lines": n_lines - np.bincount(seen, minlength=rows),
        "n_repeat_words": np.bincount(found.row[covered], minlength=rows),
        "n_lines": n_lines,
        "n_distinct": np.bincount(distinct, minlength=rows),
        "n_capitals": _sum_matches(texts, r"\p{Lu}"),
        "n_marks": _sum_matches(texts, r"[!?]"),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count what the rules look at in every whole text; a null text counts as empty.

    Returns ``id_col`` and the counts named in ``MEASURES``: words, their characters, symbols,
    repeats of an earlier line, words in five-word windows that the text holds twice or more,
    lines with a word, distinct words, capital letters, and exclamation and question marks.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _measure(pc.fill_null(part["text"], ""))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["id", *MEASURES]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _per(name: str, total: str) -> Column:
    return F.col(name) / F.greatest(F.col(total), F.lit(1))


def default_rules() -> dict[str, Column]:
    """Votes over the columns of ``measure``. Each rule abstains on texts it has no say on: most
    know one kind of bad text, and one knows plain prose."""
    symbols, capitals = _per("n_symbols", "n_words"), _per("n_capitals", "word_chars")
    marks, repeats = _per("n_marks", "n_words"), _per("n_repeat_words", "n_words")
    monotonous = (F.col("n_words") >= 50) & (_per("n_distinct", "n_words") < 0.2)
    bad = {
        "symbols": symbols > 0.3,
        "capitals": capitals > 0.5,
        "marks": marks > 0.3,
        "repeats": repeats > 0.2,
        "monotony": monotonous,
        "lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "word length": ~_per("word_chars", "n_words").between(2, 15),
    }
    prose = (symbols < 0.1) & (capitals < 0.3) & (marks < 0.1) & ~monotonous
    votes = {name: F.when(seen, BAD).otherwise(ABSTAIN) for name, seen in bad.items()}
    return votes | {"prose": F.when(prose, GOOD).otherwise(ABSTAIN)}


def fit(votes: np.ndarray, counts: np.ndarray, false_alarms: float = 0.01, rounds: int = 200) -> np.ndarray:
    """Posterior probability of good for each row of ``votes``, by expectation-maximisation.

    Each rule has, for good and for bad texts, its own odds of voting good, bad and abstaining;
    they and the share of good texts are estimated in turn with the posteriors. Texts can be bad
    in ways that only one rule knows, which no agreement between rules would show. So a rule is
    trusted to vote bad on at most ``false_alarms`` of the good texts, and the start takes such
    votes at their word.
    """
    posterior = np.where((votes == BAD).any(axis=1), 0.1, 0.95)
    cast = np.stack([votes == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    for _ in range(rounds):
        scores = []
        for good, weight in ((True, counts * posterior), (False, counts * (1 - posterior))):
            odds = np.einsum("p,prv->rv", weight, cast) + 0.1
            odds /= odds.sum(axis=1, keepdims=True)
            if good:
                bad = np.minimum(odds[:, :1], false_alarms)
                odds = np.hstack([bad, odds[:, 1:] * (1 - bad) / odds[:, 1:].sum(axis=1, keepdims=True)])
            scores.append(np.log(weight.sum() + 1) + np.einsum("prv,rv->p", cast, np.log(odds)))
        new = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
        if np.abs(new - posterior).max(initial=0) < 1e-9:
            break
        posterior = new
    return posterior


def score_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: dict[str, Column] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every document and decide whether it stays.

    Returns the columns of ``measure``, ``base_failed`` (under 10 words, or over 20% of the words
    in repeated windows), ``quality`` (posterior probability of good) and ``kept`` (not
    ``base_failed`` and ``quality`` of ``threshold`` or more). One output row per input row.
    """
    rules = default_rules() if rules is None else rules
    measured = stage(measure(docs, id_col, text_col), "measured")
    cast = [rule.cast("int").alias(f"vote {name}") for name, rule in rules.items()]
    names = [f"vote {name}" for name in rules]
    patterns = measured.select(*cast).groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    votes = np.array([[r[c] for c in names] for r in patterns], int).reshape(len(patterns), len(names))
    posterior = fit(votes, np.array([r["n"] for r in patterns], float))
    scored = docs.sparkSession.createDataFrame(
        [(*map(int, v), float(p)) for v, p in zip(votes, posterior, strict=True)],
        ", ".join([*(f"`{c}` int" for c in names), "quality double"]),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.select("*", *cast)
        .join(F.broadcast(scored), names)
        .drop(*names)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= threshold))
    )
