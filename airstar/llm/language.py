"""Language identification by cross-parsing.

Per language, a suffix automaton accepts every substring of a sample of labelled text. A text is
parsed against each automaton into phrases, each the longest match that starts where the previous
one ended. Text in the sample's language gives long matches, so few phrases. A language's cost is
``phrases * log2(sample length)``, the bits that naming the phrases' places in the sample takes;
the language with the fewest bits per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.words import slices

UNDETERMINED = "und"
#: Bounds of the training sample: texts per language, and characters taken from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 250
#: Symbols that one parse covers. Longer texts are parsed as several stretches, which adds at most
#: one phrase a stretch and lets stretches advance together.
STRETCH = 512

BREAK = 1  # any run of characters that are not letters
UNKNOWN = 0  # a letter that no sample has


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Automaton:
    """A suffix automaton whose transitions share one table, each state's shifted to free places.

    A state's transition by a symbol is at ``shift[state] + symbol`` if ``owner`` there is the state.
    """

    shift: np.ndarray
    owner: np.ndarray
    target: np.ndarray  # 0: none, as no transition leads to the start, state 0

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        place = self.shift.take(state) + symbol
        return np.where(self.owner.take(place) == state, self.target.take(place), 0)


@dataclass
class CrossParser:
    """One automaton per language over one shared alphabet."""

    languages: list[str]
    alphabet: list[int]  # code points of symbols 2, 3, ...
    automata: list[Automaton]
    lengths: list[int]


def _automaton(symbols: list[int], size: int) -> Automaton:
    """Suffix automaton of a sequence of symbols below ``size``."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at != -1:
            target = follow[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at != -1 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return _placed(follow, size)


def _placed(follow: list[dict[int, int]], size: int) -> Automaton:
    """Lay all states' transitions into one table, at most half full, the largest states first."""
    room = 1 << (2 * sum(map(len, follow))).bit_length()
    shift, owner, target = [0] * len(follow), [-1] * (room + size), [0] * (room + size)
    for state in sorted(range(len(follow)), key=lambda s: -len(follow[s])):
        at = state % room
        while any(owner[at + symbol] >= 0 for symbol in follow[state]):
            at = (5 * at + 1) % room  # comes past every place once
        shift[state] = at
        for symbol, following in follow[state].items():
            owner[at + symbol], target[at + symbol] = state, following
    return Automaton(*(np.array(v, np.int32) for v in (shift, owner, target)))


def _symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row and each symbol's text; runs of non-letters become one."""
    points = _code_points("".join(texts))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    symbols = table[points]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != BREAK) | (symbols[:-1] != BREAK) | (row[1:] != row[:-1])
    return symbols[keep], row[keep]


def _symbol_table(alphabet: list[int]) -> np.ndarray:
    """For every code point its symbol: a letter's, BREAK, or UNKNOWN."""
    letters = _letters()
    symbols = np.zeros(len(letters), np.int32)
    symbols[alphabet] = np.arange(2, len(alphabet) + 2)
    return np.where(letters == 0, BREAK, symbols[letters]).astype(np.int32)


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> CrossParser:
    """Build one automaton per label from a bounded sample of labelled texts.

    Each text offers one stretch of ``SAMPLE_CHARS`` characters from anywhere in it, and each label
    keeps ``SAMPLE_TEXTS`` different ones. Place and choice follow from hashes, so the sample is the
    same on every run and copies count once. Every letter of the sample is kept. Rows whose text or
    label is null are not used. Without any labelled text the parser knows no language.
    """
    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    places = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), places) + 1).cast("int")
    order = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    sample = (
        labelled.select("label", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .orderBy("label", "place")
        .collect()
    )
    languages = sorted({r.label for r in sample})
    letters = _letters()
    used = np.unique(letters[_code_points("".join(r.text for r in sample))])
    alphabet = used[used > 0].tolist()
    table = _symbol_table(alphabet)
    automata, lengths = [], []
    for language in languages:
        symbols, _ = _symbols([f"{r.text} " for r in sample if r.label == language], table)
        lengths.append(len(symbols))
        automata.append(_automaton(symbols.tolist(), len(alphabet) + 2))
    return CrossParser(languages, alphabet, automata, lengths)


def _phrases(lanes: np.ndarray, active: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Number of phrases in each lane; ``active[t]`` lanes are longer than t, the longest first."""
    state = np.zeros(lanes.shape[1], np.int32)
    phrases = np.zeros(lanes.shape[1], np.int64)
    begin = automaton.shift[0]
    start = np.where(automaton.owner[begin:] == 0, automaton.target[begin:], 0)
    for symbol, n in zip(lanes, active, strict=True):
        symbol, before = symbol[:n], state[:n]
        after = automaton.follow(before, symbol)
        broken = after == 0
        phrases[:n] += broken | (before == 0)
        state[:n] = np.where(broken, start.take(symbol), after)
    return phrases


def parse(texts: list[str], model: CrossParser, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits per text and language, and whether each text has a letter."""
    bits = np.zeros((len(texts), len(model.languages)))
    symbols, row = _symbols(texts, table)
    lettered = np.bincount(row[symbols != BREAK], minlength=len(texts)) > 0
    if not len(symbols):
        return bits, lettered
    first = np.searchsorted(row, np.arange(len(texts)))
    stretch = row * (1 << 32) + (np.arange(len(row)) - first[row]) // STRETCH
    begin = np.flatnonzero(np.diff(stretch, prepend=-1))
    length = np.diff(begin, append=len(row))
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    steps = np.arange(length[0])
    lanes = symbols[np.minimum(begin + steps[:, None], len(symbols) - 1)]
    active = np.searchsorted(-length, -steps, side="left")
    for k, automaton in enumerate(model.automata):
        phrases = _phrases(lanes, active, automaton)
        bits[:, k] = np.bincount(row[begin], phrases, len(texts)) * np.log2(model.lengths[k] + 1)
    return bits, lettered


def predict(docs: DataFrame, model: CrossParser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict each text's language from the whole text alone.

    Returns ``id_col``, ``lang_pred`` and ``score``: the predicted language's share of the
    likelihood 2^-bits over all languages, so 1 is certain and 1 over their number a guess. A
    null text and a text without letters give ``und`` and 0. Ties go to the first language in
    alphabetical order. Every input row gives one output row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = _symbol_table(known.alphabet)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                texts = pc.fill_null(part["text"], "").to_pylist()
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if known.languages:
                    bits, lettered = parse(texts, known, table)
                    best = bits.argmin(axis=1)
                    least = bits.min(axis=1, keepdims=True)
                    share = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
                    names = [known.languages[b] if x else UNDETERMINED for b, x in zip(best, lettered, strict=True)]
                    scores = np.where(lettered, share, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def identify_languages(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang"
) -> DataFrame:
    """Learn from the labelled rows that are not ``held_out`` and predict every row."""
    return predict(docs, train(docs.where(~held_out), text_col, label_col), id_col, text_col)
