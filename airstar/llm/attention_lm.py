"""Scoring of texts by a causal self-attention model and by corpus word counts.

The model reads subword ids. One layer of masked self-attention and one feed-forward layer give a
vector for each position, from which the next id is predicted in two steps: its frequency class,
then its place in the class. Ids outside the classes share one place there and are told apart by
their counts in the corpus. All arithmetic is numpy's, on the cores that Spark gives its tasks.

Word and subword counts cover every training text, and so do the weights: they start from the
counts and are fitted in rounds. In each round every task fits them to its own share of the whole
texts, and the mean of what the tasks found is where the next round begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstar.llm.staging import stage
from airstar.llm.tokens import SubwordEncoder, encoder, ragged
from airstar.llm.words import Words, slices, words

#: Rounds of training, and subwords that the model learns from at least: a corpus of fewer is gone
#: through several times, at most once a round.
ROUNDS, LEARNED = 8, 4_000_000
#: Subwords for each task of a round. A task returns all weights, so it should have work for them.
TASK_SUBWORDS = 1_000_000
#: Weights that are averaged together.
CHUNK = 1 << 14
#: A word is frequent if it makes up at least one in so many of all tokens. There are at most that
#: many frequent words, so their counts can go to every task; the others' are joined.
FREQUENT = 1_000_000
#: Positions that attention spans, and how many of a window's last positions it scores. Windows
#: overlap by the difference, so all but a text's first tokens have at least that much context.
CONTEXT, STRIDE = 24, 18
CLASS, CLASSES, WIDTH = 64, 64, 32
#: Rows that are multiplied at a time.
BLOCK = 192
#: Bytes of text scored at a time: the arrays for a slice take about ten times as much.
SCORED_BYTES = 2 << 20
END = ""  # no word is empty


@dataclass
class AttentionModel:
    """Weights, and how subword ids map to classes and corpus frequencies."""

    weights: dict[str, np.ndarray]
    place: np.ndarray  # subword id -> class * CLASS + place; the last place stands for all rare ids
    rare_log: np.ndarray  # subword id -> natural log of its share among the rare ids, 0 if it has a place
    end: int  # the id after a text's last; the one after it stands before the first


def _first_weights(seed: int, frequency: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights; the biases make the model a unigram model of the places."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype("f4")
    share = ((frequency + 0.5) / (frequency + 0.5).sum()).reshape(CLASSES, CLASS)
    group = share.sum(axis=1)
    return {
        "embed": draw.standard_normal((CLASSES * CLASS + 1, WIDTH)).astype("f4") * 0.3,
        "position": draw.standard_normal((CONTEXT, WIDTH)).astype("f4") * 0.05,
        "project": normal(WIDTH, 3 * WIDTH),  # to queries, keys and values
        "inner": normal(WIDTH, 2 * WIDTH),
        "outer": normal(2 * WIDTH, WIDTH) * 0.3,
        # the last row is added whatever the input
        "classes": np.vstack([normal(WIDTH, CLASSES) * 0.1, np.log(group)]).astype("f4"),
        "members": np.concatenate(
            [normal(CLASSES, WIDTH, CLASS) * 0.1, np.log(share / group[:, None])[:, None]], axis=1
        ).astype("f4"),
    }


def _exp(logits: np.ndarray) -> np.ndarray:
    """The exponential, in place, kept within what 32 bits hold; far cheaper than taking out each
    row's greatest value, and equal to it for logits between -80 and 80."""
    return np.exp(np.clip(logits, -80, 80, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, as a product, which is faster for short rows."""
    return values @ np.ones(values.shape[-1], values.dtype)


def _times(rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """``rows @ matrix``, in blocks of rows: many small products are faster than a long one."""
    out = np.empty((len(rows), matrix.shape[1]), rows.dtype) if out is None else out
    full = len(rows) - len(rows) % BLOCK
    if full:
        block = lambda a: a[:full].reshape(-1, BLOCK, a.shape[1])
        np.matmul(block(rows), matrix, out=block(out))
    if full < len(rows):
        np.matmul(rows[full:], matrix, out=out[full:])
    return out


def _across(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``, in blocks of rows."""
    full = len(left) - len(left) % BLOCK
    block = lambda a: a[:full].reshape(-1, BLOCK, a.shape[1])
    total = left[full:].T @ right[full:]
    if full:
        total += (block(left).transpose(0, 2, 1) @ block(right)).sum(axis=0)
    return total


def _turned(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix.T)


def _attend(w: dict[str, np.ndarray], ids: np.ndarray, first: int = 0) -> dict[str, np.ndarray]:
    """All intermediate values for windows of places, shape (windows, positions); positions before
    ``first`` are context only."""
    number, length = ids.shape
    x = w["embed"].take(ids, axis=0)
    x += w["position"][:length]
    q, k, v = np.split(_times(x.reshape(-1, WIDTH), w["project"]).reshape(number, length, -1), 3, axis=2)
    attention = q[:, first:] @ k.transpose(0, 2, 1)
    attention *= np.float32(WIDTH**-0.5)
    _exp(attention)
    attention *= np.tri(length, dtype="f4")[first:]
    attention /= _row_sums(attention)[..., None]
    h = attention @ v
    h += x[:, first:]
    inner = _times(h.reshape(-1, WIDTH), w["inner"])
    np.maximum(inner, 0, out=inner)
    out = _times(inner, w["outer"]).reshape(h.shape)
    out += h
    return {"x": x, "q": q, "k": k, "v": v, "attention": attention, "h": h, "inner": inner, "out": out}


def _predict(w: dict[str, np.ndarray], z: np.ndarray, target: np.ndarray, grads: dict[str, np.ndarray] | None = None):
    """Natural log probability of each target place; with ``grads``, also the gradient of their
    mean loss in ``z``."""
    # By class, so that each class takes one product for all its targets; what follows is one step for all.
    order = np.argsort((target // CLASS).astype(np.uint8), kind="stable")  # of small integers: a radix sort
    sorted_target = target.take(order)
    group, member = sorted_target // CLASS, sorted_target % CLASS
    bounds = np.cumsum(np.bincount(group, minlength=CLASSES)).tolist()
    owns = [(c, slice(*own)) for c, own in enumerate(zip([0, *bounds], bounds)) if own[0] < own[1]]
    inputs = np.ones((len(z), z.shape[1] + 1), z.dtype)
    inputs[:, :-1] = z.take(order, axis=0)

    def step(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probabilities of the places ``at``; leaves the error in ``logits``."""
        place = np.arange(len(at)), at
        logs = logits[place]
        total = _row_sums(_exp(logits))
        if grads is not None:
            logits *= (1 / (total * len(at)))[:, None]
            logits[place] -= np.float32(1 / len(at))
        return logs - np.log(total)

    classes = _times(inputs, w["classes"])
    members = np.empty((len(z), CLASS), z.dtype)
    for c, own in owns:
        _times(inputs[own], w["members"][c], members[own])
    logs = np.empty(len(z), z.dtype)
    logs[order] = step(classes, group) + step(members, member)
    if grads is None:
        return logs
    grads["classes"] = _across(inputs, classes)
    sorted_back = _times(classes, _turned(w["classes"][:-1]))
    turned = np.ascontiguousarray(w["members"][:, :-1].transpose(0, 2, 1))
    for c, own in owns:
        grads["members"][c] = _across(inputs[own], members[own])
        sorted_back[own] += _times(members[own], turned[c])
    back = np.empty_like(z)
    back[order] = sorted_back
    return logs, back


def _gradients(w: dict[str, np.ndarray], ids: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over windows of training ids, and its gradient in every weight."""
    g = {name: np.zeros_like(value) for name, value in w.items()}
    s = _attend(w, ids)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    logs, out = _predict(w, flat(s["out"]), target.ravel(), g)
    g["outer"] = _across(s["inner"], out)
    inner = _times(out, _turned(w["outer"]))
    inner *= s["inner"] > 0
    g["inner"] = _across(flat(s["h"]), inner)
    out += _times(inner, _turned(w["inner"]))
    h, attention = out.reshape(s["h"].shape), s["attention"]
    scores = h @ s["v"].transpose(0, 2, 1)
    scores -= np.einsum("nij,nij->ni", scores, attention)[..., None]
    scores *= attention
    scores *= np.float32(WIDTH**-0.5)
    parts = np.empty((*ids.shape, 3 * WIDTH), h.dtype)
    for part, (left, right) in zip(
        np.split(parts, 3, axis=2),
        [(scores, s["k"]), (scores.transpose(0, 2, 1), s["q"]), (attention.transpose(0, 2, 1), h)],
        strict=True,
    ):
        np.matmul(left, right, out=part)
    g["project"] = _across(flat(s["x"]), flat(parts))
    x = _times(flat(parts), _turned(w["project"]))
    x += out
    g["position"][: ids.shape[1]] = x.reshape(h.shape).sum(axis=0)
    order = np.argsort(ids.ravel().astype(np.uint16), kind="stable")
    own = ids.ravel()[order]
    first = np.flatnonzero(np.diff(own, prepend=-1))
    g["embed"][own[first]] = np.add.reduceat(x.take(order, axis=0), first, axis=0)
    return -float(logs.mean()), g


def _windows(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stream of places as windows, and the place after each; the last window may overlap."""
    length = min(CONTEXT, len(place) - 1)
    start = np.minimum(np.arange(0, len(place) - 1, CONTEXT), len(place) - 1 - length)
    at = start[:, None] + np.arange(length)
    return place[at], np.minimum(place[at + 1], CLASSES * CLASS - 1)


def fit(w: dict[str, np.ndarray], streams: Iterable[np.ndarray], rate: float, seed: int = 5, batch: int = 128) -> int:
    """Fit the weights in place to streams of places by Adam; returns the number of windows."""
    mean, square = ({name: np.zeros_like(v) for name, v in w.items()} for _ in range(2))
    draw, step, seen = np.random.default_rng(seed), 0, 0
    for stream in streams:
        ids, target = _windows(stream)
        order = draw.permutation(len(ids))
        seen += len(ids)
        for at in range(0, len(ids), batch):
            own = order[at : at + batch]
            _, g = _gradients(w, ids[own], target[own])
            step += 1
            # the corrections for the first steps are single numbers, so they are taken out of the sums over weights
            spread = (1 - 0.99**step) ** 0.5
            now = rate * min(1, step / 20) * spread / (1 - 0.9**step)
            for name, value in w.items():
                change = g[name]
                mean[name] *= 0.9
                mean[name] += 0.1 * change
                change *= change
                change *= 0.01
                square[name] *= 0.99
                square[name] += change
                np.sqrt(square[name], out=change)
                change += 1e-8 * spread
                np.divide(mean[name], change, out=change)
                change *= now
                value -= change
    return seen


def _mean_weights(parts: pa.Table) -> pa.Table:
    """The mean of one chunk of weights over all tasks, by the windows that each has seen."""
    parts = parts.sort_by("task")
    values = np.stack([np.frombuffer(v, "f4") for v in parts["weights"].to_pylist()])
    mean = np.average(values, axis=0, weights=parts["seen"].to_numpy()).astype("f4")
    return pa.table({"chunk": parts["chunk"][:1], "weights": pa.array([mean.tobytes()], pa.binary())})


def fit_in_rounds(
    texts: DataFrame, w: dict[str, np.ndarray], place: np.ndarray, subwords: int, tokenizer_path: str
) -> dict[str, np.ndarray]:
    """Fit the weights to all of ``texts``, which have about so many ``subwords``.

    Texts are told apart by a hash and each is used equally often. The result depends on how the
    table is split into tasks, as their means do.
    """
    passes = next(p for p in (1, 2, 4, ROUNDS) if p == ROUNDS or p * subwords >= LEARNED)
    shares = ROUNDS // passes
    tasks = max(1, subwords // shares // TASK_SUBWORDS)
    spark = texts.sparkSession
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((w, place))
        rate = 0.01 * (1 - 0.9 * turn / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate, turn=turn) -> Iterator[pa.RecordBatch]:
            start, place = shared.value
            own = {name: value.copy() for name, value in start.items()}
            encode = encoder(tokenizer_path)
            parts = (part for batch in batches for part in slices(batch, "text") if len(part))
            seen = fit(own, (place[_text_ids(words(_lower(p["text"])), encode, len(place) - 2)[0]] for p in parts), rate, turn)
            if seen:
                flat = np.concatenate([value.ravel() for value in own.values()])
                chunks = [flat[at : at + CHUNK].tobytes() for at in range(0, len(flat), CHUNK)]
                same = lambda value: pa.array([value] * len(chunks), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(chunks)), pa.int64()), same(TaskContext.get().partitionId()), same(seen), pa.array(chunks, pa.binary())],
                    ["chunk", "task", "seen", "weights"],
                )

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == turn % shares).coalesce(tasks)
        fitted = share.mapInArrow(run, "chunk long, task long, seen long, weights binary")
        found = fitted.groupBy("chunk").applyInArrow(_mean_weights, "chunk long, weights binary").collect()
        if found:
            flat = np.frombuffer(b"".join(r.weights for r in sorted(found, key=lambda r: r.chunk)), "f4")
            ends = np.cumsum([value.size for value in w.values()])[:-1]
            w = {name: v.reshape(w[name].shape) for name, v in zip(w, np.split(flat, ends), strict=True)}
        shared.unpersist()
    return w


def _text_ids(found: Words, subwords: SubwordEncoder, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of every row, each between a start and an end id, and their number per row."""
    ids, counts = subwords.encode_distinct([f" {w}" for w in found.distinct.to_pylist()])
    inner = ragged(ids, (np.cumsum(counts) - counts)[found.index], counts[found.index])
    own = np.bincount(found.row, counts[found.index], found.rows).astype(np.int64)
    out = np.full(len(inner) + 2 * found.rows, end, np.int64)
    first = np.cumsum(own + 2) - own - 2
    out[first] = end + 1
    out[np.arange(len(inner)) + 2 * np.repeat(np.arange(found.rows), own) + 1] = inner
    return out, own + 2


def score_ids(model: AttentionModel, ids: np.ndarray, counts: np.ndarray, most: int = 1024) -> np.ndarray:
    """Log10 probability of each text, given its ids with their start and end.

    Every id but the start is scored once, in the first window that reaches it.
    """
    place = model.place[ids]
    begin = np.cumsum(counts) - counts
    steps = counts - 1  # predictions in each text
    number = 1 + np.maximum(0, -(-(steps - CONTEXT) // STRIDE))
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    total = np.zeros(len(counts))
    rare = np.bincount(np.repeat(np.arange(len(counts)), counts), model.rare_log[ids], len(counts))
    length = np.minimum(steps[text] - nth * STRIDE, CONTEXT)
    opening, later = np.flatnonzero(nth == 0), np.flatnonzero(nth)
    for windows, first in ((opening, 0), (later, CONTEXT - STRIDE)):
        windows = windows[np.argsort(-length[windows], kind="stable")]
        for at in np.split(windows, range(most, len(windows), most)) if len(windows) else []:
            span = np.arange(length[at[0]])
            where = (begin[text[at]] + nth[at] * STRIDE)[:, None] + span
            inside = span < length[at][:, None]
            out = _attend(model.weights, place[np.where(inside, where, begin[text[at]][:, None])], first)["out"]
            scored = inside[:, first:]
            logs = _predict(model.weights, out[scored], place[where[:, first:][scored] + 1])
            total += np.bincount(np.repeat(text[at], scored.sum(axis=1)), logs, len(counts))
    return (total + rare) / np.log(10)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 24 << 20):
            found = words(_lower(part["text"]))
            n = np.bincount(found.index, minlength=len(found.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([found.distinct, pa.array([END])]), pa.array(np.append(n, len(part)), pa.int64())],
                ["word", "n"],
            )


def train(texts: DataFrame, counts: DataFrame, tokenizer_path: str) -> AttentionModel:
    """Fit a model to all of ``texts``; ``counts`` holds their words."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = encoder(tokenizer_path)
        total = np.zeros(subwords.tokenizer.get_vocab_size(), np.int64)
        for batch in batches:
            ids, lengths = subwords.encode_distinct([f" {w}" for w in batch["word"].to_pylist()])
            np.add.at(total, ids, np.repeat(batch["n"].to_numpy(), lengths))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    size = encoder(tokenizer_path).tokenizer.get_vocab_size()
    corpus = np.zeros(size + 2, np.int64)
    of_ids = counts.where(F.col("word") != END).mapInArrow(count_ids, "id long, n long")
    for row in of_ids.groupBy("id").agg(F.sum("n").alias("n")).collect():  # at most one per id of the vocabulary
        corpus[row.id] = row.n
    corpus[size] = (counts.where(F.col("word") == END).first() or {"n": 0})["n"]

    places = CLASSES * CLASS
    order = np.argsort(-corpus[: size + 1], kind="stable")
    place = np.full(size + 2, places - 1)
    place[order[: places - 1]] = np.arange(places - 1)
    place[size] = min(place[size], places - 2)
    place[size + 1] = places
    rare = place[: size + 1] == places - 1
    rare_log = np.zeros(size + 2)
    rare_log[: size + 1][rare] = np.log((corpus[: size + 1][rare] + 1) / (corpus[: size + 1][rare] + 1).sum())
    frequency = np.bincount(place[:-1], corpus[:-1], places)

    weights = fit_in_rounds(texts, _first_weights(5, frequency), place, int(corpus.sum()), tokenizer_path)
    return AttentionModel(weights, place, rare_log, size)


def score_texts(
    docs: DataFrame, held_out: Column, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text; learn from those that are not ``held_out``.

    Letters A to Z count as lower case. A text's tokens are its words and one end. Returns, per
    input row: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and
    ``score`` (log10 probability of the text's subword ids by the attention model). A null text
    counts as empty and is its end alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    learned = rows.where(~F.col("held_out")).select("text")
    counts = stage(
        learned.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = (F.col("n") * FREQUENT >= tokens) | (F.col("word") == END)
    frequent = counts.where(often).toArrow()
    known = tuple(pa.concat_arrays(frequent[name].chunks or [pa.array([], frequent[name].type)]) for name in ("word", "n"))
    shared = docs.sparkSession.sparkContext.broadcast((known, train(learned, counts, tokenizer_path)))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, numbers), model = shared.value
        number = np.append(numbers.to_numpy(), 0)
        subwords = encoder(tokenizer_path)
        end = number[pc.index(frequent, END).as_py()]  # the last, 0, if there is none
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                found = words(_lower(part["text"]))
                at = pc.fill_null(pc.index_in(found.distinct, frequent), len(frequent)).to_numpy(zero_copy_only=False)
                n = number[at][found.index]
                per_row = lambda values: np.bincount(found.row, values, found.rows)
                rare = at[found.index] == len(frequent)
                key, repeats = np.unique(found.row[rare] * len(found.distinct) + found.index[rare], return_counts=True)
                size = max(1, len(found.distinct))
                offsets = np.searchsorted(key // size, np.arange(found.rows + 1)).astype(np.int32)
                ids, lengths = _text_ids(found, subwords, model.end)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        part["held_out"],
                        pa.array(found.counts() + 1, pa.int64()),
                        pa.array(per_row(n > 0).astype(np.int64) + (end > 0)),
                        pa.array(per_row(np.log10(n + 1.0)) + np.log10(end + 1.0)),
                        pa.array(score_ids(model, ids, lengths)),
                        pa.ListArray.from_arrays(pa.array(offsets), found.distinct.take(pa.array(key % size))),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(repeats.astype(np.int64))),
                    ],
                    ["id", "held_out", "n_tokens", "known", "logs", "score", "rare", "repeats"],
                )

    schema = (
        f"id {kind}, held_out boolean, n_tokens long, known long, logs double, score double, "
        "rare array<string>, repeats array<long>"
    )
    scored = stage(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "repeats")).alias("x")).select("row", "x.rare", "x.repeats")
    others = counts.where(~often)
    more = (
        rare.join(others.hint("merge"), rare.rare == others.word)
        .groupBy("row")
        .agg(F.sum("repeats").alias("more_known"), F.sum(F.col("repeats") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    space = F.log10(F.lit(float(tokens + distinct + 1)))
    return scored.drop("rare", "repeats").join(more.hint("merge"), "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * space).alias("base_score"),
        "score",
    )
