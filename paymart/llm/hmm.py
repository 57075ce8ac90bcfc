"""Text likelihoods from a hidden Markov language model.

Hidden states emit word classes, of which there is a fixed number; a class emits its words by
their counts in the corpus.  So the states' tables stay small however many words there are, and a
text's probability is exact: the forward recursion over its classes times each word's share
of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.scratch import Scratch
from paymart.llm.text import blocks, word_hashes

#: Word classes, by hash; the end of a text has one more to itself.
CLASSES = 1 << 14
#: Frequent words whose counts every task holds; others are joined.
HEAD_WORDS = 200_000
#: Tokens of a text that are followed one after the other; longer texts advance in several such stretches at once.
STRETCH = 96
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among word hashes


def _classes(words: np.ndarray) -> np.ndarray:
    return np.where(words == _END, CLASSES, (words % np.uint64(CLASSES)).astype(np.int64))


def _tokens(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive rows, an end after each text's words, and the texts' offsets."""
    for rows, offsets, data in blocks(texts):
        words, first = word_hashes(data, offsets)
        yield rows, np.insert(words, first[1:], _END), first + np.arange(len(first))


class _Steps:
    """Stretches of texts side by side: the tokens at one step of all stretches stand together.

    Longer stretches come first, so those still running are the first rows of the step before.
    """

    def __init__(self, offsets: np.ndarray):
        parts = -(-np.diff(offsets) // STRETCH)
        text = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = offsets[text] + part * STRETCH
        size = np.minimum(offsets[text + 1] - begin, STRETCH)
        order = np.argsort(-size, kind="stable")
        self.text, self.part, begin = text[order], part[order], begin[order]
        running = np.searchsorted(-size[order], -np.arange(size.max()) - 1, side="right")
        self.tokens = np.concatenate([begin[:n] + step for step, n in enumerate(running)])
        ends = np.cumsum(running)
        self.slices = [slice(end - n, end) for n, end in zip(running, ends, strict=True)]
        #: For each step but the first, the same stretches a step earlier.
        self.earlier = [slice(s.start, s.start + n) for s, n in zip(self.slices, running[1:])]


@dataclass(frozen=True)
class States:
    """First-state, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state

    @classmethod
    def random(cls, states: int, seed: int = 7) -> States:
        source = np.random.default_rng(seed)
        emit = source.gamma(0.5, size=(CLASSES + 1, states)) + 0.05
        return cls(np.full(states, 1 / states), np.full((states, states), 0.04 / states) + 0.96 * np.eye(states), emit / emit.sum(axis=0))

    def likelihood(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each text's classes, by the scaled forward recursion.

        Later stretches of a text start from every state at once, which gives the matrix that takes
        the probabilities before the stretch to those after it.
        """
        steps, states = _Steps(offsets), len(self.start)
        first = steps.part == 0
        now = np.where(first[:, None, None], self.start, self.move)
        logs = np.zeros(len(first))
        for step, own in enumerate(steps.slices):
            n = own.stop - own.start
            if step:
                now[:n] = (now[:n].reshape(-1, states) @ self.move).reshape(n, states, states)
            now[:n] *= self.emit[classes[steps.tokens[own]]][:, None, :]
            total = now[:n].sum(axis=(1, 2))
            now[:n] /= total[:, None, None]
            logs[:n] += np.log10(total)
        order = np.lexsort((steps.text, steps.part))
        ends = np.searchsorted(steps.part[order], np.arange(steps.part.max() + 2))
        ahead, out = np.full((len(offsets) - 1, states), 1 / states), np.zeros(len(offsets) - 1)
        for a, b in zip(ends, ends[1:]):
            own = order[a:b]
            text = steps.text[own]
            after = np.einsum("ti,tij->tj", ahead[text], now[own])
            total = after.sum(axis=1)
            ahead[text] = after / total[:, None]
            out[text] += np.log10(total) + logs[own]
        return out

    def counts(self, classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, moves and emissions; each stretch counts as a text of its own."""
        steps = _Steps(offsets)
        classes = classes[steps.tokens]
        emit = self.emit[classes]
        ahead, behind, moves = emit.copy(), np.ones_like(emit), np.zeros_like(self.move)
        scale = np.empty((len(classes), 1))
        for step, own in enumerate(steps.slices):
            now = ahead[own]
            now *= ahead[steps.earlier[step - 1]] @ self.move if step else self.start
            scale[own] = now.sum(axis=1, keepdims=True)
            now /= scale[own]
        emit /= scale
        for own, before in zip(reversed(steps.slices[1:]), reversed(steps.earlier)):
            later = emit[own] * behind[own]
            moves += ahead[before].T @ later
            behind[before] = later @ self.move.T
        ahead *= behind
        emitted = np.stack([np.bincount(classes, ahead[:, k], CLASSES + 1) for k in range(ahead.shape[1])], 1)
        return ahead[steps.slices[0]].sum(axis=0), moves * self.move, emitted

    @classmethod
    def of(cls, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> States:
        """The states that expected counts give, smoothed towards what all states emit."""
        overall = (emitted.sum(axis=1) + 0.5) / (emitted.sum() + 0.5 * len(emitted))
        emitted = emitted + 200 * overall[:, None]
        return cls((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def _train(texts: DataFrame, states: int, passes: int) -> States:
    """Baum-Welch over all texts; each task sums its expected counts, and Spark adds them up."""
    model = States.random(states)
    for _ in range(passes):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + CLASSES + 1, states))
            for batch in batches:
                for _, words, offsets in _tokens(batch.column(0)):
                    total += np.concatenate([np.atleast_2d(part) for part in shared.value.counts(_classes(words), offsets)])
            row, state = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(row * states + state), pa.array(total[row, state])], names=["place", "count"])

        # One row per state and class: a fixed number.
        summed = texts.mapInArrow(run, "place long, count double").groupBy("place").agg(F.sum("count").alias("count")).toPandas()
        total = np.zeros((1 + states + CLASSES + 1) * states)
        total[summed["place"]] = summed["count"]
        total = total.reshape(-1, states)
        model = States.of(total[0], total[1:1 + states], total[1 + states:])
        shared.unpersist()
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words for _, words, _ in _tokens(batch.column(0))]
        words, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])


def score(docs: DataFrame, learn: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
          states: int = 6, passes: int = 4) -> DataFrame:
    """The log10 probability of every text of `docs`, learning from the texts of `learn`.

    Words are runs of non-space bytes with A-Z lower-cased; each text ends with an end token,
    and null is empty.  Returns id_col, n_tokens, n_known (tokens seen in `learn`),
    train_tokens, base_score (single words with add-one smoothing) and score.  With nothing
    to learn from, all words are unseen ones and scores are still defined.
    """
    learn = learn.select(text_col)
    counts = scratch.write(learn.mapInArrow(_count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    group = F.when(F.col("word") == int(_END.astype(np.int64)), CLASSES).otherwise((F.conv(F.hex("word"), 16, 10).cast("decimal(20,0)") % CLASSES).cast("int"))
    mass = np.ones(CLASSES + 1)  # one more than each class's count and distinct words, for unseen words
    sums = counts.groupBy(group.alias("class")).agg((F.sum("count") + F.count("*")).alias("mass")).toPandas()
    mass[sums["class"].astype(int)] += sums["mass"]
    # Words by the rounded logarithm of their counts: a few thousand rows at most.
    size = F.round(F.log("count"), 2)
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).toPandas().sort_values("size", ascending=False)
    often = sizes["size"][sizes["n"].cumsum() <= HEAD_WORDS]
    head = counts.where(size >= float(often.min()) if len(often) else F.lit(False)).toPandas().sort_values("word")
    shared = scratch.spark.sparkContext.broadcast(
        (_train(learn, states, passes), np.log10(mass), head["word"].to_numpy(np.int64), head["count"].to_numpy(np.int64)))
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, mass, frequent, seen = shared.value
        for batch in batches:
            for rows, words, offsets in _tokens(batch.column(1)):
                classes = _classes(words)
                hidden = model.likelihood(classes, offsets) - np.add.reduceat(mass[classes], offsets[:-1])
                words = words.view(np.int64)
                at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
                known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
                logs = np.zeros(len(words))
                logs[known] = np.log10(seen[at[known]] + 1)
                sums = [np.add.reduceat(x, offsets[:-1]) for x in (logs, known.astype(np.int64))]
                rest = np.concatenate([[0], np.cumsum(~known)])[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, rows.stop - rows.start), pa.array(np.diff(offsets)), pa.array(hidden), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(words[~known]))],
                    names=[id_col, "n_tokens", "hidden", "logs", "known", "rare"])

    parts = scratch.write(docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, hidden double, logs double, known long, rare array<long>"), "parts")
    rare = parts.select(id_col, F.explode("rare").alias("word")).join(counts, "word").groupBy(id_col).agg(
        F.sum(F.log10(F.col("count") + 1)).alias("more_logs"), F.count("*").alias("more_known"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return parts.drop("rare").join(rare, id_col, "left").select(
        id_col, "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("hidden") + logs).alias("score"))
