"""The language of texts, by a recurrent network that reads their bytes in both directions.

Two gated recurrent networks, one from each end, read a run of letters; at every byte, their
states together give a probability for each language.  A document's probabilities are the
mean over all its letter bytes.  Case, digits and punctuation are ignored.  As the network
starts afresh with every run, each distinct run of a block of texts is read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm import text
from paymart.llm.scratch import Scratch

UNKNOWN = "und"
#: Longer runs of letters, as in languages without spaces, are read in pieces of this many bytes.
RUN_BYTES = 24
#: Runs read together: few enough for their states to stay in the processor's cache.
TOGETHER = 1024

_APART = np.ones(256, bool)
_APART[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """A gated recurrent network over bytes.  Weights: of each byte, of the state, and a bias."""

    def __init__(self, units: int, source: np.random.Generator):
        self.units = units
        self.weights = {"byte": source.normal(0, 0.3, (256, 3 * units)).astype("f4"),
                        "state": source.normal(0, units ** -0.5, (units, 3 * units)).astype("f4")}

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each column of bytes, as (columns, rows, units)."""
        u = self.units
        state = np.zeros((len(data), u), "f4")
        states = np.empty((data.shape[1], len(data), u), "f4")
        for t in range(data.shape[1]):
            given, kept = self.weights["byte"][data[:, t]], state @ self.weights["state"]
            gates = _sigmoid(given[:, :2 * u] + kept[:, :2 * u])
            new = np.tanh(given[:, 2 * u:] + gates[:, :u] * kept[:, 2 * u:])
            if trace is not None:
                trace.append((state, kept[:, 2 * u:], gates, new))
            state = state + gates[:, u:] * (new - state)
            states[t] = state
        return states

    def learn(self, data: np.ndarray, trace: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights from those of all states, back through time."""
        u = self.units
        back = np.zeros_like(slopes[0])
        inputs = np.empty((len(trace), len(data), 3 * u), "f4")
        of_state = np.zeros_like(self.weights["state"])
        for t in range(len(trace) - 1, -1, -1):
            state, kept, gates, new = trace[t]
            reset, update = gates[:, :u], gates[:, u:]
            back = back + slopes[t]
            of_new = back * update * (1 - new * new)
            inputs[t] = np.concatenate([of_new * kept * reset * (1 - reset), back * (new - state) * update * (1 - update), of_new], axis=1)
            through = np.concatenate([inputs[t][:, :2 * u], of_new * reset], axis=1)
            of_state += state.T @ through
            back = back * (1 - update) + through @ self.weights["state"].T
        of_byte = np.zeros_like(self.weights["byte"])
        found = data.T.ravel()
        order = np.argsort(found, kind="stable")
        values, first = np.unique(found[order], return_index=True)
        of_byte[values] = np.add.reduceat(inputs.reshape(-1, 3 * u)[order], first)
        return {"byte": of_byte, "state": of_state}


@dataclass
class LanguageModel:
    """Readers from both ends, and the weights from their states to the languages."""

    languages: list[str]
    forward: Reader
    backward: Reader
    out: np.ndarray

    def _states(self, data: np.ndarray, traces: tuple[list, list] | tuple[None, None] = (None, None)) -> np.ndarray:
        """Both readers' states at each byte, and a one for the bias."""
        ahead = self.forward.read(data, traces[0])
        behind = self.backward.read(data[:, ::-1], traces[1])[::-1]
        return np.concatenate([ahead, behind, np.ones((*ahead.shape[:2], 1), "f4")], axis=2)

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def label(self, data: np.ndarray) -> np.ndarray:
        """The probability of each language at each byte, as (columns, rows, languages)."""
        return self._label(self._states(data))

    def gradients(self, data: np.ndarray, languages: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """All weights with their gradients of the mean log loss over all bytes."""
        traces: tuple[list, list] = ([], [])
        states = self._states(data, traces)
        slopes = self._label(states)
        slopes[:, np.arange(len(data)), languages] -= 1
        slopes /= data.size
        units = self.forward.units
        of_states = slopes @ self.out.T
        ahead = self.forward.learn(data, traces[0], of_states[:, :, :units])
        behind = self.backward.learn(data[:, ::-1], traces[1], of_states[::-1, :, units:2 * units])
        return [(self.out, np.einsum("tns,tnl->sl", states, slopes, optimize=True)),
                *[(self.forward.weights[k], ahead[k]) for k in ahead], *[(self.backward.weights[k], behind[k]) for k in behind]]


def _runs(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: rows, lower-case bytes, start and end of each run of letters, first run of each text."""
    for rows, offsets, data in text.blocks(texts, 1 << 20):
        data = text.lower(data)
        starts, ends, first = text.words(data, offsets, apart=_APART)
        pieces = -(-(ends - starts) // RUN_BYTES)
        before = np.concatenate([[0], np.cumsum(pieces)])
        within = np.arange(before[-1]) - np.repeat(before[:-1], pieces)
        starts = np.repeat(starts, pieces) + within * RUN_BYTES
        yield rows, data, starts, np.minimum(starts + RUN_BYTES, np.repeat(ends, pieces)), before[first]


def fit(sample: dict[str, list[bytes]], units: int = 16, steps: int = 1500, batch: int = 256) -> LanguageModel:
    """Train on runs of letters of at most RUN_BYTES bytes, given for each language.

    Every language has the same weight, however many runs it has.
    """
    source = np.random.default_rng(5)
    names = sorted(sample)
    model = LanguageModel(names, Reader(units, source), Reader(units, source), np.zeros((2 * units + 1, len(names)), "f4"))
    most = max(map(len, sample.values()), default=0)
    runs, languages = [], []
    for number, name in enumerate(names):
        own = sample[name]
        runs += [own[i] for i in source.permutation(np.arange(most) % len(own))]
        languages += [number] * most
    languages, lengths = np.array(languages), np.array([len(r) for r in runs])
    moments: list[np.ndarray] = []
    step = 0
    while runs and step < steps:
        order = source.permutation(len(runs))
        order = order[np.argsort(lengths[order], kind="stable")]  # runs of equal length are read together
        edges = np.flatnonzero(np.diff(lengths[order])) + 1
        groups = [g[i:i + batch] for g in np.split(order, edges) for i in range(0, len(g), batch)]
        for g in source.permutation(len(groups))[:steps - step]:
            chosen = groups[g]
            data = np.frombuffer(b"".join([runs[i] for i in chosen]), np.uint8).reshape(len(chosen), -1)
            found = model.gradients(data, languages[chosen])
            moments = moments or [np.zeros((2, *w.shape), "f4") for w, _ in found]
            step += 1
            rate = 0.01 * max(0.05, 1 - step / steps)
            for (weights, slope), moment in zip(found, moments):  # Adam
                moment[0] += 0.1 * (slope - moment[0])
                moment[1] += 0.01 * (slope * slope - moment[1])
                weights -= rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _pooled(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each run, the sum of its bytes' probabilities; equal runs are read once."""
    _, example, same = np.unique(text.span_hash(text.running(data), starts, ends), return_index=True, return_inverse=True)
    begins, lengths = starts[example], (ends - starts)[example]
    sums = np.zeros((len(example), len(model.languages)))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for i in range(0, len(group), TOGETHER):
            own = group[i:i + TOGETHER]
            sums[own] = model.label(data[begins[own][:, None] + np.arange(lengths[own[0]])]).sum(axis=0)
    return sums[same]


def _sample(docs: DataFrame, lang_col: str, fit_docs: int, fit_runs: int, most_languages: int) -> dict[str, list[bytes]]:
    """About fit_docs documents of each language, and about fit_runs runs of letters of each."""
    sizes = docs.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).limit(most_languages).collect()
    if not sizes:
        return {}
    size = F.create_map(*[F.lit(v) for row in sizes for v in row])[F.col(lang_col)]
    chosen = docs.withColumn("size", size).where(F.pmod(F.xxhash64("id"), "size") < fit_docs).select(lang_col, "id", "text")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts, ends, first in _runs(batch.column("text")):
                marks = text.mix(np.arange(len(starts), dtype=np.uint64) + np.uint64(rows.start << 32))
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                own = np.flatnonzero(marks % np.diff(first).astype(np.uint64)[owner] < fit_runs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(lang_col).take(pa.array(owner[own] + rows.start)), pa.array([data[starts[i]:ends[i]].tobytes() for i in own], pa.binary())],
                    names=["lang", "run"])

    found: dict[str, list[bytes]] = {}
    for row in chosen.select(lang_col, "text").mapInArrow(draw, "lang string, run binary").orderBy("lang", "run").collect():
        found.setdefault(row.lang, []).append(bytes(row.run))
    return found


def predict(docs: DataFrame, labelled: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang", fit_docs: int = 300, doc_runs: int = 60, most_languages: int = 256) -> DataFrame:
    """The language of every document's whole text, as (id_col, lang_pred, score).

    The languages are the values of `lang_col` in `labelled`, at most the `most_languages` most
    frequent; rows with a null language or text teach nothing.  The network is trained on about
    `fit_docs` documents of each, chosen by a hash of the id, and about `doc_runs` runs of letters
    from all over each of these.  Only text and language are learnt from.

    `score` is the mean probability of the language over the text's letters.  Null texts, texts
    without a letter, and all texts when nothing was learnt are `und`, with a score of 0.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sample = _sample(known.where("lang is not null and text is not null"), "lang", fit_docs, doc_runs, most_languages)
    model = fit(sample)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            names = np.full(len(texts), UNKNOWN, object)
            scores = np.zeros(len(texts))
            for rows, data, starts, ends, first in _runs(texts) if model.languages else ():
                sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(_pooled(model, data, starts, ends), axis=0)])
                bytes_ = np.concatenate([[0], np.cumsum(ends - starts)])
                shares = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, bytes_[first[1:]] - bytes_[first[:-1]])[:, None]
                own = lettered[rows]
                names[rows] = np.where(own, np.array(model.languages, object)[shares.argmax(axis=1)], UNKNOWN)
                scores[rows] = np.where(own, np.clip(shares.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)
