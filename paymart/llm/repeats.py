"""Removal of long passages that also occur earlier in the corpus.

A suffix array would order every suffix of the corpus to find equal ones.  Here the suffixes
are sampled instead, at positions that their content chooses: in every stretch of `length`
bytes the position whose next GRAM bytes hash lowest.  Equal stretches choose equal
positions, so each sampled bucket of suffixes holds all candidates for a match, and only
buckets with two or more suffixes are looked into:

* The consecutive stretches that chose one position form a segment.  If all bytes of a
  segment occur earlier, all its stretches repeat.
* Segments that agree in the bytes that all their stretches share, but differ further out,
  as at the edges of a repeated passage, are cut into shorter ones, in the end into single
  stretches.

Every step compares 64-bit hashes of whole spans by plain aggregation, so a passage that a
third of all documents share is counted before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.scratch import Scratch
from paymart.llm.text import blocks, running, span_hash

#: Bytes hashed at a sampled position.
GRAM = 28
#: Stretches in a segment after each cut.
PARTS = (10, 1)
_PLACE_BITS = 27


def _lowest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of each run of `window` values."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (window - width)], values[window - width:]) if window > width else values


def _segments(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first stretch, number of stretches and distance to the sampled position of each segment."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hash(running(data), at, at + GRAM)
    places = np.uint64((1 << _PLACE_BITS) - 1)
    # The lowest hash of a stretch; of equal ones the rightmost.
    chosen = _lowest((grams & ~places) | (places - (at.astype(np.uint64) & places)), length - GRAM + 1)
    valid = np.zeros(len(chosen) + 1, np.int64)  # stretches must end within their text
    long = offsets[1:] - offsets[:-1] >= length
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1]))
    chosen = chosen[starts]
    new = np.ones(len(starts), bool)
    text = np.searchsorted(offsets, starts, side="right") - 1
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    sampled = (places - (chosen[first] & places)).astype(np.int64)
    return text[first], begin - offsets[text[first]], count, (sampled - begin) & int(places)


def _parts(start: np.ndarray, count: np.ndarray, ahead: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut segments where the distance to their sampled position passes a multiple of `size`.

    Returns each part's segment, start, count and distance.  Equal stretches come to lie in
    parts at equal distances, wherever their segments begin.
    """
    pieces = ahead // size - (ahead - count + 1) // size + 1
    segment = np.repeat(np.arange(len(start)), pieces)
    number = np.arange(len(segment)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    top = ahead[segment] // size - number
    high, low = np.minimum(ahead[segment], top * size + size - 1), np.maximum((ahead - count + 1)[segment], top * size)
    return segment, start[segment] + ahead[segment] - high, high - low + 1, high


_FIELDS = "start long, count long, ahead long, core long, content long"


def _described(ids: pa.Array, sums: np.ndarray, begin: np.ndarray, start: np.ndarray, count: np.ndarray,
               ahead: np.ndarray, size: int, length: int) -> pa.RecordBatch:
    """Segments with a hash of the bytes that all stretches of a whole part share, and one of all their own bytes."""
    core, own = begin + start + ahead - ahead // size * size, begin + start
    return pa.RecordBatch.from_arrays(
        [ids, *map(pa.array, (start, count, ahead, span_hash(sums, core, core + length - size + 1).view(np.int64),
                              span_hash(sums, own, own + count + length - 1).view(np.int64)))],
        names=["id", "start", "count", "ahead", "core", "content"])


def segments(texts: DataFrame, length: int) -> DataFrame:
    """The segments of every text of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in blocks(batch.column(1)):
                text, *found = _segments(offsets, data, length)
                yield _described(batch.column(0).take(pa.array(rows.start + text)), running(data), offsets[text], *found, length - GRAM + 1, length)

    return texts.mapInArrow(run, "id long, " + _FIELDS)


def shorter_segments(texts: DataFrame, size: int, length: int) -> DataFrame:
    """The given segments of (id, text, spans), cut into parts of `size` stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in blocks(batch.column(1)):
                own = batch.column(2).slice(rows.start, rows.stop - rows.start)
                flat = own.flatten()
                segment, *found = _parts(*(flat.field(i).to_numpy(zero_copy_only=False) for i in range(3)), size)
                text = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))[segment]
                yield _described(batch.column(0).take(pa.array(rows.start + text)), running(data), offsets[text], *found, size, length)

    return texts.select("id", "text", "spans").mapInArrow(run, "id long, " + _FIELDS)


def _without(spans: np.ndarray, text: bytes) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal runs that the (start, end) rows cover, and the bytes outside them."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    starts, ends = spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]
    edges = [0, *np.stack([starts, ends], 1).reshape(-1).tolist(), len(text)]
    return list(zip(starts.tolist(), ends.tolist(), strict=True)), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for big in batches:
        for at in range(0, len(big), 1000):
            batch = big.slice(at, 1000)
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            removed: list[list[dict]] = []
            kept = []
            for text, own in zip(texts, batch.column(2), strict=True):
                runs, rest = [], text
                if own.is_valid:
                    flat = own.values
                    runs, rest = _without(np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1), text)
                removed.append([{"start": a, "length": b - a} for a, b in runs])
                kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])


def _place(kind: str, bits: int) -> Column:
    """One number that orders stretches by document and then by start."""
    return F.col("id").cast(kind) * F.lit(1 << bits).cast(kind) + F.col("start")


def remove_repeats(docs: DataFrame, scratch: Scratch, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Cut every byte that a `length`-byte string covers which also starts earlier.

    Texts are UTF-8 bytes, null is empty; earlier is in a document with a smaller id or at a
    smaller start in the same one, and strings are judged on the input, not on what is left.
    Strings never cross documents.  Ids are longs, never null and unique; `length` is 56 or more.
    Returns doc_id, n_bytes, removed (maximal runs as start and length) and kept (the other
    bytes in order).  A cut can split a character; with `whole_characters` what is left of one
    goes too, and kept is valid UTF-8.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = scratch.write(segments(texts, length), "segments-0")
    low, high, last = found.agg(F.min("id"), F.max("id"), F.max(F.col("start") + F.col("count"))).first()
    bits = int(last or 1).bit_length()
    kind = "long" if max(abs(low or 0), abs(high or 0)).bit_length() + bits < 63 else "decimal(38,0)"
    repeated = []
    for step, size in enumerate((*PARTS, 0)):
        busy = scratch.write(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), f"busy-{step}")
        shared = scratch.write(found.join(busy, "core").withColumn("place", _place(kind, bits)), f"shared-{step}")
        scratch.drop(f"segments-{step}", f"busy-{step}")
        first = scratch.write(shared.groupBy("content", "core").agg(F.min("place").alias("first")), f"first-{step}")
        repeated.append(scratch.write(shared.join(first, ["content", "core"]).where("place > first").select(
            "id", "start", (F.col("start") + F.col("count") + (length - 1)).alias("end")), f"repeated-{step}"))
        if size:
            # Written first, so that the join can split a core with very many contents.
            mixed = scratch.write(first.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), f"mixed-{step}")
            edges = (shared.join(first.join(mixed, "core").select("content", "core", F.col("first").alias("place")),
                                 ["content", "core", "place"], "left_semi")
                     .groupBy("id").agg(F.collect_list(F.struct("start", "count", "ahead")).alias("spans")))
            found = scratch.write(shorter_segments(texts.join(edges, "id"), size, length), f"segments-{step + 1}")
            scratch.drop(f"mixed-{step}")
        scratch.drop(f"shared-{step}", f"first-{step}")

    spans = scratch.write(reduce(DataFrame.unionByName, repeated).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        lambda batches: _cut(batches, whole_characters), "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")
