"""Packing of tokenised documents into training sequences of bounded length.

Best fit, in a tree: every partition packs its own pieces, sequences that come out nearly
full are done, and the underfull ones are packed again as single items, in fewer and fewer
partitions, until they fit one task or stop combining.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.scratch import Scratch

#: Words whose ids a worker keeps; it starts afresh when there are more.
KEPT_WORDS = 400_000
#: Items that one task packs at once.
TASK_ITEMS = 50_000

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Ids(dict):
    """The ids of words as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, path: str):
        import tiktoken

        content = json.loads(Path(path).read_text("utf-8"))
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # Byte-level vocabularies write each byte as a printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(Path(path).stem, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def whole(self, text: str) -> bytes:
        """The ids of a text of any form; special tokens in it count as such."""
        ids = self._encoding.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._encoding.encode_ordinary(word)
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def text(self, text: str) -> bytes:
        """The ids of a text.

        Byte-level BPE never joins a space to what stands before it, so a text whose spaces
        are single ones is encoded word by word, each distinct word once.  Texts with other
        spaces, and those that may hold a special token, are encoded whole.
        """
        if "  " in text or text[-1:] == " " or "<|" in text or "\0" in text:
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> _Ids:
    return _Ids(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Each document's token ids, cut into pieces of at most `capacity`.

    `tokenizer` is the path of a byte-level BPE file of the tokenizers library whose ids follow
    its merges, present on every executor.  A document is its text's ids and then `end_id`; a null or empty text is
    `end_id` alone.  Only documents longer than `capacity` are cut; all their pieces but the
    first are full.  Returns id_col, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit numbers); other columns are left out.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = dict(docs.dtypes)[id_col]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(tokenizer)
        for big in batches:
            for at in range(0, len(big), 1000):
                batch = big.slice(at, 1000)
                rows, pieces, starts, ids = [], [], [], []
                if len(known) > KEPT_WORDS:
                    known.clear()
                for row, text in enumerate(batch.column(1).to_pylist()):
                    own = known.text(text or "") + end
                    n = len(own) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        ids.append(own[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin: largest items first, each into
    the fullest bin that has room."""
    bins, offsets, fills = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin has exactly r left
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            chosen, left = len(fills), capacity
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        room[left - size].append(chosen)
        open_rooms |= 1 << (left - size)
    return bins, offsets, np.array(fills, np.int64)


def _fit_partition(capacity: int, level: int, size_at: int, names: list[str]):
    """Packs the rows of a partition, TASK_ITEMS at a time, and adds bin, shift, fill and opens."""

    def packed(rows: list[pa.RecordBatch], group: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks()
        bins, offsets, fills = best_fit(table.column(size_at).to_numpy(), capacity)
        opens = np.zeros(len(bins), bool)
        opens[np.unique(bins, return_index=True)[1]] = True
        first = (level << 56) | (TaskContext.get().partitionId() << 32) | (group * TASK_ITEMS)
        columns = [*table.columns, pa.array(first + bins), pa.array(offsets), pa.array(fills[bins]), pa.array(opens)]
        yield from pa.Table.from_arrays(columns, names=[*names, "bin", "shift", "fill", "opens"]).to_batches(10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, group = [], 0, 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, TASK_ITEMS - count)
                batch = batch.slice(len(part))
                held.append(part)
                count += len(part)
                if count == TASK_ITEMS:
                    yield from packed(held, group)
                    held, count, group = [], 0, group + 1
        if held:
            yield from packed(held, group)

    return run


def pack(items: DataFrame, scratch: Scratch, capacity: int = 2048, size_col: str = "length",
         full: float = 0.998) -> DataFrame:
    """Give every item a place in a sequence of at most `capacity`.

    Adds sequence_id (a long, in no order) and offset (the sizes before it in its sequence;
    gapless from 0), replacing columns of these names.  Sizes are whole numbers from 0 to
    `capacity`, never null.  Sequences filled to `full` of the capacity are done; the others
    are packed again.  An empty table gives an empty table.
    """
    items = items.drop("sequence_id", "offset", "bin", "shift", "fill", "opens")
    added = ", bin long, shift long, fill long, opens boolean"
    schema = ", ".join(f"`{n}` {t}" for n, t in items.dtypes)
    first = scratch.write(items.withColumn(size_col, F.col(size_col).cast("long")).mapInArrow(
        _fit_partition(capacity, 0, items.columns.index(size_col), items.columns), schema + added), "packed-0")

    underfull = lambda df: df.where(F.col("opens") & (F.col("fill") < int(full * capacity)))
    rest = underfull(first).select(F.col("bin").alias("child"), F.col("fill").alias("size"))
    count, level, maps = rest.count(), 0, []
    while count > 1:
        level += 1
        parts = -(-count // TASK_ITEMS)
        dealt = rest.coalesce(1) if parts == 1 else rest.repartition(parts, "child")
        maps.append(scratch.write(dealt.sortWithinPartitions("child").mapInArrow(
            _fit_partition(capacity, level, 1, ["child", "size"]), "child long, size long" + added), f"packed-{level}"))
        rest = underfull(maps[-1]).select(F.col("bin").alias("child"), F.col("fill").alias("size"))
        before, count = count, rest.count()
        if parts == 1 or count > 0.9 * before:
            break

    place = None  # of each underfull sequence of the first level in the sequence that holds it at last
    for own in reversed(maps):
        step = own.select("child", F.col("bin").alias("parent"), F.col("shift").alias("moved"))
        if place is not None:
            above = place.select(F.col("child").alias("parent"), F.col("parent").alias("top"), F.col("moved").alias("more"))
            step = step.join(above, "parent", "left").select(
                "child", F.coalesce("top", "parent").alias("parent"), (F.col("moved") + F.coalesce("more", F.lit(0))).alias("moved"))
        place = step
    if place is None:
        return first.select(*items.columns, F.col("bin").alias("sequence_id"), F.col("shift").alias("offset"))
    return first.join(place.withColumnRenamed("child", "bin"), "bin", "left").select(
        *items.columns, F.coalesce("parent", "bin").alias("sequence_id"),
        (F.col("shift") + F.coalesce("moved", F.lit(0))).alias("offset"))
