"""Near-duplicate embeddings by a forest of random-projection trees.

Trees split vectors at thresholds on random directions; vectors close to a threshold go to
both sides, so close pairs stay together.  Leaves that are still large are split again.
Vectors are compared within leaves only, with exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import components, nearest_linked
from paymart.llm.scratch import Scratch

#: Vectors in a leaf that is not split again, and on each side of one comparison task.
LEAF = 384
#: Vectors of a leaf from which its splits are fitted.
FIT_ROWS = 2_000
#: Levels that one fit adds at most, and rounds of fits.
DEPTH, ROUNDS = 8, 6


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one dimension as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _direction(leaf: int, node: int, attempt: int, size: int) -> np.ndarray:
    found = np.random.default_rng([leaf & (2**63 - 1), node, attempt]).standard_normal(size)
    return found / np.linalg.norm(found)


def _fit(table: pa.Table, margin: float) -> pa.Table:
    """Splits for one leaf: for each inner node, numbered as in a heap, a threshold and a direction."""
    leaf, total = table["leaf"][0].as_py(), table["total"][0].as_py()
    vectors = _unit(table["embedding"].combine_chunks())
    nodes, thresholds, attempts = [], [], []
    waiting = [(1, np.arange(len(vectors)), total)]
    while waiting:
        node, own, size = waiting.pop()
        if size <= LEAF or node >= 1 << DEPTH or len(own) < 8:
            continue
        best = (0.5, 0.0, 0)  # share of vectors near the threshold; more than half is no use
        for attempt in range(6):
            along = vectors[own] @ _direction(leaf, node, attempt, vectors.shape[1])
            for threshold in np.quantile(along, [0.35, 0.42, 0.5, 0.58, 0.65]):
                best = min(best, (float(np.mean(np.abs(along - threshold) <= margin)), float(threshold), attempt))
        if best[0] < 0.5:
            _, threshold, attempt = best
            along = vectors[own] @ _direction(leaf, node, attempt, vectors.shape[1]) - threshold
            nodes.append(node)
            thresholds.append(threshold)
            attempts.append(attempt)
            for child, part in ((2 * node, own[along <= margin]), (2 * node + 1, own[along >= -margin])):
                waiting.append((child, part, size * len(part) / len(own)))
    return pa.table({"leaf": [leaf], "nodes": pa.array([nodes], pa.list_(pa.int32())),
                     "thresholds": pa.array([thresholds], pa.list_(pa.float64())), "attempts": pa.array([attempts], pa.list_(pa.int32()))})


def _route(margin: float):
    """Sends each (id, leaf, embedding) with its leaf's splits to the leaves below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            order = np.argsort(leaves, kind="stable")
            rows, ends = [], []
            for own in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1) if len(order) else []:
                leaf, at = int(leaves[own[0]]), int(own[0])
                vectors = _unit(batch["embedding"].take(pa.array(own)))
                splits = {n: (t, a) for n, t, a in zip(*(batch[c][at].as_py() for c in ("nodes", "thresholds", "attempts")), strict=True)}
                waiting = [(1, np.arange(len(own)))]
                while waiting:
                    node, part = waiting.pop()
                    if node in splits:
                        threshold, attempt = splits[node]
                        along = vectors[part] @ _direction(leaf, node, attempt, vectors.shape[1]) - threshold
                        waiting += [(2 * node, part[along <= margin]), (2 * node + 1, part[along >= -margin])]
                    elif len(part):
                        rows.append(own[part])
                        ends.append(np.full(len(part), node))
            taken = np.concatenate(rows) if rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(taken)), batch["leaf"].take(pa.array(taken)),
                                              pa.array(np.concatenate(ends) if rows else taken, pa.int64())], names=["id", "leaf", "node"])

    return run


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Direct links of each vector in two blocks of a leaf, and its smallest linked vector.

    A pair counts in the smallest leaf that both vectors are in, so it counts once.
    """
    ids, leaf = table["id"].to_numpy(), table["leaf"][0].as_py()
    mine, copies = table["mine"].to_numpy(), table["copies"].to_numpy()
    vectors = _unit(table["embedding"].combine_chunks())
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if table["low"][0].as_py() != table["high"][0].as_py():
        linked &= mine[:, None] != mine[None, :]
    first = nearest_linked(linked, ids)
    lists = table["leaves"].combine_chunks()
    row, other = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    some = linked.any(axis=1)
    row, other = row[(other < leaf) & some[row]], other[(other < leaf) & some[row]]
    if len(row):
        _, column = np.unique(other, return_inverse=True)
        for low in range(0, int(column.max()) + 1, 4096):
            part = np.zeros((len(ids), 4096), np.float32)
            here = (column >= low) & (column < low + 4096)
            part[row[here], column[here] - low] = 1
            linked &= part @ part.T == 0
    return pa.table({"id": ids, "links": linked @ copies, "nearest": first})


def near_duplicates(vectors: DataFrame, scratch: Scratch, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.98, trees: int = 4, margin: float = 0.03) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `cosine`.

    Null labels, and vectors that are null, empty, zero or hold null or non-finite numbers, link
    with nothing, nor do vectors of different dimensions.  Ids are longs, never null and unique.  Returns under
    these names: vec_id, n_links (other vectors linked directly), component_id (smallest id
    that links reach, its own included) and kept (whether that is its own).

    Exact copies count as one vector throughout.  `margin` is how close to a threshold a
    vector goes to both sides: links it misses in one tree, another finds.  Leaves that
    no direction divides are compared whole, in blocks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"), F.col(label_col).alias("label"))
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    # Two hashes name a vector with its label.
    usable = rows.where(usable).select("id", "embedding", F.xxhash64("label", "embedding").alias("one"),
                                       F.xxhash64("embedding", "label").alias("two"), F.xxhash64("label", F.size("embedding")).alias("kind"))
    same = scratch.write(usable.groupBy("one", "two").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "same")
    member = scratch.write(usable.select("id", "one", "two").join(same, ["one", "two"]).select("id", "first", "copies"), "members")
    distinct = scratch.write(usable.join(member.where("id = first").select("id", "copies"), "id").select(
        "id", "embedding", "copies", "kind"), "distinct")

    own = distinct.select("id", "embedding")
    leaves = scratch.write(distinct.select("id", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), "kind").select(
        "id", F.xxhash64("tree", "kind").alias("leaf")), "leaves-0")
    for step in range(1, ROUNDS + 1):
        large = leaves.groupBy("leaf").agg(F.count("*").alias("total")).where(F.col("total") > LEAF)
        sample = leaves.join(large, "leaf").where(F.pmod(F.xxhash64("id", "leaf"), F.col("total")) < FIT_ROWS).join(own, "id")
        splits = scratch.write(sample.select("leaf", "total", "embedding").groupBy("leaf").applyInArrow(
            lambda table: _fit(table, margin), "leaf long, nodes array<int>, thresholds array<double>, attempts array<int>"), f"splits-{step}")
        splits = splits.where(F.size("nodes") > 0)
        if not splits.head(1):
            break
        below = leaves.join(splits, "leaf").join(own, "id").mapInArrow(_route(margin), "id long, leaf long, node long")
        leaves = scratch.write(leaves.join(splits, "leaf", "left_anti").unionByName(
            below.select("id", F.xxhash64("leaf", "node").alias("leaf"))), f"leaves-{step}")

    blocks = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF).cast("int").alias("blocks"))
    dealt = (leaves.join(blocks, "leaf").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "leaf", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    known = distinct.select("id", "embedding", "copies").join(leaves.groupBy("id").agg(F.collect_list("leaf").alias("leaves")), "id")
    compared = scratch.write(dealt.join(known, "id").groupBy("leaf", "low", "high").applyInArrow(
        lambda table: _compare(table, cosine), "id long, links long, nearest long"), "compared")
    groups = components(compared.select(F.col("id").alias("a"), F.col("nearest").alias("b")), scratch).withColumnRenamed("id", "first")
    links = compared.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    return (rows.select("id").join(member, "id", "left").join(links, "first", "left").join(groups, "first", "left").select(
        F.col("id").alias("vec_id"), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component_id", "first", "id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id")))
