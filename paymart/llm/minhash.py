"""Near-duplicate documents by MinHash with tensored bands.

Every document gets two small collections of band hashes.  A table key is one band of the
first collection with one of the second, so 2 x m bands of t hashes serve m x m tables of
2t hashes each: about the square root of the hash computations.  Documents that share a key
are candidates; whole shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import components, nearest_linked
from paymart.llm.scratch import Scratch
from paymart.llm.text import blocks, lists, mix, word_hashes

#: Documents on each side of one comparison task.
BLOCK = 256


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For consecutive rows: the distinct shingle hashes of all, ordered within each text, and their offsets."""
    for rows, offsets, data in blocks(texts):
        words, first = word_hashes(data, offsets)
        counts = np.diff(first)
        per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
        text = np.repeat(np.arange(len(counts)), per_text)
        begin = np.concatenate([[0], np.cumsum(per_text)])
        at = first[:-1][text] + np.arange(len(text)) - begin[:-1][text]
        length = np.minimum(counts[text], size)
        hashes = length.astype(np.uint64)
        for step in range(size):
            word = words[np.minimum(at + step, len(words) - 1)] if len(words) else words
            hashes = np.where(step < length, mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word), hashes)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield rows, hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
               bands: int = 9, rows: int = 3) -> DataFrame:
    """Per document: id, n_shingles, two hashes of the whole set, and `bands` band hashes of each collection.

    Documents without words have an empty set and no bands.
    """
    kind = dict(docs.dtypes)[id_col]
    numbers = np.random.default_rng(7).integers(0, 2**63, (2 * bands * rows, 2), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, offsets in _shingle_sets(batch.column(1), size):
                filled = np.diff(offsets) > 0
                first = offsets[:-1][filled]
                whole = np.zeros((2, len(filled)), np.uint64)
                keys = np.zeros((len(first), 2 * bands), np.uint64)
                if len(first):
                    whole[0, filled] = np.add.reduceat(mix(hashes), first)
                    whole[1, filled] = np.add.reduceat(mix(hashes ^ numbers[0, 1]), first)
                    for i, (factor, term) in enumerate(numbers):
                        least = np.minimum.reduceat(hashes * factor + term, first)
                        keys[:, i // rows] = mix(keys[:, i // rows] + least + np.uint64(i))
                n = 2 * bands * filled
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.start, part.stop - part.start), pa.array(np.diff(offsets)),
                    pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                    lists(keys.reshape(-1).view(np.int64), np.concatenate([[0], np.cumsum(n)]), pa.int64())],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per document its id and the distinct hashes of its shingles."""
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, hashes, offsets in _shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, part.stop - part.start),
                                                  lists(hashes.view(np.int64), offsets, pa.int64())], names=["id", "shingles"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, shingles array<long>")


def _shared_keys(distinct: DataFrame, bands: int) -> DataFrame:
    """(key, id) for every table key that two or more documents may share.

    A key can be shared only if both of its bands are, so bands that one document alone has
    go before any pair of bands is formed.
    """
    band = distinct.select("id", F.posexplode("bands").alias("band", "hash"))
    shared = band.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    mine = band.join(shared, ["band", "hash"]).groupBy("id").agg(
        F.collect_list(F.when(F.col("band") < bands, F.struct("band", "hash"))).alias("left"),
        F.collect_list(F.when(F.col("band") >= bands, F.struct("band", "hash"))).alias("right"))
    return mine.select("id", F.explode("left").alias("one"), "right").select(
        "id", "one", F.explode("right").alias("two")).select(F.xxhash64("one", "two").alias("key"), "id")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have 100 * intersection >= percent * union."""
    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(two, "b").where(
        100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _links_within(table: pa.Table, percent: int) -> pa.Table:
    """Links among the documents of two blocks, as few as keep the groups that they form."""
    ids, sets = table["id"].to_numpy(), table["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(ids)), sizes)
    _, column, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = seen > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(ids), len(ids)), np.float32)  # exact: sets have far fewer than 2**24 shingles
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(ids), 4096), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    first = nearest_linked(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both), ids)
    return pa.table({"a": ids, "b": first}).filter(pa.array(ids != first))


def _all_links(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare all documents of each cluster (id, cluster), block against block."""
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (clusters.join(blocks, "cluster")
             .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "cluster", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))
    return dealt.join(sets, "id").groupBy("cluster", "low", "high").applyInArrow(
        lambda table: _links_within(table, percent), "a long, b long")


def near_duplicates(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 3, percent: int = 85, bands: int = 9, rows: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs of non-space bytes with A-Z lower-cased; a document's set holds its
    distinct shingles of `size` words, or its whole word sequence if it has fewer.  Documents
    with 100 * intersection >= `percent` * union are linked; null, empty and blank texts link
    with nothing.  Ids are longs, never null and unique.  Returns one row per document, under
    these names: doc_id, n_shingles, component_id (smallest id that links reach, its own
    included) and kept (whether that is its own).

    Documents with equal sets count as one throughout.  With the defaults, a pair at exactly
    85 % shares a key with a probability of 0.9996, a pair at 90 % of 0.99998.  The smallest
    document of each table first meets the others.  Tables whose documents are then still in
    different groups are compared in full, in blocks, without writing out pairs.
    """
    signed = scratch.write(signatures(docs, id_col, text_col, size, bands, rows), "signatures")
    # Written first, so that the join can split a large group of equal documents.
    classes = scratch.write(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first")), "firsts")
    classes = scratch.write(signed.select("id", "set_a", "set_b", "n_shingles").join(
        classes, ["set_a", "set_b", "n_shingles"]).select("id", "first"), "classes")
    distinct = signed.join(classes.where("id = first").select("id"), "id", "left_semi")

    keys = scratch.write(_shared_keys(distinct, bands), "keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1").drop("n")
    keys = scratch.write(keys.join(shared, "key"), "shared")
    scratch.drop("keys")
    candidates = keys.select(F.col("id").alias(id_col)).distinct()
    sets = scratch.write(shingle_sets(docs.join(candidates, id_col, "left_semi"), id_col, text_col, size), "sets")

    led = keys.select(F.col("leader").alias("a"), F.col("id").alias("b")).where("a < b").distinct()
    links = scratch.write(_confirmed(led, sets, percent), "links")
    groups = components(links, scratch, "groups")

    grouped = keys.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
    # In a table of two the leader has met the other one already.
    unsettled = keys.join(mixed.where("low < high and n > 2").select("key"), "key")
    near = components(unsettled.select(F.col("leader").alias("a"), F.col("id").alias("b")), scratch, "clusters")
    clusters = near.select("id", F.col("component_id").alias("cluster")).unionByName(
        near.select(F.col("component_id").alias("id"), F.col("component_id").alias("cluster")).distinct())
    more = scratch.write(_all_links(clusters, sets, percent), "more-links")
    groups = components(links.unionByName(more), scratch, "all-groups").withColumnRenamed("id", "first")
    return (signed.select("id", "n_shingles").join(classes, "id", "left").join(groups, "first", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "first", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
