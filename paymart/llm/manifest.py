"""A Merkle tree over a dataset, to prove which rows it holds and that none has changed.

Rows are leaves, ordered by id within their group.  Pairs of neighbours are hashed until one
node is left for each group, its subroot; the subroots, in the order of their groups, are
joined in the same way into the root.  All hashes are lowercase hex SHA-256 of hex digests.

No step sorts the dataset.  Each group's ids are merged into a bitmap, of which only the
words with bits are stored; a directory of bit counts above it gives each id its place.  Leaves are
then gathered by place into arrays of 1,024 neighbours, each of which becomes one node.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paymart.functions.joins import broadcast_if_small
from paymart.functions.ranking import with_global_position
from paymart.llm.scratch import Scratch

#: Tree levels in one array of neighbours, and bits of an id below one directory entry.
STEP = 10


def leaf(columns: Sequence[str], **replaced: Column) -> Column:
    """The digest of a row: each value as UTF-8 byte count, `:` and text, or `-` for null."""
    texts = [replaced.get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _before(counts: DataFrame, low: int, high: int) -> DataFrame:
    """Adds to (part, key, n) the sum of n over the smaller keys of the part, as `before`.

    Keys are summed by their leading bits first, so that no window holds over 1,024 rows.
    """
    within = ["part"]
    if high - low >= 1 << STEP:
        counts = counts.withColumn("above", F.shiftright("key", STEP))
        above = _before(counts.groupBy("part", F.col("above").alias("key")).agg(F.sum("n").alias("n")), low >> STEP, high >> STEP)
        counts = counts.join(above.select("part", F.col("key").alias("above"), F.col("before").alias("base")), ["part", "above"])
        within.append("above")
    else:
        counts = counts.withColumn("base", F.lit(0).cast("long"))
    smaller = Window.partitionBy(*within).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.col("base") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).drop("base", "above")


def _words(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The bitmap of each part's ids, in words of 64 bits, and the rows behind each word."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    return scratch.write(leaves.groupBy("part", F.shiftright("id", 6).alias("key")).agg(
        F.bit_or(bit).alias("bits"), F.count("*").alias("rows")).withColumn("n", F.bit_count("bits").cast("long")), name)


def _places(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds each leaf's `place` in its part, from 0, and the part's number of leaves, `size`."""
    words = _words(leaves.where("id is not null"), scratch, "words")
    others = None
    if leaves.count() != words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]:
        # Rows without an id or with a repeated one are few, if any: they are sorted.
        repeated = scratch.write(leaves.groupBy("part", "id").count().where("count > 1 or id is null").drop("count"), "repeated")
        same = F.expr("a.part = b.part and a.id <=> b.id")
        others = scratch.write(with_global_position(
            leaves.alias("a").join(repeated.alias("b"), same, "left_semi"), ["part", "id", "leaf"]), "others")
        leaves = leaves.alias("a").join(repeated.alias("b"), same, "left_anti")
        words = _words(leaves, scratch, "single-words")
    low, high = words.agg(F.min("key"), F.max("key")).first()
    sizes = words.groupBy("part").agg(F.sum("n").alias("size"))
    if others is not None:
        behind = others.groupBy("part").agg(F.min("position").alias("first"), F.count("*").alias("more"))
        sizes = sizes.join(behind, "part", "full").select(
            "part", F.coalesce("size", F.lit(0)).alias("single"), "first",
            (F.coalesce("size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("size"))
    sizes = broadcast_if_small(scratch.write(sizes, "sizes"))
    ranked = _before(words, low or 0, high or 0).select("part", "key", "bits", "before").join(sizes, "part")
    rank = F.expr("before + bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    columns = ["part", rank.alias("place"), "size", "id", "leaf", "own"]
    placed = leaves.withColumn("key", F.shiftright("id", 6)).join(ranked, ["part", "key"]).select(*columns)
    if others is not None:
        columns[1] = (F.col("single") + F.col("position") - F.col("first")).alias("place")
        placed = placed.unionByName(others.join(sizes, "part").select(*columns))
    return placed


def _hash(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of one array and all levels above them, of a tree with `size` nodes in their level."""
    levels = [nodes]
    for _ in range(min(STEP, (size - 1).bit_length())):
        row = levels[-1]
        levels.append([_hash(row[i:i + 2]) for i in range(0, len(row), 2)])
    return levels


def _way(levels: list[list[str]], place: int) -> list[str]:
    """What each level puts around a node: `<left sibling>.<right sibling>`, either may be missing."""
    steps = []
    for row in levels[:-1]:
        left, right = (row[place - 1], "") if place & 1 else ("", "".join(row[place + 1:place + 2]))
        steps.append(f"{left}.{right}")
        place >>= 1
    return steps


def _top(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    size = rows["size"][0].as_py()
    above = {"part": rows["part"][0].as_py(), "place": rows["place"][0].as_py() >> STEP,
             "size": -(-size >> STEP), "leaf": _levels(rows["leaf"].to_pylist(), size)[-1][0]}
    return pa.Table.from_pylist([above])


def _down(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The way from each node of one array to the root."""
    rows = rows.sort_by("place")
    levels = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py())
    rest = above["way"][0].as_py()
    ways = [" ".join([*_way(levels, i), *([rest] if rest else [])]) for i in range(len(rows))]
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([above[name][0].as_py()] * len(rows), pa.string()))
    return rows.append_column("way", pa.array(ways, pa.string()))


def _climb(nodes: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """The nodes, the arrays they form, the arrays of these, up to one node for each part."""
    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        arrays = tables[-1].select("part", "place", "size", "leaf").groupBy("part", F.shiftright("place", STEP))
        tables.append(scratch.write(arrays.applyInArrow(_top, "part string, place long, size long, leaf string"), f"{name}-{len(tables)}"))
        largest = -(-largest >> STEP)
    return tables


def _descend(tables: list[DataFrame], ways: DataFrame) -> DataFrame:
    """From the ways of the last table's nodes, those of the first table's."""
    for nodes in reversed(tables[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", subroot string, root string, way string"
        ways = nodes.groupBy("part", F.shiftright("place", STEP)).cogroup(ways.groupBy("part", "place")).applyInArrow(_down, schema)
    return ways


def prove(rows: DataFrame, scratch: Scratch, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
          keep: Sequence[str] = ()) -> DataFrame:
    """The root of the dataset and the way to it from each row's leaf.

    Returns id_col, leaf_col, the columns in `keep`, subroot, root and `way`: for each level,
    from the leaf to the root, what stands left and right of the row's node.  `fold` follows it.
    A null group comes first.  Rows with a null or repeated id each have a leaf, behind those of
    the group's other ids, ordered by id and leaf.  Columns not named are not returned; an
    empty dataset has no root and gives no rows.
    """
    # The mark keeps null apart from every text, and in front of it.
    part = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = scratch.write(rows.select(part.alias("part"), F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("leaf"),
                                       F.struct(id_col, leaf_col, *keep).alias("own")), "leaves")
    tables = _climb(scratch.write(_places(leaves, scratch).drop("id"), "placed"), scratch, "arrays")
    subroots = tables[-1].select("part", F.col("leaf").alias("subroot"))
    groups = scratch.write(with_global_position(subroots, ["part"], "place"), "groups")
    forest = _climb(groups.select(F.lit("").alias("part"), "place", F.lit(groups.count()).cast("long").alias("size"),
                                  F.col("subroot").alias("leaf"), F.col("part").alias("group")), scratch, "groups")
    last = F.col("leaf")
    tops = _descend(forest, forest[-1].withColumns({"subroot": last, "root": last, "way": F.lit("")}))
    tops = tops.select(F.col("group").alias("part"), F.lit(0).cast("long").alias("place"), last.alias("subroot"), "root", "way")
    if len(tables) == 1:  # no group has two rows
        return tables[0].join(tops, ["part", "place"]).select("own.*", "subroot", "root", "way")
    return _descend(tables, tops).select("own.*", "subroot", "root", "way")


def siblings(way: Column) -> Column:
    """The digests that a row's proof consists of, one after the other."""
    return F.translate(way, ". ", "")


@F.pandas_udf(StringType())
def fold(leaves: pd.Series, ways: pd.Series) -> pd.Series:
    """The root that a leaf leads to; any change to the leaf gives another root."""
    roots = []
    for node, way in zip(leaves, ways):
        for step in way.split():
            node = sha256(step.replace(".", node).encode()).hexdigest()
        roots.append(node)
    return pd.Series(roots, dtype=object)
