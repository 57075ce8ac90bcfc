"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.scratch import Scratch


def _nearest(links: DataFrame) -> DataFrame:
    """Point every link's far end at the smallest neighbour of its near end."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def _stars(links: DataFrame) -> DataFrame:
    """One step: neighbours above a node move to its smallest neighbour, then those below do."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    above = (_nearest(both).withColumn("least", F.least("a", "least")).where("b > a")
             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    joined = _nearest(above)
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(joined.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """The smallest node that each linked node can reach, as (id, component_id).

    `links` has long columns a and b; its direction, repeats and self-links don't matter, and
    nulls link nothing.  Nodes without links, and the smallest node of each component, have no
    row.  Only links are rewritten, in rounds that the length of the longest chain bounds
    logarithmically; no group of links is ever gathered.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before, step = None, None, 0
    current = scratch.write(links, f"{name}-0")
    while state is None or state != before:
        before, step = state, step + 1
        following = scratch.write(_stars(current), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        current = following
        row = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        state = (row[0], row[1])
    return current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def nearest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For a small symmetric matrix of links: the smallest id that each row can reach."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    rows, columns = np.nonzero(linked)
    while len(rows):
        lower = rank.copy()
        np.minimum.at(lower, rows, rank[columns])
        lower = lower[order[lower]]  # follow what the smaller one has reached
        if (lower == rank).all():
            break
        rank = lower
    return ids[order[rank]]
