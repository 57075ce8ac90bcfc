"""URL verdicts from host and path rules and, where no rule fits, from character models.

Two variable-order Markov models, one of accepted and one of rejected URLs, are learnt from
the URLs that rules decide.  The difference of their log-likelihoods per byte, cut at a
calibrated threshold, decides the others.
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

#: Bytes of context of the longest order.
ORDER = 4
#: Counters of each model; n-grams share them by hash, which bounds the models' size.
SLOTS = 1 << 18
_WEIGHT = 2.0  # of the shorter context's estimate


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty for null or without ://."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, a host and a path in one, that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        out = F.when(fits, rule).otherwise(out)
    return out


def _slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the slots of every byte's context, and of the context with the byte."""
    sums, at = running(data), np.arange(len(data))
    first = np.repeat(offsets[:-1], np.diff(offsets))
    for order in range(ORDER + 1):
        begin = np.maximum(at - order, first)
        salt = np.uint64(2 * order * 0x9E3779B9)
        yield (((span_hash(sums, begin, at) + salt) % np.uint64(SLOTS)).astype(np.int64),
               ((span_hash(sums, begin, at + 1) + salt + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        accepted = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for rows, offsets, data in blocks(batch.column(1)):
            kind = np.repeat(accepted[rows], np.diff(offsets))
            for pair in _slots(data, offsets):
                for slots in pair:
                    counts += np.bincount(kind * SLOTS + slots, minlength=2 * SLOTS).reshape(2, SLOTS)
    kind, slot = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(slot), pa.array(counts[kind, slot])], names=["kind", "slot", "n"])


def _likelihoods(counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-probability of each byte under both models."""
    chance = np.full((2, len(data)), 1 / 256)
    for context, full in _slots(data, offsets):
        chance = (counts[:, full] + _WEIGHT * chance) / (np.maximum(counts[:, context], counts[:, full]) + _WEIGHT)
    return np.log(chance)


def judge(pages: DataFrame, scratch: Scratch, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every URL: id_col, host, path, rule, verdict (allow or block) and score.

    `rules` maps a host with a path to allow or block; a rule fits its host and all
    subdomains where the URL's path starts with the rule's, and the longest one wins.  The
    score is the mean log-likelihood ratio per byte, higher for URLs like accepted ones; 0 for null and
    empty URLs.  A quarter of the URLs that rules decide calibrates its threshold and is not learnt
    from.  If rules accept none or reject none, the others are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(id_col, F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    parts = scratch.write(parts.withColumn("ruled", reduce(
        lambda out, r: F.when(F.col("rule") == r, rules[r]).otherwise(out), rules, F.lit(None).cast("string"))), "parts")
    aside = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    counted = parts.where(F.col("ruled").isNotNull() & ~aside).select((F.col("ruled") == "allow").alias("accepted"), "url").mapInArrow(
        _count, "kind long, slot long, n long").groupBy("kind", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, SLOTS))
    counts[counted["kind"], counted["slot"]] = counted["n"]
    shared = scratch.spark.sparkContext.broadcast(counts)
    kind = dict(parts.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for rows, offsets, data in blocks(batch.column(1)):
                rejected, accepted = _likelihoods(shared.value, data, offsets)
                total = np.concatenate([[0], np.cumsum(accepted - rejected)])
                scores[rows] = np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 2, 3, 4, 5)), pa.array(scores)],
                                             names=[*batch.schema.names, "score"])

    scored = scratch.write(parts.select(id_col, "url", "host", "path", "rule", "ruled").mapInArrow(
        run, f"`{id_col}` {kind}, url string, host string, path string, rule string, ruled string, score double"), "scored")
    # Both kinds at each rounded score: at most a few thousand rows, whatever the number of URLs.
    seen = scored.where(F.col("ruled").isNotNull() & aside).groupBy(F.round("score", 2).alias("score")).agg(
        F.sum((F.col("ruled") == "allow").cast("long")).alias("good"), F.sum((F.col("ruled") == "block").cast("long")).alias("bad")).toPandas()
    threshold = -np.inf
    if len(seen) and seen["good"].sum() and seen["bad"].sum() and counts.any(axis=1).all():
        seen = seen.sort_values("score")
        below_good, below_bad = seen["good"].cumsum() / seen["good"].sum(), seen["bad"].cumsum() / seen["bad"].sum()
        at = int(np.argmax(below_bad.to_numpy() - below_good.to_numpy()))
        threshold = float(seen["score"].iloc[at:at + 2].mean())  # halfway to the next score
    verdict = F.coalesce("ruled", F.when(F.col("score") > F.lit(threshold), "allow").otherwise("block"))
    return scored.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "score")
