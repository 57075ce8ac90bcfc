"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it wrote; all but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import minhash, queries, repeats
from paymart.llm.scratch import Scratch
from paymart.llm.textstats import statistics


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept, learnt from the folder's labels.

    Null and empty texts are judged as empty ones.
    """
    rules = queries.quality_rules(docs, queries.table(spark, folder, "labels"))
    return docs.where(rules.score(statistics(F.col("text"))) >= queries.GOOD)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Near copies share 80 % of their runs of five words.  With 12 bands, a pair at exactly
    80 % is found with a probability of 0.9996.  Null and empty texts are like nothing and stay.
    """
    scratch = Scratch(spark, "minhash")
    groups = minhash.near_duplicates(docs, scratch, size=5, percent=80, bands=12)
    # Written first, the ids have a known size: while they are few, texts need no shuffle.
    return docs.join(scratch.write(groups.where("kept").select("doc_id"), "kept"), "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that occur earlier.

    Documents of which nothing is left go; null and empty texts stay as they are.
    """
    cut = repeats.remove_repeats(docs, Scratch(spark, "repeats"), whole_characters=True)
    cut = cut.where("n_bytes = 0 or length(kept) > 0").select("doc_id", F.col("kept").cast("string").alias("left"))
    rest = docs.select(*[c for c in docs.columns if c not in ("text", "n_chars")], F.col("text").isNull().alias("empty"))
    return cut.join(rest, "doc_id").withColumns({
        "text": F.when(~F.col("empty"), F.col("left")), "n_chars": F.length("left").cast("long")}).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the documents' tokens stand in training sequences; null and empty texts are one end mark."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    scratch = Scratch(spark, "pipeline")
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
