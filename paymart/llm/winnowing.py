"""Document fingerprints by winnowing, in Spark expressions only.

Every run of GRAM words is hashed, and of every WINDOW neighbouring hashes the smallest is
kept, the rightmost of equal ones, with its position.  So two texts that share
GRAM + WINDOW - 1 words in a row share a fingerprint entry, and its positions say where.
Very long words, as in texts without spaces, count as several.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 5
#: At each word, that word and the following ones; fewer at the end of a text.
_GRAMS = rf"(?<!\S)(?=(\S+(?:\s+\S+){{0,{GRAM - 1}}}))"
_PLACES = 1 << 24
#: Words of this many characters or more are cut into pieces, as in scripts without spaces and encoded data.
LONG_WORD = 25
#: Where pieces end: at every letter beyond the Latin ones, at one of eight ASCII characters, else after 64.
_ENDS = "(08@HPX`hpx"
_PIECE = rf"[^\x00-\x{{24F}}]|[{_ENDS}]|[\x00-\x{{24F}}&&[^{_ENDS}]]{{64}}"


def cut_long_words(text: Column) -> Column:
    """The text with a space after each piece of a long word.

    The characters themselves choose the places, so an insertion moves only the cuts beside it.
    """
    words = F.transform(F.split(text, r"(?<=\s)"), lambda w: F.when(F.length(w) >= LONG_WORD, F.regexp_replace(w, _PIECE, "$0 ")).otherwise(w))
    return F.when(text.rlike(rf"\S{{{LONG_WORD}}}"), F.array_join(words, "")).otherwise(text)


def grams(text: Column) -> Column:
    """For each word, or piece of a long one, a long of 40 bits of hash over 24 bits that count positions down."""
    found = F.regexp_extract_all(cut_long_words(F.coalesce(text, F.lit(""))), F.lit(_GRAMS), F.lit(1))
    return F.transform(found, lambda gram, i: F.shiftleft(F.xxhash64(gram), 24) - i % _PLACES)


def winnow(hashed: Column) -> Column:
    """The fingerprint: the entries of grams() that are smallest in some window, in order."""
    starts = F.slice(hashed, 1, F.greatest(F.size(hashed) - (WINDOW - 1), F.least(F.size(hashed), F.lit(1))))
    return F.array_distinct(F.transform(starts, lambda _, i: F.array_min(F.slice(hashed, i + 1, WINDOW))))


def positions(fingerprint: Column) -> Column:
    """The number of the word or piece, from 0, at which each entry starts (modulo 2**24)."""
    return F.transform(fingerprint, lambda e: (-e).bitwiseAND(_PLACES - 1))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda e: F.shiftright(e + (_PLACES - 1), 24)))


def likeness(one: Column, two: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints' hashes(); 1 if both are empty."""
    both = F.size(F.array_intersect(one, two))
    return F.coalesce(F.try_divide(both.cast("double"), F.size(one) + F.size(two) - both), F.lit(1.0))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", most_blocks: int = 1_000_000,
              derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add next_<column> of the document with the next smaller id; after the last comes the first.

    Ids are longs, never null and unique.  Documents are dealt into blocks of neighbouring ids, and
    each block gets a copy of the one document that follows its last, so no task sees more
    than a block.  `derive` adds columns that are costly to compute; it sees each document once,
    and once more if it is copied.
    """
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    if low is None:
        return derive(docs).select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    width = max(256, (high - low) // most_blocks + 1)
    block = F.floor((F.col(id_col) - low) / width).cast("long")
    tops = docs.select(block.alias("block"), id_col).groupBy("block").agg(F.max(id_col).alias("top"))
    # One row for each block, most_blocks at most, so it is safe to broadcast.
    follows = F.broadcast(tops.select("block", F.coalesce(F.lag("top").over(Window.orderBy("block")), F.lit(high)).alias(id_col)))
    copies = docs.join(follows, id_col).select(*docs.columns, "block", F.lit(True).alias("copy"))
    inside = Window.partitionBy("block").orderBy("copy", F.desc(id_col))
    return (derive(docs.select("*", block.alias("block"), F.lit(False).alias("copy")).unionByName(copies))
            .select("*", *[F.lead(c).over(inside).alias(f"next_{c}") for c in columns]).where(~F.col("copy")).drop("block", "copy"))


def add_fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with the fingerprint of their whole text, as column fingerprint."""
    return docs.withColumn("hashed", grams(F.col(text_col))).withColumn("fingerprint", winnow(F.col("hashed"))).drop("hashed")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, text and fingerprint of every whole text; null is an empty text.

    Empty and blank texts have an empty fingerprint; equal texts have equal ones.
    """
    return add_fingerprint(docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")))
