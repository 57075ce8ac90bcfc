"""The operators of this package applied to the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import hmm, languages, licences, manifest, minhash, packing, pieces, quality, repeats, urls, vectors, whitening, winnowing
from paymart.llm.scratch import Scratch


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens stand in sequences of at most 2048 tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, Scratch(docs.sparkSession, "packing"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"), Scratch(spark, "minhash"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"), Scratch(spark, "repeats"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _remainder(divisor: int, id_col: str = "doc_id"):
    """Splits documents for learning and testing, alike in every run."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


#: The least score of an accepted document.
GOOD = 0.7


def quality_rules(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    """Rules for the quality of documents; a quarter of the labels is never learnt from."""
    return quality.learn(docs, labels.where(_remainder(4) != 2), Scratch(docs.sparkSession, "quality"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted."""
    scored = quality.score(docs, labels.where(_remainder(4) != 2), Scratch(docs.sparkSession, "quality"))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, linked and grouped."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), Scratch(spark, "vectors"))


#: Hosts and paths to keep out of the crawl, and exceptions.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by rules on their URLs and else by likeness to URLs that rules decide."""
    return urls.judge(table(spark, folder, "pages"), Scratch(spark, "urls"), URL_RULES)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_and_decode(table(spark, folder, "documents"), model)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that each document holds."""
    return licences.scan(table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document; a seventh of them is never learnt from."""
    docs = table(spark, folder, "documents")
    scored = hmm.score(docs, docs.where(_remainder(7) != 2), Scratch(spark, "hmm"))
    return scored.withColumn("held_out", _remainder(7) == 2)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document.

    The copy's second half is replaced by the beginning of the next document, in descending
    order of ids.
    """
    own = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = winnowing.with_next(own, ["text", "fingerprint"], derive=winnowing.add_fingerprint).withColumn(
        "edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)))
    edited = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "fingerprint",
                           "next_fingerprint", winnowing.grams(F.col("edited")).alias("hashed"))
    edited = edited.withColumn("edited_fingerprint", winnowing.winnow(F.col("hashed")))
    sets = edited.withColumns({f"{c}_hashes": winnowing.hashes(F.col(f"{c}fingerprint")) for c in ("", "edited_", "next_")})
    shown = lambda c: F.concat_ws(" ", F.transform(c, F.hex)).alias(c)
    return sets.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown("fingerprint"), shown("edited_fingerprint"),
                       winnowing.likeness(F.col("_hashes"), F.col("edited__hashes")).alias("near_edited"),
                       winnowing.likeness(F.col("_hashes"), F.col("next__hashes")).alias("near_next"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof that it belongs to the dataset, tried on rows of which a seventh are tampered with."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = manifest.leaf(columns, n_chars=F.try_add("n_chars", F.lit(1)))
    rows = table(spark, folder, "documents").select(
        "doc_id", "lang", manifest.leaf(columns).alias("leaf"), F.when(_remainder(7) == 0, tampered).alias("tampered"))
    proved = manifest.prove(rows, Scratch(spark, "manifest"), keep=["tampered"])
    folded = proved.withColumn("folded_root", manifest.fold(F.coalesce("tampered", "leaf"), F.col("way")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("way")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of each embedding, one row for each."""
    found = whitening.whiten(table(spark, folder, "embeddings"), Scratch(spark, "whitening"))
    one = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", one).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of them is never learnt from."""
    docs = table(spark, folder, "documents")
    found = languages.predict(docs, docs.where(_remainder(3) != 1), Scratch(spark, "languages"))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")
