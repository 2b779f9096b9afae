"""The pipeline operations over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm import (
    fingerprints, language, mixing, packing, private, repeats, resampling, sharding, shortest_first, similarity, urls, vectors, whitening,
)

SHARDS = 40
URL_RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that a mix of 150 % of the corpus takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under the URL rules."""
    return urls.filter_urls(table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards by their id."""
    shards = sharding.assign_shards(table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    prototypes = language.learn_prototypes(documents.where("not held_out"))
    return language.identify_language(documents, prototypes).select("doc_id", "held_out", "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprints.fingerprint_edits(table(spark, folder, "documents"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 % or more."""
    return similarity.similar_documents(table(spark, folder, "documents"), percent=85, words=4)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, with counts and a digest of the sure ones."""
    found = private.find_private_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == private.KINDS.index(kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in private.KINDS]
    digest = F.sha2(private.spell(F.col("sure")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, private.spell(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn towards the words of the benchmark texts."""
    return resampling.resample_towards(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their 16 main components, whitened."""
    return whitening.whiten_vectors(table(spark, folder, "embeddings"))


def full_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into full training sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = shortest_first.pack_shortest_first(table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
