"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns documents; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm import language, mixing, packing, private, similarity
from faremill.llm.batches import short_batches
from faremill.llm.staging import Staging


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and fill in a missing language from those learned from the others.

    Where no document names a language, none is filled in.
    """
    prototypes = language.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Documents travel as one column, so none of theirs clashes with what is found.
    found = language.identify_language(docs.select(F.struct("*").alias("document"), "text"), prototypes)
    filled = F.col("document").withField("lang", F.coalesce("document.lang", "lang_pred")).alias("document")
    kept = found.where(F.col("lang_pred") != language.UNKNOWN).select(filled).select("document.*")
    # Written here, as the size of batches holds for jobs and not for plans.
    with short_batches(spark):
        return Staging(spark).write(kept, "languages")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates (five-word shingles, 80 %).

    Ids may be null, which come last, or repeated.
    """
    rows = Staging(spark).number(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = similarity.similar_documents(rows.withColumn("_order", order), percent=80, words=5, key="_order")
    first = groups.where("_order._row = component_id._row").select("_order._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return private.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target words."""
    # Rows are told apart by what they hold, so documents are not stored again.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    named = docs.select("*", F.coalesce("doc_id", F.xxhash64("text")).alias("_key"), F.xxhash64(*(c.isNull() for c in columns), *columns).alias("_row"))
    copies = mixing.mix_sources(named, key="_key", row="_row").groupBy("_key", "_row").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    # Equal rows count as one with the copies of all.
    mixed = named.dropDuplicates(["_key", "_row"]).join(copies, ["_key", "_row"])
    return mixed.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, repeats included, into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("private data", redact_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each over the written result of the one before."""
    staging = Staging(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = ""
    for name, stage in STAGES[:-1]:
        docs = staging.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        staging.drop(before)
        before = name.replace(" ", "-")
    return STAGES[-1][1](spark, docs, sf_dir)
