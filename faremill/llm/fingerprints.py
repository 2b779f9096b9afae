"""Document fingerprints that estimate containment between texts of any length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.staging import Staging

SHINGLE_WORDS = 5
#: One in so many shingle hashes is retained.
SCALE = 8
WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body (or a lambda in it) names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: Column) -> Column:
    """The sorted 32-bit hashes, below a fixed fraction of their range, of all distinct five-word shingles.

    Words are split at ASCII white space and lower-cased; fewer than five
    count as one shingle.  A text with shingles but no hash in the fraction
    keeps its smallest hash, so no such text is without a sketch.  Null and
    wordless texts have an empty one.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))

    def hashes(words: Column) -> Column:
        shingle = lambda i: F.hash(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))), shingle)

    found = bind(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda words: retain(hashes(words)))
    return F.when(trimmed == "", F.array().cast("array<int>")).otherwise(found)


def retain(hashes: Column) -> Column:
    """What a sketch keeps of some hashes."""
    limit = -(1 << 31) + (1 << 32) // SCALE

    def kept(all_hashes: Column) -> Column:
        below = F.filter(all_hashes, lambda h: h < limit)
        return bind(below, lambda some: F.when(F.size(some) > 0, some).otherwise(F.array(F.array_min(all_hashes))))

    return F.array_sort(F.array_distinct(bind(hashes, kept)))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together, from their sketches."""
    both = F.array_union(a, b)
    return F.when(F.size(both) > 0, retain(both)).otherwise(both)


def shared(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too, however much longer b is; 0 if a is empty."""
    return F.coalesce(F.try_divide(shared(a, b), F.size(a)), F.lit(0.0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty sketches."""
    common = shared(a, b)
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def encode(hashes: Column) -> Column:
    """A sketch as text: eight hex digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited text whose second half is the next document's beginning.

    Returns (key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next) for every row.  The next document is that of the
    next larger key, after the last the first; a single document is followed
    by itself.  Null keys come first, and rows that share a key follow each
    other in the order they are read.  Null texts count as empty.

    Keys are ordered in ranges over many tasks, and only the first keys of
    the ranges meet in one.  A document sends its neighbour just the
    beginning that the neighbour's edited text takes.  ``documents`` is read
    several times and must be a stored table.
    """
    staging = Staging(documents.sparkSession)
    # Row numbers hold only if each reading needs the same columns, so rows are joined by a hash of the key as well.
    same = ["name", "row"]
    texts = documents.select(
        F.col(key).alias("id"), F.xxhash64(key).alias("name"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    sketches = staging.write(texts.select("id", *same, F.char_length("text").cast("long").alias("n_chars"), sketch(F.col("text")).alias("own")), "sketches")
    ranges = sketches.select("id", *same, "n_chars").repartitionByRange("id", "row").withColumn("range", F.spark_partition_id())
    ranges = staging.write(ranges, "order")
    place = F.struct("id", "row", "name", "n_chars")
    ends = ranges.groupBy("range").agg(F.max(place).alias("last"))
    ends = ends.select("range", F.lag("last").over(Window.orderBy("range")).alias("ended"))
    last = ranges.agg(F.max(place).alias("final"))
    within = Window.partitionBy("range").orderBy("id", "row")
    # Every document knows the one before it, to which it is the next.
    before = (
        ranges.withColumn("before", F.lag(place).over(within))
        .join(F.broadcast(ends), "range").join(F.broadcast(last))
        .select(*same, F.coalesce("before", "ended", "final").alias("before"))
    )
    given = (
        texts.select(*same, "text").join(before, same).join(sketches.select(*same, F.col("own").alias("next")), same)
        .select("before.name", "before.row", "next", F.expr("left(text, int(before.n_chars div 2))").alias("beginning"))
    )
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), beginning)")
    return (
        texts.select(*same, "text").join(sketches, same).join(given, same)
        .select("id", "n_chars", "own", "next", edited.alias("edited"))
        .select("id", "n_chars", "own", "next", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), sketch(F.col("edited")).alias("other"))
        .select(
            F.col("id").alias(key), "n_chars", "edited_sha256", encode(F.col("own")).alias("fingerprint"),
            encode(F.col("other")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )
