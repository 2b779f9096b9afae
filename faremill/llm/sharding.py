"""Dealing documents into shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.numbering import number_rows
from faremill.llm.staging import Staging

#: Multiplier of the 64-bit linear congruential generator that the published method names.
LCG_MULTIPLIER = 2862933555777941757
LOW_32 = 0xFFFFFFFF


def _next_random(key: Column) -> Column:
    """``key * LCG_MULTIPLIER + 1`` modulo 2^64, in halves, as SQL arithmetic raises an error on overflow."""
    m = [(LCG_MULTIPLIER >> s) & 0xFFFF for s in (0, 16, 32, 48)]
    low, high = key.bitwiseAND(F.lit(LOW_32)), F.shiftrightunsigned(key, 32)
    at_16 = lambda x: F.shiftleft(x.bitwiseAND(F.lit(0xFFFF)), 16)
    first, second = low * m[0], low * m[1]
    bottom = first.bitwiseAND(F.lit(LOW_32)) + at_16(second) + 1
    top = (
        F.shiftrightunsigned(first, 32) + F.shiftrightunsigned(second, 16) + F.shiftrightunsigned(bottom, 32)
        + low * m[2] + at_16(low * m[3]) + high * m[0] + at_16(high * m[1])
    )
    return F.shiftleft(top, 32).bitwiseOR(bottom.bitwiseAND(F.lit(LOW_32)))


def jump_shards(key: Column, shards: int) -> Column:
    """Struct (shard, grown): the shard of a 64-bit key among ``shards``, and among one more.

    A key's jumps ascend and don't depend on the number of shards: its shard
    among n is the last place it visits below n.  Every jump goes up by one
    at least, so ``shards + 1`` steps always end it.
    """
    start = F.struct(
        F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("at"),
        F.lit(0).cast("long").alias("next"), key.alias("random"),
    )

    def step(state: Column, _: Column) -> Column:
        random = _next_random(state["random"])
        reach = F.lit(float(1 << 31)) / (F.shiftrightunsigned(random, 33) + 1).cast("double")
        jumped = F.struct(
            state["at"].alias("before"), state["next"].alias("at"),
            F.floor((state["next"] + 1).cast("double") * reach).cast("long").alias("next"), random.alias("random"),
        )
        return F.when(state["next"] <= shards, jumped).otherwise(state)

    end = lambda s: F.struct(
        F.when(s["at"] == shards, s["before"]).otherwise(s["at"]).cast("int").alias("shard"), s["at"].cast("int").alias("grown")
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, step, end)


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, size, text_crc32, shard, slot, grown_shard) for every document.

    The key and the number of shards alone decide the shard: a rerun, another
    order of rows or changed texts move nothing, and one more shard takes rows
    only into itself.  ``slot`` numbers a shard's rows without gaps from 0.
    ``size`` is the text's UTF-8 bytes plus 16 for the record's header; a null
    text has no bytes.  Null keys share one shard, and so do repeated ones.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    place = jump_shards(F.xxhash64(key), shards)
    rows = documents.select(
        F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        place.alias("place"), F.monotonically_increasing_id().alias("_row"),
    ).select(key, "size", "text_crc32", F.col("place.shard").alias("shard"), F.col("place.grown").alias("grown_shard"), "_row")
    stored = Staging(documents.sparkSession).write(rows, "shards")
    return number_rows(stored, "shard", "_row", "slot").select(key, "size", "text_crc32", "shard", "slot", "grown_shard")
