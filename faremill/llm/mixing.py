"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size, the excess is shared again."""
    targets: dict = {}
    open_sources = set(sizes)
    while open_sources:
        left = total - sum(targets.values())
        weight = sum(weights[s] for s in open_sources)
        share = {s: left * weights[s] / weight for s in open_sources}
        full = {s for s in open_sources if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return targets


def round_in_pairs(chances: list[float], sizes: list[int], seed: str) -> list[float]:
    """Make all chances but at most one 0 or 1, keeping the expected size and every chance's expectation.

    Two fractional entries trade size until one of them is integral; the
    other goes on to the next.  Entries without size trade nothing and are
    drawn on their own.
    """
    draw = random.Random(seed)
    out = list(chances)
    held = -1
    for i, size in enumerate(sizes):
        if not 0 < out[i] < 1:
            continue
        if size == 0:
            out[i] = float(draw.random() < out[i])
            continue
        if held < 0:
            held = i
            continue
        p, q, ratio = out[held], out[i], sizes[held] / size
        up, down = min((1 - p) * ratio, q), min(p * ratio, 1 - q)
        if draw.random() * (up + down) < down:
            out[held], out[i], done = (1.0, q - up, held) if (1 - p) * ratio <= q else (p + up / ratio, 0.0, i)
        else:
            out[held], out[i], done = (0.0, q + down, held) if p * ratio <= 1 - q else (p - down / ratio, 1.0, i)
        held = i if done == held else held
        if not 1e-12 < out[held] < 1 - 1e-12:
            out[held], held = float(round(out[held])), -1
    return out


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
    key: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None,
) -> DataFrame:
    """Return (key, source, size, source_size, target, copies) for every document.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words, none more than ``most`` times its own.  Each
    document of a source is due the same fractional number of copies; the
    whole part is given, the rest is rounded in groups of bounded size whose
    single leftovers are rounded in the next level's groups, until a source
    has one.  A source's words so miss its target by one document at most.
    The per-source totals are held on the driver: sources are few.  Draws are
    seeded by group and keys ordered, so reruns agree.  ``row`` names a number
    that is returned too and tells rows of equal keys apart.
    """
    staging = Staging(documents.sparkSession)
    rows = staging.write(
        documents.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), (F.col(row) if row else F.lit(0)).cast("long").alias("row")), "sizes"
    )
    totals = {r["source"]: (r["size"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = {s: totals[s][0] for s in order}
    targets = share_out(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share * sum(sizes.values()), most)
    due = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in order}
    # Per-source figures travel with the tasks; nothing is joined, so a hot source moves no rows.
    groups = {s: totals[s][1] // GROUP_ROWS + 1 for s in order}

    def begin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            own = [None if pd.isna(s) else s for s in f["source"]]
            rate = pd.Series([due[s] for s in own], index=f.index, dtype="float64")
            whole = rate.astype("int64")
            yield f.assign(
                source_size=pd.Series([sizes[s] for s in own], index=f.index, dtype="int64"),
                target=pd.Series([targets[s] for s in own], index=f.index, dtype="float64"),
                copies=whole, chance=rate - whole, groups=pd.Series([groups[s] for s in own], index=f.index, dtype="int64"),
            )

    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, source string, size long, row long, source_size long, target double, copies long, chance double, groups long"
    due_rows = rows.mapInPandas(begin, schema).withColumn("part", F.pmod(F.xxhash64("key", "size"), "groups"))

    def settle(group: tuple, f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values(["key", "size"], kind="stable")
        return f.assign(chance=round_in_pairs(f["chance"].tolist(), f["size"].tolist(), repr(group)))

    level, most_groups = 0, max(groups.values(), default=1)
    current, settled = due_rows, []
    while True:
        out = current.withColumn("level", F.lit(level)).groupBy("source", "level", "part").applyInPandas(settle, f"{schema}, part long, level int")
        out = staging.write(out, f"level-{level}")
        open_rows = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(out.where(~open_rows))
        current = out.where(open_rows).drop("level").withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
        if most_groups == 1:
            break
        level, most_groups = level + 1, (most_groups - 1) // GROUP_ROWS + 1
    # The one document left of a source is drawn by its chance.
    drawn = F.pmod(F.xxhash64("key", "size", "source"), F.lit(1 << 30)) / float(1 << 30) < F.col("chance")
    settled.append(current.withColumn("chance", drawn.cast("double")).withColumn("level", F.lit(level)).select(settled[0].columns))
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (F.col("copies") + F.col("chance").cast("long")).alias("copies"),
        *([F.col("row").alias(row)] if row else []),
    )
