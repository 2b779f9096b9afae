"""Near-duplicate vectors by a forest of random-projection trees."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.components import connected_components
from faremill.llm.staging import Staging

TREES = 4
LEAF_ROWS = 512
#: Vectors on the driver from which the trees take their splits, at most.
SAMPLE_ROWS = 20_000
#: Directions that a node tries.
TRIES = 4
#: A split is worth its copies if its sides, raised to this power, sum to less than the node.
SPLIT_POWER = 1.4
#: Vectors of a leaf that are compared with each other, or with as many others, in one group.
GROUP_ROWS = 4096
BLOCK_ROWS = 1024


class Forest:
    """Random directions and splits of a sample; a vector near a split goes to both sides.

    Splits avoid places where many vectors lie, as all of these would be
    copied.  A node that no split makes smaller at a fair number of copies,
    such as a crowd of near copies narrower than the margin, stays a leaf.
    """

    def __init__(self, sample: list[list[float]], leaf_rows: float, margin: float):
        self.margin = margin
        width = max(map(len, sample), default=1)
        rows = np.zeros((len(sample), width))
        for row, vector in zip(rows, sample, strict=True):
            row[: len(vector)] = vector
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        draw = np.random.default_rng(11)
        # The first nodes are the roots; a leaf has no sides.
        members = [np.arange(len(rows))] * TREES
        directions, splits, sides = [], [], []
        for node in itertools.count():
            if node == len(members):
                break
            own, members[node] = members[node], None
            split = self.best_split(rows[own], draw) if len(own) > leaf_rows else None
            if split is None:
                directions.append(np.zeros(width, dtype="float32"))
                splits.append(0.0)
                sides.append((-1, -1))
                continue
            direction, at, along = split
            directions.append(direction)
            splits.append(at)
            sides.append((len(members), len(members) + 1))
            members += [own[along <= at + margin], own[along > at - margin]]
        self.directions, self.splits, self.sides = np.array(directions), np.array(splits), np.array(sides)

    def best_split(self, rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, float, np.ndarray] | None:
        """(direction, split, places along it) at the least cost, or None if none is worth its copies."""
        directions = draw.normal(size=(TRIES, rows.shape[1])).astype("float32")
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        best, least = None, float(len(rows)) ** SPLIT_POWER
        for direction in directions:
            along = rows @ direction
            ordered = np.sort(along)
            at = ordered[(np.linspace(0.02, 0.98, 49) * len(rows)).astype("int64")]
            low = np.searchsorted(ordered, at + self.margin, side="right")
            high = len(rows) - np.searchsorted(ordered, at - self.margin, side="right")
            cost = low**SPLIT_POWER + high**SPLIT_POWER
            k = cost.argmin()
            if cost[k] < least:
                best, least = (direction, at[k], along), cost[k]
        return best

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that a unit vector falls in; leaves of different trees differ."""
        directions = np.zeros((len(self.directions), vectors.shape[1]), dtype="float32")
        shared = min(vectors.shape[1], self.directions.shape[1])
        directions[:, :shared] = self.directions[:, :shared]
        found = []
        for root in range(TREES):
            row, node = np.arange(len(vectors)), np.full(len(vectors), root)
            while len(row):
                ended = self.sides[node, 0] < 0
                found.append((row[ended], node[ended]))
                row, node = row[~ended], node[~ended]
                off = np.einsum("ij,ij->i", vectors[row], directions[node]) - self.splits[node]
                low, high = off <= self.margin, off > -self.margin
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([self.sides[node[low], 0], self.sides[node[high], 1]])
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def deal_leaves(routed: DataFrame, most: int = GROUP_ROWS) -> DataFrame:
    """One row per vector and group that it is compared in, with ``leaf``, ``block``, ``low`` and ``high``.

    A leaf of more than about ``most`` vectors is dealt into blocks.  Each two
    blocks, and each block with itself, are a group (leaf, low, high), so all
    pairs of the leaf meet once and no task holds the leaf.
    """
    dealt = routed.withColumn("leaf", F.explode("leaves"))
    group = ["label", "size", "leaf"]
    large = routed.select("label", "size", F.explode("leaves").alias("leaf")).groupBy(group).count().where(F.col("count") > most)
    large = large.select(*group, F.ceil(F.col("count") / most).cast("int").alias("blocks"))
    # Only leaves with many vectors are listed, so the list is short.
    dealt = dealt.join(F.broadcast(large), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def compare_leaf(f: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a group of a leaf: per vector the copies it links with, and the smallest id it is joined to.

    In a group of two blocks only vectors of different blocks are compared.

    A pair that also meets in an earlier leaf is left to that one, so every
    link counts once.  Nothing is kept per pair but one bit.
    """
    f = f.sort_values("rep").reset_index(drop=True)
    x = np.stack(f["embedding"].to_numpy()).astype("float64")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    leaf = f["leaf"].iloc[0]
    owner = np.repeat(np.arange(len(f)), f["leaves"].map(len))
    earlier, codes = np.unique(np.concatenate(f["leaves"].to_numpy()), return_inverse=True)
    met = np.zeros((len(f), len(earlier)), dtype="float32")
    met[owner, codes] = 1
    met = met[:, earlier < leaf]
    block, crossed = f["block"].to_numpy(), f["low"].iloc[0] != f["high"].iloc[0]
    copies = f["copies"].to_numpy()
    links, bits = np.zeros(len(f), dtype="int64"), []
    for i in range(0, len(f), BLOCK_ROWS):
        linked = (x[i : i + BLOCK_ROWS] @ x.T >= threshold) & (met[i : i + BLOCK_ROWS] @ met.T == 0)
        linked[np.arange(len(linked)), np.arange(i, i + len(linked))] = False
        if crossed:
            linked &= block[i : i + BLOCK_ROWS, None] != block
        links[i : i + BLOCK_ROWS] = linked @ copies
        bits.append(np.packbits(linked, axis=1))
    joined = np.arange(len(f))
    while True:
        before = joined
        for k, packed in enumerate(bits):
            linked = np.unpackbits(packed, axis=1, count=len(f)).astype(bool)
            nearest = np.where(linked, joined, len(f)).min(axis=1)
            own = slice(k * BLOCK_ROWS, k * BLOCK_ROWS + len(linked))
            joined = joined.copy()
            joined[own] = np.minimum(joined[own], nearest)
        joined = joined[joined]
        if (joined == before).all():
            break
    found = links > 0
    return pd.DataFrame({"rep": f["rep"][found], "links": links[found], "joined": f["rep"].to_numpy()[joined][found]})


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Return (key, n_links, component_id, kept) for every vector.

    Vectors of equal label and length link when their cosine is at least
    ``threshold``.  Null labels and vectors, zero vectors and those with null
    or non-finite components link with nothing and are kept.  Equal vectors
    are compared once and counted as often as they occur.

    Each tree parts the vectors again and again along random directions;
    those within ``margin`` of a split go both ways.  The margin is the usual
    distance, along a direction, of two vectors just similar enough, so a tree
    parts few linked pairs and all trees together next to none.  Leaves are
    compared in full, in double precision, large ones block by block.
    """
    spark = vectors.sparkSession
    staging = Staging(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    classes = staging.write(sound.groupBy("label", "embedding").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = classes.select("embedding", F.xxhash64("rep").alias("h")).orderBy("h").limit(SAMPLE_ROWS).collect()
    width = max((len(r["embedding"]) for r in sample), default=1)
    forest = Forest([r["embedding"] for r in sample], max(16, LEAF_ROWS * len(sample) / max(1, largest)), math.sqrt((2 - 2 * threshold) / width))
    id_type = rows.schema["id"].dataType.simpleString()
    label_type = rows.schema["label"].dataType.simpleString()

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, part in f.groupby(f["embedding"].map(len)):
                x = np.stack(part["embedding"].to_numpy()).astype("float64")
                row, leaf = forest.leaves(x / np.linalg.norm(x, axis=1, keepdims=True))
                order = np.argsort(row, kind="stable")
                leaves = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(part)))[:-1])
                yield part.assign(size=size, leaves=leaves)

    routed = classes.mapInPandas(
        route, f"label {label_type}, embedding {rows.schema['embedding'].dataType.simpleString()}, rep {id_type}, copies long, size int, leaves array<bigint>"
    )
    found = deal_leaves(staging.write(routed, "routed")).groupBy("label", "size", "leaf", "low", "high").applyInPandas(
        lambda f: compare_leaf(f, threshold), f"rep {id_type}, links long, joined {id_type}"
    )
    found = staging.write(found, "links")
    staging.drop("routed")
    placed = connected_components(found, "rep", "joined", staging)
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    per_class = (
        classes.join(counted, "rep", "left").join(placed.withColumnRenamed("node", "rep"), "rep", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    )
    return (
        rows.join(per_class, ["label", "embedding"], "left")
        .select(
            F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"), F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
