"""Documents with similar word shingles: a size-aware heavy-light set join."""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.batches import short_batches, slices
from faremill.llm.components import connected_components
from faremill.llm.shingles import mix, shingle_sets, sum_by
from faremill.llm.staging import Staging

#: Frequent shingles whose counts order the lists, at most; the order only saves work.
FREQUENT = 200_000
#: Sets of one batch that hold a shingle before it is counted as a candidate for these.
SEEN_OFTEN = 3
#: Bits of the outline by which most pairs are told apart; each tells if an odd number of shingles falls on it.
OUTLINE_BITS = 2048
#: Shingles from which a set also has a fine outline, as they would fill the short one.
LONG = OUTLINE_BITS // 2
#: Members of a list that the others are compared with, one after the other, before all that are still apart.
PIVOTS = 2
#: Next members of a list, in a random order, that each one is compared with after the pivots.
NEIGHBOURS = 16
#: Bits of the bitmap of documents to read again: 2 MB, whatever their number.
MARKS = 1 << 24


class JoinPlan:
    """Which keys a set is filed under, so that any two sets similar enough share one.

    ``percent`` is the least Jaccard similarity in hundredths.  Two sets of
    sizes s and t reach it with ``overlap(s, t)`` common elements.

    Light sets are filed under all their subsets of the overlaps that a light
    partner asks for.  Heavy sets are looked up in inverted lists: as a
    partner holds at least ``percent`` of a set, it holds one of the rarest
    shingles that exceed the rest, and only these lists are scanned.  Frequent
    shingles, as of a common passage, come last and so are seldom scanned.

    The boundary is the last size at which filing the subsets costs no more
    than filing the lists and reading a partner to compare.
    """

    def __init__(self, percent: int, frequent: np.ndarray, counts: np.ndarray):
        self.percent, self.frequent, self.counts = percent, frequent, counts
        self.light = 1
        while self.subset_cost(self.light + 1) <= self.scanned(self.light + 1) + self.light + 1:
            self.light += 1

    def overlap(self, s: int, t: int) -> int:
        return -(-self.percent * (s + t) // (100 + self.percent))

    def overlaps(self, s: int) -> set[int]:
        """Sizes of the subsets that partners of a set of size s share with it."""
        sizes = range(-(-self.percent * s // 100), 100 * s // self.percent + 1)
        return {o for t in sizes if (o := self.overlap(s, t)) <= min(s, t)}

    def subset_cost(self, s: int) -> int:
        return sum(math.comb(s, o) for o in self.overlaps(s))

    def scanned(self, s: int | np.ndarray) -> int | np.ndarray:
        """Lists that a set of size s is looked up in."""
        return s - -(-self.percent * s // 100) + 1

    def keys(self, owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set, key) of all keys of the given sets."""
        sets, keys = [], []
        ends = np.cumsum(sizes)
        for i in np.flatnonzero((sizes > 0) & (sizes <= self.light)):
            own = mix(hashes[ends[i] - sizes[i] : ends[i]]).tolist()
            for o in self.overlaps(len(own)):
                found = [sum(c) for c in itertools.combinations(own, o)]
                keys.append(np.array([x & 0xFFFFFFFFFFFFFFFF for x in found], dtype="uint64") + np.uint64(o))
                sets.append(np.full(len(found), i))
        # Light sets that are similar to the smallest heavy ones are listed too.
        heavy = 100 * sizes >= self.percent * (self.light + 1)
        count = np.zeros(len(hashes), dtype="int64")
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            count = np.where(self.frequent[at] == hashes, self.counts[at], 0)
        # Texts ascend and so do their hashes, so a stable sort orders each text by count and then by hash.
        order = np.argsort(owner << 40 | np.minimum(count, (1 << 40) - 1), kind="stable")
        place = np.arange(len(hashes)) - np.repeat(ends - sizes, sizes)
        listed = heavy[owner] & (place < np.repeat(self.scanned(sizes), sizes))
        sets.append(owner[listed])
        keys.append(hashes[order][listed])
        return np.concatenate(sets), np.concatenate(keys)


def drop_lone(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Of rows sorted by key, size and set, those whose key another set of a near enough size has too.

    A set with less than ``percent`` of another's size cannot be similar to it.
    A partition's first and last rows stay, as their key may go on in the next.
    """
    held, sure = np.zeros((0, 3), dtype="int64"), True
    for f in frames:
        rows = np.concatenate([held, f[["key", "size", "set"]].to_numpy()])
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])]
        near = (rows[1:, 0] == rows[:-1, 0]) & (100 * rows[:-1, 1] >= percent * rows[1:, 1])
        keep = np.concatenate([[sure], near]) | np.concatenate([near, [False]])
        held, sure = rows[-1:], bool(keep[-1])
        yield pd.DataFrame(rows[:-1][keep[:-1]][:, [0, 2]], columns=["key", "set"])
    yield pd.DataFrame(held[:, [0, 2]], columns=["key", "set"])


def fine_outline(hashes: np.ndarray) -> np.ndarray:
    """An outline of at least two bits a shingle; none for a set that is not long."""
    if len(hashes) < LONG:
        return np.zeros(0, dtype="int64")
    bits = 1 << (2 * len(hashes) - 1).bit_length()
    return np.packbits((np.bincount((mix(hashes) % np.uint64(bits)).view("int64"), minlength=bits) & 1).astype("uint8")).view("int64")


def fine_difference(a: Column, b: Column) -> Column:
    """Bits in which two fine outlines differ, null where they cannot be compared.

    An outline twice as long as the other is folded: its halves share their places.
    """
    words = F.least(F.size(a), F.size(b))
    xor = lambda x, y: F.zip_with(x, y, lambda i, j: i.bitwiseXOR(j))
    fold = lambda x: F.when(F.size(x) == 2 * words, xor(F.slice(x, 1, words), F.slice(x, words + 1, words))).otherwise(x)
    return F.when(words > 0, F.aggregate(xor(fold(a), fold(b)), F.lit(0), lambda n, x: n + F.bit_count(x)))


def joining_pairs(a: np.ndarray, b: np.ndarray) -> list[bool]:
    """Which pairs, taken in turn, join groups that the ones before left apart."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    joins = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        x, y = top(x), top(y)
        joins.append(x != y)
        above[x] = y
    return joins


def mark_of(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The word and bit in the bitmap of a row's hash."""
    place = rows.to_numpy().view("uint64") % np.uint64(MARKS)
    return (place >> np.uint64(6)).astype("int64"), (np.uint64(1) << (place & np.uint64(63))).view("int64")


def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        word, bits = mark_of(f["row"])
        yield pd.DataFrame({"word": word, "bits": bits})


def similar_documents(documents: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, n_shingles, component_id) for every document.

    Documents link when the Jaccard similarity of their shingle sets is at
    least ``percent`` hundredths; a component is named by its smallest key.
    Null and wordless texts have an empty set and link with nothing.  Keys may
    be null or repeated: every row is returned once.

    Equal sets are one node from the start.  Sets that share a key are first
    compared with one of them, the key's pivot, then those still apart with
    another, and then with a few others: this joins groups of near copies
    without comparing all pairs.  What is still apart is compared with each
    other, so no link is lost.
    """
    staging = Staging(documents.sparkSession)
    # Keys stay out of pandas, which turns integers beside a null into floats; a hash of the row is never null.
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))

    def sets_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        owner, hashes = shingle_sets(texts, words)
        sizes = np.bincount(owner, minlength=len(texts))
        return owner, hashes, sizes, mix(sum_by(owner, mix(hashes), len(texts)) + sizes.astype("uint64")).view("int64")

    @F.pandas_udf("n_shingles long, set long, outline array<bigint>, fine array<bigint>")
    def measure(given: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in given]
        found = [pd.DataFrame({"n_shingles": np.zeros(0, dtype="int64"), "set": np.zeros(0, dtype="int64"), "outline": [], "fine": []})]
        for part in slices(texts):
            owner, hashes, sizes, name = sets_of(texts[part])
            bits = np.bincount(owner * OUTLINE_BITS + (mix(hashes) % np.uint64(OUTLINE_BITS)).view("int64"), minlength=len(sizes) * OUTLINE_BITS)
            bits = (bits & 1).astype("uint8").reshape(len(sizes), OUTLINE_BITS)
            fine = [fine_outline(hashes[end - size : end]) for end, size in zip(np.cumsum(sizes), sizes, strict=True)]
            found.append(pd.DataFrame({"n_shingles": sizes, "set": name, "outline": [*np.packbits(bits, axis=1).view("int64")], "fine": fine}))
        return pd.concat(found[1:] or found, ignore_index=True)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = list(dict.fromkeys(t for t in f["text"] if t))
            found = np.concatenate([np.zeros(0, dtype="uint64"), *(sets_of(texts[part])[1] for part in slices(texts))])
            found.sort()  # in place, as there are millions and few are frequent
            often = np.unique(found[SEEN_OFTEN - 1 :][found[SEEN_OFTEN - 1 :] == found[: 1 - SEEN_OFTEN]])
            yield pd.DataFrame({"hash": often.view("int64"), "sets": np.searchsorted(found, often, "right") - np.searchsorted(found, often)})

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = list(dict.fromkeys(t for t in f["text"] if t))
            for part in slices(texts):
                owner, hashes, sizes, name = sets_of(texts[part])
                of, keys = plan.keys(owner, hashes, sizes)
                yield pd.DataFrame({"key": keys.view("int64"), "size": sizes[of], "set": name[of]})

    with short_batches(documents.sparkSession):
        measured = staging.write(rows.select("doc", "row", measure("text").alias("found")), "measured").select("doc", "row", "found.*")
    counted = rows.select("text").mapInPandas(count, "hash long, sets long").groupBy("hash").agg(F.sum("sets").alias("sets"))
    frequent = np.array(sorted(counted.orderBy(F.desc("sets"), "hash").limit(FREQUENT).collect()), dtype="int64").reshape(-1, 2)
    plan = JoinPlan(percent, frequent[:, 0].astype("uint64"), frequent[:, 1])
    order = ["key", "size", "set"]
    filed = rows.select("text").mapInPandas(file, "key long, size long, set long").repartitionByRange(*order).sortWithinPartitions(*order)
    with short_batches(documents.sparkSession, 2_500):  # of texts, but also of the many short rows made from them
        lists = staging.write(filed.mapInPandas(partial(drop_lone, percent=percent), "key long, set long"), "lists")
    # One document stands for each set of a list.
    known = lists.select("set").distinct().join(measured, "set").groupBy("set").agg(F.min(F.struct("row", "n_shingles", "outline")).alias("as"))
    known = staging.write(known.select("set", "as.row", F.col("as.n_shingles").alias("size"), "as.outline"), "known")

    def spelled(sets: DataFrame) -> DataFrame:
        """The shingles of some sets, read from their documents' texts.

        A bitmap of fixed size tells every task which documents to read, so no
        text is shuffled.  It may let others through, which join nothing or,
        as copies with the same key or by chance, repeat a set.
        """
        marks = known.join(sets, "set").select("row").mapInPandas(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
        bitmap = np.zeros(MARKS // 64, dtype="int64")
        for row in marks.collect():
            bitmap[row["word"]] = row["bits"]

        def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                word, bit = mark_of(f["row"])
                f = f[(bitmap[word] & bit != 0) & f["text"].notna()].drop_duplicates("row")
                for part in slices(f["text"].tolist()):
                    _, hashes, sizes, name = sets_of(f["text"].iloc[part].tolist())
                    yield pd.DataFrame({"set": name, "shingles": np.split(hashes.view("int64"), np.cumsum(sizes)[:-1])})

        return rows.mapInPandas(spell, "set long, shingles array<bigint>")

    def few(differ, total):
        """Whether sets that differ in so many of their shingles in all can be similar enough."""
        return differ * (100 + percent) <= total * (100 - percent)

    def alike(a: str, b: str) -> Column:
        """Whether two outlines leave it open that the sets are similar enough.

        Each bit in which they differ is a shingle that one of the sets lacks.
        """
        differ = reduce(operator.add, (F.bit_count(F.col(f"{a}.outline")[i].bitwiseXOR(F.col(f"{b}.outline")[i])) for i in range(OUTLINE_BITS // 64)))
        return few(F.greatest(differ, F.abs(F.col(f"{a}.size") - F.col(f"{b}.size"))), F.col(f"{a}.size") + F.col(f"{b}.size"))

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pairs of members near each other in their list that may be similar enough, as many as join them."""
        for f in frames:
            key, sets, component, size = (f[c].to_numpy() for c in ("key", "set", "component", "size"))
            outline = np.stack(f["outline"].to_numpy()) if len(f) else np.zeros((0, OUTLINE_BITS // 64), dtype="int64")
            pairs = [np.zeros((0, 2), dtype="int64")]
            for step in range(1, NEIGHBOURS + 1):
                x = np.flatnonzero((key[step:] == key[:-step]) & (component[step:] != component[:-step]))
                y = x + step
                differ = np.maximum(np.bitwise_count(outline[x] ^ outline[y]).sum(axis=1, dtype="int64"), abs(size[x] - size[y]))
                close = few(differ, size[x] + size[y])
                pairs.append(np.stack([x[close], y[close]], axis=1))
            x, y = np.concatenate(pairs).T
            joins = np.array(joining_pairs(component[x], component[y]), dtype=bool)
            yield pd.DataFrame({"a": sets[x[joins]], "b": sets[y[joins]]})

    def links(rough: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar enough, by their whole sets; few pairs too different get here."""
        side = lambda c: whole.select(F.col("set").alias(c), F.col("shingles").alias(f"shingles_{c}"))
        rough = staging.write(rough.distinct(), f"{name}-likely")
        # Long sets fill their short outlines; the fine ones spare most of their shingles the way.
        fine = measured.where(F.size("fine") > 0).join(rough.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set", "left_semi")
        fine = staging.write(fine.select("set", "n_shingles", "fine").dropDuplicates(["set"]), f"{name}-fine")
        of = lambda c: fine.select(F.col("set").alias(c), F.struct("n_shingles", "fine").alias(f"of_{c}"))
        close = few(fine_difference(F.col("of_a.fine"), F.col("of_b.fine")), F.col("of_a.n_shingles") + F.col("of_b.n_shingles"))
        rough = rough.join(of("a"), "a", "left").join(of("b"), "b", "left").where(F.coalesce(close, F.lit(True)))
        rough = staging.write(rough.select("a", "b"), f"{name}-rough")
        staging.drop(f"{name}-fine")
        whole = spelled(rough.select(F.explode(F.array("a", "b")).alias("set")).distinct())
        with short_batches(documents.sparkSession):
            whole = staging.write(whole, f"{name}-sets")
        if not whole.groupBy("set").count().where("count > 1").isEmpty():
            whole = whole.dropDuplicates(["set"])
        full = rough.join(side("a"), "a").join(side("b"), "b")
        full = full.withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
        union = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
        near = staging.write(full.where(F.col("common") * 100 >= union * percent).select("a", "b"), name)
        staging.drop(f"{name}-sets")
        return near

    found: list[DataFrame] = []
    rest, placed = lists, known.select(F.col("set").alias("node"), F.col("set").alias("component"))

    def still_apart() -> DataFrame:
        """The lists whose members are not all joined yet, with the smallest member as pivot."""
        placed_rest = rest.join(placed.withColumnRenamed("node", "set"), "set", "left").select("key", "set", F.coalesce("component", "set").alias("component"))
        ends = placed_rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("set", "component")).alias("pivot"))
        return placed_rest.join(ends.where("low < high").select("key", "pivot"), "key")

    for turn in range(PIVOTS):
        apart = staging.write(still_apart(), f"apart-{turn}")
        staging.drop("lists" if turn == 0 else f"apart-{turn - 1}")
        pairs = apart.where("component <> pivot.component").select(F.col("pivot.set").alias("a"), F.col("set").alias("b")).distinct()
        pairs = pairs.join(known.alias("x"), F.col("a") == F.col("x.set")).join(known.alias("y"), F.col("b") == F.col("y.set")).where(alike("x", "y"))
        near = links(pairs.select("a", "b"), f"near-{turn}")
        rest = apart.where("set <> pivot.set").select("key", "set")
        if near.isEmpty():
            break
        found.append(near)
        placed = connected_components(reduce(DataFrame.union, found), "a", "b", staging, f"graph-{turn}")
    # Outlines travel with the lists, so pairs are told apart where they meet and never stored.
    crowds = staging.write(still_apart().drop("pivot").join(known.drop("row"), "set"), "crowds")
    mixed = crowds.withColumn("order", F.xxhash64("key", "set")).repartitionByRange("key", "order").sortWithinPartitions("key", "order")
    near = links(mixed.mapInPandas(neighbours, "a long, b long"), "near-neighbours")
    found.append(near)
    placed = connected_components(reduce(DataFrame.union, found), "a", "b", staging, "graph-neighbours")
    rest = crowds.select("key", "set")
    apart = staging.write(still_apart().drop("pivot").join(known.drop("row"), "set"), "apart")
    a, b = apart.alias("x"), apart.alias("y")
    other = a.join(b, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & alike("x", "y"))
    far = links(other.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")), "far")
    placed = connected_components(reduce(DataFrame.union, [*found, far]), "a", "b", staging, "graph")
    for name in ("apart", "crowds", f"apart-{turn}", "known"):
        staging.drop(name)

    joined = measured.where("n_shingles > 0").join(placed.withColumnRenamed("node", "set"), "set", "left")
    joined = joined.select("doc", "n_shingles", F.coalesce("component", "set").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = joined.join(smallest, "component").select("doc", "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))
    return named.union(measured.where("n_shingles = 0").select("doc", "n_shingles", F.col("doc").alias("component_id"))).withColumnRenamed("doc", key)
