"""Resampling documents towards a target distribution by hashed word runs."""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.batches import parts
from faremill.llm.staging import Staging

#: What lies between words: all ASCII but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAPS = re.compile(GAP)
#: Buckets of word runs that a task remembers at once.
KNOWN_RUNS = 500_000


@functools.lru_cache(maxsize=1)
def word_splitter():
    """An untrained pre-tokeniser: gives the words of a lower-cased text with their offsets."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(GAP), "removed")


class Buckets(dict):
    """The bucket of each run of words: the CRC-32 of its UTF-8 bytes modulo their number."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, run: str) -> int:
        if len(self) >= KNOWN_RUNS:
            self.clear()
        self[run] = bucket = zlib.crc32(run.encode()) % self.count
        return bucket


def run_buckets(text: str, longest_run: int, buckets: Buckets) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest_run`` consecutive words."""
    text = text.encode().lower().decode()  # of bytes, only A-Z change
    if longest_run > 1:
        text = GAPS.sub(" ", text)  # a run's words are joined by one space
    count, found, carried = 0, [], []
    for part in parts(text, GAPS):
        part = " ".join([*carried, part])
        words = word_splitter().pre_tokenize_str(part)
        held = len(carried)  # words of the part before, whose own runs are counted
        count += len(words) - held
        for n in range(1, longest_run + 1):
            spans = zip(words[max(held - n + 1, 0) :], words[max(held, n - 1) :], strict=False)
            found.append(np.array([buckets[part[a:b]] for (_, (a, _)), (_, (_, b)) in spans], dtype="<u4"))
        carried = [word for word, _ in words[max(len(words) - longest_run + 1, 0) :]]
    return count, np.concatenate(found)


def hashed_runs(text: Column, longest_run: int, buckets: int) -> Column:
    """A struct of ``words``, their number, and ``buckets``, one unsigned 32-bit number per run."""

    @F.pandas_udf("words long, buckets binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        known = Buckets(buckets)
        found = [run_buckets(t or "", longest_run, known) for t in texts]
        return pd.DataFrame({"words": [n for n, _ in found], "buckets": [b.tobytes() for _, b in found]})

    return hashed(text)


def histogram(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype="int64")
        for f in frames:
            for held in f["buckets"]:
                counts += np.bincount(np.frombuffer(held, dtype="<u4"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "runs": counts[counts > 0]})

    counts = np.zeros(buckets, dtype="int64")
    for r in rows.select("buckets").mapInPandas(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[r["bucket"]] = r["runs"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target against corpus, rounded down."""
    s, t, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda a, b: float((b + 1) * (s + size)) / float((a + 1) * (t + size))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], dtype="int64")


def resample_towards(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1, buckets: int = 10_000,
    seed: int = 2024, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Return (key, n_features, weight, score, rank) for every document.

    Features are all runs of 1 to ``longest_run`` words, repeats included,
    hashed into buckets.  A bucket gains by how much more often it occurs in
    ``target`` than in the documents; ``weight`` is a document's mean gain.
    ``score`` adds Gumbel noise that depends on the key and the seed only, so
    the highest scores are a draw without replacement in proportion to the
    exponentiated weights.  Of the documents with ``least_words`` words,
    ``percent`` hundredths are drawn and numbered from 1; the ``rank`` of the
    others is null.

    Null and empty texts have no features and weight 0.  Keys may be null (all
    with the same noise, last among equal scores) or repeated: every row is
    returned once.  An empty target leaves only the smoothing.  The driver
    holds one figure per bucket and per distinct score, whose range is
    bounded by the logarithms; texts are read once.
    """
    staging = Staging(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), hashed_runs(F.col(text), longest_run, buckets).alias("found"))
    rows = staging.number(rows.select("key", "found.*"), "runs")
    aimed = target.select(hashed_runs(F.col(text), longest_run, buckets).alias("found")).select("found.*")
    gains = bucket_gains(histogram(rows, buckets), histogram(aimed, buckets))

    @F.pandas_udf("long")
    def mean_gain(held: pd.Series) -> pd.Series:
        places = [np.frombuffer(h, dtype="<u4") for h in held]
        return pd.Series([int(gains[p].sum()) // len(p) if len(p) else 0 for p in places], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    n_features = (F.length("buckets") / 4).cast("long").alias("n_features")
    scored = rows.select("key", "_row", "words", n_features, mean_gain("buckets").alias("weight"), noise.alias("noise"))
    scored = staging.write(scored.withColumn("score", F.col("weight") + F.col("noise")).drop("noise"), "scores")
    staging.drop("runs")

    long_enough = F.col("words") >= least_words
    by_score = sorted(scored.where(long_enough).groupBy("score").count().collect(), reverse=True)
    wanted = percent * sum(r["count"] for r in by_score) // 100
    lowest, above = None, 0
    for r in by_score:
        if above < wanted:
            lowest, above = r["score"], above + r["count"]
    in_reach = long_enough & (F.col("score") >= lowest) if wanted else F.lit(False)

    # Sorted across tasks, so neither a score nor a key that many rows share gathers in one.
    order = [F.desc("score"), F.asc_nulls_last("key"), F.asc("_row")]
    drawn = scored.where(in_reach).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    drawn = staging.write(drawn.withColumn("part", F.shiftright("at", 33)), "drawn")
    # One row per task that wrote.
    sizes = drawn.groupBy("part").count()
    starts = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("start"))
    drawn = drawn.join(F.broadcast(starts), "part")
    rank = F.col("at").bitwiseAND((1 << 33) - 1) + F.col("start") + 1
    columns = ["key", "n_features", "weight", "score"]
    ranked = drawn.select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    rest = scored.where(~in_reach).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.unionAll(rest).withColumnRenamed("key", key)
