"""Resampling towards a target, against a plain version of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from faremill.llm import resampling
from faremill.llm.batches import parts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, words string"


def texts() -> list[str | None]:
    """Made-up texts: null, empty, without words, odd letters, copies and a long one."""
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(["the", "Cat", "sat", "naïve", "ΑΣ", "x1", "dog-house", "日本"]) for _ in range(n))
    return [None, "", " \t.,;", "One", "İstanbul  the_cat\x00x", some(5000), *[some(25)] * 3, *(some(n) for n in range(10, 40))]


def plain_draw(documents: list[tuple], target: list[str], percent: int, least_words: int, longest: int, buckets: int) -> dict:
    def features(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {key: features(text) for key, text in documents}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for key, (words, f) in found.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = (words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((k for k in rows if rows[k][0] >= least_words), key=lambda k: (-rows[k][3], k))
    ranks = {k: i + 1 for i, k in enumerate(able[: percent * len(able) // 100])}
    return {k: (*v[1:], ranks.get(k)) for k, v in rows.items()}


@pytest.mark.parametrize(("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 50, 60), (2, 1, 100)])
def test_equals_the_plain_version(spark, longest, buckets, percent):
    rows = [(i * 3, text) for i, text in enumerate(texts())]
    documents = spark.createDataFrame([(*r, "extra", "extra") for r in rows], SCHEMA).repartition(4)
    target = ["The cat sat on the house", "", None]
    got = resampling.resample_towards(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, longest, buckets)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_draw(rows, target, percent, 20, longest, buckets)


def test_long_texts_are_counted_across_their_parts(monkeypatch):
    text = " ".join(texts()[5:12])
    whole = resampling.run_buckets(text, 3, resampling.Buckets(99))
    monkeypatch.setattr("faremill.llm.batches.CHARS_AT_ONCE", 50)
    assert len([*parts(text, resampling.GAPS)]) > 100
    count, buckets = resampling.run_buckets(text, 3, resampling.Buckets(99))
    assert (count, sorted(buckets)) == (whole[0], sorted(whole[1]))


def test_null_and_repeated_keys_and_empty_tables(spark):
    text = " ".join(["word"] * 30)
    documents = spark.createDataFrame([(None, text, "", "")] * 6 + [(1, text, "", "")] * 4, SCHEMA)
    target = spark.createDataFrame([("word",)], "text string")
    got = resampling.resample_towards(documents, target, percent=50).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]
    assert resampling.resample_towards(documents.limit(0), target).count() == 0
    assert resampling.resample_towards(documents, target.limit(0)).count() == 10


def test_draw_follows_the_target(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(["law", "court", "judge"] if i % 10 == 0 else ["ball", "goal", "team"]) for _ in range(40)), "", "") for i in range(400)]
    target = spark.createDataFrame([("court law judge law",)] * 50, "text string")
    drawn = resampling.resample_towards(spark.createDataFrame(rows, SCHEMA), target).where("rank is not null").collect()
    assert len(drawn) == 40 and sum(r["doc_id"] % 10 == 0 for r in drawn) >= 30
