"""Suffix arrays and the removal of repeated passages, against plain versions of the same rules."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from faremill.llm.repeats import anchored, compare, remove_repeats
from faremill.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, row long, start string"


@pytest.mark.parametrize("raw", [b"", b"a", b"banana", b"a" * 300, b"ab\0\0\0\0\0\0\0\0", bytes(random.Random(3).choices(b"ab\0", k=2000))])
def test_suffix_array_is_sorted_and_prefixes_are_exact(raw):
    text = np.frombuffer(raw, dtype="uint8")
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    before = np.full(len(raw), -1)
    before[order[1:]] = order[:-1]
    starts = np.arange(0, len(raw), 7)
    got = common_prefixes(text, before, starts, np.minimum(7, len(raw) - starts), 20)
    for at, other in enumerate(before.tolist()):
        shared = 0
        while other >= 0 and shared < 20 and raw[at + shared : at + shared + 1] == raw[other + shared : other + shared + 1] != b"":
            shared += 1
        assert got[at] == shared


def plain(rows):
    """Remove repeats with a dictionary of all strings seen so far."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(seed, n):
    return "".join(random.Random(seed).choices("abcdefgh ü\n", k=n))


def test_removes_what_a_plain_version_removes(spark):
    """Made-up texts: odd ones, copies, a passage in very many texts, and ones longer than a piece."""
    passage, long = made_up(1, 400), made_up(2, 40_000)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "y" * 40_000, long, long, long[5:20_000] + "!" + long[20_000:], passage[:99], passage[:100]]
    texts += [made_up(100 + n, n) + passage[n % 50 : 400 - n % 70] + made_up(900 + n, 60) for n in range(300)]
    texts += [made_up(5, 700)] * 100
    order = list(range(len(texts)))
    random.Random(4).shuffle(order)
    rows = [(None if i == 3 else i * 3 - 50, t) for i, t in zip(order, texts, strict=True)]
    table = spark.createDataFrame([(*r, 1, "extra") for r in rows], SCHEMA).repartition(5)
    got = remove_repeats(table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(rows), key=str)


def test_rows_of_one_key_and_empty_tables(spark):
    """Two made-up rows of one key are two documents, of which one is removed as a copy."""
    table = spark.createDataFrame([(1, made_up(6, 150), 1, "")] * 2, SCHEMA)
    assert sorted(r["n_removed"] for r in remove_repeats(table).collect()) == [0, len(made_up(6, 150).encode())]
    assert remove_repeats(table.limit(0)).count() == 0


def test_a_passage_that_fills_many_shards(spark):
    """Made-up texts around one passage, in shards of 40 rows, so that its strings and their neighbours go on in others."""
    passage = made_up(7, 230)
    rows = [(n, made_up(2000 + n % 350, 90) + passage + made_up(5000 + n % 270, 90)) for n in range(500)]
    table = spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA).repartition(3)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        got = remove_repeats(table).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got)) == sorted(plain(rows))


def test_few_rows_go_to_other_shards():
    """Made-up texts that share a passage: no row for each string around it."""
    passage = made_up(7, 230)
    texts = [made_up(2000 + n, 90) + passage + made_up(5000 + n, 90) for n in range(200)]
    found = pd.concat(anchored(iter([pd.DataFrame({"doc": range(200), "row": range(200), "text": texts})])))
    found["data"] = [texts[d].encode()[s : s + w + 99] for d, s, w in zip(found["doc"], found["start"], found["windows"], strict=True)]
    for _, shard in found.groupby("anchor"):
        if len(shard) == 200:
            shard = shard.sort_values(["doc", "start"])[["anchor", "doc", "row", "start", "data"]]
            assert sum(map(len, compare(iter([shard])))) <= 11 * len(shard)
