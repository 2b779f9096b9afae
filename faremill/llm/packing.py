"""Packing documents into training sequences by linear grouping and best fit."""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.batches import short_batches
from faremill.llm.numbering import number_rows
from faremill.llm.staging import Staging

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode lists it, many times in a row.
LONG_RUN = re.compile("[\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Groups of large lengths; more of them waste less room and take longer to plan.
GROUPS = 1024


def byte_letters() -> dict[str, int]:
    """The byte behind each letter that byte-level vocabularies are written in."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> Callable[[str], list[int]]:
    """From a text to its ids in a byte-level BPE vocabulary file, whose ids are its merge ranks.

    tiktoken gives the same ids as the file's own library in a third of the
    time.  Added tokens that a text spells out get their own ids.  Long runs
    of white space, which are one piece but for their last character, are cut
    out beforehand, as the split pattern can't hold them.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    byte_of = byte_letters()
    added = {token["content"]: token["id"] for token in file["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in added and all(c in byte_of for c in t)}
    encode = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    encode_run = tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    apart = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None

    def ids(text: str) -> list[int]:
        found, at = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += encode(text[at : run.start()]) + encode_run(text[run.start() : end])
            at = end
        return found + encode(text[at:])

    def split_ids(text: str) -> list[int]:
        if not apart or not apart.search(text):
            return ids(text)
        return [i for part in apart.split(text) for i in ([added[part]] if part in added else ids(part))]

    return split_ids


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, before them what is over."""
    first = len(ids) % capacity or capacity
    starts = [0, *range(first, len(ids), capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int, key: str, text: str, end_id: int) -> DataFrame:
    """One row per piece of a document's ids followed by ``end_id``."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = byte_encoder(vocabulary)
        for f in frames:
            rows = []
            for k, t in zip(f["key"], f["text"], strict=True):
                ids = np.array([*encode_text(t or ""), end_id], dtype="<u4")
                rows += [(k, i, a, n, zlib.crc32(ids[a : a + n].tobytes())) for i, (a, n) in enumerate(cut(ids, capacity))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> Counter:
    """The fullest configuration that holds size ``first``: how often each size index is used."""
    room = capacity - sizes[first]
    came = np.full(room + 1, -1)  # the size index that reached this sum last
    came[0] = len(sizes)
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == first), room // size)):
            new = np.flatnonzero((came[:-size] >= 0) & (came[size:] < 0)) + size if size <= room else []
            if not len(new):
                break
            came[new] = i
    at = int(np.flatnonzero(came >= 0)[-1])
    used = Counter([first])
    while at:
        used[int(came[at])] += 1
        at -= sizes[came[at]]
    return used


def take(group: list[list[int]], run: int) -> int:
    """Take ``run`` pieces of the group's first length."""
    length, count = group[0]
    group[0][1] = count - run
    if count == run:
        group.pop(0)
    return length


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Recipes (piece lengths, number of sequences) that use up ``counts`` pieces by length.

    Lengths over an eighth of the capacity are large.  Sorted, they form
    groups of about equal cardinality and are rounded up to their group's
    largest, so few sizes are left.  Configurations of these are chosen, the
    largest size left first and with it the fullest filling, each as often as
    the pieces last.  The actual lengths then take their places, and small
    pieces go, longest first, to the sequence with the least room that holds
    them.  Work and memory depend on the number of lengths, not of pieces.
    """
    large = sorted((n for n in counts if n > capacity // 8), reverse=True)
    total = sum(counts[n] for n in large)
    members: dict[int, list[list[int]]] = {}
    seen = 0
    groups: dict[int, int] = {}
    for n in large:
        size = groups.setdefault(seen * GROUPS // total, n)
        members.setdefault(size, []).append([n, counts[n]])
        seen += counts[n]
    sizes = list(members)
    left = [sum(c for _, c in members[s]) for s in sizes]
    room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for first in range(len(sizes)):
        while left[first]:
            used = fullest(sizes, left, first, capacity)
            times = min(left[i] // n for i, n in used.items())
            slots = [sizes[i] for i, n in used.items() for _ in range(n)]
            for i, n in used.items():
                left[i] -= n * times
            need = Counter(slots)
            while times:
                # As many sequences as get the same actual lengths; a group gives its longest first.
                run = min([times, *(members[size][0][1] // n for size, n in need.items())]) or 1
                taken = [take(members[size], run) for size in slots]
                room[capacity - sum(taken)].append((taken, run))
                times -= run
    for n in sorted((n for n in counts if n <= capacity // 8), reverse=True):
        count = counts[n]
        while count:
            free = min((r for r in room if r >= n), default=None)
            if free is None:
                each = capacity // n
                whole, rest = divmod(count, each)
                if whole:
                    room[capacity - each * n].append(([n] * each, whole))
                if rest:
                    room[capacity - rest * n].append(([n] * rest, 1))
                break
            taken, run = room[free].pop()
            each = min(free // n, count)
            fit = min(run, count // each)
            if run > fit:
                room[free].append((taken, run - fit))
            if not room[free]:
                del room[free]
            room[free - each * n].append((taken + [n] * each, fit))
            count -= each * fit
    return [recipe for recipes in room.values() for recipe in recipes]


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """Return (key, piece, start, length, ids_crc32, sequence_id, offset) for every piece of a document.

    A document's ids end with ``end_id``; only documents longer than a
    sequence are cut.  A null or empty text is one piece of one id.  The
    driver plans from the number of pieces per length, at most ``capacity``
    figures; pieces find their sequence by their rank among those as long.
    ``vocabulary`` is a byte-level BPE file, by default that of 50,000 ids in
    the folder named by TOKENIZER_DIR, at the same path on all machines.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    staging = Staging(documents.sparkSession)
    pieces = tokenized_pieces(documents, vocabulary, capacity, key, text, end_id)
    with short_batches(documents.sparkSession):
        pieces = staging.write(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, given, sequence = [], Counter(), 0
    for taken, times in plan_sequences(counts, capacity):
        offset = 0
        for n in taken:
            places.append((n, given[n], sequence, offset))
            given[n] += times
            offset += n
        sequence += times
    places = np.array(sorted(places), dtype="int64").reshape(-1, 4)
    code = places[:, 0] << 48 | places[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rank = f.pop("rank").to_numpy()
            at = np.searchsorted(code, f["length"].to_numpy() << 48 | rank, side="right") - 1
            yield f.assign(sequence_id=places[at, 2] + rank - places[at, 1], offset=places[at, 3])

    ranked = number_rows(pieces, "length", "_row", "rank").drop("_row")
    ranked = ranked.select("key", "piece", "start", "length", "ids_crc32", "rank")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long").withColumnRenamed("key", key)
