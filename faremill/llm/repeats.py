"""Passages that repeat across or within documents, found by suffix arrays and removed."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.shingles import BASE, INVERSE, mix, powers
from faremill.llm.staging import Staging
from faremill.llm.suffixes import common_prefixes, suffix_array

#: Bytes of a string that must not occur twice.
LENGTH = 100
#: Bytes of an anchor; each string is dealt by the anchor in it with the lowest hash.
ANCHOR = 32
#: Bytes of a document handled as one row; each piece also holds the start of the next.
PIECE = 1 << 14
#: Strings in a row that are compared across shards together.
PART = 8
#: Bytes worked on at once.
BLOCK = 1 << 21
PLACE_BITS = 23

RUN = "doc long, row long, start long, windows long"


@functools.lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, 256, dtype="uint64")


@functools.lru_cache(maxsize=1)
def base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, 1 << bits), powers(INVERSE, 1 << bits)


class Hashes:
    """Hashes of any substrings of a block of bytes, from prefix sums."""

    def __init__(self, raw: np.ndarray):
        up, self.down = base_powers(max(len(raw).bit_length(), BLOCK.bit_length()))
        self.sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(byte_values()[raw] * up[: len(raw)], dtype="uint64")])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts] + np.asarray(lengths, dtype="uint64"))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    count = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), np.iinfo("uint64").max, dtype="uint64")
    rows.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as pieces (doc, row, at, data): a piece owns PIECE bytes from ``at`` and shows what strings from there need."""
    for f in frames:
        rows, held = [], 0
        for doc, row, text in zip(f["doc"], f["row"], f["text"], strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            for at in range(0, max(len(data), 1), PIECE):
                rows.append((doc, row, at, data[at : at + PIECE + LENGTH - 1]))
                held += len(rows[-1][3])
                if held > BLOCK - 2 * PIECE:
                    yield pd.DataFrame(rows, columns=["doc", "row", "at", "data"])
                    rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["doc", "row", "at", "data"])


def anchored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings in a row that have the same anchor, as (anchor, content, doc, row, start, windows).

    ``windows`` strings begin at ``start`` and after it; ``content`` is the
    hash of all their bytes.  Equal strings have equal anchors wherever they
    stand, so they can only meet under one anchor.
    """
    for f in cut(frames):
        raw = np.frombuffer(b"".join(f["data"]), dtype="uint8")
        if len(raw) < LENGTH:
            continue
        sizes = f["data"].map(len).to_numpy()
        ends = np.cumsum(sizes)
        hashes = Hashes(raw)
        places = np.arange(len(raw) - ANCHOR + 1)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = lowest(hashes.of(places, ANCHOR) & ~low | places.astype("uint64"), LENGTH - ANCHOR + 1)
        piece = np.repeat(np.arange(len(sizes)), sizes)[: len(least)]
        whole = np.arange(len(least)) + LENGTH <= ends[piece]
        least = np.where(whole, (least & low).astype("int64"), -1)
        turn = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        windows = np.diff(np.concatenate([turn, [len(least)]]))
        turn, windows = turn[least[turn] >= 0], windows[least[turn] >= 0]
        piece = piece[turn]
        yield pd.DataFrame({
            "anchor": hashes.of(least[turn], ANCHOR).view("int64"),
            "content": hashes.of(turn, windows + LENGTH - 1).view("int64"),
            "doc": f["doc"].to_numpy()[piece], "row": f["row"].to_numpy()[piece],
            "start": f["at"].to_numpy()[piece] + turn - (ends - sizes)[piece], "windows": windows,
        })


def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by anchor, content and place: later copies, and those to compare byte by byte.

    A later copy of a content repeats it whole (``compare`` false).  The first
    one is compared if its anchor has other contents too.  What begins or ends
    a partition is always compared, as its anchor may go on in the next one.
    """
    columns = ["anchor", "doc", "row", "start", "windows", "compare"]
    held, before, sure = None, None, True
    for f in frames:
        if not len(f):
            continue
        names = f[["anchor", "content"]].to_numpy()
        first = np.concatenate([[before is None or (names[0] != before).any()], (names[1:] != names[:-1]).any(axis=1)])
        before = names[-1]
        yield f[~first].assign(compare=False)[columns]
        firsts = pd.concat([held, f[first]]) if held is not None else f[first]
        if not len(firsts):
            continue
        anchors = firsts["anchor"].to_numpy()
        same = anchors[1:] == anchors[:-1]
        keep = np.concatenate([[sure], same]) | np.concatenate([same, [False]])
        held, sure = firsts.iloc[-1:], bool(keep[-1])
        yield firsts.iloc[:-1][keep[:-1]].assign(compare=True)[columns]
    if held is not None:
        yield held.assign(compare=True)[columns]


class Shard:
    """The strings of a frame of rows (anchor, doc, row, start, data), sorted by the first four, in one suffix array.

    ``window`` is each string's place in the frame's bytes, ``segment`` its
    row.  ``repeated`` strings have an equal one before them.  Anchors that
    begin or end the frame may go on in other shards: the first occurrences
    under them are ``open``.
    """

    def __init__(self, f: pd.DataFrame):
        self.rows = f
        sizes = f["data"].map(len).to_numpy()
        self.raw = raw = np.frombuffer(b"".join(f["data"]), dtype="uint8")
        starts, windows = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
        self.segment = segment = np.repeat(np.arange(len(f)), windows)
        self.within = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.window = window = starts[segment] + self.within
        self.owner = np.repeat(np.arange(len(f)), sizes)
        listed = np.zeros(len(raw), dtype=bool)
        listed[window] = True
        order = suffix_array(raw)
        order = order[listed[order]]
        before = np.full(len(raw), -1)
        before[order[1:]] = order[:-1]
        shared = common_prefixes(raw, before, starts, windows, LENGTH)
        groups = np.flatnonzero(shared[order] < LENGTH)
        first = np.zeros(len(raw), dtype=bool)
        # Equal strings share an anchor, so within a group the place in the shard follows document and start.
        first[np.minimum.reduceat(order, groups)] = True
        self.repeated = ~first[window]
        anchor = f["anchor"].to_numpy()
        self.open = np.flatnonzero(((anchor == anchor[0]) | (anchor == anchor[-1]))[segment] & ~self.repeated)
        self.hashes = Hashes(raw)

    def runs(self, at: np.ndarray, windows: np.ndarray | int) -> pd.DataFrame:
        """``windows`` strings from each of the strings ``at``, as runs."""
        s = self.segment[at]
        doc, row, start = (self.rows[c].to_numpy()[s] for c in ("doc", "row", "start"))
        return pd.DataFrame({"doc": doc, "row": row, "start": start + self.within[at], "windows": windows})

    def repeats(self) -> pd.DataFrame:
        """All repeated strings, as runs."""
        repeated, segment = self.repeated, self.segment
        joined = np.concatenate([[False], repeated[1:] & repeated[:-1] & (segment[1:] == segment[:-1])])
        begin = repeated & ~joined
        return self.runs(np.flatnonzero(begin), np.bincount(np.cumsum(begin)[repeated] - 1, minlength=int(begin.sum())))

    def parts(self) -> pd.DataFrame:
        """The open strings, up to PART in a row together, under the hash of the bytes that these share.

        Strings are told apart by where their anchor stands in them, so equal
        ones are in parts with equal shared bytes.
        """
        going_on = np.zeros(len(self.rows), dtype=bool)
        going_on[self.segment[self.open]] = True
        found = np.flatnonzero(going_on[self.owner[: len(self.raw) - ANCHOR + 1]])
        found = found[self.hashes.of(found, ANCHOR).view("int64") == self.rows["anchor"].to_numpy()[self.owner[found]]]
        # A string's anchor is the first of its kind in the row.
        rows, first = np.unique(self.owner[found], return_index=True)
        anchor_at = np.zeros(len(self.rows), dtype="int64")
        anchor_at[rows] = found[first]
        segment = self.segment[self.open]
        part = (anchor_at[segment] - self.window[self.open]) // PART
        turn = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (part[1:] != part[:-1])])[: len(part)])
        begin, end = self.open[turn], self.open[np.concatenate([turn[1:], [len(part)]])[: len(turn)] - 1]
        shared = self.hashes.of(anchor_at[segment[turn]] - part[turn] * PART, LENGTH - PART + 1).view("int64")
        data = [self.raw[a : b + LENGTH].tobytes() for a, b in zip(self.window[begin], self.window[end], strict=True)]
        return self.runs(begin, end - begin + 1).assign(anchor=shared, data=data)


def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shard's repeated strings, as runs without ``data``, and the parts to compare with other shards."""
    columns = ["anchor", "doc", "row", "start", "windows", "data"]
    for f in frames:
        if len(f):
            shard = Shard(f)
            yield shard.repeats().assign(anchor=0, data=None)[columns]
            yield shard.parts()[columns]


def compare_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repeated strings of shards of parts, as runs, and open strings, each with its hash, to be merged."""
    columns = ["string", "doc", "row", "start", "windows", "merge"]
    for f in frames:
        if len(f):
            shard = Shard(f)
            yield shard.repeats().assign(string=0, merge=False)[columns]
            string = shard.hashes.of(shard.window[shard.open], LENGTH).view("int64")
            yield shard.runs(shard.open, 1).assign(string=string, merge=True)[columns]


def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of the shards' strings sorted by hash and place, all but the first of each, found by binary search."""
    last = None
    for f in frames:
        if not len(f):
            continue
        string = f["string"].to_numpy()
        again = np.searchsorted(string, string) < np.arange(len(f))
        if last is not None:
            again |= string == last
        last = string[-1]
        yield f[again].assign(windows=1)[["doc", "row", "start", "windows"]]


class Remains:
    """What is left of one document while its pieces pass in order."""

    def __init__(self, doc: int):
        self.doc, self.bytes, self.removed, self.spans = doc, 0, 0, 0
        self.digest, self.reach, self.inside = hashlib.sha256(), 0, False

    def add(self, at: int, data: bytes, starts: np.ndarray, windows: np.ndarray) -> None:
        raw = np.frombuffer(data, dtype="uint8")[:PIECE]
        edge = np.zeros(PIECE + 1, dtype="int64")
        ends = starts - at + windows + LENGTH - 1
        np.add.at(edge, starts - at, 1)
        np.add.at(edge, np.minimum(ends, PIECE), -1)
        gone = np.cumsum(edge)[: len(raw)] > 0
        gone[: max(self.reach - at, 0)] = True
        self.reach = max(self.reach, at + int(ends.max(initial=0)))
        self.digest.update(raw[~gone].tobytes())
        self.bytes += len(raw)
        self.removed += int(gone.sum())
        self.spans += int((gone & ~np.concatenate([[self.inside], gone[:-1]])).sum()) if len(raw) else 0
        self.inside = bool(gone[-1]) if len(raw) else self.inside

    def result(self) -> tuple:
        return self.doc, self.bytes, self.removed, self.spans, self.digest.hexdigest()


def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents without their repeats, from pieces in order, each after the runs that start in it."""
    columns = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    row, now, nothing = None, None, np.zeros(0, dtype="int64")
    packed = nothing
    for f in frames:
        done = []
        for doc, this, at, data, runs in zip(f["doc"], f["row"], f["at"], f["data"], f["runs"], strict=True):
            if data is None:
                packed = np.asarray(runs, dtype="int64")
                continue
            if this != row:
                if now:
                    done.append(now.result())
                row, now = this, Remains(doc)
            now.add(at, data, packed >> 16, packed & 0xFFFF)
            packed = nothing
        yield pd.DataFrame(done, columns=columns)
    if now:
        yield pd.DataFrame([now.result()], columns=columns)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Return (key, n_bytes, n_removed, n_spans, kept_sha256) for every row.
    Texts count as UTF-8; null texts are empty.  Earlier means a smaller key
    (null first; rows of one key in the order they are read), or an earlier
    place in the same text.  ``documents`` is read three times and must be a
    stored table; its keys are whole numbers.

    Strings are dealt by an anchor in them, so equal ones meet without
    comparing all shards.  Copies of whole stretches fold at once; the rest is
    cut from the texts and sorted into one suffix array per shard.  Where an
    anchor fills several shards, its strings are dealt again, in short parts by
    the longer stretch that a part's strings share, and only what fills several
    shards even then is merged string by string.
    """
    staging = Staging(documents.sparkSession)
    least = F.lit(-(1 << 63))
    rows = documents.select(
        F.coalesce(F.col(key).cast("long"), least).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text")
    )
    place = ["doc", "row", "start"]
    runs = rows.mapInPandas(anchored, f"anchor long, content long, {RUN}")
    order = ["anchor", "content", *place]
    folded = runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(fold, f"anchor long, {RUN}, compare boolean")
    folded = staging.write(folded, "folded")

    pieces = rows.mapInPandas(cut, "doc long, row long, at long, data binary")
    piece_of = (F.col("start") - F.col("start") % PIECE).alias("at")
    asked = folded.where("compare").select("anchor", "row", "start", "windows", piece_of)
    data = F.expr(f"substring(data, cast(start - at + 1 as int), cast(windows + {LENGTH - 1} as int))")
    strings = pieces.join(asked, ["row", "at"]).select("anchor", *place, data.alias("data"))
    strings = staging.write(strings, "strings")
    shards = strings.repartitionByRange("anchor", *place).sortWithinPartitions("anchor", *place)
    compared = staging.write(shards.mapInPandas(compare, f"anchor long, {RUN}, data binary"), "compared")
    parts = compared.where("data is not null").select("anchor", *place, "data")
    parts = parts.repartitionByRange("anchor", *place).sortWithinPartitions("anchor", *place)
    parts = staging.write(parts.mapInPandas(compare_parts, f"string long, {RUN}, merge boolean"), "parts")
    across = parts.where("merge").repartitionByRange("string").sortWithinPartitions("string", *place).mapInPandas(merge, RUN)

    columns = ["row", "start", "windows"]
    within = compared.where("data is null").select(columns).union(parts.where("not merge").select(columns))
    found = folded.where("not compare").select(columns).union(within).union(across.select(columns))
    found = found.groupBy("row", piece_of).agg(F.collect_list(F.shiftleft("start", 16) + F.col("windows")).alias("runs"))
    found = found.select(least.alias("doc"), "row", "at", F.lit(None).cast("binary").alias("data"), "runs")
    whole = pieces.withColumn("runs", F.lit(None).cast("array<bigint>")).union(found)
    whole = whole.repartition("row").sortWithinPartitions("row", "at", F.col("data").isNotNull())
    kept = whole.mapInPandas(remove, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return kept.select(F.nullif("doc", least).alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256")
