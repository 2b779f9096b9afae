"""Packing documents into training sequences, shortest pack first, over the histogram of lengths."""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.batches import parts, slices
from faremill.llm.numbering import number_rows
from faremill.llm.packing import byte_letters
from faremill.llm.staging import Staging

#: Words outside PLAIN whose ids a task remembers.
KNOWN_WORDS = 500_000
#: Characters whose distinct words are encoded at once; more of them repeat more words and take more memory.
CHARS_ENCODED = 4_000_000
WORD_END = "</w>"
#: How whole-word vocabularies of this kind split a text, and the same for lower-case words that are PLAIN.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\n\p{L}\p{N}]+"
#: Latin letters, digits and signs, without zero bytes, white space and the one letter that is two in lower case:
#: their normal form is themselves.
PLAIN = "^[\x01-\x84\x86-\x9f\xa1-\u012f\u0131-\u024f]+$"
SPACE = re.compile("[ \t-\r]")


class WordIds:
    """The ids of texts, as little-endian 32-bit numbers.

    Vocabularies of whole words drop white space and encode what lies between
    on its own, so a word is encoded once for many texts and its ids are copied
    to all its places.  Plain words go to tiktoken in one call, which gives the
    same ids in a fraction of the time.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        self.added = [token["content"] for token in file["added_tokens"]]
        splits = file["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.plain = None
        if file["model"]["end_of_word_suffix"] == WORD_END and splits == SPLIT_PATTERN:
            self.plain = self.plain_encoding(file["model"]["vocab"])
            self.parts = regex.compile(PLAIN_PARTS)

    def plain_encoding(self, vocabulary: dict[str, int]):
        """An encoding of parts that end with a zero byte, which stands for the mark of a word's end."""
        import tiktoken

        byte_of = byte_letters()
        spelled = {token: (token.removesuffix(WORD_END), b"\0" * token.endswith(WORD_END)) for token in vocabulary}
        ranks = {bytes(map(byte_of.get, word)) + end: vocabulary[t] for t, (word, end) in spelled.items() if all(c in byte_of for c in word)}
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        return tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def spell(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start, size): the ids of all words, and where among them each word has its own."""
        plain = pc.match_substring_regex(words, PLAIN) if self.plain else pc.is_null(words)
        for token in self.added:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        letters = pc.and_(plain, pc.utf8_is_alpha(words))
        plain, letters, spelled = (x.to_numpy(zero_copy_only=False) for x in (plain, letters, words))
        start, size = np.zeros((2, len(words)), dtype="int64")
        found, held = [], 0

        def add(own: np.ndarray, ids: np.ndarray, ends: np.ndarray, gap: int = 0) -> None:
            nonlocal held
            starts = np.concatenate([[0], ends + gap])[:-1]
            start[own], size[own] = starts + held, ends - starts
            found.append(ids)
            held += len(ids)

        if letters.any():  # each of them is one part
            ids = self.plain.encode_to_numpy("\0".join([*spelled[letters], ""]).lower(), disallowed_special=())
            add(letters, ids, np.flatnonzero(self.last[ids]) + 1)
        if (mixed := plain & ~letters).any():  # line feeds tell the words apart
            lines = self.parts.sub("\\g<0>\0", "\n".join([*spelled[mixed], ""]).lower())
            ids = self.plain.encode_to_numpy(lines, disallowed_special=())
            add(mixed, ids, np.flatnonzero(ids == self.plain.encode_single_token(b"\n")), gap=1)
        if not plain.all():
            rest = [self.known.get(w) or self.learn(w) for w in spelled[~plain]]
            add(~plain, np.frombuffer(b"".join(rest), dtype="<u4"), np.cumsum([len(ids) // 4 for ids in rest]))
        return np.concatenate([np.zeros(0, dtype="<u4"), *found]), start, size

    def learn(self, word: str) -> bytes:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self.known[word]

    def look_up(self, texts: list[str]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, "string"))
        coded = words.flatten().dictionary_encode()
        ids, start, size = self.spell(coded.dictionary)
        word = coded.indices.to_numpy()
        size = size[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = ids[np.repeat(start[word] - ends[:-1], size) + np.arange(ends[-1])].astype("<u4").tobytes()
        cuts = (ends[words.offsets.to_numpy()] * 4).tolist()
        return [data[a:b] for a, b in itertools.pairwise(cuts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        found = []
        for part in slices(texts, chars=CHARS_ENCODED):
            batch = texts[part]
            found += self.look_up(batch) if len(batch) > 1 else [b"".join(self.look_up([p])[0] for p in parts(batch[0], SPACE))]
        return found


@functools.lru_cache(maxsize=2)
def known_words(path: str) -> WordIds:
    return WordIds(path)


def token_ids(text: Column, vocabulary: str, end_id: int) -> Column:
    """A text's ids and ``end_id``, as little-endian unsigned 32-bit numbers."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        end = np.array([end_id], dtype="<u4").tobytes()
        return pd.Series([ids + end for ids in known_words(vocabulary).encode([t or "" for t in texts])], dtype="object")

    return encode(text)


def plan_packs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of PLACE.

    As many sequences are opened as the ids fill, the last ids in sequences of
    powers of two.  Lengths are placed longest first, each into the shortest
    pack, that is the one with the most room.  A piece longer than that room
    fills it and is cut; its rest is placed in its turn.  So every sequence
    ends up full.

    Packs filled alike form one pattern with a count, and so do pieces of one
    length: work and memory depend on the number of lengths, not of pieces.
    """
    whole, rest = divmod(sum(n * count for n, count in counts.items()), capacity)
    packs = [(-capacity, 0, whole, 0)] if whole else []  # less room, first sequence, sequences, tokens held
    packs += [(-(1 << b), whole + i, 1, 0) for i, b in enumerate(b for b in range(rest.bit_length()) if rest >> b & 1)]
    heapq.heapify(packs)
    pieces = [(-n, n, 0, 0, count) for n, count in counts.items()]  # less length left, length, start, first rank, pieces
    heapq.heapify(pieces)
    places = []
    while pieces:
        left, length, start, rank, count = heapq.heappop(pieces)
        room, sequence, packed, held = heapq.heappop(packs)
        left, room = -left, -room
        taken = min(left, room)
        # Each pack takes several in a row while it stays the one with the most room.
        each = max(min(count // packed, (room + packs[0][0]) // taken + 1 if packs else room // taken, room // taken), 1)
        used = min(count // each, packed)
        places.append((length, start, rank, used * each, taken, each, sequence, held))
        if room > taken * each:
            heapq.heappush(packs, (taken * each - room, sequence, used, held + taken * each))
        if packed > used:
            heapq.heappush(packs, (-room, sequence + used, packed - used, held))
        if left > taken:
            heapq.heappush(pieces, (taken - left, length, start + taken, rank, used * each))
        if count > used * each:
            heapq.heappush(pieces, (-left, length, start, rank + used * each, count - used * each))
    return np.array(sorted(places), dtype="int64").reshape(-1, len(PLACE))


#: Pieces of ``length``, from ``rank`` on, ``count`` of them: ``taken`` tokens from ``start`` go to
#: ``sequence`` and those after it, ``each`` pieces in a row to one sequence, from ``offset`` on.
PLACE = ("length", "start", "rank", "count", "taken", "each", "sequence", "offset")


def find_places(places: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """(piece, start, taken, sequence, offset) of all parts of the pieces with these lengths and ranks."""
    code = lambda n, start, r: (n.astype("uint64") << np.uint64(52)) | (start.astype("uint64") << np.uint64(40)) | r.astype("uint64")
    codes = code(*places.T[:3])
    piece, start, found = np.arange(len(length)), np.zeros(len(length), dtype="int64"), []
    while len(piece):
        row = places[np.searchsorted(codes, code(length[piece], start, rank[piece]), side="right") - 1]
        nth, each, taken = rank[piece] - row[:, 2], row[:, 5], row[:, 4]
        found.append((piece, start, taken, row[:, 6] + nth // each, row[:, 7] + nth % each * taken))
        start = start + taken
        more = start < length[piece]
        piece, start = piece[more], start[more]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (piece, start, start, start, start)


def pack_shortest_first(
    documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> DataFrame:
    """Return (key, start, length, ids, doc_tokens, sequence_id, offset) for every piece of a document.

    A document's ids end with ``end_id``; ``ids`` are a piece's, as
    little-endian unsigned 32-bit numbers, and ``doc_tokens`` the number of
    its document's.  Sequences hold ``capacity`` ids (4095 at most), the last
    few a power of two; none has room left.  Documents are cut where that
    needs it.

    A null or empty text is one piece of one id; a table without rows gives no
    pieces.  Keys may be null or repeated: every row is packed once.
    ``vocabulary`` is a file of whole-word BPE for the tokenizers library, by
    default that of 49,000 ids in the folder named by TOKENIZER_DIR, at the
    same path on all machines.

    Texts are encoded once and cut to sequences at most; the driver plans from
    the number of pieces per length, and pieces find their places by their
    rank among those as long.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    staging = Staging(documents.sparkSession)
    encoded = documents.select(F.col(key).alias("key"), token_ids(F.col(text), vocabulary, end_id).alias("ids"))
    part = lambda start: F.struct(start.alias("start"), F.substring("ids", start * 4 + 1, F.lit(4 * capacity)).alias("ids"))
    tokens = (F.length("ids") / 4).cast("int")
    parts = F.explode(F.transform(F.sequence(F.lit(0), tokens - 1, F.lit(capacity)), part))
    pieces = encoded.select("key", tokens.cast("long").alias("doc_tokens"), parts.alias("part")).select("key", "doc_tokens", "part.*")
    pieces = staging.number(pieces.withColumn("length", F.length("ids") / 4).withColumn("length", F.col("length").cast("long")), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_packs(counts, capacity)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            piece, *found = find_places(places, f["length"].to_numpy(), f["rank"].to_numpy())
            yield pd.DataFrame({"_row": f["_row"].to_numpy()[piece], **dict(zip(("cut", "taken", "sequence_id", "offset"), found, strict=True))})

    ranked = number_rows(pieces.select("length", "_row"), "length", "_row", "rank")
    placed = ranked.mapInPandas(place, "_row long, cut long, taken long, sequence_id long, offset long")
    cut, taken = F.col("cut").cast("int"), F.col("taken").cast("int")
    return pieces.join(placed, "_row").select(
        F.col("key").alias(key), (F.col("start") + F.col("cut")).cast("long").alias("start"), F.col("taken").alias("length"),
        F.substring("ids", cut * 4 + 1, taken * 4).alias("ids"), "doc_tokens", "sequence_id", "offset",
    )
