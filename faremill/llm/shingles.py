"""Sets of word shingles as sorted arrays of hashes, for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

#: An odd base has an inverse modulo 2^64, so a word's hash comes from two prefix sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bits of a shingle's hash; the others number the text within its batch.
HASH_BITS = 48


@functools.lru_cache(maxsize=1)
def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: a random number, equal for A-Z and a-z, and whether it is ASCII white space."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype="uint64")
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return values, space


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype="uint64")
    out[0] = 1
    return np.cumprod(out, dtype="uint64")


def shingle_sets(texts: Sequence[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of every distinct shingle, by text and then by hash; at most 65,536 texts.

    Words are split at ASCII white space, A-Z count as a-z.  A text with
    fewer words than a shingle has the whole sequence as its only one.
    """
    values, is_space = byte_tables()
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join([*encoded, b""]), dtype="uint8")
    if not len(raw):
        return np.zeros(0, dtype="int64"), np.zeros(0, dtype="uint64")
    space = is_space[raw]
    before = np.concatenate([[True], space[:-1]])
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(values[raw] * powers(BASE, len(raw)), dtype="uint64")])
    word = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(raw))[starts])
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    owner = np.searchsorted(text_ends, starts, side="right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    hashes, owners = [], []
    for n in range(1, words + 1):
        at = np.flatnonzero(owner[: max(len(owner) - n + 1, 0)] == owner[n - 1 :]) if n == words else first[count == n]
        h = np.full(len(at), n, dtype="uint64")
        for k in range(n):
            h = mix(h * np.uint64(BASE) + word[at + k])
        hashes.append(h)
        owners.append(owner[at])
    tagged = np.concatenate(owners).astype("uint64") << np.uint64(HASH_BITS) | np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)
    tagged.sort()
    tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])[: len(tagged)]]
    return (tagged >> np.uint64(HASH_BITS)).astype("int64"), tagged & np.uint64((1 << HASH_BITS) - 1)


def sum_by(place: np.ndarray, values: np.ndarray, places: int) -> np.ndarray:
    """Sums modulo 2^64 of the values at each place; places must ascend."""
    sums = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(values, dtype="uint64")])
    ends = np.cumsum(np.bincount(place, minlength=places))
    return sums[ends] - sums[np.concatenate([[0], ends[:-1]])]
