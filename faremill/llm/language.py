"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.batches import short_batches, slices

DIMENSIONS = 1024
LETTERS = 64
TEXTS_AT_ONCE = 256
CHARS_AT_ONCE = 250_000
#: Letter triples whose vectors are held at once, 8 MB, however many occur.
TRIPLES_AT_ONCE = 2048
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of every code point: 0 between words, a to z 1 to 26, other letters shared among the rest."""
    codes = np.zeros(0x110000, dtype="uint8")
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    codes[letters] = 27 + letters % (LETTERS - 27)
    codes[ord("a") : ord("z") + 1] = range(1, 27)
    return codes


@functools.lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """A random vector of +1 and -1 for every letter code."""
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype="float32"), (LETTERS, DIMENSIONS))


def profile(texts: list[str]) -> np.ndarray:
    """Each text's bundle of letter-triple vectors; zero for a text without letters.

    A triple's vector is the product of its letters' vectors, each permuted
    by its place, and the bundle is their sum over the whole text.
    """
    texts = [f" {t.lower()} " for t in texts]
    codes = letter_codes()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    kept = (codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0) | (np.concatenate([[-1], owner[:-1]]) != owner)
    codes, owner = codes[kept].astype("int64"), owner[kept]
    if len(codes) < 3:
        return np.zeros((len(texts), DIMENSIONS), dtype="float32")
    triple = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
    inside = (owner[:-2] == owner[2:]) & (triple > 0)
    triple, owner = triple[inside], owner[2:][inside]
    present = np.zeros(LETTERS**3, dtype="int64")
    present[triple] = 1
    used = np.flatnonzero(present)
    present[used] = np.arange(len(used))
    cells, seen = np.unique(owner * len(used) + present[triple], return_counts=True)
    of, which = np.divmod(cells, len(used))
    third = letter_vectors()
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    bundles = np.zeros((len(texts), DIMENSIONS), dtype="float32")
    for start in range(0, len(used), TRIPLES_AT_ONCE):
        part = used[start : start + TRIPLES_AT_ONCE]
        own = (which >= start) & (which < start + len(part))
        counts = np.zeros((len(texts), len(part)), dtype="float32")
        counts[of[own], which[own] - start] = seen[own]
        bundles += counts @ (first[part // LETTERS**2] * second[part // LETTERS % LETTERS] * third[part % LETTERS])
    return bundles


def unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def learn_prototypes(documents: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Each language's bundle of its documents' unit profiles, from all rows with a text and a language.

    Tasks add up their own documents and Spark adds the tasks' sums, so the
    driver gets one vector per language.
    """

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for f in frames:
            for own_rows in slices(f["text"].tolist(), TEXTS_AT_ONCE, CHARS_AT_ONCE):
                part = f.iloc[own_rows]
                own = unit(profile(part["text"].tolist()))
                for name, rows in part.reset_index(drop=True).groupby("lang").groups.items():
                    sums[name] = sums.get(name, 0) + own[rows].sum(axis=0, dtype="float64")
        for name, total in sums.items():
            yield pd.DataFrame({"lang": name, "place": np.arange(DIMENSIONS), "value": total})

    rows = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = rows.mapInPandas(add, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    with short_batches(documents.sparkSession):
        rows = sums.collect()
    for r in rows:
        found.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["place"]] = r["value"]
    return {name: found[name] for name in sorted(found)}


def identify_language(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, replacing columns of these names.

    The prediction is the language whose prototype has the largest cosine
    with the whole text's profile (of equals, the first by name), the score
    that cosine, 0 at least.  A null text or one without letters is ``und``
    with score 0, as is everything when no language was learned.
    """
    names = [*prototypes, UNKNOWN]
    known = unit(np.array([*prototypes.values()]).reshape(-1, DIMENSIONS)).astype("float32")

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows, given = [], [t or "" for t in texts]
        for part in slices(given, TEXTS_AT_ONCE, CHARS_AT_ONCE):
            own = unit(profile(given[part]))
            cosines = own @ known.T
            if not len(known):
                rows += [(UNKNOWN, 0.0)] * len(own)
                continue
            best = cosines.argmax(axis=1)
            seen = own.any(axis=1)
            rows += [(names[b if s else -1], float(np.clip(c[b], 0, 1)) if s else 0.0) for b, c, s in zip(best, cosines, seen, strict=True)]
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    # A filter on the prediction would run a deterministic function a second time.
    predict = predict.asNondeterministic()
    return documents.select(*others, predict(F.col(text)).alias("_found")).select(*others, "_found.lang_pred", "_found.score")


def held_out(key: Column) -> Column:
    """A fifth of the keys, by checksum of their decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0
