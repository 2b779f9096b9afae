"""Bounded slices of texts for work in arrays."""

from __future__ import annotations

import contextlib
import re
from collections.abc import Iterator, Sequence
from typing import AnyStr

from pyspark.sql import SparkSession

CHARS_AT_ONCE = 1_000_000
ROWS_SENT = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextlib.contextmanager
def short_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs that run inside send Python at most ``rows`` rows at once.

    Spark sends 10,000 by default, however long their texts are, and holds
    them several times over in the JVM and in Python.
    """
    before = spark.conf.get(ROWS_SENT)
    if not 0 < int(before) < rows:
        spark.conf.set(ROWS_SENT, str(rows))
    try:
        yield
    finally:
        spark.conf.set(ROWS_SENT, before)


def slices(texts: Sequence[str], rows: int = 4_096, chars: int = CHARS_AT_ONCE) -> Iterator[slice]:
    """Slices of at most ``rows`` texts and ``chars`` characters; a longer text is one slice."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and (held + len(text) > chars or i - start == rows):
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def parts(text: AnyStr, gap: re.Pattern[AnyStr]) -> Iterator[AnyStr]:
    """A text in parts of about ``CHARS_AT_ONCE`` that end at a match of ``gap``, which is left out."""
    start = 0
    while cut := gap.search(text, start + CHARS_AT_ONCE):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]
