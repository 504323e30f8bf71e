"""Words of texts as bytes, for the functions that run inside tasks.

Texts arrive as UTF-8 bytes. ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at
the ASCII blanks (space and 0x09 to 0x0D), so neither depends on a locale.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def blank_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between blanks; none for NULL."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits; equal values stay equal."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX[1]
    values = values ^ (values >> np.uint64(27))
    values = values * _MIX[2]
    return values ^ (values >> np.uint64(31))


def shingles(words: list[bytes], n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; a shorter text is one run, an empty one has none."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    width = min(n, len(words))
    runs = np.full(len(words) - width + 1, np.uint64(width), np.uint64)
    for i in range(width):
        runs = mixed(runs * _MIX[0] + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(runs)


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hands Python tasks at most so many rows at a time, as texts are long; a lower setting of the session stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python tasks that run inside get at most so many rows at a time; afterwards the session's setting is back."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def joined(batches: Iterator[pa.RecordBatch], min_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches, put together until they hold ``min_bytes`` of texts; the last one may hold less."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= min_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def pieces(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``max_bytes`` of texts or one row; bounds what a task works on."""
    for batch in batches:
        parts = batch.column(column).nbytes // max_bytes + 1
        rows = max(1, batch.num_rows // parts)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str) -> Iterator[bytes | None]:
    """The texts of an Arrow batch as bytes, one at a time."""
    values = batch.column(column).cast(pa.large_binary())
    return (v.as_py() for v in values)
