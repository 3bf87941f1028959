"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def utf8_values(column: pa.Array) -> list[bytes]:
    """The strings of ``column`` as UTF-8 bytes, nulls as empty texts.

    ``bytes.lower`` changes A-Z alone and ``bytes.split`` cuts at the ASCII
    white space ``[\\x20\\x09-\\x0D]`` alone, which is how the operators define
    lower case and words.
    """
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def text_values(column: pa.Array) -> list[str]:
    """The strings of ``column``, nulls as empty texts."""
    return [value or "" for value in column.to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit number per word, the same for equal words within this Python process only."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of every run of ``size`` consecutive words, modulo 2**64."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = hashes[:count].copy()
    for shift in range(1, size):
        rolled *= HASH_BASE
        rolled += hashes[shift:shift + count]
    return rolled


class RunningHashes:
    """Karp-Rabin hashes of a sequence's runs, at the same cost for every length.

    The hash of a run is the difference of two prefix sums, scaled to start at
    power zero. An odd base has an inverse modulo 2**64.
    """

    def __init__(self, hashes: np.ndarray):
        size = len(hashes) + 1
        inverse = np.uint64(pow(int(HASH_BASE), -1, 2 ** 64))
        powers = np.cumprod(np.append(np.uint64(1), np.full(size - 1, HASH_BASE)), dtype=np.uint64)
        self.scale = np.cumprod(np.append(np.uint64(1), np.full(size - 1, inverse)), dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64))

    def of_runs(self, length: int) -> np.ndarray:
        """One hash per run of ``length`` consecutive items."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:length + count] - self.sums[:count]) * self.scale[:count]
