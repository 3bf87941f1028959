"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when passages of the document,
in any order, cover most of the item. Documents and items are joined on shared
runs of words; then the longest common passages are marked one after another,
none overlapping, and the marked share of the item decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import RunningHashes, documents, utf8_values, window_hashes, word_hashes
from larder.sources.tables import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.7
ITEMS_PER_BLOCK = 50_000


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(item start, text start, length)`` of the words that both sequences share.

    From the longest possible length down, running hashes find equal passages
    whose words are all unmarked; each is marked in both sequences.
    """
    tiles = []
    hashes_of_item, hashes_of_text = RunningHashes(item), RunningHashes(text)
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    for length in range(min(len(item), len(text)), shortest - 1, -1):
        if free_item.sum() < length:
            continue
        of_item, of_text = hashes_of_item.of_runs(length), hashes_of_text.of_runs(length)
        for at in np.flatnonzero(np.isin(of_text, of_item)):
            if not free_text[at:at + length].all():
                continue
            for start in np.flatnonzero(of_item == of_text[at]):
                if (free_item[start:start + length].all()
                        and np.array_equal(item[start:start + length], text[at:at + length])):
                    free_item[start:start + length] = free_text[at:at + length] = False
                    tiles.append((int(start), int(at), length))
                    break
            if free_item.sum() < length:
                break
    return tiles


def shared_passages(words: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """The words that lie in a shared run of ``seed`` words, the only ones a tile can cover.

    ``places`` are the sorted starts of those runs. A zero, which no word hashes
    to, parts passages that don't touch.
    """
    gaps = np.flatnonzero(np.diff(places) > seed) + 1
    passages = [words[part[0]:part[-1] + seed] for part in np.split(places, gaps)]
    return np.concatenate([piece for passage in passages for piece in (passage, np.zeros(1, np.uint64))])


class SeedIndex:
    """The items of one block with the hashes of their runs of ``seed`` words, to find shared ones."""

    def __init__(self, items: list[tuple[int, bytes]], seed: int):
        self.seed = seed
        self.items = [(item_id, word_hashes(text.lower().split())) for item_id, text in items]
        seeds = [window_hashes(words, seed) for _, words in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        hashes = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]

    def matches(self, text: bytes, min_coverage: float) -> list[dict]:
        """Items of which ``text`` covers at least ``min_coverage``."""
        words = word_hashes(text.lower().split())
        runs = window_hashes(words, self.seed)
        if not len(runs) or not len(self.hashes):
            return []
        at = np.searchsorted(self.hashes, runs)
        shared = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] == runs)
        positions: dict[int, list[int]] = {}
        for position in shared:
            until = np.searchsorted(self.hashes, runs[position], side="right")
            for owner in np.unique(self.owner[at[position]:until]):
                positions.setdefault(int(owner), []).append(int(position))
        found = []
        for owner, places in positions.items():
            item_id, item = self.items[owner]
            passage = shared_passages(words, np.array(places), self.seed)
            tiles = greedy_tiles(item, passage, self.seed)
            coverage = sum(length for _, _, length in tiles) / len(item)
            if coverage >= min_coverage:
                found.append({"item_id": item_id, "coverage": coverage, "n_tiles": len(tiles)})
        return found


def matched_items(text: Column, items: list[tuple[int, bytes]], min_coverage: float, seed: int) -> Column:
    """Array of ``item_id, coverage, n_tiles`` for the items that ``text`` contains."""
    result = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int64())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = SeedIndex(items, seed)
        for texts in batches:
            yield pa.array([index.matches(value, min_coverage) for value in utf8_values(texts)], result)

    return F.arrow_udf(run, "array<struct<item_id bigint, coverage double, n_tiles bigint>>")(text)


def item_blocks(benchmark: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of about ``items_per_block`` items, each small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter("text is not null")
    blocks = -(-items.count() // items_per_block) or 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [(row.item_id, row.text.encode()) for row in rows]


def with_matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                 seed: int = SEED_WORDS) -> DataFrame:
    """``docs`` with an array column ``matches`` of the benchmark items each document contains.

    Each block of the benchmark is compared with every document during one scan.
    Items of fewer than ``seed`` words are too short to recognise and match
    nothing, as do null and empty texts. Repeated rows get the same matches. A
    column named ``matches`` is replaced.
    """
    text = F.col("text")
    found = [matched_items(text, block, min_coverage, seed) for block in item_blocks(benchmark)]
    return docs.withColumn("matches", F.concat(*found))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each contaminated document, with the share of the item it covers."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = with_matches(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
