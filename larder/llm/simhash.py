"""SimHash near-duplicates: fingerprints of word shingles linked at a small bit distance.

Two fingerprints within ``radius`` bits are found by meeting in the middle.
Every distinct fingerprint emits all variants with up to half the radius of its
bits flipped, and near ones emit a common variant. For an odd radius the one
bit left over is absorbed by blanking a block of bits: the variant is emitted
once per block, with flips below the block only, because the block can be taken
to hold the highest differing bit. A variant never brings whole groups
together: the fingerprints that share one are searched breadth-first, which
yields a spanning tree instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from larder.llm.components import connected_components
from larder.llm.text import documents, utf8_values
from larder.operators.lookup import lookup_side
from larder.session import stored

SHINGLE_WORDS = 3
RADIUS = 3
BLOCK_BITS = 16
HASH_SEED = 42


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; zero when it has no words.

    A bit is set when more than half of the shingles' hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8)
        counts += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text, words_per_shingle: int = SHINGLE_WORDS):
    """:func:`simhash` of a text column as a signed long; a null text has no words."""
    def run(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t, words_per_shingle) for t in utf8_values(texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return F.arrow_udf(run, "bigint")(text)


def variant_masks(radius: int, block_bits: int = BLOCK_BITS) -> list[tuple[int, int, int]]:
    """(bits kept, bits flipped, tag) of every variant a fingerprint emits."""
    half = radius // 2
    if radius % 2 == 0:
        blocks = [(0, 64)]
    else:
        blocks = [(((1 << block_bits) - 1) << low, low) for low in range(0, 64, block_bits)]
    masks = []
    for number, (blank, below) in enumerate(blocks):
        tag = number << below if blank else 0
        for flips in range(half + 1):
            for bits in combinations(range(below), flips):
                masks.append((~blank & (2 ** 64 - 1), sum(1 << b for b in bits), tag))
    return masks


def emit_variants(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``variant, fingerprint`` for every variant of every fingerprint."""
    keep, flip, tag = (np.array(m, np.uint64) for m in zip(*variant_masks(radius)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            variants = ((own[:, None] & keep) ^ flip) | tag
            yield pa.RecordBatch.from_arrays(
                [pa.array(variants.ravel().view(np.int64)), pa.array(np.repeat(own, len(keep)).view(np.int64))],
                ["variant", "fingerprint"])

    return fingerprints.mapInArrow(run, "variant bigint, fingerprint bigint")


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``radius`` would."""
    links, waiting = [], np.unique(members)
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            centre = queue.pop()
            near = np.bitwise_count(waiting ^ centre) <= radius
            found, waiting = waiting[near], waiting[~near]
            links.extend((int(centre), int(other)) for other in found)
            queue.extend(found)
    return links


def link_within_variants(variants: DataFrame, radius: int) -> DataFrame:
    """Verified links between fingerprints that share a variant: ``left, right``."""
    def links_of(keys: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        pair = starts[sizes == 2]
        left, right = members[pair], members[pair + 1]
        near = np.bitwise_count(left ^ right) <= radius
        yield np.stack([left[near], right[near]], axis=1)
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found = spanning_links(members[start:start + size], radius)
            yield np.array(found, np.uint64).reshape(-1, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.uint64)  # the last variant's rows, which the next batch may continue
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)])
            held = np.concatenate([held, rows], axis=1)
            if held.shape[1] == 0:
                continue
            cut = np.searchsorted(held[0].view(np.int64), held[0, -1:].view(np.int64)[0])
            done, held = held[:, :cut], held[:, cut:]
            if cut:
                yield to_batch(np.concatenate(list(links_of(*done))))
        if held.shape[1]:
            yield to_batch(np.concatenate(list(links_of(*held))))

    def to_batch(links: np.ndarray) -> pa.RecordBatch:
        links = np.unique(links.view(np.int64), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["left", "right"])

    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(run, "left bigint, right bigint").distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (signed long) and ``component_id``.

    The component is the smallest doc_id reachable over links of at most
    ``radius`` differing bits. Texts without words (null and empty ones too)
    have the fingerprint zero and are linked like any other. Repeated rows stay
    repeated; rows without a doc_id take part and are never the smallest.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), words_per_shingle).alias("fingerprint")),
                    "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = link_within_variants(emit_variants(smallest.select("fingerprint"), radius), radius)
    roots = connected_components(links)
    members = smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    firsts = members.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labelled = members.join(lookup_side(firsts), "root").select("fingerprint", "component_id")
    return marked.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id of its group of near-duplicates."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
