import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.packing import Capacity, pack, pack_lengths, piece_bounds

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        first = len(ids) % capacity or capacity
        for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
            part = ids[start:first if piece == 0 else start + capacity]
            yield doc_id, piece, start, len(part), zlib.crc32(part.tobytes())


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("capacity", [2048, 100])
def test_pieces_are_whole_and_gapless(corpus, odd_documents, capacity):
    docs = corpus.select("doc_id", "text").unionByName(odd_documents.select("doc_id", "text"))
    rows = pack(docs, RANKS, Capacity(capacity)).collect()
    assert order(tuple(r)[:5] for r in rows) == order(expected_pieces([tuple(r) for r in docs.collect()], capacity))
    least = -(-sum(r.length for r in rows) // capacity)
    assert check_places(rows, capacity) <= least * 1.02 + 1


def test_special_token_in_a_text_is_one_token(spark):
    docs = spark.createDataFrame([(1, "end <|endoftext|> of text")], "doc_id bigint, text string")
    assert order(tuple(r)[:5] for r in pack(docs, RANKS).collect()) == order(expected_pieces(docs.collect(), 2048))


def test_endless_white_space(spark):
    texts = ["a" + " " * 1_100_000 + "b", "\n" * 1_100_000, "\u3000 " * 10_000 + "<|endoftext|>  c", "x" + "\t" * 10_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert order(tuple(r)[:5] for r in pack(docs, RANKS).collect()) == order(expected_pieces(docs.collect(), 2048))


def test_empty_table(no_documents):
    assert pack(no_documents, RANKS).collect() == []


@pytest.mark.parametrize("select", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, attention=5_000),
                                      Capacity(100, documents=2, attention=4_000)])
def test_every_capacity_holds(select, capacity):
    generator = np.random.default_rng(1)
    histogram = {int(length): int(generator.integers(1, 40)) for length in range(1, 61, 3)}
    used = defaultdict(lambda: np.zeros(3))
    for length, runs in pack_lengths(histogram, capacity, select).items():
        starts = [run.first_rank for run in runs] + [histogram[length]]
        for run, until in zip(runs, starts[1:]):
            for rank in range(until - run.first_rank):
                used[run.sequence + rank // run.per_sequence] += [length, 1, length ** 2]
    assert sum(u[1] for u in used.values()) == sum(histogram.values())
    assert all((u <= capacity.vector()).all() for u in used.values())


def test_item_larger_than_a_capacity_is_refused():
    with pytest.raises(ValueError):
        pack_lengths({90: 1}, Capacity(100, attention=5_000))


def test_only_the_first_piece_is_short():
    assert list(piece_bounds(25, 10)) == [(0, 5), (5, 10), (15, 10)]
    assert list(piece_bounds(20, 10)) == [(0, 10), (10, 10)]
