import random

import numpy as np

from larder.llm.decontamination import SeedIndex, greedy_tiles, with_matches

# Word salad made up for the tests.
WORDS = [f"w{i}" for i in range(5_000)]


def sample(generator, n):
    return generator.sample(WORDS, n)


def brute_tiles(item, text, shortest):
    """Longest common unmarked passages, found by comparing every pair of positions."""
    item, text, lengths = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] is not None
                       and item[i + n] == text[j + n]):
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < shortest:
            return sorted(lengths)
        lengths.append(n)
        item[i:i + n] = [None] * n
        text[j:j + n] = [None] * n


def test_tiles_match_brute_force():
    generator = random.Random(3)
    for _ in range(60):
        item = [generator.randrange(4) for _ in range(generator.randrange(25))]
        text = [generator.randrange(4) for _ in range(generator.randrange(40))]
        tiles = greedy_tiles(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert sorted(t[2] for t in tiles) == brute_tiles(item, text, 3)


def test_long_items_and_texts_that_repeat_them():
    generator = random.Random(7)
    item = " ".join(sample(generator, 3_000)).encode()
    text = b" ".join(reversed(item.split(b" w1")))
    index = SeedIndex([(1, item)], 5)
    assert [m["item_id"] for m in index.matches(item + b" between " + item, 0.7)] == [1]
    assert index.matches(b" ".join(item.split()[::-1]), 0.7) == []
    assert index.matches(text, 0.0)[0]["coverage"] < 1


def test_reordered_passages_are_caught_and_clean_ones_left(spark):
    generator = random.Random(5)
    item = sample(generator, 40)
    filler = [sample(generator, 60) for _ in range(4)]
    texts = {1: filler[0] + item + filler[1], 2: item[20:] + filler[0] + item[:20], 3: filler[2] + item[:12],
             4: filler[3], 5: item * 50}
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in texts.items()], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id bigint, text string")
    found = {r.doc_id: [m.item_id for m in r.matches] for r in with_matches(docs, benchmark).collect()}
    assert found == {1: [9], 2: [9], 3: [], 4: [], 5: [9]}


def test_blocks_of_the_benchmark_give_the_same_result(spark, corpus, data_root, monkeypatch):
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")

    def pairs():
        return sorted((r.doc_id, m.item_id) for r in with_matches(corpus, benchmark).collect() for m in r.matches)

    whole = pairs()
    monkeypatch.setattr("larder.llm.decontamination.item_blocks.__defaults__", (7,))
    assert whole and pairs() == whole


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "long text " * 6)], "item_id bigint, text string")
    found = with_matches(odd_documents, benchmark)
    assert [r.doc_id for r in found.collect() if r.matches] == [8]
    assert with_matches(no_documents, benchmark).collect() == []
    assert all(r.matches == [] for r in with_matches(odd_documents, benchmark.filter("false")).collect())
