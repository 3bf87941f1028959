import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.simhash import emit_variants, link_within_variants, near_duplicates, simhash

MASK = (1 << 64) - 1


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_fingerprint(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    size = min(3, len(words))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(corpus, odd_documents):
    docs = corpus.select("doc_id", "text").unionByName(odd_documents.select("doc_id", "text"))
    texts = [(r.doc_id, brute_fingerprint(r.text)) for r in docs.collect()]
    prints = {f for _, f in texts}
    root = components(prints, ((a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 3))
    first = {}
    for doc_id, f in texts:
        if doc_id is not None:
            first[root[f]] = min(first.get(root[f], doc_id), doc_id)
    expected = sorted(((d, f, first.get(root[f])) for d, f in texts), key=str)
    found = sorted(((r.doc_id, r.fingerprint & MASK, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_no_link_within_the_radius_is_lost(spark, radius):
    generator = random.Random(radius)
    prints = set()
    for _ in range(60):  # clusters of fingerprints a few bits apart
        centre = generator.getrandbits(64)
        prints.add(centre)
        for bits in range(1, 6):
            prints.add(centre ^ sum(1 << b for b in generator.sample(range(64), bits)))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    links = [(r.left & MASK, r.right & MASK) for r in link_within_variants(emit_variants(table, radius), radius).collect()]
    assert all((a ^ b).bit_count() <= radius for a, b in links)
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= radius]
    assert components(prints, links) == components(prints, near)


def test_a_large_group_gives_a_tree_and_not_all_pairs(spark):
    prints = [sum(1 << b for b in bits) for n in (0, 1, 2) for bits in itertools.combinations(range(20), n)]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    variants = emit_variants(table, 3)
    assert link_within_variants(variants, 3).count() < variants.count() // 2
    roots = connected_components(link_within_variants(variants, 3))
    assert roots.select(F.countDistinct("root")).first()[0] == 1 and roots.count() == len(prints)


def test_components_of_chains_stars_and_cycles(spark):
    links = ([(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)]
             + [(7, 8), (8, 9), (9, 7), (7, 7)] + [(-5, 12)])
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == components({n for link in links for n in link}, links)


def test_empty_table(no_documents):
    assert near_duplicates(no_documents).collect() == []


def test_words_split_at_ascii_space_only():
    assert simhash("A b c".encode()) == xxhash.xxh64_intdigest("a b c".encode(), 42)
