import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import collocations
from larder.llm.collocations import Words


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def count(rows, max_words):
    found, totals = defaultdict(Counter), Counter()
    for language, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[language or "und"] += len(words)
            for size in range(1, max_words + 1):
                found[language or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return found, totals


def brute(rows, min_count, max_words, limit):
    found, totals = count(rows, max_words)
    for language, n in found.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items()
                      if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:limit]):
            yield language, i + 1, phrase.decode(), -a, left, right, totals[language], -score


@pytest.mark.parametrize("max_words, limit", [(3, 2000), (4, 20)])
def test_matches_brute_force(corpus, odd_documents, max_words, limit):
    docs = corpus.select("lang", "text").unionByName(odd_documents.select("lang", "text"))
    found = collocations.collocations(docs, 6, max_words, per_language=limit)
    assert {tuple(r) for r in found.collect()} == set(brute([tuple(r) for r in docs.collect()], 6, max_words, limit))


def test_phrases_stay_within_a_piece_and_a_language(spark):
    # Made up: "new york" is a phrase in English only, and punctuation keeps the others apart.
    rows = [("en", "New York new\tyork. New, york x\x0by")] * 5 + [("de", "new york")] * 9
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"))
    assert [(r.lang, r.phrase, r.a, r.l, r.r, r.n) for r in found.collect()] == [("en", "new york", 10, 15, 15, 40)]


def test_large_counts_stay_exact(spark):
    many = 123_456_789_012
    rows = [("en", 1, "a", many), ("en", 1, "b", many + 7), ("en", 2, "a b", many - 3)]
    scored = collocations.score_cuts(spark.createDataFrame(rows, "lang string, size int, phrase string, n bigint"))
    assert scored.first().score == 10 ** 6 * (many - 3) ** 2 // (many * (many + 7))


def test_filter_passes_every_phrase(spark):
    hashes = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 5000) & ~np.int64(collocations.SHARDS - 1)
    table = collocations.filter_of(spark.createDataFrame([(int(h),) for h in hashes], "phrase bigint")).value

    def passing(values):
        slots = collocations._slots(values.view(np.uint64), 8 * len(table))
        return (table[slots // np.uint64(8)] >> (slots % np.uint64(8)).astype(np.uint8)) & 1

    assert passing(hashes).all()
    assert passing(np.random.default_rng(2).integers(-2 ** 63, 2 ** 63, 5000)).mean() < 0.1


def test_steps_cut_long_texts_between_pieces(monkeypatch):
    text = b"one two three. " * 50
    whole = Words(text, "en").phrases(2)[1]
    monkeypatch.setattr(collocations, "STEP_BYTES", 40)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.decode()])], ["lang", "text"])
    parts = [words.phrases(2)[1] for _, words in collocations.steps(batch)]
    assert len(parts) > 10 and np.concatenate(parts).tolist() == whole.tolist()


def test_empty_table(no_documents):
    assert collocations.collocations(no_documents).collect() == []
