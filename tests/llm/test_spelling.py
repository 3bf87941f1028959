import re
from collections import Counter

import pytest

from larder.llm import spelling

# Made up for the tests: variants at every position, chains of forms, ties and words that share long parts.
WORDS = {"internal": 500, "interna": 5, "internak": 50, "internaxk": 3, "nternal": 2, "intrenal": 2, "inteernal": 7,
         "external": 500, "externall": 40, "eternal": 50, "aaaaaaaa": 9, "aaaaaaa": 2, "aaaaaaaaa": 90, "zzzzzzz": 1,
         "überfluß": 20, "überfluss": 3, "überflus": 2, "a": 1, "b": 30, "ab": 30, "long" * 3000: 4,
         "long" * 2999 + "lon": 2, "one": 10, "ones": 1, "tone": 10}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))


@pytest.mark.parametrize("block_cells", [1 << 16, 64])
def test_matches_brute_force(spark, corpus, monkeypatch, block_cells):
    monkeypatch.setattr(spelling, "BLOCK_CELLS", block_cells)  # small blocks cut every larger group
    words = Counter(w for r in corpus.limit(40).collect() for w in re.findall("[a-z]{3,9}", (r.text or "").lower()))
    counts = dict(words.most_common(700)) | WORDS
    if block_cells == 64:
        counts = {w: n for w, n in counts.items() if len(w) < 100}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert {tuple(r) for r in found.collect()} == set(brute(counts))


def test_words_are_counted_over_all_texts(odd_documents, corpus):
    docs = corpus.select("text").unionByName(odd_documents.select("text"))
    expected = Counter()
    for row in docs.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            expected["".join(c.lower() if c.isascii() else c for c in word)] += 1
    assert {tuple(r) for r in spelling.count_words(docs, 5, 3).collect()} == {
        (w, n) for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_capital_umlauts_stay(spark):
    docs = spark.createDataFrame([("Überfluß ÜBERFLUSS",), ("überfluß Überfluß",)], "text string")
    assert {tuple(r) for r in spelling.count_words(docs, 7, 2).collect()} == {("Überfluß", 2)}


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    assert spelling.variants_in(no_documents).collect() == []
    assert spelling.variants_in(odd_documents).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    odd = spark.createDataFrame([(None, 1), ("", 2), ("x", 3)], "word string, n int")
    assert [tuple(r) for r in spelling.spelling_variants(odd).collect()] == [("x", None, "x", 3, 0, None)]
