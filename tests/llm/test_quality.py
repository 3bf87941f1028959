import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from larder.llm.quality import count_grams, gram_codes, judge, measure, with_probability


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def characters(gram, length=4):
    return (gram % 2 ** 64).to_bytes(8, "big").decode("utf-16-be")[-length:]


def test_counts_match_brute_force(corpus, odd_documents):
    docs = corpus.select("doc_id", "text", "lang").unionByName(odd_documents.select("doc_id", "text", "lang"))
    rows = judge(docs).collect()
    found = sorted((tuple(r)[:6] for r in rows), key=str)
    assert found == sorted(((r.doc_id, *brute(r.text)) for r in docs.collect()), key=str)
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_grams_are_counted_over_all_documents(corpus):
    counted = {(r.lang, r.gram): r.n for r in count_grams(corpus).collect()}
    expected = Counter((r.lang or "", int(g)) for r in corpus.collect() for g in gram_codes([r.text or ""]))
    assert counted == expected


def test_probabilities_of_each_context_sum_to_one(spark):
    docs = spark.createDataFrame([("en", "the cat sat on the mat, the hat and the rat")] * 3 + [("en", "a thin man")],
                                 "lang string, text string")
    grams, seen, left = count_grams(docs), {}, {}
    for length in (4, 3, 2, 1):
        for r in with_probability(grams, length).collect():
            chars = characters(r.gram, length)
            seen[chars], left[chars[:-1]] = r.probability, r.left
        ending = F.col("gram").bitwiseAND(F.lit(2 ** (16 * (length - 1)) - 1))
        grams = grams.groupBy("lang", ending.alias("gram")).agg(F.count("*").alias("n"))
    alphabet = [chars for chars in seen if len(chars) == 1]

    def probability(chars):
        if chars in seen:
            return seen[chars]
        return left.get(chars[:-1], 1) * (probability(chars[1:]) if len(chars) > 1 else 1 / len(alphabet))

    for context in left:
        assert abs(sum(probability(context + char) for char in alphabet) - 1) < 1e-6


def test_every_character_counts_as_itself(spark):
    # Made up: letters of four scripts, 27 and 64 code points apart.
    chars = [chr(start + step) for start in (0xE0, 0x3B1, 0x430, 0x9E00) for step in (0, 27, 64)]
    docs = spark.createDataFrame([("xx", char * 5) for char in chars], "lang string, text string")
    counted = {characters(r.gram): r.n for r in count_grams(docs).collect()}
    assert counted == {"\0" * (4 - k) + c.lower() * k: n for c in chars for k, n in ((1, 1), (2, 1), (3, 1), (4, 2))}


def test_grams_that_no_task_holds_are_joined(corpus, odd_documents):
    docs = corpus.select("doc_id", "text", "lang").unionByName(odd_documents.select("doc_id", "text", "lang"))
    docs = docs.fillna("", "lang")

    def perplexities(held_grams):
        rows = measure(docs, held_grams).collect()
        return sorted((str(r.doc_id), r.n_words, round(r.log_perplexity or 0, 9)) for r in rows)

    assert perplexities(0) == perplexities(2_000) == perplexities(1 << 20)


def test_noise_falls_outside_the_band(spark, corpus):
    english = corpus.filter("lang = 'en'").select("doc_id", "text", "lang")
    noise = spark.createDataFrame([(-1, " ".join(f"x{i:04d}q{i * 7919 % 9973}zj" for i in range(80)), "en"),
                                   (-2, "a " * 15 + " ".join("a" * n for n in range(2, 40)), "en")], english.schema)
    verdict = {r.doc_id: r for r in judge(english.unionByName(noise)).collect()}
    for noise_id in (-1, -2):
        assert not verdict[noise_id].base_failed and not verdict[noise_id].kept
    passed = [r.kept for r in verdict.values() if r.doc_id >= 0 and not r.base_failed]
    assert sum(passed) / len(passed) > 0.97


def test_boilerplate_falls_below_the_band(spark, corpus):
    english = corpus.filter("lang = 'en'").select("doc_id", "text", "lang")
    # Made up: the most common words over and over, in an order that repeats no passage.
    text = " ".join(Random(1).choices(["the", "of", "and", "in", "on", "that", "with"], k=400))
    dull = spark.createDataFrame([(-1, text, "en")], english.schema)
    verdict = {r.doc_id: r for r in judge(english.unionByName(dull)).collect()}
    usual = sorted(r.log_perplexity for r in verdict.values() if r.doc_id >= 0 and r.kept)
    assert verdict[-1].log_perplexity < usual[len(usual) // 2]
    assert not verdict[-1].base_failed and not verdict[-1].kept


def test_empty_table(no_documents):
    assert judge(no_documents).collect() == []
