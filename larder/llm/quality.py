"""Quality rules: counts of words and repetition, and perplexity under a language model of the corpus itself.

The model is a modified Kneser-Ney model of characters, one per language.
Spark counts the 4-grams of every document, works out their probabilities and
keeps them as a table that grows with the corpus. Tasks hold the frequent
4-grams; the others are joined to the documents they occur in. Documents whose
perplexity lies outside their language's band are rejected: noise lies above
it, boilerplate below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.text import documents, text_values, window_hashes, word_hashes
from larder.session import stored

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: How far below and above its language's median a document's perplexity may lie, in standard deviations estimated from
#: the quartile on that side. In a sample of good documents half a percent lay beyond each. Foreign words and numbers make
#: the upper side longer.
LOWER_WIDTH = 2.5
UPPER_WIDTH = 5.0

#: Perplexity is a mean over characters, so short texts scatter more. From this length on, subjects and styles decide.
STEADY_CHARS = 2_000

ORDER = 4

#: Most 4-grams that every task holds in memory, 16 bytes each. The rarer ones are looked up by a join.
HELD_GRAMS = 1 << 20

#: Bits of a character. Those beyond U+FFFF count as the two halves that UTF-16 writes them in.
BITS = 16


def gram_codes(texts: list[str]) -> np.ndarray:
    """All 4-grams of the lower-cased texts, their characters side by side in 64 bits; zeros stand before a text."""
    units = ("\0" * (ORDER - 1)).join(["", *texts]).lower().encode("utf-16-be")
    count = max(0, len(units) // 2 - ORDER + 1)
    grams = np.ndarray(count, ">i8", units, strides=(2,)).astype(np.int64)
    return grams[grams & (2 ** BITS - 1) > 0]


def slices(texts: list[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in runs of about ``chars`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each 4-gram occurs in the documents of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), text_values(batch.column(1))):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                for part in slices(texts):
                    grams, n = np.unique(gram_codes(part), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                      pa.array(n, pa.int64())], ["lang", "gram", "n"])

    partial = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(
        run, "lang string, gram bigint, n bigint")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discount() -> Column:
    """What modified Kneser-Ney takes off the count ``n``, given how many grams occur one to four times."""
    n1, n2, n3, n4 = (F.greatest(f"n{k}", F.lit(1)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)

    def within(value: Column, most: float) -> Column:
        return F.least(F.greatest(value, F.lit(0.1)), F.lit(most))

    return (F.when(F.col("n") == 1, within(1 - 2 * y * n2 / n1, 0.95))
            .when(F.col("n") == 2, within(2 - 3 * y * n3 / n2, 1.9))
            .otherwise(within(3 - 4 * y * n4 / n3, 2.85)))


def with_probability(grams: DataFrame, length: int = ORDER) -> DataFrame:
    """``grams`` (``lang, gram, n``) with ``probability`` of the last character after the others.

    ``left`` is the share that the characters before it leave to shorter
    grams, which count the different characters seen before them.
    """
    # One row per language.
    rare = grams.groupBy("lang").agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)))
    # As many rows as different characters follow the same beginning.
    same_start = Window.partitionBy("lang", F.shiftrightunsigned("gram", BITS))
    shares = (grams.join(F.broadcast(rare), "lang").withColumn("discount", discount())
              .withColumn("total", F.sum("n").over(same_start))
              .withColumn("left", F.sum("discount").over(same_start) / F.col("total")))
    if length == 1:
        shares = shares.withColumn("shorter", 1 / F.count("*").over(same_start))
    else:
        ending = F.col("gram").bitwiseAND(F.lit(2 ** (BITS * (length - 1)) - 1))
        endings = grams.groupBy("lang", ending.alias("gram")).agg(F.count("*").alias("n"))
        shorter = with_probability(endings, length - 1).select(
            "lang", F.col("gram").alias("ending"), F.col("probability").alias("shorter"))
        shares = shares.withColumn("ending", ending).join(shorter, ["lang", "ending"])
    own = (F.col("n") - F.col("discount")) / F.col("total")
    return shares.select(*grams.columns, "left", (own + F.col("left") * F.col("shorter")).alias("probability"))


def fit_model(docs: DataFrame) -> DataFrame:
    """``lang, gram, n, log_probability`` of every 4-gram in the documents."""
    counts = stored(count_grams(docs), "grams")
    return stored(with_probability(counts).select("lang", "gram", "n", F.log("probability").alias("log_probability")),
                  "language-model")


def frequent_grams(model: DataFrame, most: int) -> tuple[int, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """The count from which on 4-grams are held, and per language their sorted codes and log-probabilities.

    The count is the least power of two that leaves at most ``most`` of them.
    """
    digits = model.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()
    least, held = 1 << (digits[0].digits if digits else 0), 0
    for row in digits:
        held += row["count"]
        if held > most:
            break
        least = 1 << (row.digits - 1)
    table = model.filter(F.col("n") >= least).select("lang", "gram", "log_probability").toArrow()
    langs = table.column("lang").combine_chunks().dictionary_encode()
    codes, grams, logs = langs.indices.to_numpy(), table.column("gram").to_numpy(), table.column(2).to_numpy()
    order = np.lexsort((grams, codes))
    ends = np.searchsorted(codes[order], np.arange(len(langs.dictionary) + 1))
    return least, {lang: (grams[order[a:b]], logs[order[a:b]])
                   for lang, a, b in zip(langs.dictionary.to_pylist(), ends, ends[1:])}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words occurring at least twice in the text."""
    runs = window_hashes(word_hashes(words), window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def count_features(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    word_chars = len(b"".join(words).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def features(text: Column, lang: Column, held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Column:
    """Struct of the counted features, ``n_grams``, the summed ``log_probability`` of held 4-grams and the ``rest``."""
    nothing = np.zeros(1, np.int64), np.zeros(1)  # no 4-gram has the code 0

    def run(texts: pa.Array, langs: pa.Array) -> pa.Array:
        values = text_values(texts)
        counts = np.array([count_features(t.encode()) for t in values], np.int64).reshape(-1, len(FEATURES))
        n_grams, known, rest = [], [], []
        for value, lang in zip(values, langs.to_pylist()):
            # Sorted, because neighbours are then found near each other.
            grams = np.sort(gram_codes([value]))
            codes, logs = held.get(lang, nothing)
            at = np.minimum(np.searchsorted(codes, grams), len(codes) - 1)
            found = codes[at] == grams
            n_grams.append(len(grams))
            known.append(float(logs[at[found]].sum()))
            rest.append(grams[~found])
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts.T), pa.array(n_grams, pa.int64()), pa.array(known, pa.float64()),
             pa.array(rest, pa.list_(pa.int64()))], [*FEATURES, "n_grams", "log_probability", "rest"])

    return F.arrow_udf(run, ", ".join(f"{f} bigint" for f in FEATURES)
                       + ", n_grams bigint, log_probability double, rest array<bigint>")(text, lang)


def measure(docs: DataFrame, held_grams: int = HELD_GRAMS) -> DataFrame:
    """``doc_id, lang``, the counted features and ``log_perplexity``: the mean surprise per character, null without any.

    ``held_grams`` changes how 4-grams are looked up, not the result.
    """
    model = fit_model(docs)
    least, held = frequent_grams(model, held_grams)
    looked_up = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang",
                                   features(F.col("text"), F.col("lang"), held).alias("f"))
                       .select("row", "doc_id", "lang", "f.*"), "quality")
    rare = model.filter(F.col("n") < least).select("lang", "gram", F.col("log_probability").alias("rare"))
    joined = (looked_up.select("row", "lang", F.explode("rest").alias("gram")).join(rare, ["lang", "gram"])
              .groupBy("row").agg(F.sum("rare").alias("rare")))
    total = F.col("log_probability") + F.coalesce("rare", F.lit(0.0))
    return stored(looked_up.join(joined, "row", "left").select(
        "doc_id", "lang", *FEATURES, F.when(F.col("n_grams") > 0, -total / F.col("n_grams")).alias("log_perplexity")),
        "perplexity")


def with_deviation(measured: DataFrame) -> DataFrame:
    """``measured`` with ``deviation``: standard deviations between a document's perplexity and its language's median.

    Lengths are allowed for, and each side of the median has its own scale.
    """
    # One row per language.
    medians = measured.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("median"))
    shifted = measured.join(F.broadcast(medians), "lang").withColumn(
        "shift", (F.col("log_perplexity") - F.col("median")) * F.sqrt(F.least("word_chars", F.lit(STEADY_CHARS))))
    quartiles = shifted.groupBy("lang").agg(F.percentile_approx("shift", F.lit([0.25, 0.75]), F.lit(10_000)).alias("q"))
    # The quartiles of a normal distribution lie 0.6745 standard deviations from its middle.
    scale = F.greatest(F.when(F.col("shift") < 0, -F.col("q")[0]).otherwise(F.col("q")[1]) / 0.6745, F.lit(0.1))
    return (shifted.join(F.broadcast(quartiles), "lang").withColumn("deviation", F.col("shift") / scale)
            .drop("median", "shift", "q"))


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counted features, ``base_failed``, ``kept`` and ``log_perplexity`` of every document.

    A document fails the base rules with fewer than 20 words or when more than
    30% of its words are repeated passages; it is kept when it passes them and
    its perplexity lies within the band of its language. A null ``lang`` is a
    language of its own, null and empty texts have no words and fail, and
    repeated rows are judged alike.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    measured = measure(docs)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    usual = F.col("deviation").between(-LOWER_WIDTH, UPPER_WIDTH)
    return with_deviation(measured).select(
        "doc_id", *FEATURES, failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(False))).alias("kept"),
        "log_perplexity")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_perplexity")
