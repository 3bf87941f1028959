"""Mining of collocations: phrases whose words stand together more often than chance would have it.

The corpus is mined in shards. A phrase that occurs often enough overall occurs
in at least one shard as often as that shard's share of the threshold asks, so
the phrases found in any shard hold every phrase that is wanted. This first
pass counts hashes only. The second pass counts the texts of what was found,
over the whole corpus and exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from larder.llm.text import documents, utf8_values, window_hashes
from larder.session import stored

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if a longer one accounts for this many hundredths of its occurrences.
COVERED_PERCENT = 50
PER_LANGUAGE = 2000

#: Shards share the threshold, so more of them than it has units would not rule any phrase out.
SHARDS = 4
#: Bits of the filter that holds the phrases of the first pass: at least so many each, and never more than 128 MB.
BITS_PER_PHRASE = 16
MAX_FILTER_BITS = 1 << 30

#: Bytes of text that one step works on, and those whose phrases one range of hashes may hold.
STEP_BYTES = 1 << 22
RANGE_BYTES = 1 << 24
PIECE_END = b"."
PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", PIECE_END * 9)


class Words:
    """The words of some texts in one language, with a mark where a piece ends."""

    def __init__(self, joined: bytes, language: str):
        self.words = joined.replace(PIECE_END, b" . ").split()
        seed = xxh3_64_intdigest(language.encode())
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.words, repeat(seed)), np.uint64, len(self.words))
        self.inside = np.fromiter(map(PIECE_END.__ne__, self.words), bool, len(self.words))
        self.ends = np.cumsum(~self.inside, dtype=np.int64)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` words within a piece."""
        hashes = window_hashes(self.hashes, size)
        starts = np.flatnonzero(self.inside[:len(hashes)] & (self.ends[size - 1:] == self.ends[:len(hashes)]))
        return starts, hashes[starts]


def joined_texts(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in lower case, joined and cut into steps of about STEP_BYTES where a piece ends."""
    held, size = [], 0
    for text in texts:
        text = text.lower().translate(PIECE_ENDS)
        start = 0
        while (cut := text.find(PIECE_END, start + STEP_BYTES)) > 0:
            yield text[start:cut]
            start = cut
        held.append(text[start:])
        size += len(held[-1])
        if size >= STEP_BYTES:
            yield PIECE_END.join(held)
            held, size = [], 0
    yield PIECE_END.join(held)


def steps(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of ``lang, text`` rows by language, in steps of bounded size."""
    texts: dict[str, list[bytes]] = defaultdict(list)
    for language, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
        texts[language].append(text)
    for language, found in texts.items():
        for joined in joined_texts(found):
            yield language, Words(joined, language)


def frequent_somewhere(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``phrase``: the hashes of all phrases that are frequent in at least one shard, and perhaps of a few others.

    The hashes are dealt out by range, each range as one sorted array per step
    instead of one row per hash. Ranges are as many as the corpus needs for one to fit into memory.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = size // RANGE_BYTES + 1
    in_shard = -(-min_count // SHARDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.uint64(TaskContext.get().partitionId() % SHARDS)
        starts = np.array([(part << 64) // parts for part in range(parts)], np.uint64)
        for batch in batches:
            for _, words in steps(batch):
                found = np.concatenate([words.phrases(size)[1] for size in range(1, max_words + 1)])
                # The shard takes the place of the lowest bits, so that one number says both.
                phrases, counts = np.unique(found - found % np.uint64(SHARDS) + shard, return_counts=True)
                bounds = [*np.searchsorted(phrases, starts), len(phrases)]
                rows = [(part, phrases[start:end].tobytes(), counts[start:end].astype(np.uint32).tobytes())
                        for part, (start, end) in enumerate(pairwise(bounds)) if start < end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows) if rows else [()] * 3, [pa.int32(), pa.binary(), pa.binary()])],
                    ["part", "phrases", "counts"])

    def frequent(rows: pa.Table) -> pa.Table:
        phrases, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
                           for name, kind in (("phrases", np.uint64), ("counts", np.uint32)))
        order = np.argsort(phrases)
        phrases = phrases[order]
        first = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
        found = phrases[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= in_shard]
        return pa.table({"phrase": np.unique(found - found % np.uint64(SHARDS)).view(np.int64)})

    return (docs.mapInArrow(run, "part int, phrases binary, counts binary")
            .groupBy("part").applyInArrow(frequent, "phrase bigint"))


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes // np.uint64(SHARDS)) % np.uint64(bits)


def filter_of(phrases: DataFrame) -> Broadcast:
    """A bit for every hash of ``phrases``, sent to all tasks.

    Once its size is at its limit, more phrases pass that are not among them,
    which costs the second pass time but changes no result.
    """
    wanted = phrases.count() * BITS_PER_PHRASE
    bits = 1 << min(max(wanted, 1 << 15).bit_length(), MAX_FILTER_BITS.bit_length() - 1)
    # Spark's bitmaps count from 1.
    slot = F.pmod(F.shiftrightunsigned("phrase", SHARDS.bit_length() - 1), F.lit(bits)) + 1
    bitmaps = (phrases.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))
    table = np.zeros(bits // 8, np.uint8)
    for row in bitmaps.collect():
        start = (row.bucket - 1) * len(row.bitmap)
        table[start:start + len(row.bitmap)] = np.frombuffer(row.bitmap, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table)


def count_phrases(docs: DataFrame, passing: Broadcast, max_words: int) -> DataFrame:
    """``lang, size, phrase, n`` for the phrases that pass the filter; size 0 has the number of words."""
    names = ["lang", "size", "phrase", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = passing.value
        for batch in batches:
            for language, words in steps(batch):
                total = int(words.inside.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language]), pa.array([0], pa.int32()), pa.array([""]), pa.array([total], pa.int64())], names)
                for size in range(1, max_words + 1):
                    starts, hashes = words.phrases(size)
                    slots = _slots(hashes, 8 * len(table))
                    starts = starts[(table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                    counts: dict[bytes, int] = defaultdict(int)
                    for start in starts.tolist():
                        counts[b" ".join(words.words[start:start + size])] += 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(counts), pa.string()), pa.array([size] * len(counts), pa.int32()),
                         pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())],
                        names)

    return (docs.mapInArrow(run, "lang string, size int, phrase string, n bigint")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def score_cuts(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the weakest cut of every phrase of two or more words.

    The score is a million times the product of the phrase's shares in the
    occurrences of its two parts. Decimals keep it exact, and it never exceeds a million.
    """
    words = F.split("phrase", " ")
    cuts = (frequent.filter("size > 1").withColumn("words", words)
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", _part(1, F.col("cut")).alias("first"),
                    _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest")))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("1000000BD * cast(a as decimal(15)) * cast(a as decimal(15)) "
                   "div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase").agg(weakest).select("lang", "phrase", "weakest.a", "weakest.l", "weakest.r",
                                                             "weakest.score")


def longest_cover(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, cover``: how often the most frequent longer phrase around each phrase occurs."""
    length = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    return (frequent.filter("size > 2").withColumn("words", F.split("phrase", " ")).withColumn("length", length)
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
            .select("lang", _part(F.col("start"), F.col("length")).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("cover")))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 covered_percent: int = COVERED_PERCENT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of each language of ``docs``: ``lang, rank, phrase, a, l, r, n, score``.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest
    cut, ``n`` all words of the language. Phrases never cross punctuation or
    line ends. Needs the columns ``lang`` and ``text``: a null language is
    ``und``, a null text has no words, repeated rows count each time. Equal
    scores go by ``a``, then by phrase. An empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    passing = filter_of(stored(frequent_somewhere(docs, min_count, max_words), "shard-phrases"))
    counts = stored(count_phrases(docs, passing, max_words).filter((F.col("n") >= min_count) | (F.col("size") == 0)),
                    "phrases")
    frequent = counts.filter("size > 0")
    kept = (score_cuts(frequent).join(longest_cover(frequent), ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("cover") < covered_percent * F.col("a"), F.lit(True))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task sorts all phrases of a language.
    kept = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        kept = kept.withColumn("rank", rank.cast("bigint")).filter(F.col("rank") <= per_language)
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("total"))
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def scored_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(documents(spark, data_dir))
