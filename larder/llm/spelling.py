"""Grouping of spelling variants: words that one inserted, deleted or replaced character turns into each other.

Two words are one edit apart exactly if what they have in common at the start
and at the end covers all but one character of the longer one. Words are laid
out as matrices of code points, which are compared block against block. Only
words that already share a beginning and an end of fixed lengths meet in a
block; for every possible edit there is one such pair of lengths that leaves
it out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text import utf8_values
from larder.session import stored

MIN_CHARS = 7
MIN_COUNT = 2
FORM_RATIO = 10

#: Between the shared beginning and end lies a gap of GAP characters, or more in words that would have over MAX_GAPS.
GAP = 3
MAX_GAPS = 4
#: Code points of a block. Groups with more are cut into blocks, and each pair of blocks is compared on its own.
BLOCK_CELLS = 1 << 16
#: Code points of the matrices that several small groups share.
MATRIX_CELLS = 1 << 20


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the runs of letters in ``text`` of ``docs`` that have ``min_chars`` and occur ``min_count`` times.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z count as their lower case. Null texts have no words.
    """
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in utf8_values(batch.column(0)):
                found.update(letters.findall(text.lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])

    return (docs.select("text").mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _gap_width(longest: Column) -> Column:
    return F.greatest(F.lit(GAP), F.ceil(longest / MAX_GAPS).cast("int"))


def _shared_parts() -> Column:
    """Per word, ``longest, gap, key`` for every gap; words with one key agree before and after that gap.

    ``longest`` is the length of the longer word of a pair, so a word takes
    part with its own length and with one more.
    """
    def keys(longest: Column) -> Column:
        def key(start: Column) -> Column:
            after = F.greatest(longest - start - _gap_width(longest), F.lit(0))
            parts = F.xxhash64(longest, start, F.substring("word", F.lit(1), start),
                               F.substring("word", F.length("word") - after + 1, after))
            return F.struct(longest.alias("longest"), start.alias("gap"), parts.alias("key"))

        return F.transform(F.sequence(F.lit(0), longest - 1, _gap_width(longest)), key)

    return F.concat(keys(F.length("word")), keys(F.length("word") + 1))


def in_blocks(counts: DataFrame) -> DataFrame:
    """The words of each group in pairs of blocks: rows with one ``pair`` are to be compared.

    A small group is one block, paired with itself. A row of a large group goes
    to the pairs of its ``block`` with every ``other`` one, itself included.
    """
    keyed = counts.select("word", "n", F.inline(_shared_parts()))
    blocks = F.ceil(F.count(F.lit(1)) * F.max("longest") / BLOCK_CELLS).cast("int")
    large = stored(keyed.groupBy("key").agg(blocks.alias("blocks")).filter("blocks > 1"), "large-groups")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (keyed.join(large, "key", "left")
             .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select("longest", pair.alias("pair"), "gap", "block", "other", "word", "n")


def _matrix(words: list[str], width: int, right: bool) -> np.ndarray:
    """One row of code points per word, padded with zeros behind the word or, if ``right``, before it."""
    pad = str.rjust if right else str.ljust
    return np.frombuffer("".join(pad(w, width, "\0") for w in words).encode("utf-32-le"), "<u4").reshape(-1, width)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many columns agree before the first difference, per row."""
    differs = left != right
    return np.where(differs.any(axis=1), differs.argmax(axis=1), left.shape[1])


def _edits(rows: pa.RecordBatch, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the words that are one edit apart, for rows that are sorted by ``pair``.

    The matrix is laid over itself, one row further each time, while any rows of one pair still meet.
    """
    pair, gap, block, other = (rows.column(c).to_numpy() for c in ("pair", "gap", "block", "other"))
    words = rows.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts, ends = _matrix(words, longest, False), _matrix(words, longest, True)
    width = max(GAP, -(-longest // MAX_GAPS))
    upper = np.arange(len(words))
    for step in range(1, len(words)):
        upper = upper[upper + step < len(words)]
        upper = upper[pair[upper] == pair[upper + step]]
        if not len(upper):
            return
        meet = upper[(block[upper] == other[upper + step])
                     & (np.maximum(lengths[upper], lengths[upper + step]) == longest)]
        before = _common(starts[meet], starts[meet + step])
        after = _common(ends[meet, ::-1], ends[meet + step, ::-1])
        # Two words can meet at several gaps; the first one that fits counts.
        first = -(-np.maximum(longest - width - after, 0) // width) * width
        near = meet[(before + after >= longest - 1) & (before < longest) & (gap[meet] == first)]
        yield near, near + step


def _group_starts(rows: pa.RecordBatch) -> np.ndarray:
    pair, longest = rows.column("pair").to_numpy(), rows.column("longest").to_numpy()
    return np.append(True, (pair[1:] != pair[:-1]) | (longest[1:] != longest[:-1]))[:len(pair)]


def _compare(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair among whole groups."""
    starts = _group_starts(rows)
    rows = rows.filter(pa.array(~(starts & np.append(starts[1:], True))))  # a word on its own has nothing to meet
    if not rows.num_rows:
        return
    longest, starts = rows.column("longest").to_numpy(), _group_starts(rows)
    cells = np.cumsum(longest, dtype=np.int64)[starts] // MATRIX_CELLS
    matrix = cells[np.cumsum(starts) - 1]
    bounds = np.flatnonzero((np.diff(matrix) != 0) | (np.diff(longest) != 0)) + 1
    for start, end in zip([0, *bounds], [*bounds, len(longest)]):
        part = rows.slice(start, end - start)
        found = list(_edits(part, int(longest[start])))
        upper, lower = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found)) if found else ([], [])
        for one, two in ((upper, lower), (lower, upper)):
            one, two = pa.array(one, pa.int64()), pa.array(two, pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("word").take(one), part.column("word").take(two),
                                              part.column("n").take(two)], ["word", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``counts`` that are one edit apart, in both directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_batches([rest, batch]) if rest else batch
            last = int(np.flatnonzero(_group_starts(rows))[-1]) if rows.num_rows else 0
            yield from _compare(rows.slice(0, last))
            rest = rows.slice(last)
        if rest:
            yield from _compare(rest)

    return (in_blocks(counts).repartition("pair").sortWithinPartitions("longest", "pair")
            .mapInArrow(run, "word string, near string, near_n bigint"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last form reached from each word.

    Every step replaces each word's root by that root's own, which doubles the
    distance covered. Each form is more frequent than its word, so no path ends where it began.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of ``word, n`` (each word once) by the spelling they vary.

    Returns ``word, form, root, n, n_near, form_n``. Near words differ by one
    character. ``form`` is the most frequent near word (of equal ones the first
    in code-point order) if it is ``ratio`` times as frequent as the word, else
    null. ``root`` is where the forms lead: a form's own form, and so on; it is
    the word itself if it has no form. Null and empty words are left out; an empty table gives no rows.
    """
    counts = stored(counts.select("word", F.col("n").cast("bigint").alias("n")).filter("word != ''"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    found = stored(counts.join(near, "word", "left").withColumn("varies", F.col("near_n") >= ratio * F.col("n")),
                   "near-words")
    roots = follow_forms(found.filter("varies").select("word", F.col("near").alias("form")))
    return found.join(roots, "word", "left").select(
        "word", F.when(F.col("varies"), F.col("near")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("varies"), F.col("near_n")).alias("form_n"))


def variants_in(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words that the texts of ``docs`` use twice or more; see the functions above.

    Needs the column ``text`` only. Repeated rows count as often as they occur.
    """
    return spelling_variants(count_words(docs))
