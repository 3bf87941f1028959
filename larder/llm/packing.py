"""Best-fit packing of documents into training sequences under several capacities.

A sequence has room for a number of tokens, a number of documents and an
attention cost (the sum of squared piece lengths). What a piece needs of all
three follows from its length, so pieces of one length are interchangeable and
packing the corpus comes down to packing a histogram with one entry per length.
That histogram never exceeds the sequence capacity, whatever the corpus, and is
packed in one go; the pieces then look up their places in parallel by their
rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.text import documents, text_values
from larder.session import stored

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

#: How byte-level BPE vocabularies of the 50,257-id family cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Runs of white space (as Unicode defines it) that are too long for the split pattern, which backtracks over them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECE_SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                "task int, task_rank bigint")


class Tokenizer:
    """The tokenizer of a rank file, which holds one base64 token and its id per line."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text of any length."""
        parts, at = [], 0
        for run in LONG_BLANK.finditer(text):
            # A word takes the blank before it, so a run loses its last character to a word that follows.
            ends = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
            end = run.end() if ends else run.end() - 1
            parts += [self.encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      self.unsplit.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:], allowed_special="all")])


@lru_cache(maxsize=2)
def load_tokenizer(rank_lines: bytes) -> Tokenizer:
    """One tokenizer per Python process, since building it takes longer than many a task."""
    return Tokenizer(rank_lines)


def piece_bounds(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: all of ``capacity`` tokens but the first, which takes the rest."""
    start, length = 0, n_tokens % capacity or capacity
    while start < n_tokens:
        yield start, length
        start, length = start + length, capacity


def tokenize_pieces(docs: DataFrame, rank_lines: bytes, capacity: int) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut each document into pieces of at most ``capacity`` tokens.

    Every document ends with the separator id; a null text counts as empty.
    ``task_rank`` numbers the pieces of one length within the task ``task``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_lines)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_values(batch.column(1))):
                ids = np.append(tokenizer.ids(text), SEPARATOR_ID).astype("<u4")
                for piece, (start, length) in enumerate(piece_bounds(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:start + length]),
                                 task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in PIECE_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECE_SCHEMA)


class Capacity(NamedTuple):
    """What one sequence can hold. A limit of None never binds before the token limit does."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


class Run(NamedTuple):
    """Places for pieces of one length: ``per_sequence`` in each sequence from ``sequence`` on, from ``offset`` on."""

    first_rank: int
    sequence: int
    offset: int
    per_sequence: int


def pack_lengths(histogram: dict[int, int], capacity: Capacity = Capacity(), select: str = "norm",
                 weights: Sequence[float] = (1.0, 0.01, 0.01)) -> dict[int, list[Run]]:
    """Vector best-fit decreasing over a histogram of piece lengths.

    Longest pieces go first. Of the open sequences with room in every capacity,
    the next one is chosen by ``select``: ``"norm"`` takes the smallest weighted
    norm of what would be left over, ``"dot"`` the largest weighted dot product of what is left
    and what the piece needs. Equal sequences are kept as one entry with a count, so the
    work depends on the number of lengths and not on the number of pieces.
    """
    total = capacity.vector()
    scale = np.asarray(weights, float)
    left = np.empty((0, 3))          # residual capacities of each group of equal sequences
    first = np.empty(0, np.int64)    # number of the group's first sequence
    count = np.empty(0, np.int64)    # how many sequences the group has
    opened = 0
    runs: dict[int, list[Run]] = {}
    for length in sorted(histogram, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens does not fit into an empty sequence")
        placed, todo = 0, histogram[length]
        runs[length] = []
        while todo:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                times = np.floor((left[fits] / need).min(axis=1)) if select == "norm" else np.ones(len(fits))
                after = (left[fits] - times[:, None] * need) / total
                score = (-(scale * after ** 2).sum(axis=1) if select == "norm"
                         else (scale * (left[fits] / total) * (need / total)).sum(axis=1))
                group = fits[np.argmax(score)]
            else:
                per = int((total / need).min())
                group = len(count)
                left, first = np.vstack([left, total]), np.append(first, opened)
                count = np.append(count, -(-todo // per))
                opened += int(count[-1])
            per = int((left[group] / need).min()) if select == "norm" or not len(fits) else 1
            per = min(per, todo)
            filled = min(int(count[group]), todo // per)
            runs[length].append(Run(placed, int(first[group]), int(total[0] - left[group, 0]), per))
            placed, todo = placed + filled * per, todo - filled * per
            if filled < count[group]:  # the group's other sequences stay as they were
                left, first = np.vstack([left, left[group]]), np.append(first, first[group] + filled)
                count = np.append(count, count[group] - filled)
            left[group] -= per * need
            count[group] = filled
        open_still = left[:, :2].min(axis=1) >= 1
        left, first, count = left[open_still], first[open_still], count[open_still]
    return runs


def place_pieces(pieces: DataFrame, runs: dict[int, list[Run]]) -> DataFrame:
    """Turn each piece's ``rank`` among the pieces of its length into ``sequence_id`` and ``offset``."""
    table = {length: np.array(r, np.int64) for length, r in runs.items()}
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                places = table[int(length)]
                at = places[np.searchsorted(places[:, 0], ranks[rows], side="right") - 1]
                step = ranks[rows] - at[:, 0]
                sequence[rows] = at[:, 1] + step // at[:, 3]
                offset[rows] = at[:, 2] + step % at[:, 3] * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    return pieces.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                  "sequence_id bigint, offset bigint")


def pack(docs: DataFrame, rank_file: str, capacity: Capacity = Capacity(), select: str = "norm") -> DataFrame:
    """Pack every document of ``docs`` into sequences; one output row per piece.

    Needs the columns ``doc_id`` and ``text``; others are ignored. Null and
    empty texts become one piece holding the separator. Repeated rows are
    packed as often as they occur, and an empty table gives no rows.
    """
    with open(rank_file, "rb") as file:
        rank_lines = file.read()
    pieces = stored(tokenize_pieces(docs, rank_lines, capacity.tokens), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {row.length: row.n for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(before, ["task", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32",
                      (F.col("task_rank") + F.col("before")).alias("rank")))
    return place_pieces(ranked, pack_lengths(histogram, capacity, select))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with the tokenizer that TOKENIZER_DIR holds."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
