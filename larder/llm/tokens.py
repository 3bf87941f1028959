"""Token counts of documents under a public vocabulary, without keeping any ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.text import documents, text_values

CONTEXT_TOKENS = 2048

#: Characters that are encoded together, whatever the number and length of the texts they come from.
BATCH_CHARS = 1 << 20
#: Different words whose lengths a Python process remembers.
KNOWN_WORDS = 500_000

#: White space and the word after it. No token reaches from a word into the white space behind it.
WORD = re.compile(r"\s*+\S+|\s+", re.ASCII)
WORD_END = re.compile(r"(?<=\S)(?=\s)", re.ASCII)


def balanced(texts: list[str], size: int) -> Iterator[list[tuple[int, str]]]:
    """Batches of ``(index, part)`` with about ``size`` characters each; longer texts are cut where a word ends."""
    batch, room = [], size
    for index, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = WORD_END.search(text, start + room) if len(text) - start > room else None
            end = cut.start() if cut else len(text)
            batch.append((index, text[start:end]))
            room -= end - start
            start = end
            if room <= 0:
                yield batch
                batch, room = [], size
    if batch:
        yield batch


class TokenCounter:
    """Counts tokens by encoding every different word once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str], batch_chars: int = BATCH_CHARS) -> list[int]:
        """The number of tokens of each text."""
        totals = [0] * len(texts)
        for batch in balanced(texts, batch_chars):
            words = [WORD.findall(part) for _, part in batch]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = list(set().union(*words).difference(self.known))
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
            for (index, _), found in zip(batch, words):
                totals[index] += sum(map(self.known.__getitem__, found))
        return totals


@lru_cache(maxsize=2)
def load_counter(vocabulary: str) -> TokenCounter:
    """One counter per Python process, since loading a vocabulary takes longer than many a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return TokenCounter(vocabulary)


def n_tokens(text: Column, vocabulary_file: str) -> Column:
    """The number of tokens of ``text`` by a ``tokenizers`` file, as a long.

    Begin, end and other tokens that a model adds are not counted; the strings
    of special tokens inside a text count as one token, as the library has it.
    The vocabulary must start a new token where white space follows a word, as
    byte-level and word-end vocabularies do. Null and empty texts have no
    tokens. Texts of any length are encoded whole, in parts; only a single word
    without white space is never cut.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(load_counter(vocabulary).count(text_values(texts)), pa.int64())

    return F.arrow_udf(run, "bigint")(text)


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    One row per row of ``documents``, repeated ones included. TOKENIZER_DIR names the folder with the vocabulary.
    """
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens(F.col("text"), vocabulary_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
