"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents its predecessor
kept, and its result is written before the next one starts, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, line_dedup, packing, simhash, toxicity
from larder.llm.text import documents
from larder.session import stored
from larder.sources.tables import read_table


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside a struct of the other columns, whose names then clash with none that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.train_on(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model)["score"] < toxicity.THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; the documents stay."""
    found = line_dedup.drop_repeated_lines(set_apart(docs))
    replaced = {"text": F.col("lines.kept"), "n_chars": F.length("lines.kept").cast("bigint")}
    return found.select(*[(replaced[c] if c in replaced else F.col("others")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest by doc_id, then by a hash of the text."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    found = decontamination.with_matches(set_apart(docs), read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("matches") == 0).select(
        *[(F.col(c) if c == "text" else F.col("others")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` of ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
