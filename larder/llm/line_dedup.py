"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from larder.llm.text import documents, utf8_values
from larder.session import stored

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """One 128-bit key per line; None for lines whose normal form is too short to count.

    The normal form has ASCII white space stripped at both ends and A-Z in lower case.
    """
    lines = (line.strip(b" \t\n\x0b\x0c\r").lower() for line in text.split(b"\n"))
    return [xxh3_128_digest(line) if len(line) >= min_chars and len(line.decode()) >= min_chars else None
            for line in lines]


def _row_key() -> Column:
    # Two documents with one key would only pool their repeated lines, which go from either anyway.
    return F.xxhash64("doc_id", "text")


def distinct_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, row_key, line`` with each different line of a document once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [set(line_keys(text, min_chars)) - {None} for text in utf8_values(batch.column(2))]
            rows = pa.array([i for i, found in enumerate(keys) for _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array([line for found in keys for line in found], pa.binary())], ["doc_id", "row_key", "line"])

    return (docs.select(F.col("doc_id").cast("bigint"), _row_key().alias("row_key"), "text")
            .mapInArrow(run, "doc_id bigint, row_key bigint, line binary"))


def without_lines(text: Column, repeated: Column, min_chars: int) -> Column:
    """Struct of ``n_lines``, ``n_dropped`` and the ``kept`` lines of ``text`` in their order, joined by newlines."""
    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        totals, gone, kept = [], [], []
        for value, keys in zip(utf8_values(texts), dropped.to_pylist()):
            lines = value.split(b"\n")
            left = lines
            if keys:
                keys = set(keys)
                left = [line for line, key in zip(lines, line_keys(value, min_chars)) if key not in keys]
            totals.append(len(lines))
            gone.append(len(lines) - len(left))
            kept.append(b"\n".join(left))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_lines", "n_dropped", "kept"])

    return F.arrow_udf(run, "n_lines bigint, n_dropped bigint, kept string")(text, repeated)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with a struct column ``lines``: ``n_lines``, ``n_dropped`` and the ``kept`` text.

    A line goes from every document once ``min_documents`` different doc_ids
    have it. Null and empty texts are one empty line, which always stays.
    Repeated rows of a document count once and are each returned; rows without
    a doc_id count as one document. A column named ``lines`` is replaced.
    """
    lines = stored(distinct_lines(docs, min_chars), "lines")
    per_document = lines.select("line", "doc_id").distinct()
    # Stored, so that the join below deals out both sides itself and can split a line that most documents have.
    repeated = stored(per_document.groupBy("line").count().filter(F.col("count") >= min_documents).select("line"),
                      "repeated-lines")
    dropped = stored(lines.select("row_key", "line").join(repeated, "line")
                     .groupBy("row_key").agg(F.collect_set("line").alias("repeated")), "dropped-lines")
    keyed = docs.select(F.struct("*").alias("doc"), _row_key().alias("row_key")).join(
        dropped.hint("merge"), "row_key", "left")
    result = keyed.select("doc", without_lines(F.col("doc.text"), F.col("repeated"), min_chars).alias("lines"))
    return result.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "lines"], "lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of lines, how many were dropped, and the SHA-256 of what is kept."""
    found = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
