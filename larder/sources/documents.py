"""Document collection exports as JSON-lines files.

Each line is one extended-JSON document (``{"_id": {"$oid": ...}, ...,
"update_ts": {"$date": ...}}``). The reader yields the same columns as the
export tables: ``object_id``, ``update_ts``, ``ingested_at`` (the file's
modification time) and ``doc``; lines that are not JSON keep a null key and
are dropped by the staging loads. A connector for a live document store can
replace this reader as long as it yields the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import parse_doc_date


def read_document_export(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines document files under ``path`` as an export table."""
    lines = spark.read.text(path).select(F.col("value").alias("doc"),
                                         F.col("_metadata.file_modification_time").alias("_mtime"))
    return lines.select(
        F.get_json_object("doc", "$._id.$oid").alias("object_id"),
        parse_doc_date(F.get_json_object("doc", "$.update_ts.$date")).alias("update_ts"),
        F.col("_mtime").cast("timestamp_ntz").alias("ingested_at"),
        "doc")
