"""Raw export tables stored as Parquet, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``restaurant_docs``, ``outbox``, ...) from ``data_dir``."""
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
