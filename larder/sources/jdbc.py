"""Relational sources read past an id cursor with a partitioned JDBC scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_keyset(spark: SparkSession, url: str, table: str, cursor: int = -1, limit: int | None = None,
                properties: dict | None = None, num_partitions: int = 8, key: str = "id") -> DataFrame:
    """Rows with ``key > cursor`` in key order, at most ``limit`` (all when None).

    The id range past the cursor is looked up first (one pushed-down
    aggregate), then the table is read in ``num_partitions`` parallel range
    slices; the cursor filter is pushed into each slice's query.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table} "
                                   f"WHERE {key} > {int(cursor)}) b", properties=props).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props).where(F.lit(False))
    lo, hi = map(int, bounds)  # by position: databases differ in the case of the names
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props)
    df = df.where(F.col(key) > F.lit(cursor))
    if limit is not None:
        df = df.orderBy(key).limit(limit)
    return df
