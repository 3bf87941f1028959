"""Surrogate keys: unique, stable, strictly increasing ids in a given order.

The rows are range-partitioned and sorted on the order columns, each row takes
its position inside its partition, and per-partition counts give every
partition its offset. The result is the exact rank of each row, so the ids do
not depend on how the input was partitioned. Only the partition counts (one
row per shuffle partition) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "id",
                          start_after: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: ``start_after`` + the 1-based rank of the row in ``order_by``.

    ``order_by`` must identify rows uniquely for the ids to be reproducible.
    ``start_after`` may be a literal or a scalar column (for example the
    current maximum id of the target table).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    part = F.spark_partition_id()
    ranked = (df.repartitionByRange(n, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_part", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)))
    ranked = materialize(ranked)
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return (ranked.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.coalesce(start, F.lit(0)) + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_off"))
