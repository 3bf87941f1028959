"""Tables split by the hash of a key, of which an upsert rewrites only the parts it touches.

A part is a Parquet partition, so Spark skips the others when it reads and
leaves their files alone when it overwrites. Spark replaces touched parts one
after the other; therefore the merged rows are written beside the table first,
and a merge that was stopped half-way is finished from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.store import COMPRESSION, PART, TableStore

MIN_PARTS = 16
ROWS_PER_PART = 1_000_000

#: Takes the stored rows of the touched parts and the whole table (both None at first) and returns the new rows.
Merge = Callable[[DataFrame | None, DataFrame | None], DataFrame]


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias(PART)


def upsert(store: TableStore, table: str, batch: DataFrame, keys: Sequence[str], merge: Merge,
           derived: Mapping[str, Column] = MappingProxyType({})) -> DataFrame:
    """Merge ``batch`` into ``table``; only parts that hold one of its ``keys`` are read and rewritten.

    The merge must keep the rows of all other keys in the parts it is given.
    A new table gets as many parts as its first batch needs.
    ``derived`` columns follow from a row's others. They are computed where the
    row is written, so the merge leaves them out and no shuffle carries them.
    """
    _finish(store, table)
    parts = store.cursor(f"{table}_parts")
    if parts is None:
        return _split(store, table, batch, keys, merge, derived)
    path = store.table_path(table)
    whole = store.spark.read.parquet(path)
    touched = [row[PART] for row in batch.select(_part(keys, parts)).distinct().collect()]
    merged = merge(whole.where(F.col(PART).isin(touched)).drop(PART), whole)
    folder = f"{store.root}/{table}/merged-{uuid.uuid4().hex}"
    placed = merged.withColumn(PART, _part(keys, parts)).repartition(PART).withColumns(dict(derived))
    placed.write.option("compression", COMPRESSION).parquet(folder)
    store.save_cursor(f"{table}_merged", [folder, touched])
    _finish(store, table)
    return store.read(table)


def _split(store: TableStore, table: str, batch: DataFrame, keys: Sequence[str], merge: Merge,
           derived: Mapping[str, Column]) -> DataFrame:
    """Merge into a table that is new or has had no rows yet, and write it in parts."""
    current = store.read(table)
    parts = max(MIN_PARTS, batch.count() // ROWS_PER_PART)
    split = merge(current, current).withColumn(PART, _part(keys, parts)).repartition(PART)
    rows = store.write(table, split.withColumns(dict(derived)), partition_by=[PART]).drop(PART)
    if not rows.isEmpty():
        store.save_cursor(f"{table}_parts", parts)
    return rows


def _finish(store: TableStore, table: str) -> None:
    """Put the merged rows that wait beside ``table`` in place. Doing so again changes nothing."""
    waiting = store.cursor(f"{table}_merged")
    if not waiting:
        return
    folder, touched = waiting
    merged, path = store.spark.read.parquet(folder), store.table_path(table)
    (merged.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", COMPRESSION).partitionBy(PART).parquet(path))
    # Spark leaves a part alone that has no new rows, so one that lost all of its rows is emptied by name.
    left = {row[PART] for row in merged.select(PART).distinct().collect()}
    for part in set(touched) - left:
        merged.drop(PART).limit(0).write.mode("overwrite").parquet(f"{path}/{PART}={part}")
    store.save_cursor(f"{table}_merged", None)
