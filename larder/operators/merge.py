"""Write modes as pure ``(target, batch) -> DataFrame`` functions.

Parquet tables have no MERGE, so each write mode computes the new table
contents; the caller writes them to a fresh location. All of them are
idempotent: applying the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 upsert: new keys are inserted, known keys take all the batch's values.

    ``batch`` must hold at most one row per key.
    """
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows whose key the target lacks; never update."""
    new = batch.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Upsert that overwrites only ``columns``; other target columns survive.

    A presence flag (not ``coalesce``) decides, so an update to null is kept.
    New keys take null for the columns the batch lacks.
    """
    b = batch.select(*keys, *columns).withColumn("_in_batch", F.lit(True))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


class ConflictingAppend(ValueError):
    """An appended row repeats a staged key with different content."""


def new_log_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` to append to a log: those whose key is new. An equal repeat adds nothing.

    Raises :class:`ConflictingAppend` when a batch row repeats a key with
    different content.
    """
    cols = target.columns
    clash = (batch.alias("b").join(target.alias("t"), key, "inner")
             .where(~F.struct(*[F.col(f"b.{c}") for c in cols if c != key])
                    .eqNullSafe(F.struct(*[F.col(f"t.{c}") for c in cols if c != key]))))
    # Keys alone tell whether any repeats, so that a batch without repeats is not shuffled with its texts.
    if batch.groupBy(key).count().where("count > 1").isEmpty():
        problems, once = clash.select(key), batch
    else:
        dup_in_batch = batch.groupBy(key).agg(F.count_distinct(F.struct(*cols)).alias("n")).where("n > 1")
        problems, once = clash.select(key).unionByName(dup_in_batch.select(key)), batch.dropDuplicates(cols)
    if not problems.isEmpty():
        raise ConflictingAppend(f"rows repeat {key} values with different content")
    return once.join(target.select(key), key, "left_anti").select(*cols)


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast to the declared table types; fill columns the frame lacks with defaults (or null)."""
    defaults = defaults or {}
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*out)
