"""The previous row of each key in an explicit order, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in a
single task, so a key holding a third of the data becomes one straggler. Here
the rows are split into (key, bucket) groups, where the bucket is a coarse
function of the ordering that never decreases along it (such as the day of a
timestamp). The lag runs inside each group. The first row of a group takes the
last row of the key's previous non-empty bucket instead: a grouped ``max``
(combined map-side, one row per key and bucket) finds each bucket's last row,
and a lag over those bucket summaries carries it forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B, _IN, _CARRY, _LAST = "_bucket", "_prev_in_bucket", "_prev_carried", "_bucket_last"


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><value>`` for each of ``values``: that column of the key's previous row by ``order``.

    ``order`` must be unique within a key, and ``bucket`` must not decrease
    along it. Keys must be non-null. The first row of a key gets nulls; to tell
    it from a previous row holding nulls, include a never-null column (an id)
    in ``values``.
    """
    keys, order, values = list(keys), list(order), list(values)
    x = df.withColumn(_B, bucket)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    inner = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    x = x.withColumn(_IN, F.lag(packed).over(inner))

    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    last = x.groupBy(*keys, _B).agg(F.max(F.struct(*ordered, packed.alias("v"))).alias(_LAST))
    across = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag(F.col(f"{_LAST}.v")).over(across).alias(_CARRY))

    out = x.join(carry, [*keys, _B], "left")
    prev = F.coalesce(F.col(_IN), F.col(_CARRY))
    return out.select(*df.columns, *[prev[v].alias(f"{prefix}{v}") for v in values])
