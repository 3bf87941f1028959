"""Exact median per group without gathering a group in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of the rows ends up in one task's memory.
Here all values are ranked in (group, value) order by the range-partitioned
surrogate-key operator, which splits a large group across partitions. Each
group's first rank and size give the one or two middle ranks, and those rows
are found by a join on the rank, which is unique, so that join spreads
evenly whatever the group sizes are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.keys import assign_surrogate_keys

_R = "_rank"


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group of ``keys`` with the exact median of ``value`` as ``out``.

    Nulls are ignored; a group whose values are all null is absent. For an
    even count the median is the mean of the two middle values, computed in
    the value's own type (decimals stay exact).
    """
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).select(*keys, value)
    ranked = assign_surrogate_keys(values, [*keys, value], id_col=_R)
    sizes = ranked.groupBy(*keys).agg(F.min(_R).alias("_start"), F.count(F.lit(1)).alias("_n"))
    # Integer division keeps the ranks exact however large they grow.
    lower = F.expr("_start + (_n - 1) div 2")
    upper = F.expr("_start + _n div 2")
    middles = sizes.select(*keys, F.explode(F.array_distinct(F.array(lower, upper))).alias(_R))
    picked = ranked.select(_R, value).join(middles, _R)
    return picked.groupBy(*keys).agg(F.avg(value).alias(out))
