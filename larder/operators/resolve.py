"""Load gates for rows that wait for their dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import stored


def gate_until_first_miss(df: DataFrame, order: Sequence[str], resolved: Column | str) -> tuple[DataFrame, DataFrame]:
    """Accept rows in ``order`` up to the first unresolved one; it and later rows wait.

    Returns ``(accepted, held)``. The rows are stored once, because both the
    stop position and the two results are read from them. The stop position is
    a scalar subquery, so no row leaves the cluster.
    """
    df = stored(df, "gate")
    res = F.col(resolved) if isinstance(resolved, str) else resolved
    pos = F.struct(*[F.col(c) for c in order])
    stop = df.where(~res).select(F.min(pos)).scalar()
    before = stop.isNull() | (pos < stop)
    return df.where(before), df.where(~before)
