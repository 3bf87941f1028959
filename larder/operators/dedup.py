"""Pick one row per key by an explicit order (last or first write wins).

Implemented as a grouped ``max``/``min`` over a struct whose leading fields are
the ordering columns. The aggregate combines partially on the map side, so a
hot key is reduced inside each input partition before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_W = "_winner"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg,
          extra: Mapping[str, Column] | None) -> DataFrame:
    extra = dict(extra or {})
    payload = [c for c in df.columns if c not in keys and c not in extra]
    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    winner = agg(F.struct(*ordered, *[F.col(c) for c in payload])).alias(_W)
    out = df.groupBy(*keys).agg(winner, *[e.alias(n) for n, e in extra.items()])
    return out.select(*keys, *[F.col(f"{_W}.{c}").alias(c) for c in payload], *extra)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (later fields break ties).

    ``extra`` maps names to additional aggregates over the same groups.
    """
    return _pick(df, keys, order, F.max, extra)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest by ``order``."""
    return _pick(df, keys, order, F.min, extra)
