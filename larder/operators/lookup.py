"""Lookups of a key that a large share of the rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_side(per_key: DataFrame) -> DataFrame:
    """``per_key``, an aggregate or window over the lookup key, as one side of a join whose other side has hot keys.

    Adaptive execution splits a hot key over several tasks only where the join
    itself shuffles both sides. An aggregate arrives partitioned by the key
    already, so its rows, a few per key, are spread evenly first. A small
    ``per_key`` is broadcast either way.
    """
    return per_key.hint("rebalance")
