"""Reusable DataFrame operators of the warehouse loads."""

from larder.operators.dedup import first_per_key, latest_per_key
from larder.operators.keys import assign_surrogate_keys
from larder.operators.lookup import lookup_side
from larder.operators.quantile import exact_median
from larder.operators.merge import conform, insert_if_absent, new_log_rows, upsert_by_key, upsert_columns
from larder.operators.resolve import gate_until_first_miss
from larder.operators.sequence import with_previous

__all__ = [
    "first_per_key", "latest_per_key", "new_log_rows", "conform", "insert_if_absent",
    "upsert_by_key", "upsert_columns", "gate_until_first_miss", "with_previous",
    "exact_median", "lookup_side",
]
