"""Timestamp parsing, truncation and calendar parts (UTC wall time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction: the API's timestamp form.
API_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_doc_date(text: Column | str) -> Column:
    """An extended-JSON ``$date`` text (ISO, optional fraction and ``Z``) as timestamp_ntz."""
    return _c(text).try_cast("timestamp_ntz")


def parse_api_ts(text: Column | str) -> Column:
    """Strict parse of ``yyyy-MM-dd HH:mm:ss[.fraction]``; null for anything else."""
    col = _c(text)
    return F.when(col.rlike(API_TS_PATTERN), col.try_cast("timestamp_ntz"))


def to_second(ts: Column | str) -> Column:
    """Cut a timestamp_ntz to the second, whatever the session's zone."""
    fraction = F.date_part(F.lit("SECOND"), _c(ts)) % 1
    return _c(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def calendar_parts(ts: Column | str) -> list[Column]:
    """year, month, day (smallint), time ('HH:mm:ss') and date of a timestamp."""
    col = _c(ts)
    return [
        F.year(col).cast("smallint").alias("year"),
        F.month(col).cast("smallint").alias("month"),
        F.dayofmonth(col).cast("smallint").alias("day"),
        F.date_format(col, "HH:mm:ss").alias("time"),
        F.to_date(col).alias("date"),
    ]
