"""Loading deliveries by moving time windows: what each scheduled run takes, and what it comes too late for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.json_text import decode, decoded_ok
from larder.functions.time import parse_api_ts, to_second
from larder.plans.staging import INITIAL_TS
from larder.schemas import DELIVERY
from larder.session import prepare
from larder.sources.tables import read_table

SCHEDULE = dt.timedelta(minutes=15)
DAY = dt.timedelta(days=1)


def next_run(moment: Column, every: dt.timedelta = SCHEDULE) -> Column:
    """The first scheduled run at or after ``moment``; the schedule starts anew each midnight."""
    day, step = (F.lit(span // dt.timedelta(microseconds=1)) for span in (DAY, every))
    at = F.unix_micros(moment.cast("timestamp"))
    since_midnight = F.pmod(at, day)
    run = since_midnight + F.pmod(-since_midnight, step)
    return F.timestamp_micros(at - since_midnight + F.least(run, day)).cast("timestamp_ntz")


def window_runs(records: DataFrame, every: dt.timedelta = SCHEDULE, overlap: dt.timedelta = dt.timedelta(0),
                start: dt.datetime = INITIAL_TS) -> DataFrame:
    """Per run the new and the missed delivery records, its window start and the cursor it saves.

    A run takes the available records from its window start up to its own
    time. The window starts ``overlap`` before the latest delivery loaded so
    far, so a record that arrives later than that is missed for good. Missed
    records lie behind the cursor and never move it; the cursor after a run is
    therefore the latest delivery of all runs up to it, and no run has to be
    replayed. The window function sees one row per run, not per record.
    """
    d = decode("body", DELIVERY)
    bodies = records.groupBy("body").agg(F.min("fetched_at").alias("fetched_at"))
    typed = (bodies.select("fetched_at", d.alias("d")).where(decoded_ok(F.col("d")) & F.col("d.order_id").isNotNull())
             .select("fetched_at", parse_api_ts(F.col("d.delivery_ts")).alias("delivery_ts")).where("delivery_ts is not null"))
    taken = typed.select(next_run(F.greatest("fetched_at", "delivery_ts"), every).alias("run_at"), "delivery_ts")

    first = F.lit(start).cast("timestamp_ntz")
    so_far = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    cursors = taken.groupBy("run_at").agg(F.max("delivery_ts").alias("latest")).select(
        "run_at", F.greatest(first, to_second(F.max("latest").over(so_far))).alias("cursor_after"))
    runs = cursors.select("run_at", "cursor_after", (F.coalesce(F.lag("cursor_after").over(Window.orderBy("run_at")), first)
                                                     - F.lit(overlap)).cast("timestamp_ntz").alias("window_from"))
    missed = F.col("delivery_ts") < F.col("window_from")
    return (taken.join(runs, "run_at").groupBy("run_at", "window_from", "cursor_after")
            .agg(F.count_if(~missed).alias("records_new"), F.count_if(missed).alias("records_missed"))
            .select("run_at", "window_from", "records_new", "records_missed", "cursor_after"))


def fetch_deliveries_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quarter-hourly run over the delivery records loads and misses."""
    prepare(spark)
    return window_runs(read_table(spark, data_dir, "delivery_records"))
