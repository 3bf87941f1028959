"""Streaming loads of the warehouse.

Sources are Parquet file streams with declared schemas. Every micro-batch is
merged into versioned tables of a :class:`~larder.sources.store.TableStore`
by ``foreachBatch``; the merges are idempotent, so a batch replayed after a
stop leaves the same tables, and the stream checkpoint makes a restart skip
committed batches. Events whose dimensions are not there yet are kept in a
pending table and retried with the next batch, because the checkpoint moves
past them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.dedup import latest_per_key
from larder.plans.decode import final_orders_of, typed_deliveries
from larder.plans.dimensions import (build_dim_couriers, build_dim_orders, build_dim_products, build_dim_restaurants,
                                     build_dim_timestamps, build_dim_users, resolve_orders)
from larder.plans.facts import DELIVERY_COLUMNS, SALES_COLUMNS, build_fact_deliveries_corrected, build_fact_product_sales
from larder.plans.incremental import touched_days, upsert_api_records, upsert_documents, upsert_settlement
from larder.plans.marts import SETTLEMENT_COLUMNS
from larder.plans.staging import DEFAULT_AS_OF, STAGED_COLUMNS
from larder.schemas import DELIVERY, RAW_TABLES
from larder.session import new_workspace, prepare
from larder.sources.parts import upsert
from larder.sources.store import TableStore
from larder.sources.tables import read_table


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema, limited to files matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` as a stream, whether it is a single file or a folder of part files."""
    # A pattern, because Spark takes a plain path for the base of a partitioned table and refuses a single file there.
    return spark.readStream.schema(RAW_TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- documents ------------------------------------------------------------------------

def documents_handler(store: TableStore, table: str) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch of export rows into the document staging table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_documents(store, table, batch)
    return handle


# --- outbox to sales -------------------------------------------------------------------

PENDING_EVENTS = "fct_product_sales_pending_events"
SALES = "fct_product_sales"


def merge_sales(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """Sales after new rows: per (order, product) the row of the later event (then later position)."""
    both = new if current is None else current.unionByName(new)
    return latest_per_key(both, ["order_key", "product_key"], ["event_id", "position"])


def process_outbox_batch(store: TableStore, batch: DataFrame,
                         on_sales: Callable[[DataFrame], None] = lambda rows: None) -> None:
    """Resolve a batch plus pending events against the current dimensions and merge the new sales rows.

    ``on_sales`` takes the new rows before their events stop being pending, so
    what it stores is complete even when the run stops right after it.
    """
    pending = store.read(PENDING_EVENTS)
    events = batch.select("id", "event_ts", "event_type", "event_value").where(
        F.col("event_type") == "bonus_transaction")
    if pending is not None:
        events = events.unionByName(pending).dropDuplicates(["id"])
    sales, held = build_fact_product_sales(events, store.read("dm_orders"), store.read("dm_products"),
                                           hold_unresolved=True)
    new_rows = store.write(f"{SALES}_batch", sales.select(*SALES_COLUMNS, "event_id", "position"))
    upsert(store, SALES, new_rows, ["order_key"], lambda part, _: merge_sales(part, new_rows))
    on_sales(new_rows)
    store.write(PENDING_EVENTS, events.join(held.select(F.col("event_id").alias("id")), "id", "left_semi"))


def outbox_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch: int) -> None:
        process_outbox_batch(store, batch)
    return handle


UNSETTLED_DAYS = "dm_settlement_unsettled_days"


def settlement_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    """Turn the batch into sales rows, then recompute every restaurant-day they touch.

    Touched days are stored until the mart holds them, so a run stopped at any
    write leaves them for the next one.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        orders, times, rests = store.read("dm_orders"), store.read("dm_timestamps"), store.read("dm_restaurants")

        def remember(new_rows: DataFrame) -> None:
            days, waiting = touched_days(new_rows, orders, times), store.read(UNSETTLED_DAYS)
            store.write(UNSETTLED_DAYS, days if waiting is None else days.unionByName(waiting).distinct())

        process_outbox_batch(store, batch, remember)
        days = store.read(UNSETTLED_DAYS)
        upsert_settlement(store, days, store.read(SALES), orders, times, rests)
        store.write(UNSETTLED_DAYS, days.limit(0))
    return handle


# --- deliveries --------------------------------------------------------------------------

def deliveries_handler(store: TableStore, as_of) -> Callable[[DataFrame, int], None]:
    """Upsert staging by order_id, then replace the fact rows of the orders the batch touched."""
    def handle(batch: DataFrame, epoch: int) -> None:
        staged, rejects = upsert_api_records(store, "stg_deliveries", batch, DELIVERY, "order_id", as_of)
        store.append("delivery_records_rejects", rejects)
        touched = (batch.select(F.get_json_object("body", "$.order_id").alias("order_id"))
                   .where(F.col("order_id").isNotNull()).distinct())
        current = typed_deliveries(staged.withColumnRenamed("object_id", "order_id")
                                   .join(touched, "order_id", "left_semi").select("body"))
        rows = build_fact_deliveries_corrected(current, store.read("dm_couriers")).select(*DELIVERY_COLUMNS)
        upsert(store, "dm_delivery", touched, ["order_id"], lambda part, _: rows if part is None else
               part.join(touched, "order_id", "left_anti").unionByName(rows))
    return handle


# --- jobs over raw export folders --------------------------------------------------------------

def _prepare_dims(store: TableStore, spark: SparkSession, data_dir: str) -> None:
    final = final_orders_of(read_table(spark, data_dir, "order_docs"))
    users = store.write("dm_users", build_dim_users(read_table(spark, data_dir, "user_docs")))
    rests = store.write("dm_restaurants", build_dim_restaurants(read_table(spark, data_dir, "restaurant_docs")))
    times = store.write("dm_timestamps", build_dim_timestamps(final))
    orders, _ = build_dim_orders(resolve_orders(final, users, rests, times), hold_unresolved=True)
    store.write("dm_orders", orders)
    store.write("dm_products", build_dim_products(read_table(spark, data_dir, "restaurant_docs")))


def stream_documents_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order staging maintained from the order export read as a stream."""
    prepare(spark)
    root = new_workspace(spark, "stream-docs")
    store = TableStore(spark, root)
    run_until_drained(read_table_stream(spark, data_dir, "order_docs"), documents_handler(store, "stg_orders"),
                      f"{root}/_checkpoint")
    return store.read("stg_orders").select(*STAGED_COLUMNS)


def stream_outbox_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact fed from the outbox read as a stream, with unresolved events retried."""
    prepare(spark)
    root = new_workspace(spark, "stream-sales")
    store = TableStore(spark, root)
    _prepare_dims(store, spark, data_dir)
    run_until_drained(read_table_stream(spark, data_dir, "outbox"), outbox_handler(store), f"{root}/_checkpoint")
    return store.read(SALES).select(*SALES_COLUMNS)


def stream_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settlement kept current from the outbox read as a stream."""
    prepare(spark)
    root = new_workspace(spark, "stream-settlement")
    store = TableStore(spark, root)
    _prepare_dims(store, spark, data_dir)
    run_until_drained(read_table_stream(spark, data_dir, "outbox"), settlement_handler(store), f"{root}/_checkpoint")
    return store.read("dm_settlement_report").select(*SETTLEMENT_COLUMNS)


def stream_deliveries_to_fact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivery staging and corrected delivery fact fed from the delivery records read as a stream."""
    prepare(spark)
    root = new_workspace(spark, "stream-deliveries")
    store = TableStore(spark, root)
    store.write("dm_couriers", build_dim_couriers(read_table(spark, data_dir, "courier_records")))
    run_until_drained(read_table_stream(spark, data_dir, "delivery_records"), deliveries_handler(store, as_of),
                      f"{root}/_checkpoint")
    return store.read("dm_delivery").select(*DELIVERY_COLUMNS)
