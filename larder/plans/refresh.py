"""The whole warehouse refresh in dependency order, and the incremental settlement jobs.

Order: landing of all sources; users, restaurants, time and couriers; products,
orders and deliveries; sales; then both marts. Each step reads what the step
before it committed, writes its own table and saves its cursor after the
write, so a stopped refresh resumes where it stopped and a repeated refresh
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.decode import current_orders, only_final, typed_deliveries
from larder.plans.dimensions import (build_dim_couriers, build_dim_orders, build_dim_products, build_dim_restaurants,
                                     build_dim_timestamps, build_dim_timestamps_with_deliveries, build_dim_users,
                                     resolve_orders)
from larder.plans.facts import (build_fact_deliveries_corrected, build_fact_product_sales, build_sales_with_orders,
                                sales_inputs, sales_rules)
from larder.plans.incremental import (carry_ids, land_api, land_by_id, land_documents, land_outbox,
                                      reference_cursor_settlement, settle_new_sales, source_log)
from larder.plans.marts import (SETTLEMENT_COLUMNS, build_bonus_cap_breaches, build_ledger_corrected,
                                build_settlement, settlement_rules)
from larder.plans.quarantine import REJECT_SOURCES, build_load_rejects, publish_settlement
from larder.plans.staging import DEFAULT_AS_OF, latest_deliveries, latest_documents
from larder.schemas import OUTBOX
from larder.session import new_workspace, prepare, stored
from larder.sources.store import TableStore
from larder.sources.tables import read_table

SOURCES = ("restaurant_docs", "user_docs", "order_docs", "outbox", "bonus_users", "ranks", "courier_records",
           "delivery_records")


def land_all(store: TableStore, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> None:
    """Landing jobs of every source, each resuming from its own cursor."""
    for source in ("restaurant_docs", "user_docs", "order_docs"):
        land_documents(store, read_table(spark, data_dir, source), source)
    land_by_id(store, read_table(spark, data_dir, "ranks"), "stg_ranks")
    land_by_id(store, read_table(spark, data_dir, "bonus_users"), "stg_bonus_users")
    # Without a horizon: an event left out here would stay behind the id cursor for good.
    land_outbox(store, read_table(spark, data_dir, "outbox"), as_of, horizon_days=None)
    for source in ("courier_records", "delivery_records"):
        land_api(store, read_table(spark, data_dir, source), source, as_of)


def _write_dim(store: TableStore, table: str, fresh: DataFrame, key, order) -> DataFrame:
    return store.write(table, carry_ids(fresh, store.read(table), key, order))


def build_star(store: TableStore, spark: SparkSession, data_dir: str) -> None:
    """Dimensions and facts from the landed logs, with ids kept stable across runs."""
    restaurants_log = source_log(store, "restaurant_docs")
    users = _write_dim(store, "dm_users", build_dim_users(source_log(store, "user_docs")), "user_login",
                       ["id"])
    rests = _write_dim(store, "dm_restaurants", build_dim_restaurants(restaurants_log), "restaurant_id", ["id"])
    # Staging holds each order and delivery once, so their logs of all versions are not reduced again.
    orders_now = store.read_or("stg_orders", latest_documents(source_log(store, "order_docs")))
    # Decoded once and written: the time, order and delivery-time dimensions all read it back.
    final = store.write("stg_final_orders", only_final(current_orders(orders_now)))
    times = _write_dim(store, "dm_timestamps", build_dim_timestamps(final), "order_key", ["id"])
    couriers = _write_dim(store, "dm_couriers", build_dim_couriers(source_log(store, "courier_records")),
                          "courier_key", ["id"])
    products = _write_dim(store, "dm_products", build_dim_products(restaurants_log), "product_key", ["id"])
    resolved = resolve_orders(final, users, rests, times)
    orders, held = build_dim_orders(resolved, hold_unresolved=True)
    orders = _write_dim(store, "dm_orders", orders, "order_key", ["id"])
    store.write("dm_orders_pending", held.select("order_key", "first_ingested_at"))
    deliveries_now = store.read_or("stg_deliveries", latest_deliveries(source_log(store, "delivery_records")))
    deliveries = store.write("stg_typed_deliveries", typed_deliveries(
        deliveries_now.select("object_id", "fetched_at", "body")))
    delivery_times = _write_dim(store, "dm_delivery_timestamps",
                                build_dim_timestamps_with_deliveries(final, deliveries), "ts", ["id"])
    fact_d = build_fact_deliveries_corrected(deliveries, couriers, delivery_times)
    store.write("dm_delivery", fact_d.select(
        "order_id", "delivery_id", "courier_key", "courier_sid", "address", "delivery_ts", "delivery_ts_sid", "rate",
        "rate_exact", "order_sum", "tip_sum"))
    outbox = store.read_log("stg_outbox", OUTBOX)
    logs = {source: source_log(store, source) for source in REJECT_SOURCES if source != "outbox"}
    store.write("load_rejects", build_load_rejects(logs | {"outbox": outbox}, couriers, products, resolved, orders,
                                                   deliveries))
    sales, pending = build_fact_product_sales(outbox, orders, products, hold_unresolved=True)
    o_ids = orders.select("order_key", F.col("id").alias("order_id"))
    p_ids = products.select("product_key", F.col("id").alias("product_id"))
    store.write("fct_product_sales", sales.join(o_ids, "order_key").join(p_ids, "product_key"), rules=sales_rules())
    store.write("fct_product_sales_pending", pending.select("event_id", "order_key", "reason", "unknown_products"))
    store.save_cursor("dds_sales", outbox.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0])


def build_marts(store: TableStore, as_of=DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Settlement mart and courier ledger from the committed star schema.

    A negative count, total, bonus or fee stops the settlement before it is
    committed, and with ``strict`` a negative reward does too. Days whose bonus
    payments make the reward negative are listed in ``quality_settlement_bonus_cap``. Days with
    any row that breaks a constraint are held back from ``settlement_published``.
    """
    sales, orders, times, rests = (store.read("fct_product_sales"), store.read("dm_orders"),
                                   store.read("dm_timestamps"), store.read("dm_restaurants"))
    store.write("quality_settlement_bonus_cap", build_bonus_cap_breaches(sales, orders, times))
    mart = store.write("dm_settlement_report", build_settlement(sales, orders, times, rests),
                       rules=settlement_rules(strict))
    publish_settlement(store, mart)
    store.save_cursor("cdm_settlement", mart.agg(F.max("settlement_date")).first()[0])
    couriers, deliveries = store.read("dm_couriers"), store.read("dm_delivery")
    write_ledger_month(store, build_ledger_corrected(deliveries, couriers, as_of), as_of)
    return mart


def write_ledger_month(store: TableStore, ledger: DataFrame, as_of) -> DataFrame:
    """Replace the month before ``as_of`` in the stored courier ledger; all other months stay."""
    ledger, earlier = stored(ledger, "ledger-month"), store.read("dm_courier_ledger")
    if earlier is not None:
        month = F.add_months(F.lit(as_of).cast("timestamp_ntz").cast("date"), -1)
        replaced = (F.col("settlement_year") == F.year(month)) & (F.col("settlement_month") == F.month(month))
        ledger = earlier.where(~replaced).unionByName(ledger)
    # Spark writes no file, and so no schema, for a partitioned table without rows.
    columns = None if ledger.isEmpty() else ["settlement_year", "settlement_month"]
    return store.write("dm_courier_ledger", ledger, partition_by=columns)


def refresh(spark: SparkSession, data_dir: str, root: str, as_of=DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Run every load of the warehouse under ``root`` and return the committed settlement mart."""
    prepare(spark)
    store = TableStore(spark, root)
    land_all(store, spark, data_dir, as_of)
    build_star(store, spark, data_dir)
    return build_marts(store, as_of, strict)


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build a new warehouse from the raw exports in ``data_dir`` and return its settlement mart."""
    root = new_workspace(spark, "warehouse")
    return refresh(spark, data_dir, root, as_of).select(*SETTLEMENT_COLUMNS)


# --- incremental settlement --------------------------------------------------------------

def outbox_and_settlement_inputs(spark: SparkSession, data_dir: str):
    outbox, orders, products, users, rests, times = sales_inputs(spark, data_dir, hold_unresolved=True)
    # Every run reads the sales several times, so they are resolved once.
    sales = stored(build_sales_with_orders(outbox, orders, products), "sales")
    return outbox, sales, orders, times, rests


def incremental_settlement(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Settlement maintained over ``runs`` batches of sales facts split by event id, from an empty mart."""
    prepare(spark)
    _, sales, orders, times, rests = outbox_and_settlement_inputs(spark, data_dir)
    bounds = sales.agg(F.min("event_id"), F.max("event_id")).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    step = (hi - lo) // runs + 1
    store = TableStore(spark, new_workspace(spark, "settlement"))
    for i in range(runs):
        seen = sales.where(F.col("event_id") < lo + (i + 1) * step)
        mart = settle_new_sales(store, seen, orders, times, rests)
    return mart.select(*SETTLEMENT_COLUMNS)


def settlement_reference_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement a strict date cursor leaves after 15-minute runs, with late days frozen or lost."""
    outbox, sales, orders, times, rests = outbox_and_settlement_inputs(spark, data_dir)
    events = outbox.select(F.col("id").alias("event_id"), "event_ts")
    return reference_cursor_settlement(sales, events, orders, times, rests)
