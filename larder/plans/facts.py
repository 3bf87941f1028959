"""Facts: product sales from bonus transactions, and deliveries from the courier API."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.time import to_second
from larder.operators.dedup import latest_per_key
from larder.operators.lookup import lookup_side
from larder.operators.resolve import gate_until_first_miss
from larder.plans.decode import bonus_transactions, payment_lines_of, staged_deliveries
from larder.plans.decode import final_orders_of
from larder.plans.dimensions import (reduce_dimension, build_dim_couriers, build_dim_orders, build_dim_products,
                                     build_dim_restaurants, build_dim_timestamps, build_dim_users, resolve_orders)
from larder.sources.tables import read_table

SALES_COLUMNS = ["order_key", "product_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]
DELIVERY_CURSOR = dt.datetime(2022, 1, 1)


# --- product sales -------------------------------------------------------------

def resolve_events(outbox: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolution status of every bonus transaction, and its payment lines.

    Returns ``(events, lines)``. ``events`` has one row per transaction with
    ``reason`` (null when it resolves): 'bad_json', 'unknown_order' or
    'unknown_product', and ``unknown_products`` (distinct unknown ids). An
    event resolves only if its order and every product are known; an empty
    payment list resolves.
    """
    ev = bonus_transactions(outbox).select("event_id", "event_ts", "decodes", F.col("p.order_id").alias("order_key"))
    lines = payment_lines_of(outbox)
    product_keys = lookup_side(products.select("product_key").distinct()).withColumn("_known", F.lit(True))
    unknown = (lines.join(product_keys, "product_key", "left")
               .where(F.col("_known").isNull())
               .groupBy("event_id").agg(F.count_distinct(F.coalesce("product_key", F.lit(""))).alias("unknown_products")))
    order_keys = orders.select("order_key").distinct().withColumn("_order_known", F.lit(True))
    ev = (ev.join(order_keys, "order_key", "left").join(unknown, "event_id", "left")
          .withColumn("unknown_products",
                      F.when(F.col("decodes"), F.coalesce("unknown_products", F.lit(0))).cast("int"))
          .withColumn("reason", F.when(~F.col("decodes"), "bad_json")
                      .when(F.col("_order_known").isNull(), "unknown_order")
                      .when(F.col("unknown_products") > 0, "unknown_product"))
          .withColumn("order_key", F.when(F.col("decodes"), F.col("order_key")))
          .drop("_order_known"))
    return ev, lines


def sales_from_events(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales rows of accepted events: per (order, product) the line of the latest event, last position winning."""
    acc_lines = lines.join(accepted.select("event_id"), "event_id", "left_semi")
    return latest_per_key(acc_lines.select("order_key", "product_key", "event_id", "position", *SALES_COLUMNS[2:]),
                          ["order_key", "product_key"], ["event_id", "position"]).select(
        *SALES_COLUMNS, "event_id", "position")


ORDER_ATTRIBUTES = ["order_status", "restaurant_key", "order_ts"]


def build_sales_with_orders(outbox: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows of every fully resolved event, carrying their order's status, restaurant and time.

    Each payment line is joined once to the order dimension and the product
    keys; an event is accepted when all its lines resolve (a window over the
    event's lines, which are bounded by one payload). This gives the same
    rows as :func:`build_fact_product_sales` with ``hold_unresolved=True``
    while reading the order dimension once.
    """
    lines = payment_lines_of(outbox)
    o = orders.select("order_key", *ORDER_ATTRIBUTES).withColumn("_order_known", F.lit(True))
    p = lookup_side(products.select("product_key").distinct()).withColumn("_product_known", F.lit(True))
    x = lines.join(o, "order_key", "left").join(p, "product_key", "left")
    ok = (F.col("_order_known").isNotNull() & F.col("_product_known").isNotNull()).cast("int")
    x = x.withColumn("_event_ok", F.min(ok).over(Window.partitionBy("event_id")))
    accepted = x.where(F.col("_event_ok") == 1).select(
        "order_key", "product_key", "event_id", "position", *SALES_COLUMNS[2:], *ORDER_ATTRIBUTES)
    return latest_per_key(accepted, ["order_key", "product_key"], ["event_id", "position"])


def sales_rules() -> dict[str, Column]:
    """Conditions that must not hold for a sales row."""
    return {f"negative {column}": F.col(column) < 0 for column in SALES_COLUMNS[2:]}


def build_fact_product_sales(outbox: DataFrame, orders: DataFrame, products: DataFrame,
                             hold_unresolved: bool = True) -> tuple[DataFrame, DataFrame]:
    """The sales fact and the pending (unresolved or gated) events.

    ``hold_unresolved=False`` follows the original loader: events are taken
    in id order up to the first that does not resolve.
    """
    ev, lines = resolve_events(outbox, orders, products)
    ev = ev.withColumn("resolved", F.col("reason").isNull())
    if hold_unresolved:
        accepted, pending = ev.where("resolved"), ev.where("NOT resolved")
    else:
        accepted, pending = gate_until_first_miss(ev, ["event_id"], "resolved")
    return sales_from_events(accepted, lines), pending


def sales_inputs(spark: SparkSession, data_dir: str, hold_unresolved: bool, with_ids: bool = False):
    final = final_orders_of(read_table(spark, data_dir, "order_docs"))
    users = build_dim_users(read_table(spark, data_dir, "user_docs"), with_ids)
    rests = build_dim_restaurants(read_table(spark, data_dir, "restaurant_docs"), with_ids)
    times = build_dim_timestamps(final, with_ids) if with_ids else None
    orders, _ = build_dim_orders(resolve_orders(final, users, rests, times), hold_unresolved, with_ids)
    products = build_dim_products(read_table(spark, data_dir, "restaurant_docs"), with_ids)
    return read_table(spark, data_dir, "outbox"), orders, products, users, rests, times


def fact_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact loaded in event order up to the first unresolvable event."""
    outbox, orders, products, *_ = sales_inputs(spark, data_dir, hold_unresolved=False)
    sales, _ = build_fact_product_sales(outbox, orders, products, hold_unresolved=False)
    return sales.select(*SALES_COLUMNS)


def fact_product_sales_hold_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact from every resolvable event; unresolved events are held."""
    outbox, orders, products, *_ = sales_inputs(spark, data_dir, hold_unresolved=True)
    return build_sales_with_orders(outbox, orders, products).select(*SALES_COLUMNS)


def unresolved_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonus transactions that cannot enter the sales fact, with the reason."""
    outbox, orders, products, *_ = sales_inputs(spark, data_dir, hold_unresolved=True)
    ev, _ = resolve_events(outbox, orders, products)
    return ev.where(F.col("reason").isNotNull()).select("event_id", "order_key", "reason", "unknown_products")


# --- deliveries ------------------------------------------------------------------

DELIVERY_COLUMNS = ["order_id", "delivery_id", "courier_key", "address", "delivery_ts", "rate", "order_sum", "tip_sum"]


def build_fact_deliveries(deliveries: DataFrame, times: DataFrame, couriers: DataFrame,
                          cursor=DELIVERY_CURSOR) -> DataFrame:
    """Reference delivery fact: join to order-time rows on the delivery second and to couriers.

    A delivery without a time row of its second is dropped and one with k
    rows is repeated k times, as in the original load. Records that fail the
    whole-number rules are left out (see ``delivery_record_rejects``).
    """
    d = (deliveries.where(F.col("reason").isNull()
                          & (F.col("delivery_ts_full") > F.lit(cursor).cast("timestamp_ntz")))
         .withColumn("delivery_ts", to_second("delivery_ts_full")))
    c = lookup_side(reduce_dimension(couriers, "courier_key", "courier_key", "courier_sid"))
    sid = F.col("id") if "id" in times.columns else F.lit(None).cast("bigint")
    t = times.select(F.col("ts").alias("delivery_ts"), F.col("order_key").alias("time_order_key"),
                     sid.alias("delivery_ts_sid"), "year", "month")
    return d.join(c, "courier_key").join(t, "delivery_ts")


def build_fact_deliveries_corrected(deliveries: DataFrame, couriers: DataFrame | None = None,
                                    times: DataFrame | None = None) -> DataFrame:
    """One row per staged delivery with a parsable time and a known courier; any numeric values accepted.

    Reports per courier leave ``couriers`` out and join them after grouping,
    so that a busy courier's deliveries are added up before they meet in one task.
    With ``times`` (a time dimension holding every delivery second) the time
    surrogate ``delivery_ts_sid`` is added.
    """
    d = (deliveries.where(F.col("order_id").isNotNull() & F.col("delivery_ts_full").isNotNull()
                          & F.col("numeric_ok"))
         .withColumn("delivery_ts", to_second("delivery_ts_full")))
    fact = d if couriers is None else d.join(
        lookup_side(reduce_dimension(couriers, "courier_key", "courier_key", "courier_sid")), "courier_key")
    if times is not None:
        t = times.select(F.col("ts").alias("delivery_ts"), F.col("id").alias("delivery_ts_sid"))
        fact = fact.join(t, "delivery_ts", "left")
    return fact


def delivery_inputs(spark: SparkSession, data_dir: str, with_ids: bool = False):
    deliveries = staged_deliveries(read_table(spark, data_dir, "delivery_records"))
    couriers = build_dim_couriers(read_table(spark, data_dir, "courier_records"), with_ids)
    final = final_orders_of(read_table(spark, data_dir, "order_docs"))
    return deliveries, couriers, final


def fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery fact as the original load builds it."""
    deliveries, couriers, final = delivery_inputs(spark, data_dir)
    fact = build_fact_deliveries(deliveries, build_dim_timestamps(final, with_ids=False), couriers)
    return fact.select(*DELIVERY_COLUMNS, "time_order_key")


def fact_deliveries_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery fact with one row per staged delivery."""
    deliveries, couriers, _ = delivery_inputs(spark, data_dir)
    return build_fact_deliveries_corrected(deliveries, couriers).select(*DELIVERY_COLUMNS)
