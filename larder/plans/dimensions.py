"""Star-schema dimensions: users, restaurants (reference and full history), time, products, couriers, orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.time import calendar_parts, to_second
from larder.operators.dedup import first_per_key, latest_per_key
from larder.operators.keys import assign_surrogate_keys
from larder.operators.lookup import lookup_side
from larder.operators.resolve import gate_until_first_miss
from larder.plans.decode import (courier_records_typed, final_orders_of, menu_items_of, restaurant_versions,
                                 staged_deliveries, staged_users)
from larder.sources.tables import read_table

OPEN_END = dt.datetime(2099, 12, 31)
PRICE_MAX = "999000000.99"


def _open_end():
    return F.lit(OPEN_END).cast("timestamp_ntz")


# --- users -------------------------------------------------------------------

def _with_ids(rows: DataFrame, order: list[str], columns: list[str], with_ids: bool) -> DataFrame:
    """Add surrogate ids in ``order`` when asked; analytics paths join on natural keys and skip them."""
    if with_ids:
        return assign_surrogate_keys(rows, order).select("id", *columns)
    return rows.select(*columns)


def build_dim_users(user_docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per exact login: the latest staged user holding it (update_ts, then object_id)."""
    users = staged_users(user_docs)
    loadable = users.where(F.col("user_login").isNotNull() & F.col("user_name").isNotNull())
    per_login = latest_per_key(loadable, ["user_login"], ["update_ts", "user_id"],
                               extra={"first_ingested_at": F.min("first_ingested_at")})
    return _with_ids(per_login, ["first_ingested_at", "user_login"], ["user_id", "user_name", "user_login"],
                     with_ids)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension keyed by login."""
    return build_dim_users(read_table(spark, data_dir, "user_docs"))


# --- restaurants -------------------------------------------------------------

def build_dim_restaurants(restaurant_docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Reference restaurant dimension: the first version opens the row, the second only closes it.

    Per restaurant the first version (smallest update_ts) gives name and
    ``active_from``; ``active_to`` is the second version's time or the open
    end. Both steps are grouped aggregates, so a restaurant with many
    versions is combined map-side.
    """
    v = restaurant_versions(restaurant_docs).select("restaurant_key", "update_ts", "ingested_at", "name")
    first = first_per_key(v, ["restaurant_key"], ["update_ts"]).select(
        "restaurant_key", F.col("update_ts").alias("first_ts"), F.col("name").alias("restaurant_name"),
        F.col("ingested_at").alias("first_ingested_at"))
    second = (v.join(first.select("restaurant_key", "first_ts"), "restaurant_key")
              .where(F.col("update_ts") > F.col("first_ts"))
              .groupBy("restaurant_key").agg(F.min("update_ts").alias("second_ts")))
    rows = first.join(second, "restaurant_key", "left").select(
        F.col("restaurant_key").alias("restaurant_id"), "restaurant_name",
        to_second("first_ts").alias("active_from"),
        F.coalesce(to_second("second_ts"), _open_end()).alias("active_to"), "first_ts")
    return _with_ids(rows, ["first_ts", "restaurant_id"],
                     ["restaurant_id", "restaurant_name", "active_from", "active_to"], with_ids)


def build_dim_restaurants_history(restaurant_docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Full type-2 restaurant dimension: one row per version second, valid until the next version."""
    v = restaurant_versions(restaurant_docs).select(
        "restaurant_key", to_second("update_ts").alias("active_from"), "update_ts", "ingested_at", "name")
    per_second = latest_per_key(v, ["restaurant_key", "active_from"], ["update_ts", "ingested_at"])
    nxt = F.lead("active_from").over(Window.partitionBy("restaurant_key").orderBy("active_from"))
    rows = per_second.select(F.col("restaurant_key").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
                             "active_from", F.coalesce(nxt, _open_end()).alias("active_to"))
    return _with_ids(rows, ["active_from", "restaurant_id"],
                     ["restaurant_id", "restaurant_name", "active_from", "active_to"], with_ids)


def current_versions(history: DataFrame) -> DataFrame:
    """Per restaurant the history row with the latest validity end (ties: latest start)."""
    return latest_per_key(history.select("restaurant_id", "active_to", "active_from", "restaurant_name"),
                          ["restaurant_id"], ["active_to", "active_from"])


def dim_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant dimension as the original loader builds it (closed on change, never re-opened)."""
    return build_dim_restaurants(read_table(spark, data_dir, "restaurant_docs"))


def dim_restaurants_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type-2 restaurant dimension."""
    return build_dim_restaurants_history(read_table(spark, data_dir, "restaurant_docs"))


def current_restaurant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every restaurant in the type-2 dimension."""
    cur = current_versions(build_dim_restaurants_history(read_table(spark, data_dir, "restaurant_docs"),
                                                         with_ids=False))
    return cur.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name", "active_from", "active_to")


# --- time ----------------------------------------------------------------------

def build_dim_timestamps(final: DataFrame, with_ids: bool = True) -> DataFrame:
    """Reference time dimension: one calendar row per final order (not merged per second)."""
    rows = final.select("order_key", "first_ingested_at", to_second("order_ts").alias("ts"))
    rows = rows.select("order_key", "first_ingested_at", "ts", *calendar_parts("ts"))
    return _with_ids(rows, ["first_ingested_at", "order_key"],
                     ["order_key", "ts", "year", "month", "day", "time", "date"], with_ids)


def build_dim_timestamps_with_deliveries(final: DataFrame, deliveries: DataFrame, with_ids: bool = True) -> DataFrame:
    """Deduplicated time dimension: every second of a final order or a staged delivery."""
    seconds = (final.select(to_second("order_ts").alias("ts"))
               .unionByName(deliveries.select(to_second("delivery_ts_full").alias("ts")))
               .where(F.col("ts").isNotNull()).distinct())
    return _with_ids(seconds.select("ts", *calendar_parts("ts")), ["ts"],
                     ["ts", "year", "month", "day", "time", "date"], with_ids)


def dim_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension with one row per final order."""
    return build_dim_timestamps(final_orders_of(read_table(spark, data_dir, "order_docs")))


def dim_timestamps_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension holding every order and delivery second once."""
    return build_dim_timestamps_with_deliveries(
        final_orders_of(read_table(spark, data_dir, "order_docs")),
        staged_deliveries(read_table(spark, data_dir, "delivery_records")))


# --- products ------------------------------------------------------------------

def price_ok():
    p = F.col("price")
    return p.isNotNull() & (p >= F.lit(0)) & (p <= F.lit(PRICE_MAX).cast("decimal(14,2)"))


def build_dim_products(restaurant_docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Products at their first appearance on any menu, never updated.

    Versions apply in update_ts order; a tie goes to the smaller restaurant
    key, then the earlier menu position. Items with a null or out-of-range
    price are not loaded.
    """
    items = menu_items_of(restaurant_docs).where(F.col("product_key").isNotNull() & price_ok())
    first = first_per_key(items.select("product_key", "update_ts", "restaurant_key", "position", "product_name",
                                       "price"), ["product_key"], ["update_ts", "restaurant_key", "position"])
    rows = first.select("restaurant_key", "product_key", "product_name", F.col("price").alias("product_price"),
                        to_second("update_ts").alias("active_from"), _open_end().alias("active_to"), "update_ts")
    return _with_ids(rows, ["update_ts", "product_key"],
                     ["restaurant_key", "product_key", "product_name", "product_price", "active_from", "active_to"],
                     with_ids)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension built from restaurant menus."""
    return build_dim_products(read_table(spark, data_dir, "restaurant_docs"))


# --- couriers ------------------------------------------------------------------

def build_dim_couriers(courier_records: DataFrame, with_ids: bool = True) -> DataFrame:
    """Couriers by exact _id with the name of the earliest-fetched named record (later renames ignored)."""
    recs = courier_records_typed(courier_records).where(
        F.col("courier_key").isNotNull() & F.col("courier_name").isNotNull())
    first = first_per_key(recs, ["courier_key"], ["fetched_at", "body"])
    return _with_ids(first, ["fetched_at", "courier_key"], ["courier_key", "courier_name"], with_ids)


def dim_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier dimension."""
    return build_dim_couriers(read_table(spark, data_dir, "courier_records"))


# --- orders --------------------------------------------------------------------

def reduce_dimension(dim: DataFrame, key: str, alias: str, sid: str) -> DataFrame:
    """One row per natural key: the smallest surrogate id, or just a presence marker without ids."""
    agg = F.min("id") if "id" in dim.columns else F.lit(True)
    return dim.groupBy(F.col(key).alias(alias)).agg(agg.alias(sid))


def resolve_orders(final: DataFrame, users: DataFrame, restaurants: DataFrame,
                   times: DataFrame | None) -> DataFrame:
    """Final orders with their user, restaurant and time lookups and a ``resolved`` flag.

    Each dimension is reduced to one row per natural key (the smallest id wins
    when ids exist) before the join, so no order is multiplied. Without a
    time dimension (``times=None``) the time row is the order's own: the time
    dimension holds one row for every final order.
    """
    u = lookup_side(reduce_dimension(users, "user_id", "user_key", "user_sid"))
    r = lookup_side(reduce_dimension(restaurants, "restaurant_id", "restaurant_key", "restaurant_sid"))
    o = (final.select("order_key", "final_status", "order_ts", "user_key", "restaurant_key", "first_ingested_at")
         .join(u, "user_key", "left").join(r, "restaurant_key", "left"))
    if times is None:
        o = o.withColumn("timestamp_sid", F.lit(True))
    else:
        o = o.join(reduce_dimension(times, "order_key", "order_key", "timestamp_sid"), "order_key", "left")
    return o.withColumn("resolved", F.col("user_sid").isNotNull() & F.col("restaurant_sid").isNotNull()
                        & F.col("timestamp_sid").isNotNull())


def _order_rows(accepted: DataFrame, with_ids: bool) -> DataFrame:
    rows = accepted.select("order_key", F.col("final_status").alias("order_status"), "user_key", "restaurant_key",
                           "user_sid", "restaurant_sid", "timestamp_sid", "order_ts", "first_ingested_at")
    return assign_surrogate_keys(rows, ["first_ingested_at", "order_key"]) if with_ids else rows


def build_dim_orders(resolved: DataFrame, hold_unresolved: bool = True,
                     with_ids: bool = True) -> tuple[DataFrame, DataFrame]:
    """Order dimension and its held orders.

    ``hold_unresolved=False`` follows the original loader: orders load in
    staging order up to the first one with a missing dimension row, and that
    order and all later ones wait. Otherwise only unresolved orders wait.
    """
    if hold_unresolved:
        accepted, held = resolved.where("resolved"), resolved.where("NOT resolved")
    else:
        accepted, held = gate_until_first_miss(resolved, ["first_ingested_at", "order_key"], "resolved")
    return _order_rows(accepted, with_ids), held


ORDER_COLUMNS = ["id", "order_key", "order_status", "user_key", "restaurant_key"]


def _orders_inputs(spark: SparkSession, data_dir: str, with_ids: bool = False):
    final = final_orders_of(read_table(spark, data_dir, "order_docs"))
    users = build_dim_users(read_table(spark, data_dir, "user_docs"), with_ids)
    rests = build_dim_restaurants(read_table(spark, data_dir, "restaurant_docs"), with_ids)
    times = build_dim_timestamps(final, with_ids) if with_ids else None
    return resolve_orders(final, users, rests, times)


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dimension loaded up to the first order with a missing dimension row."""
    accepted, _ = build_dim_orders(_orders_inputs(spark, data_dir), hold_unresolved=False)
    return accepted.select(*ORDER_COLUMNS)


def dim_orders_hold_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dimension holding back only orders with a missing dimension row."""
    accepted, _ = build_dim_orders(_orders_inputs(spark, data_dir), hold_unresolved=True)
    return accepted.select(*ORDER_COLUMNS)


def orders_waiting_for_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final orders the first-miss gate holds back, with whether each could resolve on its own."""
    resolved = _orders_inputs(spark, data_dir, with_ids=False)
    _, held = gate_until_first_miss(resolved, ["first_ingested_at", "order_key"], "resolved")
    blocking = held.where(~F.col("resolved")).select(
        F.min(F.struct("first_ingested_at", "order_key"))).scalar()
    return held.select("order_key", "first_ingested_at", F.col("resolved").alias("resolvable"),
                       blocking["order_key"].alias("blocking_order_key"))
