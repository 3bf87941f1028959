"""What the loads leave out and hold back: the quarantine of rejected items and the gate before publication."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.json_text import decode, is_json
from larder.operators.merge import conform
from larder.plans.decode import courier_records_typed, final_orders_of, restaurant_versions, staged_deliveries
from larder.plans.dimensions import (build_dim_couriers, build_dim_orders, build_dim_products, build_dim_restaurants,
                                     build_dim_users, resolve_orders)
from larder.plans.facts import resolve_events
from larder.plans.marts import mart_restaurant_settlement
from larder.plans.staging import api_records, latest_documents
from larder.schemas import COURIER, DELIVERY, SETTLEMENT, USER_DOC
from larder.sources.store import TableStore
from larder.sources.tables import read_table

REJECT_SOURCES = ("restaurant_docs", "user_docs", "order_docs", "outbox", "courier_records", "delivery_records")
MAX_NAME_CHARS = 255


# --- rejected items --------------------------------------------------------------

def _entries(items: DataFrame, load: str, key: str, reason: Column, source_text: Column) -> DataFrame:
    """Quarantine rows of the items that have a reason."""
    rows = items.select(F.lit(load).alias("load"), F.col(key).cast("string").alias("item_key"),
                        reason.alias("reason"), source_text.alias("source_text"))
    return rows.where(F.col("reason").isNotNull())


def _missing(column: str) -> Column:
    return F.col(column).isNull()


def unreadable_texts(sources: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Source texts that cannot be staged: not JSON, or API records without their key."""
    found = []
    for name in ("restaurant_docs", "user_docs", "order_docs"):
        bad = sources[name].where(~is_json("doc")).select("doc").distinct()
        found.append(_entries(bad, name, "doc", F.lit("not_json"), F.col("doc")))
    for name, schema, key in (("courier_records", COURIER, "_id"), ("delivery_records", DELIVERY, "order_id")):
        bad = api_records(sources[name], schema, key).where(_missing("_key")).select("body").distinct()
        found.append(_entries(bad, name, "body", F.when(is_json("body"), "no_key").otherwise("not_json"), F.col("body")))
    return found


def build_load_rejects(sources: Mapping[str, DataFrame], couriers: DataFrame, products: DataFrame,
                       resolved_orders: DataFrame, orders: DataFrame,
                       deliveries: DataFrame | None = None) -> DataFrame:
    """``load, item_key, reason, source_text`` of every item that no load takes, with its first reason.

    The dimensions tell what was loaded, so an entry is gone from the next
    quarantine once its item has been repaired and loaded. ``deliveries`` are
    the staged ones, typed, when they are stored already.
    """
    users = latest_documents(sources["user_docs"]).select("object_id", "doc", decode("doc", USER_DOC).alias("d"))
    unnamed = F.when(_missing("d.login"), "null_login").when(_missing("d.name"), "null_name")

    newest_body = F.max_by("body", F.struct("fetched_at", "body")).alias("body")
    left_couriers = (courier_records_typed(sources["courier_records"]).where("courier_key is not null")
                     .groupBy("courier_key").agg(newest_body).join(couriers, "courier_key", "left_anti"))

    items = (restaurant_versions(sources["restaurant_docs"])
             .select("restaurant_key", "update_ts", F.posexplode("menu").alias("position", "item"))
             .withColumn("product_key", F.col("item._id.$oid")).where("product_key is not null"))
    newest_item = F.max_by(F.to_json("item"), F.struct("update_ts", "restaurant_key", "position")).alias("item")
    left_products = items.groupBy("product_key").agg(newest_item).join(products, "product_key", "left_anti")

    no_parent = (F.when(_missing("restaurant_sid"), "no_restaurant").when(_missing("timestamp_sid"), "no_time")
                 .when(_missing("user_sid"), "no_user"))
    order_text = F.to_json(F.struct("order_key", "restaurant_key", "user_key", "order_ts", "final_status"))

    known_couriers = couriers.select("courier_key", F.lit(True).alias("known")).distinct()
    if deliveries is None:
        deliveries = staged_deliveries(sources["delivery_records"])
    deliveries = (deliveries.join(known_couriers, "courier_key", "left")
                  .withColumn("d", decode("body", DELIVERY)))
    no_fact = (F.when(_missing("delivery_ts_full"), "bad_delivery_ts")
               .when(F.col("d.rate").isNotNull() & _missing("rate"), "bad_rate")
               .when(F.col("d.sum").isNotNull() & _missing("order_sum"), "bad_sum")
               .when(_missing("known"), "no_courier"))

    events, _ = resolve_events(sources["outbox"], orders, products)
    left_events = events.where("reason is not null").select("event_id", "reason").join(
        sources["outbox"].select(F.col("id").alias("event_id"), "event_value"), "event_id")
    return reduce(DataFrame.unionByName, [
        *unreadable_texts(sources),
        _entries(users, "users", "object_id", unnamed, F.col("doc")),
        _entries(left_couriers, "couriers", "courier_key", F.lit("null_name"), F.col("body")),
        _entries(left_products, "products", "product_key", F.lit("bad_price"), F.col("item")),
        _entries(resolved_orders, "orders", "order_key", no_parent, order_text),
        _entries(deliveries, "deliveries", "order_id", no_fact, F.col("body")),
        _entries(left_events, "sales", "event_id", F.col("reason"), F.col("event_value"))])


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the warehouse loads leave out, with the reason and the text to repair."""
    sources = {name: read_table(spark, data_dir, name) for name in REJECT_SOURCES}
    restaurants = build_dim_restaurants(sources["restaurant_docs"], with_ids=False)
    resolved = resolve_orders(final_orders_of(sources["order_docs"]),
                              build_dim_users(sources["user_docs"], with_ids=False), restaurants, None)
    orders, _ = build_dim_orders(resolved, hold_unresolved=True, with_ids=False)
    return build_load_rejects(sources, build_dim_couriers(sources["courier_records"], with_ids=False),
                              build_dim_products(sources["restaurant_docs"], with_ids=False), resolved, orders)


# --- publication -------------------------------------------------------------------

def broken_constraint() -> Column:
    """The first declared constraint that a settlement row breaks, or null."""
    reason = (F.when(F.col("restaurant_name").isNull() | (F.length("restaurant_name") > MAX_NAME_CHARS), "restaurant_name")
              .when(~F.year("settlement_date").between(2022, 2499), "settlement_date"))
    for column in SETTLEMENT.names[3:]:
        reason = reason.when(F.col(column) < 0, column)
    return reason


def day_verdicts(mart: DataFrame) -> DataFrame:
    """Per settlement date its rows, how many break a constraint, and whether the day may be published."""
    days = mart.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("restaurants"), F.count(broken_constraint()).alias("violations"),
        F.sum("restaurant_reward_sum").cast("decimal(18,2)").alias("reward_sum"))
    return days.select("settlement_date", "restaurants", "violations", (F.col("violations") == 0).alias("published"),
                       "reward_sum")


def publish_settlement(store: TableStore, mart: DataFrame) -> DataFrame:
    """Publish the sound days of ``mart`` and return the verdict on every day.

    ``settlement_published`` takes the rows of sound days. A held day keeps
    the rows it was last published with, and its new rows go to
    ``settlement_held`` with the constraint they break, until a later run
    finds the day corrected.
    """
    verdicts = store.write("settlement_days", day_verdicts(mart))
    held, sound = (verdicts.where(F.col("published") == flag).select("settlement_date") for flag in (False, True))
    rows = conform(mart, SETTLEMENT)
    published = rows.join(sound, "settlement_date", "left_semi")
    earlier = store.read("settlement_published")
    if earlier is not None:
        published = published.unionByName(earlier.join(held, "settlement_date", "left_semi"))
    store.write("settlement_held", rows.withColumn("broken_constraint", broken_constraint())
                .join(held, "settlement_date", "left_semi"))
    store.write("settlement_published", published)
    return verdicts


def publish_settlement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every settlement date, whether its rows keep the declared constraints and may be published."""
    return day_verdicts(mart_restaurant_settlement(spark, data_dir))
