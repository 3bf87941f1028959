"""Typed views of the JSON payloads: orders, users, menus, payment lines, deliveries.

Each payload is parsed once with a declared schema (``from_json``); object ids
and dates are unwrapped, and money is read exactly as decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.json_text import decode, decoded_ok
from larder.functions.money import to_decimal, to_money
from larder.functions.time import parse_api_ts, parse_doc_date
from larder.plans.staging import document_versions, latest_deliveries, latest_documents
from larder.schemas import (BONUS_TRANSACTION, COURIER, DELIVERY, ORDER_DOC, RESTAURANT_DOC, USER_BALANCE, USER_DOC,
                            USER_RANK)
from larder.sources.tables import read_table

FINAL_STATUSES = ("CLOSED", "CANCELLED")


def _size(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


# --- orders ----------------------------------------------------------------

def decode_orders(docs: DataFrame) -> DataFrame:
    """Typed order attributes of document rows (``object_id``, ``update_ts``, ``doc`` plus any extra columns)."""
    extra = [c for c in docs.columns if c not in ("object_id", "update_ts", "doc", "object_value")]
    d = decode("doc", ORDER_DOC)
    # Callers pass JSON documents only (see document_versions and latest_documents).
    parsed = docs.select("object_id", "update_ts", *extra, d.alias("d"))
    return parsed.select(
        F.col("object_id").alias("order_key"), "update_ts", *extra,
        parse_doc_date(F.col("d.date.$date")).alias("order_ts"),
        F.col("d.final_status").alias("final_status"),
        F.col("d.restaurant.id.$oid").alias("restaurant_key"),
        F.col("d.user.id.$oid").alias("user_key"),
        to_money("d.cost").alias("cost"), to_money("d.payment").alias("payment"),
        to_money("d.bonus_payment").alias("bonus_payment"), to_money("d.bonus_grant").alias("bonus_grant"),
        _size(F.col("d.order_items")).cast("int").alias("item_count"),
        _size(F.col("d.statuses")).cast("int").alias("status_count"))


def staged_orders(order_docs: DataFrame) -> DataFrame:
    """Typed current version of every staged order, with its staging position ``first_ingested_at``."""
    return current_orders(latest_documents(order_docs))


def current_orders(current: DataFrame) -> DataFrame:
    """Typed orders of current documents, one row per order, as staging keeps them."""
    return decode_orders(current.select("object_id", "update_ts", "doc", "first_ingested_at"))


def final_orders_of(order_docs: DataFrame) -> DataFrame:
    """Staged orders whose current status is exactly CLOSED or CANCELLED."""
    return only_final(staged_orders(order_docs))


def only_final(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly CLOSED or CANCELLED."""
    return orders.where(F.col("final_status").isin(*FINAL_STATUSES))


def shred_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order document version decoded into typed columns."""
    versions = document_versions(read_table(spark, data_dir, "order_docs"))
    return decode_orders(versions.select("object_id", "update_ts", "doc")).select(
        "order_key", "update_ts", "order_ts", "final_status", "restaurant_key", "user_key", "cost", "payment",
        "bonus_payment", "bonus_grant", "item_count", "status_count")


def final_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders in a final status with their typed attributes."""
    return final_orders_of(read_table(spark, data_dir, "order_docs")).select(
        "order_key", "final_status", "order_ts", "restaurant_key", "user_key", "cost")


# --- users and restaurants -------------------------------------------------------

def staged_users(user_docs: DataFrame) -> DataFrame:
    """Current version of every staged user: user_id, name, login, update_ts, first_ingested_at."""
    latest = latest_documents(user_docs)
    d = decode("doc", USER_DOC)
    return (latest.select("object_id", "update_ts", "first_ingested_at", d.alias("d"))
            .select(F.col("object_id").alias("user_id"), F.col("d.name").alias("user_name"),
                    F.col("d.login").alias("user_login"), "update_ts", "first_ingested_at"))


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Every JSON restaurant version: restaurant_key, update_ts, ingested_at, name, menu."""
    versions = document_versions(restaurant_docs)
    d = decode("doc", RESTAURANT_DOC)
    return (versions.select("object_id", "update_ts", "ingested_at", d.alias("d"))
            .select(F.col("object_id").alias("restaurant_key"), "update_ts", "ingested_at",
                    F.col("d.name").alias("name"), F.col("d.menu").alias("menu")))


def menu_items_of(restaurant_docs: DataFrame) -> DataFrame:
    """One row per menu element of every restaurant version, with its array position."""
    v = restaurant_versions(restaurant_docs)
    items = v.select("restaurant_key", "update_ts", F.posexplode("menu").alias("position", "item"))
    return items.select("restaurant_key", "update_ts", F.col("position").cast("int").alias("position"),
                        F.col("item._id.$oid").alias("product_key"), F.col("item.name").alias("product_name"),
                        to_money("item.price").alias("price"), F.col("item.category").alias("category"))


def menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant menus exploded to one row per item and version."""
    return menu_items_of(read_table(spark, data_dir, "restaurant_docs"))


# --- outbox ----------------------------------------------------------------

def bonus_transactions(outbox: DataFrame) -> DataFrame:
    """bonus_transaction events with their decoded payload ``p`` and a ``decodes`` flag."""
    ev = outbox.where(F.col("event_type") == "bonus_transaction")
    return (ev.select(F.col("id").alias("event_id"), "event_ts", decode("event_value", BONUS_TRANSACTION).alias("p"))
            .withColumn("decodes", decoded_ok(F.col("p"))))


def payment_lines_of(outbox: DataFrame) -> DataFrame:
    """One typed row per payment line of every decodable bonus transaction, with its position and event time."""
    ev = bonus_transactions(outbox)
    # Undecodable events explode a null list and give no lines (no filter to push into the scan).
    payments = F.when(F.col("decodes"), F.col("p.product_payments"))
    lines = ev.select("event_id", "event_ts", "p.order_id", "p.user_id", "p.order_date",
                      F.posexplode(payments).alias("position", "l"))
    return lines.select(
        "event_id", "event_ts", F.col("position").cast("int").alias("position"), F.col("order_id").alias("order_key"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        parse_api_ts(F.col("order_date")).alias("order_date"),
        F.col("l.product_id").alias("product_key"), F.col("l.product_name").alias("product_name"),
        to_money("l.price").alias("price"), F.col("l.quantity").try_cast("int").alias("count"),
        to_money("l.product_cost").alias("total_sum"), to_money("l.bonus_payment").alias("bonus_payment"),
        to_money("l.bonus_grant").alias("bonus_grant"))


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonus transactions exploded to one typed row per payment line."""
    return payment_lines_of(read_table(spark, data_dir, "outbox")).drop("event_ts")


def _payload(spark: SparkSession, data_dir: str, event_type: str) -> DataFrame:
    """Events of one type whose value is JSON of any kind, with the parsed ``value``."""
    events = read_table(spark, data_dir, "outbox").where(F.col("event_type") == event_type)
    return (events.select(F.col("id").alias("event_id"), "event_ts", F.try_parse_json("event_value").alias("value"))
            .where(F.col("value").isNotNull()))


#: The JSON values that a field of each type may hold.
JSON_KINDS = {"bigint": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)", "string": "^STRING"}


def _field(name: str, dtype: str) -> Column:
    """A field of the parsed ``value``, or null when it is missing or holds another type."""
    kind = F.schema_of_variant(F.try_variant_get("value", f"$.{name}", "variant"))
    return F.when(kind.rlike(JSON_KINDS[dtype]), F.try_variant_get("value", f"$.{name}", dtype)).alias(name)


def decode_user_balance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_balance events decoded into typed rows."""
    return _payload(spark, data_dir, "user_balance").select(
        "event_id", "event_ts", _field("user_id", "bigint"), _field("balance", "double"))


def decode_user_rank_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_rank events decoded into typed rows."""
    return _payload(spark, data_dir, "user_rank").select(
        "event_id", "event_ts", _field("user_id", "bigint"), _field("rank_id", "bigint"), _field("rank_name", "string"),
        _field("rank_award", "double"))


# --- deliveries --------------------------------------------------------------

WHOLE = r"^-?\d+(\.0+)?$"
NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"


def typed_deliveries(bodies: DataFrame) -> DataFrame:
    """Delivery bodies decoded: ids, address, parsed delivery_ts, the raw number texts and typed values.

    Adds ``reason``: the first failing rule of the strict (whole-number) load
    or null, and ``numeric_ok``: rate and sum are numbers or null. A tip that
    is no number is read as null.
    """
    d = decode("body", DELIVERY)
    x = bodies.select("*", d.alias("d"))
    ok = decoded_ok(F.col("d"))
    rate, total, tip = F.col("d.rate"), F.col("d.sum"), F.col("d.tip_sum")
    ts = parse_api_ts(F.col("d.delivery_ts"))
    reason = (F.when(~ok, "not_json")
              .when(F.col("d.order_id").isNull(), "no_order_id")
              .when(ts.isNull(), "bad_delivery_ts")
              .when(rate.isNull() | ~rate.rlike(WHOLE), "bad_rate")
              .when(total.isNull() | ~total.rlike(WHOLE), "bad_sum")
              .when(tip.isNotNull() & ~tip.rlike(NUMBER), "bad_tip"))
    numeric_ok = (rate.isNull() | rate.rlike(NUMBER)) & (total.isNull() | total.rlike(NUMBER))
    return x.select(
        *[c for c in bodies.columns],
        F.col("d.order_id").alias("order_id"), F.col("d.delivery_id").alias("delivery_id"),
        F.col("d.courier_id").alias("courier_key"), F.col("d.address").alias("address"),
        ts.alias("delivery_ts_full"),
        F.when(rate.rlike(NUMBER), rate.try_cast("double")).alias("rate"),
        F.when(rate.rlike(NUMBER), rate.try_cast("decimal(20,10)")).alias("rate_exact"),
        F.when(total.rlike(NUMBER), to_decimal(total, 14, 6)).alias("order_sum"),
        F.when(tip.rlike(NUMBER), to_decimal(tip, 14, 6)).alias("tip_sum"),
        reason.alias("reason"), numeric_ok.alias("numeric_ok"))


def staged_deliveries(delivery_records: DataFrame) -> DataFrame:
    """Typed current record per order_id (the last fetched), see :func:`typed_deliveries`."""
    return typed_deliveries(latest_deliveries(delivery_records))


def delivery_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery API records the strict delivery load cannot type, with the first failing rule."""
    bodies = read_table(spark, data_dir, "delivery_records").select("body").distinct()
    return typed_deliveries(bodies).where(F.col("reason").isNotNull()).select(
        "body", "order_id", "delivery_id", "reason")


def courier_records_typed(records: DataFrame) -> DataFrame:
    """Courier records decoded: fetched_at, body, courier_key, courier_name (non-JSON rows dropped)."""
    d = decode("body", COURIER)
    return (records.select("fetched_at", "body", d.alias("d")).where(decoded_ok(F.col("d")))
            .select("fetched_at", "body", F.col("d._id").alias("courier_key"), F.col("d.name").alias("courier_name")))


# --- reference SQL (DuckDB over the raw tables registered as views) -------------------

# Current version of each order (valid JSON), kept when its status is final.
FINAL_ORDERS_SQL = """
WITH ranked AS (
    SELECT object_id, doc,
           row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, ingested_at DESC, doc DESC) AS rn
    FROM order_docs WHERE json_valid(doc)
)
SELECT object_id AS order_key,
       json_extract_string(doc, '$.final_status') AS final_status,
       CAST(replace(replace(json_extract_string(doc, '$.date."$date"'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS order_ts,
       json_extract_string(doc, '$.restaurant.id."$oid"') AS restaurant_key,
       json_extract_string(doc, '$.user.id."$oid"') AS user_key,
       CAST(round(TRY_CAST(json_extract_string(doc, '$.cost') AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS cost
FROM ranked
WHERE rn = 1 AND json_extract_string(doc, '$.final_status') IN ('CLOSED', 'CANCELLED')
"""

# One row per payment line of every valid bonus transaction.
PAYMENT_LINES_SQL = """
WITH ev AS (
    SELECT id, CAST(event_value AS JSON) AS v FROM outbox
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), lines AS (
    SELECT id, v, unnest(range(CAST(coalesce(json_array_length(v, '$.product_payments'), 0) AS BIGINT))) AS pos FROM ev
)
SELECT id AS event_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(v, '$.order_id') AS order_key,
       TRY_CAST(json_extract_string(v, '$.user_id') AS BIGINT) AS user_id,
       TRY_CAST(json_extract_string(v, '$.order_date') AS TIMESTAMP) AS order_date,
       json_extract_string(v, '$.product_payments[' || pos || '].product_id') AS product_key,
       json_extract_string(v, '$.product_payments[' || pos || '].product_name') AS product_name,
       CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].price') AS DECIMAL(38,18)), 2)
            AS DECIMAL(14,2)) AS price,
       TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].quantity') AS INTEGER) AS count,
       CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].product_cost') AS DECIMAL(38,18)), 2)
            AS DECIMAL(14,2)) AS total_sum,
       CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].bonus_payment') AS DECIMAL(38,18)), 2)
            AS DECIMAL(14,2)) AS bonus_payment,
       CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].bonus_grant') AS DECIMAL(38,18)), 2)
            AS DECIMAL(14,2)) AS bonus_grant
FROM lines
"""

# One row per menu element of every restaurant version (valid JSON).
MENU_ITEMS_SQL = """
WITH versions AS (
    SELECT object_id, update_ts, doc,
           row_number() OVER (PARTITION BY object_id, update_ts ORDER BY ingested_at DESC, doc DESC) AS rn
    FROM restaurant_docs WHERE json_valid(doc)
), items AS (
    SELECT object_id, update_ts, doc, unnest(range(CAST(coalesce(json_array_length(doc, '$.menu'), 0) AS BIGINT))) AS pos
    FROM versions WHERE rn = 1
)
SELECT object_id AS restaurant_key, update_ts, CAST(pos AS INTEGER) AS position,
       json_extract_string(doc, '$.menu[' || pos || ']._id."$oid"') AS product_key,
       json_extract_string(doc, '$.menu[' || pos || '].name') AS product_name,
       CAST(round(TRY_CAST(json_extract_string(doc, '$.menu[' || pos || '].price') AS DECIMAL(38,18)), 2)
            AS DECIMAL(14,2)) AS price,
       json_extract_string(doc, '$.menu[' || pos || '].category') AS category
FROM items
"""
