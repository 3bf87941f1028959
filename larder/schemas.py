"""Declared schemas: raw inputs, JSON payloads and warehouse tables.

Payload money and numeric fields are declared as strings so the exact JSON
number text reaches the decimal cast (no detour through binary floats).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(14, 2)
AMOUNT6 = T.DecimalType(14, 6)


def _f(name, dtype=S):
    return T.StructField(name, dtype, True)


OID = T.StructType([_f("$oid")])
DATE = T.StructType([_f("$date")])

# Raw tables as the exports deliver them.
DOC_EXPORT = T.StructType([_f("object_id"), _f("update_ts", NTZ), _f("ingested_at", NTZ), _f("doc")])
OUTBOX = T.StructType([_f("id", T.LongType()), _f("event_ts", NTZ), _f("event_type"), _f("event_value")])
BONUS_USERS = T.StructType([_f("id", T.LongType()), _f("order_user_id")])
RANKS = T.StructType([_f("id", T.LongType()), _f("name"), _f("bonus_percent", T.DecimalType(19, 5)),
                      _f("min_payment_threshold", T.DecimalType(19, 5))])
API_RECORDS = T.StructType([_f("fetched_at", NTZ), _f("body")])

RAW_TABLES = {
    "restaurant_docs": DOC_EXPORT,
    "user_docs": DOC_EXPORT,
    "order_docs": DOC_EXPORT,
    "outbox": OUTBOX,
    "bonus_users": BONUS_USERS,
    "ranks": RANKS,
    "courier_records": API_RECORDS,
    "delivery_records": API_RECORDS,
}

CORRUPT = "_corrupt"

# Document payloads (extended JSON as exported by the order system).
RESTAURANT_DOC = T.StructType([
    _f("_id", OID), _f("name"),
    _f("menu", T.ArrayType(T.StructType([_f("_id", OID), _f("name"), _f("price"), _f("category")]))),
    _f("update_ts", DATE), _f(CORRUPT)])
USER_DOC = T.StructType([_f("_id", OID), _f("name"), _f("login"), _f("registration_ts", DATE),
                         _f("update_ts", DATE), _f(CORRUPT)])
ORDER_DOC = T.StructType([
    _f("_id", OID), _f("date", DATE), _f("final_status"),
    _f("restaurant", T.StructType([_f("id", OID)])), _f("user", T.StructType([_f("id", OID)])),
    _f("order_items", T.ArrayType(T.StructType([_f("id", OID), _f("name"), _f("price"), _f("quantity")]))),
    _f("cost"), _f("payment"), _f("bonus_payment"), _f("bonus_grant"),
    _f("statuses", T.ArrayType(T.StructType([_f("status"), _f("dttm", DATE)]))),
    _f("update_ts", DATE), _f(CORRUPT)])

# Outbox payloads, one per event type.
PAYMENT_LINE = T.StructType([_f("product_id"), _f("product_name"), _f("price"), _f("quantity"),
                             _f("product_cost"), _f("bonus_payment"), _f("bonus_grant")])
BONUS_TRANSACTION = T.StructType([_f("user_id"), _f("order_id"), _f("order_date"),
                                  _f("product_payments", T.ArrayType(PAYMENT_LINE)), _f(CORRUPT)])
USER_BALANCE = T.StructType([_f("user_id"), _f("balance"), _f(CORRUPT)])
USER_RANK = T.StructType([_f("user_id"), _f("rank_id"), _f("rank_name"), _f("rank_award"), _f(CORRUPT)])

# Courier API payloads.
COURIER = T.StructType([_f("_id"), _f("name"), _f(CORRUPT)])
DELIVERY = T.StructType([_f("order_id"), _f("order_ts"), _f("delivery_id"), _f("courier_id"), _f("address"),
                         _f("delivery_ts"), _f("rate"), _f("sum"), _f("tip_sum"), _f(CORRUPT)])

# Warehouse tables.
STAGED_DOCUMENT = T.StructType([_f("id", T.LongType()), _f("object_id"), _f("object_value"), _f("update_ts", NTZ)])
SETTLEMENT = T.StructType([
    _f("restaurant_key"), _f("restaurant_name"), _f("settlement_date", T.DateType()), _f("orders_count", T.IntegerType()),
    _f("orders_total_sum", MONEY), _f("orders_bonus_payment_sum", MONEY), _f("orders_bonus_granted_sum", MONEY),
    _f("order_processing_fee", MONEY), _f("restaurant_reward_sum", MONEY)])
