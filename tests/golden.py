"""A small hand-built set of raw exports with known marts.

All keys, names and amounts are made up for the tests. Two restaurants, two
users, five orders (three closed, one cancelled, one open), four payment
events, two couriers and four deliveries.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

T0 = dt.datetime(2022, 10, 1)


def _date(ts: dt.datetime) -> dict:
    return {"$date": ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"}


def restaurant_doc(key, name, menu, ts=T0):
    return {"_id": {"$oid": key}, "name": name, "update_ts": _date(ts),
            "menu": [{"_id": {"$oid": p}, "name": p, "price": price, "category": "main"} for p, price in menu]}


ORDERS = [
    # key, restaurant, user, date, status, lines (product, quantity, price, cost, bonus paid, bonus granted)
    ("o1", "r1", "u1", dt.datetime(2022, 10, 5, 12, 0), "CLOSED",
     [("p1", 2, 100.00, 200.00, 20.00, 10.00), ("p2", 1, 250.50, 250.50, 0, 12.53)]),
    ("o2", "r1", "u2", dt.datetime(2022, 10, 5, 18, 30), "CLOSED", [("p1", 1, 100.00, 100.00, 50.00, 2.50)]),
    ("o3", "r2", "u1", dt.datetime(2022, 10, 6, 9, 15), "CLOSED", [("p3", 3, 33.33, 99.99, 0, 5.00)]),
    ("o4", "r2", "u2", dt.datetime(2022, 10, 6, 10, 0), "CANCELLED", [("p3", 1, 33.33, 33.33, 0, 0)]),
    ("o5", "r1", "u1", dt.datetime(2022, 10, 7, 11, 0), "OPEN", None),
]

DELIVERIES = [
    # delivery, order, courier, delivery_ts text, rate, sum, tip
    ("d1", "o1", "c1", "2022-10-05 12:00:00.250000", 3, 2000, 10),
    ("d2", "o2", "c1", "2022-10-05 18:30:00", 5, 3000, 100),
    ("d3", "o3", "c2", "2022-10-06 09:15:00", 4, 1000, 0),
    ("d4", "o4", "c2", "2022-10-06 10:42:07", 5, 500, 20),
]


def tables() -> dict[str, pd.DataFrame]:
    restaurants = [restaurant_doc("r1", "r1", [("p1", 100.00), ("p2", 250.50)]),
                   restaurant_doc("r2", "r2", [("p3", 33.33)])]
    users = [{"_id": {"$oid": u}, "name": u, "login": u, "registration_ts": _date(T0), "update_ts": _date(T0)}
             for u in ("u1", "u2")]
    orders, outbox = [], []
    for i, (key, rest, user, date, status, lines) in enumerate(ORDERS, start=1):
        cost = sum(ln[3] for ln in lines) if lines else 10.0
        orders.append({"_id": {"$oid": key}, "date": _date(date), "final_status": status,
                       "restaurant": {"id": {"$oid": rest}}, "user": {"id": {"$oid": user}},
                       "order_items": [], "cost": cost, "payment": cost, "bonus_payment": 0, "bonus_grant": 0,
                       "statuses": [{"status": status, "dttm": _date(date)}], "update_ts": _date(date)})
        if lines:
            payments = [{"product_id": p, "product_name": p, "price": price, "quantity": q, "product_cost": c,
                         "bonus_payment": bp, "bonus_grant": bg} for p, q, price, c, bp, bg in lines]
            outbox.append({"id": i, "event_ts": date, "event_type": "bonus_transaction",
                           "event_value": json.dumps({"user_id": i, "order_id": key,
                                                      "order_date": date.strftime("%Y-%m-%d %H:%M:%S"),
                                                      "product_payments": payments})})

    def docs(items, ts_of):
        return pd.DataFrame([{"object_id": d["_id"]["$oid"], "update_ts": ts_of(d), "ingested_at": ts_of(d),
                              "doc": json.dumps(d, ensure_ascii=False)} for d in items])

    order_ts = {o[0]: o[3] for o in ORDERS}
    couriers = pd.DataFrame([{"fetched_at": T0, "body": json.dumps({"_id": c, "name": c})} for c in ("c1", "c2")])
    deliveries = pd.DataFrame([{
        "fetched_at": dt.datetime(2022, 10, 8),
        "body": json.dumps({"order_id": o, "order_ts": order_ts[o].strftime("%Y-%m-%d %H:%M:%S"), "delivery_id": d,
                            "courier_id": c, "address": "made-up street 1", "delivery_ts": ts, "rate": r, "sum": s,
                            "tip_sum": tip})} for d, o, c, ts, r, s, tip in DELIVERIES])
    return {
        "restaurant_docs": docs(restaurants, lambda d: T0),
        "user_docs": docs(users, lambda d: T0),
        "order_docs": docs(orders, lambda d: order_ts[d["_id"]["$oid"]]),
        "outbox": pd.DataFrame(outbox),
        "bonus_users": pd.DataFrame([{"id": 1, "order_user_id": "u1"}, {"id": 2, "order_user_id": "u2"}]),
        "ranks": pd.DataFrame([{"id": 1, "name": "Starter", "bonus_percent": 0, "min_payment_threshold": 0}]),
        "courier_records": couriers,
        "delivery_records": deliveries,
    }


def write(spark, folder: str, overrides: dict[str, pd.DataFrame] | None = None) -> str:
    """Write the golden tables (optionally replaced) as Parquet files under ``folder``."""
    from larder.schemas import RAW_TABLES
    data = tables()
    data.update(overrides or {})
    os.makedirs(folder, exist_ok=True)
    for name, pdf in data.items():
        schema = RAW_TABLES[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in pdf.to_dict("records")]
        df = spark.createDataFrame(_typed(rows, schema), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _typed(rows, schema):
    from decimal import Decimal
    from pyspark.sql import types as T
    out = []
    for r in rows:
        vals = []
        for v, f in zip(r, schema.fields):
            if isinstance(f.dataType, T.DecimalType) and v is not None:
                v = Decimal(str(v))
            elif isinstance(f.dataType, T.LongType) and v is not None:
                v = int(v)
            elif hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            vals.append(v)
        out.append(tuple(vals))
    return out
