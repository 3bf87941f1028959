"""Behaviour of the loads on small, deliberately dirty inputs (all rows made up for the tests)."""

import datetime as dt
import json

import pandas as pd
import pytest

from larder.plans import decode, dimensions, facts, staging
from tests import golden


def write(spark, tmp_path, **overrides):
    return golden.write(spark, str(tmp_path), overrides)


def test_first_miss_gate_versus_holding_only_unresolved(spark, tmp_path):
    t = golden.tables()
    orders = t["order_docs"].copy()
    # o2 (second in staging order) now points at an unknown user.
    o2 = json.loads(orders.loc[orders.object_id == "o2", "doc"].iloc[0])
    o2["user"]["id"]["$oid"] = "u-missing"
    orders.loc[orders.object_id == "o2", "doc"] = json.dumps(o2)
    d = write(spark, tmp_path, order_docs=orders)
    gated = {r.order_key for r in dimensions.dim_orders(spark, d).collect()}
    held = {r.order_key for r in dimensions.dim_orders_hold_unresolved(spark, d).collect()}
    waiting = {r.order_key: r.resolvable for r in dimensions.orders_waiting_for_dimensions(spark, d).collect()}
    assert gated == {"o1"}
    assert held == {"o1", "o3", "o4"}
    assert waiting == {"o2": False, "o3": True, "o4": True}
    assert gated | set(waiting) == {"o1", "o2", "o3", "o4"}


def test_event_gates_last_line_wins_and_empty_lists(spark, tmp_path):
    t = golden.tables()
    ob = t["outbox"].copy()
    extra = [
        {"id": 10, "event_ts": dt.datetime(2022, 10, 7), "event_type": "bonus_transaction",
         "event_value": json.dumps({"user_id": 1, "order_id": "o3", "order_date": "2022-10-06 09:15:00",
                                    "product_payments": [
                                        {"product_id": "p3", "product_name": "p3", "price": 33.33, "quantity": 1,
                                         "product_cost": 33.33, "bonus_payment": 0, "bonus_grant": 1},
                                        {"product_id": "p3", "product_name": "p3", "price": 33.33, "quantity": 2,
                                         "product_cost": 66.66, "bonus_payment": 0, "bonus_grant": 2}]})},
        {"id": 11, "event_ts": dt.datetime(2022, 10, 7), "event_type": "bonus_transaction",
         "event_value": json.dumps({"user_id": 1, "order_id": "o1", "order_date": "2022-10-05 12:00:00",
                                    "product_payments": [
                                        {"product_id": "p1", "product_name": "p1", "price": 1, "quantity": 9,
                                         "product_cost": 9, "bonus_payment": 0, "bonus_grant": 0},
                                        {"product_id": "p-unknown", "product_name": "x", "price": 1, "quantity": 1,
                                         "product_cost": 1, "bonus_payment": 0, "bonus_grant": 0}]})},
        {"id": 12, "event_ts": dt.datetime(2022, 10, 7), "event_type": "bonus_transaction",
         "event_value": json.dumps({"user_id": 1, "order_id": "o2", "order_date": "2022-10-05 18:30:00",
                                    "product_payments": []})},
        # A truncated payload, made up for the test.
        {"id": 13, "event_ts": dt.datetime(2022, 10, 7), "event_type": "bonus_transaction",
         "event_value": '{"user_id": 1, "order_id": "o2", "product_pay'},
    ]
    d = write(spark, tmp_path, outbox=pd.concat([ob, pd.DataFrame(extra)], ignore_index=True))
    sales = {(r.order_key, r.product_key): r for r in facts.fact_product_sales_hold_unresolved(spark, d).collect()}
    assert sales[("o3", "p3")]["count"] == 2 and str(sales[("o3", "p3")]["total_sum"]) == "66.66"
    assert sales[("o1", "p1")]["count"] == 2
    reasons = {r.event_id: (r.reason, r.unknown_products) for r in
               facts.unresolved_payment_events(spark, d).collect()}
    assert reasons == {11: ("unknown_product", 1), 13: ("bad_json", None)}
    gated = {(r.order_key, r.product_key): r["count"] for r in facts.fact_product_sales(spark, d).collect()}
    # Event 11 stops the original load: events 1-4 and 10 load, 11-13 wait.
    assert gated == {("o1", "p1"): 2, ("o1", "p2"): 1, ("o2", "p1"): 1, ("o3", "p3"): 2, ("o4", "p3"): 1}


def test_shared_login_keeps_latest_holder(spark, tmp_path):
    t = golden.tables()
    users = t["user_docs"].copy()
    later = dt.datetime(2022, 10, 2)
    doc = {"_id": {"$oid": "u3"}, "name": "u3 name", "login": "u1", "registration_ts": {"$date": "2022-10-02T00:00:00.000Z"},
           "update_ts": {"$date": "2022-10-02T00:00:00.000Z"}}
    users = pd.concat([users, pd.DataFrame([{"object_id": "u3", "update_ts": later, "ingested_at": later,
                                             "doc": json.dumps(doc)}])], ignore_index=True)
    d = write(spark, tmp_path, user_docs=users)
    dim = {r.user_login: (r.user_id, r.user_name) for r in dimensions.dim_users(spark, d).collect()}
    assert dim == {"u1": ("u3", "u3 name"), "u2": ("u2", "u2")}


def test_outbox_horizon_excludes_an_event_exactly_eight_days_old(spark, tmp_path):
    as_of = dt.datetime(2022, 10, 13, 12, 0)
    ob = pd.DataFrame([{"id": 1, "event_ts": dt.datetime(2022, 10, 5, 12, 0), "event_type": "user_balance",
                        "event_value": "{}"},
                       {"id": 2, "event_ts": dt.datetime(2022, 10, 5, 12, 0, 0, 1), "event_type": "user_balance",
                        "event_value": "not json"}])
    d = write(spark, tmp_path, outbox=ob)
    assert [r.id for r in staging.land_outbox_events(spark, d, as_of).collect()] == [2]


def test_api_records_without_key_are_rejected_and_renames_follow_the_last_fetch(spark, tmp_path):
    recs = pd.DataFrame([
        {"fetched_at": dt.datetime(2022, 10, 1), "body": json.dumps({"_id": "c1", "name": "first"})},
        {"fetched_at": dt.datetime(2022, 10, 2), "body": json.dumps({"_id": "c1", "name": "renamed"})},
        {"fetched_at": dt.datetime(2022, 10, 2), "body": json.dumps({"name": "no key"})},
        {"fetched_at": dt.datetime(2022, 10, 3), "body": "{broken"},
    ])
    d = write(spark, tmp_path, courier_records=recs)
    staged = spark.read.parquet(f"{d}/courier_records.parquet")
    stg, rejects = staging.stage_couriers(staged)
    assert [json.loads(r.object_value)["name"] for r in stg.collect()] == ["renamed"]
    assert rejects.count() == 2
    assert [r.courier_name for r in dimensions.dim_couriers(spark, d).collect()] == ["first"]


def test_restaurant_rename_reference_versus_history(spark, tmp_path):
    t = golden.tables()
    later = dt.datetime(2022, 10, 6, 8, 0, 0, 500000)
    doc = golden.restaurant_doc("r1", "r1 renamed", [("p1", 120.00), ("p4", 10.0)], later)
    rest = pd.concat([t["restaurant_docs"], pd.DataFrame([{"object_id": "r1", "update_ts": later,
                                                          "ingested_at": later, "doc": json.dumps(doc)}])],
                     ignore_index=True)
    d = write(spark, tmp_path, restaurant_docs=rest)
    ref = {r.restaurant_id: r for r in dimensions.dim_restaurants(spark, d).collect()}
    assert ref["r1"].restaurant_name == "r1" and ref["r1"].active_to == dt.datetime(2022, 10, 6, 8, 0)
    hist = sorted((r.restaurant_id, r.restaurant_name, r.active_to) for r in
                  dimensions.dim_restaurants_history(spark, d).collect())
    assert hist[:2] == [("r1", "r1", dt.datetime(2022, 10, 6, 8, 0)), ("r1", "r1 renamed", dt.datetime(2099, 12, 31))]
    products = {r.product_key: r for r in dimensions.dim_products(spark, d).collect()}
    assert str(products["p1"].product_price) == "100.00"
    assert products["p4"].active_from == dt.datetime(2022, 10, 6, 8, 0)
    by_version = {(r.restaurant_name, r.settlement_date) for r in
                  __import__("larder.plans.marts", fromlist=["x"]).mart_restaurant_settlement_by_version(spark, d)
                  .collect()}
    assert ("r1", dt.date(2022, 10, 5)) in by_version


def test_delivery_rejects_give_the_first_failing_rule(spark, tmp_path):
    base = {"order_id": "o1", "delivery_id": "d1", "courier_id": "c1", "address": "x", "delivery_ts":
            "2022-10-05 12:00:00", "rate": 5, "sum": 100, "tip_sum": 1}
    bodies = [json.dumps({**base, "rate": 4.5}), json.dumps({**base, "sum": "ten"}),
              json.dumps({**base, "delivery_ts": "05.10.2022"}), json.dumps({k: v for k, v in base.items()
                                                                            if k != "order_id"}),
              json.dumps({**base, "tip_sum": None}), "[not json"]
    recs = pd.DataFrame([{"fetched_at": dt.datetime(2022, 10, 8), "body": b} for b in bodies])
    d = write(spark, tmp_path, delivery_records=recs)
    reasons = sorted(r.reason for r in decode.delivery_record_rejects(spark, d).collect())
    assert reasons == ["bad_delivery_ts", "bad_rate", "bad_sum", "no_order_id", "not_json"]
