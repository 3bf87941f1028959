"""Rejected items, held settlement days and deliveries missed by moving windows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from larder.plans import decode, dimensions, facts, marts, quarantine, windows
from larder.sources.store import TableStore
from larder.sources.tables import read_table


def test_no_item_is_both_loaded_and_rejected(spark, sf001):
    rejects = quarantine.load_rejects(spark, sf001).cache()
    assert rejects.select("load", "item_key").distinct().count() == rejects.count()
    assert rejects.where("reason is null or source_text is null").isEmpty()

    def keys(load):
        return {r.item_key for r in rejects.where(F.col("load") == load).collect()}

    def values(df, column):
        return {r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()}

    loads = {
        "orders": (values(decode.final_orders(spark, sf001), "order_key"),
                   values(dimensions.dim_orders_hold_unresolved(spark, sf001), "order_key")),
        "products": (values(decode.menu_items(spark, sf001).where("product_key is not null"), "product_key"),
                     values(dimensions.dim_products(spark, sf001), "product_key")),
        "deliveries": (values(decode.staged_deliveries(read_table(spark, sf001, "delivery_records")), "order_id"),
                       values(facts.fact_deliveries_corrected(spark, sf001), "order_id")),
    }
    for load, (staged, loaded) in loads.items():
        assert keys(load) == staged - loaded
    assert keys("sales") == values(facts.unresolved_payment_events(spark, sf001), "event_id")


def test_reasons_of_rejected_records(spark):
    at = dt.datetime(2025, 1, 1)
    # Records made up for the test, each broken on purpose.
    couriers = [(at, json.dumps({"_id": "c1", "name": "Ann"})), (at, json.dumps({"_id": "c2"})), (at, "{broken"), (at, "{}")]
    deliveries = [(at, json.dumps({"order_id": key, "courier_id": courier, "delivery_ts": ts, "rate": rate, "sum": 5,
                                   "tip_sum": tip}))
                  for key, courier, ts, rate, tip in [("fine", "c1", "2025-01-01 10:00:00", 5, "none"),
                                                      ("late", "c1", "soon", "x", 1), ("rate", "c2", "2025-01-01 10:00:00", "x", 1),
                                                      ("courier", "c2", "2025-01-01 10:00:00", 5, 1)]]
    users = [("u1", at, at, json.dumps({"name": "A", "login": None})), ("u2", at, at, json.dumps({"login": "b"})),
             ("u3", at, at, "no document")]
    documents = "object_id string, update_ts timestamp_ntz, ingested_at timestamp_ntz, doc string"
    records = "fetched_at timestamp_ntz, body string"
    sources = {"restaurant_docs": spark.createDataFrame([], documents), "order_docs": spark.createDataFrame([], documents),
               "user_docs": spark.createDataFrame(users, documents),
               "courier_records": spark.createDataFrame(couriers, records),
               "delivery_records": spark.createDataFrame(deliveries, records),
               "outbox": spark.createDataFrame([], "id long, event_ts timestamp_ntz, event_type string, event_value string")}
    no_orders = dimensions.resolve_orders(decode.final_orders_of(sources["order_docs"]),
                                          dimensions.build_dim_users(sources["user_docs"], with_ids=False),
                                          dimensions.build_dim_restaurants(sources["restaurant_docs"], with_ids=False), None)
    rejects = quarantine.build_load_rejects(
        sources, dimensions.build_dim_couriers(sources["courier_records"], with_ids=False),
        dimensions.build_dim_products(sources["restaurant_docs"], with_ids=False), no_orders, no_orders)
    assert {(r.load, r.item_key, r.reason) for r in rejects.collect()} == {
        ("user_docs", "no document", "not_json"), ("courier_records", "{broken", "not_json"), ("courier_records", "{}", "no_key"),
        ("users", "u1", "null_login"), ("users", "u2", "null_name"), ("couriers", "c2", "null_name"),
        ("deliveries", "late", "bad_delivery_ts"), ("deliveries", "rate", "bad_rate"), ("deliveries", "courier", "no_courier")}


def test_a_held_day_keeps_its_published_rows_until_it_is_corrected(spark, sf0001, tmp_path):
    mart = marts.mart_restaurant_settlement(spark, sf0001).limit(40).cache()
    day = mart.where("restaurant_reward_sum > 0").first().settlement_date
    sound = mart.withColumn("restaurant_reward_sum", F.abs("restaurant_reward_sum"))
    broken = sound.withColumn("restaurant_reward_sum", F.when(F.col("settlement_date") == day, F.lit(-1))
                              .otherwise(F.col("restaurant_reward_sum") + 1))
    store = TableStore(spark, str(tmp_path / "wh"))

    def published():
        return {(r.restaurant_key, r.settlement_date): r.restaurant_reward_sum for r in store.read("settlement_published").collect()}

    quarantine.publish_settlement(store, sound)
    first = published()
    verdicts = quarantine.publish_settlement(store, broken)
    assert [r.settlement_date for r in verdicts.where("not published").collect()] == [day]
    assert published() == {key: value + (key[1] != day) for key, value in first.items()}
    assert {r.broken_constraint for r in store.read("settlement_held").collect()} == {"restaurant_reward_sum"}
    quarantine.publish_settlement(store, sound)
    assert published() == first and store.read("settlement_held").isEmpty()


def replay(records, every, overlap):
    """Every scheduled run in turn, as the load itself would go."""
    cursor, waiting, rows = dt.datetime(2022, 1, 1), sorted(records), []
    run = dt.datetime.combine(waiting[0][0].date(), dt.time())
    while waiting:
        start = cursor - overlap
        here = [r for r in waiting if r[0] <= run]
        missed = [r for r in here if r[1] < start]
        new = [r for r in here if start <= r[1] <= run]
        waiting = [r for r in waiting if r not in missed and r not in new]
        cursor = max([cursor, *(r[1].replace(microsecond=0) for r in new)])
        if new or missed:
            rows.append((run, start, len(new), len(missed), cursor))
        run += every
    return rows


def test_windows_match_a_replay_of_every_run(spark):
    begin = dt.datetime(2025, 3, 1)
    # Deliveries made up for the test: some late, some dated ahead of their arrival, one before the first window.
    records = [(begin + dt.timedelta(seconds=977 * i), begin + dt.timedelta(seconds=977 * i - 1800 * (i % 5) + 900, microseconds=i))
               for i in range(90)] + [(begin, dt.datetime(2021, 5, 5)), (begin + dt.timedelta(minutes=30), begin)]
    rows = [(fetched, json.dumps({"order_id": str(i), "delivery_ts": str(ts)})) for i, (fetched, ts) in enumerate(records)]
    rows += [(rows[3][0] + dt.timedelta(days=1), rows[3][1]), (begin, "{}"), (begin, "no record")]
    df = spark.createDataFrame(rows, "fetched_at timestamp_ntz, body string")
    for every, overlap in ((15, 0), (20, 45)):
        every, overlap = dt.timedelta(minutes=every), dt.timedelta(minutes=overlap)
        found = windows.window_runs(df, every, overlap).orderBy("run_at").collect()
        assert [tuple(r) for r in found] == replay(records, every, overlap)
