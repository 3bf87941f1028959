"""Histories and trends of ranks, balances, ratings, prices and orders, against brute force and SQL."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators.quantile import exact_median
from larder.operators.sequence import with_previous
from larder.plans import trends
from tests.helpers import duckdb_rows, normalized, spark_rows

CASES = [
    ("rank_changes", trends.rank_changes, trends.RANK_CHANGES_SQL),
    ("user_balance_history", trends.user_balance_history, trends.USER_BALANCE_HISTORY_SQL),
    ("courier_rating_trend", trends.courier_rating_trend, trends.COURIER_RATING_TREND_SQL),
    ("menu_price_changes", trends.menu_price_changes, trends.MENU_PRICE_CHANGES_SQL),
    ("order_status_durations", trends.order_status_durations, trends.ORDER_STATUS_DURATIONS_SQL),
    ("restaurant_prep_times", trends.restaurant_prep_times, trends.RESTAURANT_PREP_TIMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    got = normalized(spark_rows(job(spark, sf001)))
    want = normalized(duckdb_rows(sf001, sql))
    assert len(got) == len(want)
    assert got == want


def test_with_previous_matches_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows, next_id = [], 0
    # Key 0 is hot: it holds most rows, spread over many days, several per day.
    for key, n in [(0, 600), (1, 5), (2, 1), (3, 40)]:
        for _ in range(n):
            next_id += 1
            ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30))
            value = None if rng.random() < 0.1 else rng.randrange(100)
            rows.append((key, ts, next_id, value))
    # Two rows of one key at the same instant: the id breaks the tie.
    rows += [(1, start, 10_001, 5), (1, start, 10_002, 6)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, id int, v int").repartition(5)
    got = with_previous(df, ["k"], ["ts", "id"], ["id", "v"], F.to_date("ts"))
    got = {r.id: (r.previous_id, r.previous_v) for r in got.collect()}

    want = {}
    by_key = {}
    for k, ts, i, v in rows:
        by_key.setdefault(k, []).append((ts, i, v))
    for seq in by_key.values():
        seq.sort()
        prev = (None, None)
        for ts, i, v in seq:
            want[i] = prev
            prev = (i, v)
    assert got == want


def test_rank_changes_hand_built(spark):
    # Made-up outbox events for the test: ranks go up, stay, go down; odd rows are skipped or kept unknown.
    t = dt.datetime(2024, 5, 1, 12)
    outbox = spark.createDataFrame([
        (1, t, "user_rank", '{"user_id": 7, "rank_id": 1, "rank_name": "Starter", "rank_award": 0}'),
        (2, t + dt.timedelta(days=3), "user_rank", '{"user_id": 7, "rank_id": 3, "rank_name": "Silver"}'),
        (3, t + dt.timedelta(days=3), "user_rank", '{"user_id": 7, "rank_id": 3, "rank_name": "Silver"}'),
        (4, t + dt.timedelta(days=40), "user_rank", '{"user_id": 7, "rank_id": 2, "rank_name": "Bronze"}'),
        (5, t + dt.timedelta(days=41), "user_rank", '{"user_id": 7, "rank_id": 99, "rank_name": "Ghost"}'),
        (6, t, "user_rank", '{"user_id": "x", "rank_id": 1}'),
        (7, t, "user_rank", "not json"),
        (8, t, "user_balance", '{"user_id": 7, "balance": 10}'),
        (9, t + dt.timedelta(hours=1), "user_rank", '{"user_id": 8.0, "rank_id": 1, "rank_name": "Starter"}'),
    ], "id long, event_ts timestamp, event_type string, event_value string")
    ranks = spark.createDataFrame([
        (1, "Starter", Decimal("0"), Decimal("0")), (2, "Bronze", Decimal("1"), Decimal("1000")),
        (3, "Silver", Decimal("3"), Decimal("5000")),
    ], "id long, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)")
    users = spark.createDataFrame([(7, "u-seven")], "id long, order_user_id string")
    got = {r.event_id: r for r in trends.build_rank_changes(outbox, ranks, users).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 9]
    assert [got[i].change for i in (1, 2, 3, 4, 5, 9)] == ["first", "up", "same", "down", None, "first"]
    assert got[3].previous_event_id == 2 and got[4].previous_rank_name == "Silver"
    assert got[5].bonus_percent is None and got[5].previous_bonus_percent == Decimal("1.00000")
    assert got[1].order_user_id == "u-seven" and got[9].order_user_id is None
    assert got[9].user_id == 8


def test_pay_tier_bounds(spark):
    rows = spark.createDataFrame([(None,), (Decimal("3.99"),), (Decimal("4"),), (Decimal("4.49"),), (Decimal("4.5"),),
                                  (Decimal("4.9"),), (Decimal("5"),)], "r decimal(5,2)")
    got = [r.t for r in rows.select(trends.pay_tier(F.col("r")).alias("t")).collect()]
    assert got == [None, 1, 2, 2, 3, 4, 4]


def test_menu_price_changes_hand_built(spark):
    # Made-up menu rows: a price rises, repeats, goes null, comes back lower; one item has no product id.
    t = dt.datetime(2024, 3, 1, 9)
    rows = [
        ("r1", t, 0, "p1", "Soup", Decimal("100.00"), "hot"),
        ("r1", t + dt.timedelta(days=1), 0, "p1", "Soup", Decimal("120.00"), "hot"),
        ("r1", t + dt.timedelta(days=2), 0, "p1", "Soup", Decimal("120.00"), "hot"),
        ("r1", t + dt.timedelta(days=5), 0, "p1", "Soup", None, "hot"),
        ("r1", t + dt.timedelta(days=9), 1, "p1", "Soup", Decimal("90.00"), "hot"),
        ("r1", t + dt.timedelta(days=9), 0, None, "Mystery", Decimal("1.00"), "hot"),
        ("r2", t + dt.timedelta(days=2), 0, "p1", "Soup", Decimal("120.00"), "hot"),
    ]
    items = spark.createDataFrame(rows, "restaurant_key string, update_ts timestamp, position int, "
                                        "product_key string, product_name string, price decimal(14,2), "
                                        "category string")
    got = sorted((r.restaurant_key, r.update_ts.day, r.price, r.previous_price, r.change)
                 for r in trends.build_menu_price_changes(items).collect())
    assert got == [
        ("r1", 1, Decimal("100.00"), None, "new"),
        ("r1", 2, Decimal("120.00"), Decimal("100.00"), "up"),
        ("r1", 6, None, Decimal("120.00"), None),
        ("r1", 10, Decimal("90.00"), None, None),
        ("r2", 3, Decimal("120.00"), None, "new"),
    ]


def test_order_status_durations_hand_built(spark):
    # Made-up order documents: the newer version wins, one order has no status list, one has a single step.
    t = dt.datetime(2024, 6, 1, 8)
    docs = [
        ("o1", t, t, '{"restaurant": {"id": {"$oid": "r1"}}, "final_status": "OPEN", "statuses": '
                     '[{"status": "OPEN", "dttm": {"$date": "2024-06-01T08:00:00.000Z"}}]}'),
        ("o1", t + dt.timedelta(hours=1), t, '{"restaurant": {"id": {"$oid": "r1"}}, "final_status": "CLOSED", '
                                             '"statuses": [{"status": "OPEN", "dttm": {"$date": "2024-06-01T08:00:00.000Z"}}, '
                                             '{"status": "CLOSED", "dttm": {"$date": "2024-06-01T08:30:00.250Z"}}]}'),
        ("o2", t, t, '{"restaurant": {"id": {"$oid": "r2"}}, "final_status": "OPEN"}'),
        ("o3", t, t, '{"final_status": "OPEN", "statuses": [{"status": "OPEN", "dttm": {"$date": "2024-06-01T09:00:00Z"}}]}'),
        ("o4", t, t, "not json"),
    ]
    raw = spark.createDataFrame(docs, "object_id string, update_ts timestamp_ntz, ingested_at timestamp_ntz, doc string")
    got = sorted((r.order_key, r.position, r.status, r.final_status, r.seconds_in_status)
                 for r in trends.build_order_status_durations(raw).collect())
    assert got == [
        ("o1", 0, "OPEN", "CLOSED", Decimal("1800.250000")),
        ("o1", 1, "CLOSED", "CLOSED", None),
        ("o3", 0, "OPEN", "OPEN", None),
    ]


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    # Group "hot" holds most rows (an even count, with ties); others are odd, single, or all null.
    for group, n in [("hot", 800), ("odd", 7), ("one", 1), ("pair", 2)]:
        rows += [(group, Decimal(rng.randrange(0, 5000)) / 100) for _ in range(n)]
    rows += [("hot", None), ("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(10,2)").repartition(6)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}

    want = {}
    for group in {g for g, _ in rows}:
        vals = sorted(v for g, v in rows if g == group and v is not None)
        if vals:
            n = len(vals)
            want[group] = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert got == want
