"""Reports, decoders and lookups on a small dataset, with values worked out by hand."""

import datetime as dt
import json
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.operators.quality import ConstraintViolation
from larder.plans import decode, dimensions, marts
from larder.sources.store import TableStore
from tests import golden
from tests.golden import T0

RENAMED = dt.datetime(2022, 10, 5, 15)
END = dt.datetime(2099, 12, 31)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    """The golden tables with rows made up for the tests: a renamed restaurant, broken texts, odd types and lost parents."""
    tables = golden.tables()

    def doc(key, text, at=T0):
        return {"object_id": key, "update_ts": at, "ingested_at": at, "doc": text}

    renamed = golden.restaurant_doc("r1", "r1 new", [("p1", 110), ("p9", 5), ("p8", None)], RENAMED)
    user = json.loads(tables["user_docs"].doc[0]) | {"_id": {"$oid": "u3"}, "login": "\u00a0U1 "}
    outbox = tables["outbox"]
    outbox.loc[2, "event_value"] = outbox.event_value[2].replace('"bonus_payment": 0', '"bonus_payment": 80')
    events = [("user_balance", '{"user_id": 7, "balance": 1.5}'), ("user_balance", '{"user_id": "7", "balance": "x"}'),
              ("user_balance", "[1]"), ("user_balance", "{broken"),
              ("user_rank", '{"user_id": 1, "rank_id": 2, "rank_name": 5, "rank_award": 10}')]
    extra = {
        "restaurant_docs": [doc("r1", json.dumps(renamed), RENAMED)],
        "user_docs": [doc("u3", json.dumps(user))],
        "order_docs": [doc("o8", "[1]"), doc("o9", "{broken")],
        "outbox": [{"id": 20 + i, "event_ts": T0, "event_type": kind, "event_value": text}
                   for i, (kind, text) in enumerate(events)],
        "bonus_users": [{"id": 3, "order_user_id": "u9"}],
        "courier_records": [{"fetched_at": RENAMED, "body": json.dumps({"_id": "c1", "name": "new name"})}],
    }
    overrides = {name: pd.concat([tables[name], pd.DataFrame(more)], ignore_index=True) for name, more in extra.items()}
    return golden.write(spark, str(tmp_path_factory.mktemp("dirty")), overrides)


def test_events_keep_only_values_of_their_type(spark, dirty):
    assert rows(decode.decode_user_balance_events(spark, dirty)) == [
        (20, T0, 7, 1.5), (21, T0, None, None), (22, T0, None, None)]
    assert rows(decode.decode_user_rank_events(spark, dirty)) == [(24, T0, 1, 2, None, 10.0)]


def test_time_rows_follow_arrival(spark, dirty):
    assert [(r.id, r.order_key, r.ts, r.year, r.month, r.day, r.date) for r in
            dimensions.dim_timestamps(spark, dirty).orderBy("id").collect()] == [
        (i + 1, key, at, at.year, at.month, at.day, at.date()) for i, (key, _, _, at, *_) in enumerate(golden.ORDERS[:4])]


def test_a_negative_reward_fails_only_a_strict_settlement(spark, dirty):
    # 80.00 of 99.99 were paid in points: 99.99 - 25.00 - 80.00
    assert rows(marts.check_settlement_bonus_cap(spark, dirty)) == [
        ("r2", dt.date(2022, 10, 6), D("99.99"), D("80.00"), D("-5.01"))]
    assert marts.mart_restaurant_settlement(spark, dirty).count() == 2
    with pytest.raises(ConstraintViolation):
        marts.mart_restaurant_settlement(spark, dirty, strict=True)


def test_sales_carry_their_order(spark, dirty):
    wide = marts.sales_wide(spark, dirty).select("order_key", "product_key", "order_status", "settlement_date",
                                                 "restaurant_name", "user_login", "total_sum")
    fifth, sixth = dt.date(2022, 10, 5), dt.date(2022, 10, 6)
    assert rows(wide) == [
        ("o1", "p1", "CLOSED", fifth, "r1", "u1", D("200.00")), ("o1", "p2", "CLOSED", fifth, "r1", "u1", D("250.50")),
        ("o2", "p1", "CLOSED", fifth, "r1", "u2", D("100.00")), ("o3", "p3", "CLOSED", sixth, "r2", "u1", D("99.99")),
        ("o4", "p3", "CANCELLED", sixth, "r2", "u2", D("33.33"))]


def test_a_broken_rule_keeps_a_write_from_being_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    rules = {"negative price": F.col("price") < 0}
    store.write("sales", spark.createDataFrame([(1,), (None,)], "price int"), rules=rules)
    with pytest.raises(ConstraintViolation, match="'negative price': 1"):
        store.write("sales", spark.createDataFrame([(2,), (-1,)], "price int"), rules=rules)
    assert rows(store.read("sales")) == [(1,), (None,)]
