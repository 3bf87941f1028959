"""Monthly payouts: hand-worked amounts, corrections for late data, and the marts as they stood at each run."""

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from larder.plans import marts, payouts
from larder.sources.store import TableStore
from larder.sources.tables import read_table

from tests import golden

ARRIVAL = {"order_docs": "ingested_at", "restaurant_docs": "ingested_at", "user_docs": "ingested_at",
           "outbox": "event_ts", "delivery_records": "fetched_at", "courier_records": "fetched_at"}


def with_late_rows():
    """The golden tables, made up for the tests: one sale arrives late, and one delivery is fetched again with a new sum."""
    tables = golden.tables()
    outbox, deliveries = tables["outbox"], tables["delivery_records"]
    outbox.loc[outbox.event_value.str.contains('"o3"'), "event_ts"] = dt.datetime(2022, 11, 20)
    again = json.loads(deliveries.body.iloc[3]) | {"sum": 5000}
    late = pd.DataFrame([{"fetched_at": dt.datetime(2022, 11, 15), "body": json.dumps(again)}])
    return {"outbox": outbox, "delivery_records": pd.concat([deliveries, late], ignore_index=True)}


def rows(df):
    return {(r.payee_type, r.payee_key, r.run_at.month): tuple(map(str, (r.month_reward, r.corrections, r.payout)))
            for r in df.collect()}


EXPECTED = {
    ("restaurant", "r1", 11): ("342.88", "0.00", "342.88"),  # 550.50 less 25% and 70.00 of bonus points
    ("restaurant", "r2", 12): ("0.00", "74.99", "74.99"),    # 99.99 less 25%, known a month late
    ("courier", "c1", 11): ("504.50", "0.00", "504.50"),     # 100 and 300 for two deliveries, 95% of 110 in tips
    ("courier", "c2", 11): ("369.00", "0.00", "369.00"),     # 150 and 200, 95% of 20
    ("courier", "c2", 12): ("0.00", "300.00", "300.00"),     # the second delivery earns 500 after all
}


def test_late_data_is_paid_as_a_correction(spark, tmp_path):
    folder = golden.write(spark, str(tmp_path / "raw"), with_late_rows())
    assert rows(payouts.payout_runs(spark, folder, dt.datetime(2022, 12, 10, 9))) == EXPECTED


def test_a_repeated_run_pays_nothing_and_single_runs_equal_one_pass(spark, tmp_path):
    folder = golden.write(spark, str(tmp_path / "raw"), with_late_rows())
    tables = {name: read_table(spark, folder, name) for name in payouts.SOURCES}
    store = TableStore(spark, str(tmp_path / "wh"))
    for month in (11, 11, 12, 12, 11):
        payouts.pay(store, tables, [dt.datetime(2022, month, 10, 9)])
    assert rows(payouts.payouts(store.read_log(payouts.PAID, payouts.PAID_SCHEMA))) == EXPECTED


def test_payouts_add_up_to_the_marts_of_every_run(spark, sf0001, tmp_path):
    tables = {name: read_table(spark, sf0001, name) for name in payouts.SOURCES}
    runs = [dt.datetime(2024, 9, 10, 9), dt.datetime(2025, 2, 10, 9)]
    store = TableStore(spark, str(tmp_path / "wh"))
    payouts.pay(store, tables, runs)
    paid = store.read_log(payouts.PAID, payouts.PAID_SCHEMA).collect()
    for run in runs:
        folder = str(tmp_path / run.strftime("%Y%m"))
        for name, column in ARRIVAL.items():
            tables[name].where(F.col(column) <= F.lit(run).cast("timestamp_ntz")).write.parquet(f"{folder}/{name}.parquet")
        expected = {}
        for r in marts.mart_restaurant_settlement(spark, folder).collect():
            key = (r.restaurant_key, r.settlement_date.replace(day=1))
            expected[key] = expected.get(key, 0) + r.restaurant_reward_sum
        expected |= {(r.courier_key, dt.date(r.settlement_year, r.settlement_month, 1)): r.courier_reward_sum
                     for r in marts.courier_ledger_backfill(spark, folder).collect()}
        got = {}
        for r in paid:
            if r.run_at <= run:
                got[r.payee_key, r.month] = got.get((r.payee_key, r.month), Decimal(0)) + r.amount
        before = run.date().replace(day=1)
        assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v and k[1] < before}


def test_runs_follow_the_calendar():
    found = list(payouts.run_times(dt.datetime(2024, 11, 10, 9, 1), dt.datetime(2025, 2, 10, 9)))
    assert found == [dt.datetime(2024, 12, 10, 9), dt.datetime(2025, 1, 10, 9), dt.datetime(2025, 2, 10, 9)]
