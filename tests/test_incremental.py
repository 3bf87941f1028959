"""Laws of the incremental loads: split runs equal one load, replays change nothing."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from larder.plans import decode, facts, marts, quarantine, refresh, staging
from larder.plans.incremental import carry_ids, land_api, land_by_id, land_documents, land_outbox, source_log
from larder.sources.store import TableStore
from larder.sources.tables import read_table

from tests import golden


def staged_map(df):
    return {r.object_id: (json.loads(r.object_value), r.update_ts) for r in df.collect()}


def test_split_document_runs_equal_one_load_and_replay_is_a_no_op(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "order_docs")
    store = TableStore(spark, str(tmp_path / "wh"))
    taken = []
    while True:
        n = land_documents(store, raw, "order_docs", limit=150)
        if n == 0:
            break
        taken.append(n)
    runs = [(r.run, r.rows_taken) for r in staging.catch_up_runs(raw, n=150).orderBy("run").collect()]
    assert [n for _, n in runs] == taken
    staged = store.read("stg_orders")
    one_shot = staging.stage_documents(raw)
    assert staged_map(staged) == staged_map(one_shot)
    ids = [r.id for r in staged.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    before = {r.object_id: r.id for r in staged.collect()}
    assert land_documents(store, raw, "order_docs") == 0
    assert {r.object_id: r.id for r in store.read("stg_orders").collect()} == before


def test_id_copies_and_outbox_append(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    ranks = read_table(spark, sf0001, "ranks")
    while land_by_id(store, ranks, "stg_ranks", limit=1):
        pass
    assert sorted(tuple(r) for r in store.read("stg_ranks").collect()) == sorted(tuple(r) for r in ranks.collect())
    outbox = read_table(spark, sf0001, "outbox")
    assert land_outbox(store, outbox, horizon_days=None) == outbox.count()
    assert land_outbox(store, outbox, horizon_days=None) == 0
    assert store.read("stg_outbox").count() == outbox.count()


def test_refresh_twice_changes_nothing_and_returns_the_settlement(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    first = refresh.refresh(spark, sf0001, root)
    rows = sorted(tuple(r) for r in first.select(*marts.SETTLEMENT_COLUMNS).collect())
    dims_before = {r.order_key: r.id for r in TableStore(spark, root).read("dm_orders").collect()}
    second = refresh.refresh(spark, sf0001, root)
    store = TableStore(spark, root)
    for table, source, build in (("stg_final_orders", "order_docs", decode.final_orders_of),
                                 ("stg_typed_deliveries", "delivery_records", decode.staged_deliveries)):
        expected = build(read_table(spark, sf0001, source))
        kept = store.read(table).select(*expected.columns)
        assert sorted(kept.collect(), key=str) == sorted(expected.collect(), key=str)
    assert sorted(tuple(r) for r in second.select(*marts.SETTLEMENT_COLUMNS).collect()) == rows
    assert {r.order_key: r.id for r in TableStore(spark, root).read("dm_orders").collect()} == dims_before
    expected = sorted(tuple(r) for r in marts.mart_restaurant_settlement(spark, sf0001).collect())
    assert rows == expected


def test_a_later_refresh_takes_old_events_and_lists_unreadable_documents(spark, tmp_path):
    # Made up for the test: one sale reaches the outbox long after its date, and one order document is broken.
    tables = golden.tables()
    late = tables["outbox"].event_value.str.contains('"o3"')
    orders = tables["order_docs"]
    broken = orders.iloc[[0]].assign(object_id="o9", update_ts=dt.datetime(2022, 10, 9), doc="{broken")
    first = {"outbox": tables["outbox"][~late], "order_docs": pd.concat([orders, broken])}
    second = first | {"outbox": tables["outbox"].assign(id=tables["outbox"].id.mask(late, 99))}
    root = str(tmp_path / "wh")
    for name, overrides in (("first", first), ("second", second)):
        folder = golden.write(spark, str(tmp_path / name), overrides)
        mart = refresh.refresh(spark, folder, root)
        assert {r.restaurant_key for r in mart.collect()} == ({"r1"} if name == "first" else {"r1", "r2"})
    rejects = {tuple(r) for r in TableStore(spark, root).read("load_rejects").collect()}
    assert ("order_docs", "{broken", "not_json", "{broken") in rejects
    assert rejects == {tuple(r) for r in quarantine.load_rejects(spark, folder).collect()}


def test_incremental_settlement_equals_the_full_mart(spark, sf0001):
    got = sorted(tuple(r) for r in refresh.incremental_settlement(spark, sf0001, runs=3).collect())
    want = sorted(tuple(r) for r in marts.mart_restaurant_settlement(spark, sf0001).collect())
    assert got == want


def test_reference_cursor_settlement_only_keeps_days_it_could_settle(spark, sf0001):
    frozen = refresh.settlement_reference_cursor(spark, sf0001)
    full = marts.mart_restaurant_settlement(spark, sf0001)
    keys = frozen.select("restaurant_key", "settlement_date")
    assert keys.subtract(full.select("restaurant_key", "settlement_date")).count() == 0
    joined = frozen.alias("a").join(full.alias("b"), ["restaurant_key", "settlement_date"])
    assert joined.where(F.col("a.orders_count") > F.col("b.orders_count")).count() == 0


def test_new_deliveries_are_landed_when_as_of_stays(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "delivery_records").where("get_json_object(body, '$.order_id') is not null")
    order = F.get_json_object("body", "$.order_id")
    first, later = (records.where(F.crc32(order) % 2 == part) for part in (0, 1))
    store = TableStore(spark, str(tmp_path / "wh"))
    land_api(store, first, "delivery_records")
    land_api(store, records, "delivery_records")
    land_api(store, later, "delivery_records")  # nothing new
    staged = store.read("stg_deliveries")
    assert staged.count() == records.select(order).distinct().count()
    assert source_log(store, "delivery_records").count() == records.distinct().count()
    latest = staging.delivery_window_cursor(records).first().cursor_ts
    assert store.cursor("stg_deliveries") == latest


def test_the_stored_ledger_keeps_other_months(spark, sf0001, tmp_path):
    deliveries, couriers, _ = facts.delivery_inputs(spark, sf0001)
    fact = facts.build_fact_deliveries_corrected(deliveries, couriers)
    store = TableStore(spark, str(tmp_path / "wh"))
    for as_of in (dt.datetime(2025, 3, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)):
        refresh.write_ledger_month(store, marts.build_ledger_corrected(fact, couriers, as_of), as_of)
    months = "(settlement_year, settlement_month) in ((2025, 2), (2024, 12))"
    got = sorted(tuple(r) for r in store.read("dm_courier_ledger").select(*marts.LEDGER_COLUMNS).collect())
    assert got and got == sorted(tuple(r) for r in marts.courier_ledger_backfill(spark, sf0001).where(months).collect())


def test_new_dimension_rows_get_ids_in_arrival_order(spark):
    ranked = spark.range(1, 20_001).select("id", F.format_string("k%05d", "id").alias("key"))
    previous = carry_ids(ranked.where("id <= 100"), None, "key", ["id"])
    carried = carry_ids(ranked, previous, "key", ["id"])
    assert carried.where("concat('k', lpad(id, 5, '0')) != key").count() == 0
    new = carried.where("id > 100").select(F.spark_partition_id().alias("p")).distinct()
    assert new.count() > 1


def test_document_cursor_reaches_the_scan(spark, sf0001):
    versions = staging.versions_after(read_table(spark, sf0001, "order_docs"), dt.datetime(2025, 1, 1), "")
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(update_ts" in plan


def test_a_new_staging_table_is_written_once(spark, tmp_path):
    data = golden.write(spark, str(tmp_path / "data"))
    store = TableStore(spark, str(tmp_path / "wh"))
    land_documents(store, read_table(spark, data, "order_docs"), "order_docs")
    land_api(store, read_table(spark, data, "delivery_records"), "delivery_records")
    for table, rows in (("stg_orders", 5), ("stg_deliveries", 4)):
        assert len(list((tmp_path / "wh" / table).glob("v-*"))) == 1
        staged = store.read(table)
        assert sorted(r.id for r in staged.collect()) == list(range(1, rows + 1))
        assert staged.where("object_value is null").isEmpty()


def test_settlement_runs_read_sales_that_are_resolved_once(spark, tmp_path):
    data = golden.write(spark, str(tmp_path / "data"))
    _, sales, *_ = refresh.outbox_and_settlement_inputs(spark, data)
    assert sales.count() == 5
    assert "Exchange" not in sales._jdf.queryExecution().executedPlan().toString()
