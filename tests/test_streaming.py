"""Streaming loads: any batch split, stops and restarts end in the batch result."""

import glob
import json
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.plans import facts, marts, staging
from larder.plans.dimensions import build_dim_couriers
from larder.schemas import API_RECORDS, DOC_EXPORT, OUTBOX
from larder.sources.store import TableStore
from larder.sources.tables import read_table
from larder.streaming import jobs
from tests import golden


def split_into_files(spark, df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``folder`` (``name-<k>.parquet``), in ``order_col`` order."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for k in range(1, parts + 1):
        tmp = f"{folder}/_tmp-{k}"
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(tmp)
        src = glob.glob(f"{tmp}/part-*.parquet")[0]
        paths.append((src, f"{folder}/{name}-{k}.parquet"))
    return paths


def publish(pair):
    shutil.copy(*pair)


def test_document_stream_with_restarts_equals_the_batch_load(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "order_docs")
    src = str(tmp_path / "src")
    files = split_into_files(spark, raw, src, "order_docs", 3, "ingested_at")
    store = TableStore(spark, str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    publish(files[0])
    jobs.run_until_drained(jobs.read_stream(spark, src, DOC_EXPORT, "order_docs-*.parquet", 1),
                           jobs.documents_handler(store, "stg_orders"), ckpt)
    publish(files[2])  # a later file arrives before an earlier one
    publish(files[1])
    jobs.run_until_drained(jobs.read_stream(spark, src, DOC_EXPORT, "order_docs-*.parquet", 1),
                           jobs.documents_handler(store, "stg_orders"), ckpt)
    got = {r.object_id: (json.loads(r.object_value), r.update_ts) for r in store.read("stg_orders").collect()}
    want = {r.object_id: (json.loads(r.object_value), r.update_ts)
            for r in staging.stage_documents(raw).collect()}
    assert got == want


def test_outbox_stream_retries_events_until_dimensions_arrive(spark, sf0001, tmp_path):
    outbox = read_table(spark, sf0001, "outbox")
    src = str(tmp_path / "src")
    files = split_into_files(spark, outbox, src, "outbox", 2, "id")
    store = TableStore(spark, str(tmp_path / "wh"))
    jobs._prepare_dims(store, spark, sf0001)
    complete_products = store.read("dm_products")
    products_rows = complete_products.collect()
    # First batch runs while a third of the products are still missing.
    partial = spark.createDataFrame(products_rows[: 2 * len(products_rows) // 3], complete_products.schema)
    store.write("dm_products", partial)
    ckpt = str(tmp_path / "ckpt")
    publish(files[0])
    jobs.run_until_drained(jobs.read_stream(spark, src, OUTBOX, "outbox-*.parquet"), jobs.outbox_handler(store), ckpt)
    assert store.read(jobs.PENDING_EVENTS).count() > 0
    store.write("dm_products", spark.createDataFrame(products_rows, complete_products.schema))
    publish(files[1])
    jobs.run_until_drained(jobs.read_stream(spark, src, OUTBOX, "outbox-*.parquet"), jobs.outbox_handler(store), ckpt)
    got = sorted(tuple(r) for r in store.read(jobs.SALES).select(*facts.SALES_COLUMNS).collect())
    want = sorted(tuple(r) for r in facts.fact_product_sales_hold_unresolved(spark, sf0001).collect())
    assert got == want
    pending = {r.id for r in store.read(jobs.PENDING_EVENTS).collect()}
    unresolved = {r.event_id for r in facts.unresolved_payment_events(spark, sf0001).collect()}
    assert pending == unresolved


def test_delivery_stream_equals_the_corrected_fact(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "delivery_records")
    src = str(tmp_path / "src")
    files = split_into_files(spark, records, src, "delivery_records", 3, "fetched_at")
    store = TableStore(spark, str(tmp_path / "wh"))
    store.write("dm_couriers", build_dim_couriers(read_table(spark, sf0001, "courier_records")))
    ckpt = str(tmp_path / "ckpt")
    for pair in files:
        publish(pair)
        jobs.run_until_drained(jobs.read_stream(spark, src, API_RECORDS, "delivery_records-*.parquet"),
                               jobs.deliveries_handler(store, staging.DEFAULT_AS_OF), ckpt)
    got = sorted(tuple(r) for r in store.read("dm_delivery").collect())
    want = sorted(tuple(r) for r in facts.fact_deliveries_corrected(spark, sf0001).collect())
    assert got == want


class Stopped(Exception):
    """Raised in place of a crash."""


def test_live_settlement_survives_a_stop_after_any_write(spark, sf0001, tmp_path):
    outbox = read_table(spark, sf0001, "outbox")
    middle = outbox.approxQuantile("id", [0.5], 0.0)[0]
    batches = [outbox.where(F.col("id") <= middle), outbox.where(F.col("id") > middle)]
    store = TableStore(spark, str(tmp_path / "wh"))
    jobs._prepare_dims(store, spark, sf0001)
    handle, write = jobs.settlement_handler(store), store.write
    for number, batch in enumerate(batches):
        for allowed in (1, 2, 3, 4, 5, 99):
            left = [allowed]

            def stopping_write(*args, **kwargs):
                if not left[0]:
                    raise Stopped
                left[0] -= 1
                return write(*args, **kwargs)

            store.write = stopping_write
            try:
                handle(batch, number)
            except Stopped:
                assert allowed < 99
    got = sorted(tuple(r) for r in store.read("dm_settlement_report").select(*marts.SETTLEMENT_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in marts.mart_restaurant_settlement(spark, sf0001).collect())
    assert store.read(jobs.UNSETTLED_DAYS).count() == 0


def golden_folders(spark, tmp_path):
    """The hand-built exports, each table a folder of part files, as Spark writes them."""
    data = golden.write(spark, str(tmp_path / "data"))
    assert os.path.isdir(f"{data}/outbox.parquet")
    return data


def rows_of(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_deliveries_stream_from_a_folder_of_part_files(spark, tmp_path):
    data = golden_folders(spark, tmp_path)
    got = rows_of(jobs.stream_deliveries_to_fact(spark, data), *facts.DELIVERY_COLUMNS)
    assert len(got) == 4
    assert got == rows_of(facts.fact_deliveries_corrected(spark, data), *facts.DELIVERY_COLUMNS)


def test_documents_stream_from_a_folder_of_part_files(spark, tmp_path):
    data = golden_folders(spark, tmp_path)
    columns = ["object_id", "object_value", "update_ts"]
    got = rows_of(jobs.stream_documents_to_staging(spark, data), *columns)
    assert len(got) == 5
    assert got == rows_of(staging.stage_documents(read_table(spark, data, "order_docs")), *columns)


def test_sales_stream_from_a_folder_of_part_files(spark, tmp_path):
    data = golden_folders(spark, tmp_path)
    got = rows_of(jobs.stream_outbox_to_facts(spark, data), *facts.SALES_COLUMNS)
    assert len(got) == 5
    assert got == rows_of(facts.fact_product_sales_hold_unresolved(spark, data), *facts.SALES_COLUMNS)


def test_settlement_streams_from_a_folder_of_part_files(spark, tmp_path):
    data = golden_folders(spark, tmp_path)
    got = rows_of(jobs.stream_settlement(spark, data), *marts.SETTLEMENT_COLUMNS)
    assert len(got) == 2
    assert got == rows_of(marts.mart_restaurant_settlement(spark, data), *marts.SETTLEMENT_COLUMNS)
