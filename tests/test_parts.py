"""Tables split by key: an upsert leaves the files of other parts alone and survives a stop."""

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from larder.operators.merge import upsert_by_key
from larder.plans.incremental import land_documents
from larder.sources.parts import upsert
from larder.sources.store import PART, TableStore
from larder.sources.tables import read_table


def put(store, batch):
    return upsert(store, "t", batch, ["id"], lambda part, _: batch if part is None else upsert_by_key(part, batch, ["id"]))


def files(store, table):
    return set(glob.glob(f"{store.table_path(table)}/{PART}=*/*.parquet"))


def part_of(path):
    return os.path.basename(os.path.dirname(path))


def rows(df):
    return {r.id: r.v for r in df.collect()}


def test_one_key_rewrites_one_part(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    put(store, spark.range(1000).withColumn("v", F.lit("old")))
    before = files(store, "t")
    assert len({part_of(f) for f in before}) == 16
    after = put(store, spark.createDataFrame([(7, "new")], "id long, v string"))
    assert rows(after) == {i: "new" if i == 7 else "old" for i in range(1000)}
    assert len({part_of(f) for f in before - files(store, "t")}) == 1


def test_a_stopped_overwrite_is_finished(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "wh"))
    put(store, spark.range(100).withColumn("v", F.lit("old")))
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path == store.table_path("t"):
            raise InterruptedError
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(InterruptedError):
        put(store, spark.range(50).withColumn("v", F.lit("new")))
    monkeypatch.undo()
    after = put(store, spark.createDataFrame([(200, "last")], "id long, v string"))
    assert rows(after) == {i: "new" if i < 50 else "old" for i in range(100)} | {200: "last"}


def test_a_part_can_lose_all_its_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    put(store, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"))
    gone = spark.createDataFrame([(1,)], "id long")
    after = upsert(store, "t", gone, ["id"], lambda part, _: part.join(gone, "id", "left_anti"))
    assert rows(after) == {2: "b"}


def test_a_new_document_leaves_other_parts_and_ids_alone(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "order_docs")
    newest = raw.orderBy(F.desc("update_ts"), F.desc("object_id")).first()
    key = F.struct("update_ts", "object_id") < F.struct(F.lit(newest.update_ts).cast("timestamp_ntz"), F.lit(newest.object_id))
    store = TableStore(spark, str(tmp_path / "wh"))
    land_documents(store, raw.where(key), "order_docs")
    before, ids = files(store, "stg_orders"), {r.object_id: r.id for r in store.read("stg_orders").collect()}
    assert land_documents(store, raw, "order_docs") == 1
    assert len({part_of(f) for f in before - files(store, "stg_orders")}) == 1
    now = {r.object_id: r.id for r in store.read("stg_orders").collect()}
    assert now.items() >= ids.items() and len(set(now.values())) == len(now)
