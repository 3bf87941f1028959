"""Readers: JSON-lines document exports, the paginated API source and the JDBC keyset scan."""

import datetime as dt
import json

from larder.sources.documents import read_document_export
from larder.sources.jdbc import scan_keyset
from larder.sources.rest import read_delivery_window, read_endpoint


def test_document_export_reader(spark, tmp_path):
    # Made-up documents for the test.
    docs = [{"_id": {"$oid": "a1"}, "name": "x", "update_ts": {"$date": "2024-01-02T03:04:05.678Z"}},
            {"_id": {"$oid": "a2"}, "name": "y", "update_ts": {"$date": "2024-01-03T00:00:00.000Z"}}]
    path = tmp_path / "restaurants.jsonl"
    path.write_text("\n".join(json.dumps(d) for d in docs) + "\n{broken\n", encoding="utf-8")
    rows = {r.object_id: r.update_ts for r in read_document_export(spark, str(path)).collect()}
    assert rows == {"a1": dt.datetime(2024, 1, 2, 3, 4, 5, 678000), "a2": dt.datetime(2024, 1, 3), None: None}


def test_paged_api_reads_every_record_once(spark, tmp_path):
    # Made-up courier records standing in for recorded API responses.
    records = [{"_id": f"c{i}", "name": f"courier {i}"} for i in range(137)]
    (tmp_path / "couriers.json").write_text(json.dumps(records), encoding="utf-8")
    (tmp_path / "deliveries.json").write_text(json.dumps([]), encoding="utf-8")
    at = dt.datetime(2024, 5, 1)
    df = read_endpoint(spark, "couriers", "larder.sources.rest:recorded_pages", at, {"folder": str(tmp_path)},
                       page_size=10, stripes=3)
    rows = df.collect()
    assert sorted(json.loads(r.body)["_id"] for r in rows) == sorted(r["_id"] for r in records)
    assert {r.fetched_at for r in rows} == {at}
    empty = read_delivery_window(spark, "larder.sources.rest:recorded_pages", at, dt.datetime(2024, 4, 1), at,
                                 {"folder": str(tmp_path)})
    assert empty.count() == 0


def test_jdbc_keyset_scan(spark):
    url = "jdbc:derby:memory:larder_keyset;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = spark.createDataFrame([(i, f"user{i}") for i in range(1, 101)], "ID int, ORDER_USER_ID string")
    src.write.jdbc(url, "BONUS_USERS", mode="overwrite", properties=props)
    got = scan_keyset(spark, url, "BONUS_USERS", cursor=40, properties=props, num_partitions=4)
    assert sorted(r.ID for r in got.collect()) == list(range(41, 101))
    first = scan_keyset(spark, url, "BONUS_USERS", cursor=40, limit=1, properties=props)
    assert [r.ID for r in first.collect()] == [41]
    assert scan_keyset(spark, url, "BONUS_USERS", cursor=100, properties=props).count() == 0
