"""A paginated REST endpoint read in parallel as a Spark data source.

The endpoint is read in offset pages of ``page_size`` records until the first
empty page. Pages are dealt round-robin to ``stripes`` input partitions, so
stripe ``k`` reads offsets ``k, k + stripes, ...`` (in pages) and stops at its
first empty page; every record lands exactly once. Each record becomes one row
``(fetched_at, body)`` with ``body`` the record's JSON text, the shape of the
courier and delivery record tables.

Pages come from a fetch function named by the ``fetcher`` option as
``module:function``, called as ``fetch(endpoint, params) -> list[dict]`` on
the executors. :func:`http_pages` calls a real endpoint; :func:`recorded_pages`
replays responses saved as JSON files, for offline runs.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "fetched_at timestamp, body string"


def http_pages(endpoint: str, params: dict) -> list[dict]:
    """GET ``<base_url>/<endpoint>?<params>`` with headers from the ``headers`` parameter (a JSON object)."""
    params = dict(params)
    base = params.pop("base_url")
    headers = json.loads(params.pop("headers", "{}"))
    url = f"{base.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
    with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=60) as resp:
        return json.loads(resp.read().decode("utf-8"))


def recorded_pages(endpoint: str, params: dict) -> list[dict]:
    """Page of records from ``<folder>/<endpoint>.json`` (a JSON array), sliced by offset and limit."""
    with open(os.path.join(params["folder"], f"{endpoint}.json"), encoding="utf-8") as f:
        records = json.load(f)
    start, limit = int(params["offset"]), int(params["limit"])
    return records[start:start + limit]


class _Stripe(InputPartition):
    def __init__(self, index: int):
        self.index = index


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.page_size = int(options.get("page_size", "50"))
        self.stripes = int(options.get("stripes", "4"))
        self.fetcher = options["fetcher"]
        self.params = json.loads(options.get("params", "{}"))
        self.fetched_at = dt.datetime.fromisoformat(options["fetched_at"])

    def partitions(self):
        return [_Stripe(k) for k in range(self.stripes)]

    def read(self, partition):
        module, _, func = self.fetcher.partition(":")
        fetch = getattr(importlib.import_module(module), func)
        page_no = partition.index
        while True:
            params = {**self.params, "limit": self.page_size, "offset": page_no * self.page_size}
            page = fetch(self.endpoint, params)
            if not page:
                return
            for record in page:
                yield (self.fetched_at, json.dumps(record, ensure_ascii=False))
            page_no += self.stripes


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api")`` once registered with :func:`register`."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedApiSource)


def read_endpoint(spark: SparkSession, endpoint: str, fetcher: str, fetched_at: dt.datetime,
                  params: dict | None = None, page_size: int = 50, stripes: int = 4) -> DataFrame:
    """All records of ``endpoint`` as ``(fetched_at, body)`` rows (timestamps without zone)."""
    register(spark)
    df = (spark.read.format("paged_api").option("endpoint", endpoint).option("fetcher", fetcher)
          .option("fetched_at", fetched_at.isoformat()).option("params", json.dumps(params or {}))
          .option("page_size", str(page_size)).option("stripes", str(stripes)).load())
    return df.select(df["fetched_at"].cast("timestamp_ntz").alias("fetched_at"), "body")


def read_delivery_window(spark: SparkSession, fetcher: str, fetched_at: dt.datetime, start: dt.datetime,
                         end: dt.datetime, params: dict | None = None, stripes: int = 4) -> DataFrame:
    """Deliveries between ``start`` and ``end`` (the server applies the window), paged like couriers."""
    window = {**(params or {}), "from": start.strftime("%Y-%m-%d %H:%M:%S"), "to": end.strftime("%Y-%m-%d %H:%M:%S")}
    return read_endpoint(spark, "deliveries", fetcher, fetched_at, window, stripes=stripes)
