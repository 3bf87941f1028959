"""Column functions: canonical JSON, exact money, timestamps and tier pay."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions.json_text import canonical_json
from larder.functions.money import to_money
from larder.functions.time import parse_api_ts, parse_doc_date, to_second


def one(spark, col, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("x")).first()["x"]


def test_canonical_json_unwraps_sorts_and_keeps_text(spark):
    doc = ('{"z": 1, "_id": {"$oid": "abc123"}, "n": null, "name": "Пельмени", '
           '"ts": {"$date": "2024-06-01T05:54:41.820Z"}, "items": [{"b": 2, "a": {"$oid": "f0"}}]}')
    got = one(spark, canonical_json("s"), doc)
    assert json.loads(got) == {"_id": "abc123", "items": [{"a": "f0", "b": 2}], "n": None, "name": "Пельмени",
                               "ts": "2024-06-01 05:54:41", "z": 1}
    assert "Пельмени" in got
    assert list(json.loads(got)) == sorted(json.loads(got))


def test_canonical_json_ignores_key_order_and_rejects_broken_text(spark):
    a = one(spark, canonical_json("s"), '{"b": 100.0, "a": [1, 2]}')
    b = one(spark, canonical_json("s"), '{"a": [1, 2], "b": 100.0}')
    assert a == b
    # A deliberately truncated document, made up for the test.
    assert one(spark, canonical_json("s"), '{"a": [1, 2') is None


def test_money_rounds_half_away_from_zero_from_the_text(spark):
    cases = {"2.675": Decimal("2.68"), "-2.675": Decimal("-2.68"), "12.525000000000002": Decimal("12.53"),
             "450": Decimal("450.00"), "0.004999999999999999": Decimal("0.00"), "abc": None}
    for text, want in cases.items():
        assert one(spark, to_money(F.col("s")), text) == want, text


def test_timestamps(spark):
    assert one(spark, parse_doc_date(F.col("s")), "2024-06-01T05:54:41.820Z") == dt.datetime(2024, 6, 1, 5, 54, 41,
                                                                                          820000)
    assert one(spark, parse_api_ts(F.col("s")), "2024-06-01 05:54:41.123456") == dt.datetime(2024, 6, 1, 5, 54, 41,
                                                                                          123456)
    assert one(spark, parse_api_ts(F.col("s")), "2024-06-01T05:54:41") is None
    assert one(spark, to_second(parse_api_ts(F.col("s"))), "2024-06-01 05:54:41.9") == dt.datetime(2024, 6, 1, 5, 54,
                                                                                                41)


# Tier boundaries: (rate, sum, original rule, floor-inclusive rule).
TIER_CASES = [
    ("3", "1999", "100.00", "100.00"),
    ("3", "2000", "150.00", "100.00"),
    ("3", "2001", "100.05", "100.05"),
    ("4", "2142", "150.00", "150.00"),
    ("4", "2143", "150.01", "150.01"),
    ("4.5", "2187.5", "200.00", "175.00"),
    ("4.5", "2188", "175.04", "175.04"),
    ("4.9", "2000", "200.00", "200.00"),
    ("3", None, "200.00", "100.00"),
    (None, "5000", "200.00", "500.00"),
]


def test_cutting_to_the_second_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # 02:30 does not exist in Berlin on this day
        row = spark.sql("select timestamp_ntz'2025-03-30 02:30:15.987654' as ts").select(
            to_second("ts").cast("string").alias("cut")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.cut == "2025-03-30 02:30:15"
