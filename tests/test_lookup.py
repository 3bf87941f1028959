"""Keys that a large share of the rows have are split over several tasks, also when no lookup is broadcast."""

import pytest
from pyspark.sql import functions as F

from larder.plans import dimensions, facts

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
}


@pytest.fixture
def large_tables(spark):
    """Settings under which the small test tables behave like tables too large to broadcast."""
    for name, value in SPLIT_EARLY.items():
        spark.conf.set(name, value)
    yield
    for name in SPLIT_EARLY:
        spark.conf.unset(name)


def collected(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def events(spark, count=4_000):
    """Made-up bonus transactions of one line each; half of them sell the same product."""
    number = F.col("id").cast("string")
    product = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("p"), number))
    line = F.struct(product.alias("product_id"), F.lit("soup").alias("product_name"), F.lit(2).alias("price"),
                    F.lit(1).alias("quantity"), F.lit(2).alias("product_cost"), F.lit(0).alias("bonus_payment"),
                    F.lit(0).alias("bonus_grant"))
    value = F.to_json(F.struct(F.lit(1).alias("user_id"), F.concat(F.lit("o"), number).alias("order_id"),
                               F.lit("2025-01-01 10:00:00").alias("order_date"), F.array(line).alias("product_payments")))
    return spark.range(0, count, 1, 8).select("id", F.lit("2025-01-01").cast("timestamp_ntz").alias("event_ts"),
                                              F.lit("bonus_transaction").alias("event_type"), value.alias("event_value"))


def test_a_popular_product_is_split(spark, large_tables):
    outbox = events(spark)
    products = spark.range(4_000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_key")).union(
        spark.createDataFrame([("hot",)], "product_key string"))
    orders = spark.range(4_000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_key"), F.lit("CLOSED").alias("order_status"),
        F.lit("r").alias("restaurant_key"), F.lit("2025-01-01").cast("timestamp_ntz").alias("order_ts"))
    rows, plan = collected(facts.build_sales_with_orders(outbox, orders, products))
    assert len(rows) == 4_000 and "skew=true" in plan
    resolved, _ = facts.resolve_events(outbox, orders, products.where("product_key != 'hot'"))
    rows, plan = collected(resolved)
    assert sum(r.reason == "unknown_product" for r in rows) == 2_000 and "skew=true" in plan


def test_a_busy_restaurant_and_user_are_split(spark, large_tables):
    final = spark.range(0, 8_000, 1, 8).select(
        F.col("id").cast("string").alias("order_key"), F.lit("CLOSED").alias("final_status"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("order_ts"),
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("user_key"),
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("restaurant_key"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("first_ingested_at"))
    users = final.select(F.col("user_key").alias("user_id")).distinct()
    restaurants = final.select(F.col("restaurant_key").alias("restaurant_id")).distinct()
    rows, plan = collected(dimensions.resolve_orders(final, users, restaurants, None))
    assert len(rows) == 8_000 and all(r.resolved for r in rows)
    assert plan.count("SortMergeJoin(skew=true)") == 2
