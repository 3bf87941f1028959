"""Reports that bring several systems together: reconciliation, retention, baskets and earned ranks.

- ``reconcile_orders``: orders whose records in the order system, the bonus
  system and the courier service are missing or disagree on money.
- ``user_retention``: monthly cohorts of new customers, how many of them order
  again in each later month and what they spend.
- ``products_bought_together``: which products are ordered together at each
  restaurant, and how much more often than by chance.
- ``assign_bonus_ranks``: the rank that each bonus user's payments have earned,
  next to the one the bonus system last reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.money import round_money
from larder.operators.dedup import latest_per_key
from larder.plans.decode import (FINAL_ORDERS_SQL, PAYMENT_LINES_SQL, decode_user_rank_events, final_orders_of,
                                 payment_lines_of, staged_deliveries, staged_orders)
from larder.plans.marts import settlement_inputs
from larder.plans.staging import stage_by_id
from larder.session import stored
from larder.sources.tables import read_table


def current_payment_lines(outbox: DataFrame) -> DataFrame:
    """The last payment line of each order and product; lines without either key all stay."""
    lines = payment_lines_of(outbox).select("event_id", "position", "order_key", "product_key", "user_id",
                                            "total_sum", "bonus_payment")
    unkeyed = F.when(F.col("order_key").isNull() | F.col("product_key").isNull(), F.struct("event_id", "position"))
    return latest_per_key(lines.withColumn("unkeyed", unkeyed), ["order_key", "product_key", "unkeyed"],
                          ["event_id", "position"]).drop("unkeyed")


# --- reconciliation --------------------------------------------------------------

def build_order_issues(orders: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order known to any system whose records are missing or disagree.

    Each side is reduced to one row per order before the joins. The courier
    service reports whole units, so its sum may be less than 1.00 off.
    """
    o = orders.select("order_key", F.col("final_status").alias("order_status"), F.col("cost").alias("order_cost"),
                      F.col("bonus_payment").alias("order_bonus"), F.lit(True).alias("staged"))
    s = lines.groupBy("order_key").agg(F.sum("total_sum").cast("decimal(14,2)").alias("sales_total"),
                                       F.sum("bonus_payment").cast("decimal(14,2)").alias("sales_bonus"),
                                       F.lit(True).alias("sold"))
    d = deliveries.select(F.col("order_id").alias("order_key"), round_money(F.col("order_sum")).alias("delivery_sum"),
                          F.lit(True).alias("delivered"))
    sides = [side.where(F.col("order_key").isNotNull()) for side in (o, s, d)]
    x = sides[0].join(sides[1], "order_key", "full").join(sides[2], "order_key", "full")
    staged, sold, delivered = (F.col(c).isNotNull() for c in ("staged", "sold", "delivered"))
    closed = F.col("order_status").eqNullSafe("CLOSED")
    issues = F.array_compact(F.array(
        F.when(~staged, "unknown_order"),
        F.when(closed & ~sold, "no_sales"),
        F.when(closed & ~delivered, "no_delivery"),
        F.when(staged & ~closed & sold, "sales_not_closed"),
        F.when(staged & ~closed & delivered, "delivery_not_closed"),
        F.when(F.col("order_cost") != F.col("sales_total"), "total_differs"),
        F.when(F.col("order_bonus") != F.col("sales_bonus"), "bonus_differs"),
        F.when(F.abs(F.col("delivery_sum") - F.col("order_cost")) >= 1, "delivery_sum_differs")))
    return x.withColumn("issues", issues).where(F.size("issues") > 0).select(
        "order_key", "order_status", "order_cost", "sales_total", "delivery_sum", "order_bonus", "sales_bonus", "issues")


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose records in the three systems are missing or disagree on money."""
    return build_order_issues(staged_orders(read_table(spark, data_dir, "order_docs")),
                              current_payment_lines(read_table(spark, data_dir, "outbox")),
                              staged_deliveries(read_table(spark, data_dir, "delivery_records")))


# --- retention -------------------------------------------------------------------

def build_user_retention(final_orders: DataFrame) -> DataFrame:
    """Per cohort of users by month of first closed order, and month since: active users, orders and revenue.

    Orders are added up per user and month first, so the window that finds a
    user's first month holds one row per month, however busy the user is.
    """
    closed = final_orders.where((F.col("final_status") == "CLOSED") & F.col("user_key").isNotNull()
                                & F.col("order_ts").isNotNull())
    monthly = closed.groupBy("user_key", F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cost").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("user_key"))
    # One row per pair of months from here on.
    cells = stored(monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")),
        "cohorts")
    months = F.sequence("cohort_month", cells.select(F.max("month")).scalar(), F.expr("interval 1 month"))
    grid = cells.where("month = cohort_month").select(
        "cohort_month", F.col("active_users").alias("cohort_users"), F.explode(months).alias("month"))
    active = F.coalesce("active_users", F.lit(0))
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_users",
        active.alias("active_users"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        (active / F.col("cohort_users")).alias("retention"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new customers of each month order again later, and what they spend."""
    return build_user_retention(final_orders_of(read_table(spark, data_dir, "order_docs")))


# --- baskets ---------------------------------------------------------------------

def build_product_pairs(sales: DataFrame) -> DataFrame:
    """Pairs of products in one order, per restaurant, with their lift over chance.

    Single products and pairs are counted in one pass over the orders: a row
    without ``product_b`` counts ``product_a`` alone. Later joins only see one
    row per restaurant and pair.
    """
    baskets = sales.groupBy("restaurant_key", "order_key").agg(F.sort_array(F.collect_set("product_key")).alias("items"))
    first = baskets.select("restaurant_key", "items", F.posexplode("items").alias("at", "product_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    both = first.select("restaurant_key", "at", "product_a",
                        F.explode(F.concat(F.array(F.lit(None).cast("string")), later)).alias("product_b"))
    counts = stored(both.groupBy("restaurant_key", "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("at") == 0).alias("as_first")), "product-pairs")
    single = counts.where("product_b IS NULL")
    # Every order has exactly one first product.
    totals = single.groupBy("restaurant_key").agg(F.sum("as_first").alias("n"))
    a = single.select("restaurant_key", "product_a", F.col("orders").alias("orders_a"))
    b = single.select("restaurant_key", F.col("product_a").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = counts.where("product_b IS NOT NULL").select("restaurant_key", "product_a", "product_b",
                                                         F.col("orders").alias("orders_together"))
    x = pairs.join(a, ["restaurant_key", "product_a"]).join(b, ["restaurant_key", "product_b"]).join(totals, "restaurant_key")
    lift = F.col("orders_together") * F.col("n") / (F.col("orders_a") * F.col("orders_b"))
    return x.select("restaurant_key", "product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers order together at each restaurant, as a basis for recommendations."""
    sales, *_ = settlement_inputs(spark, data_dir)
    return build_product_pairs(sales.where(F.col("order_status") == "CLOSED"))


# --- earned ranks ----------------------------------------------------------------

def build_earned_ranks(bonus_users: DataFrame, ranks: DataFrame, lines: DataFrame, rank_events: DataFrame) -> DataFrame:
    """Per bonus user, the highest rank whose threshold the payments reach, compared with the last reported rank.

    The rank table holds a handful of rows and does not grow; it is looked up
    as one sorted array instead of a range join.
    """
    amount = F.coalesce("total_sum", F.lit(0)) - F.coalesce("bonus_payment", F.lit(0))
    paid = lines.groupBy("user_id").agg(F.sum(amount).alias("paid"))
    reported = rank_events.groupBy("user_id").agg(F.max(F.struct("event_id", "rank_id")).alias("event"))
    terms = ranks.select(F.collect_list(F.struct(F.col("min_payment_threshold").alias("threshold"), "id"))).scalar()
    x = (bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
         .join(paid, "user_id", "left").join(reported, "user_id", "left")
         .select("user_id", "order_user_id", F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid_sum"),
                 F.col("event.rank_id").alias("reported_rank_id"), terms.alias("terms")))
    x = x.withColumn("earned", F.array_max(F.filter("terms", lambda t: t["threshold"] <= F.col("paid_sum"))))
    x = x.withColumn("reported", F.get(F.filter("terms", lambda t: t["id"] == F.col("reported_rank_id")), F.lit(0)))
    now, before = F.col("earned.threshold"), F.col("reported.threshold")
    change = (F.when(F.col("earned").isNull(), None).when(F.col("reported").isNull(), "new")
              .when(now > before, "up").when(now < before, "down").when(now == before, "same"))
    return x.select("user_id", "order_user_id", "paid_sum", F.col("earned.id").alias("earned_rank_id"),
                    "reported_rank_id", change.alias("change"))


def assign_bonus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank each bonus user has earned, and how it compares with the reported one."""
    return build_earned_ranks(stage_by_id(read_table(spark, data_dir, "bonus_users")),
                              stage_by_id(read_table(spark, data_dir, "ranks")),
                              current_payment_lines(read_table(spark, data_dir, "outbox")),
                              decode_user_rank_events(spark, data_dir))


# --- reference SQL (DuckDB over the raw tables registered as views) -------------------

_CURRENT_LINES = f"""lines AS (
    SELECT * FROM ({PAYMENT_LINES_SQL})
    QUALIFY order_key IS NULL OR product_key IS NULL
         OR row_number() OVER (PARTITION BY order_key, product_key ORDER BY event_id DESC, position DESC) = 1
)"""

# Orders on which the three systems disagree.
RECONCILE_ORDERS_SQL = f"""
WITH {_CURRENT_LINES}, o AS (
    SELECT object_id AS order_key, json_extract_string(doc, '$.final_status') AS status,
           CAST(round(TRY_CAST(json_extract_string(doc, '$.cost') AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS cost,
           CAST(round(TRY_CAST(json_extract_string(doc, '$.bonus_payment') AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS bonus
    FROM order_docs WHERE json_valid(doc)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, ingested_at DESC, doc DESC) = 1
), s AS (
    SELECT order_key, CAST(sum(total_sum) AS DECIMAL(14,2)) AS total, CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS bonus
    FROM lines WHERE order_key IS NOT NULL GROUP BY order_key
), d AS (
    SELECT json_extract_string(body, '$.order_id') AS order_key,
           CAST(round(TRY_CAST(json_extract_string(body, '$.sum') AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS total
    FROM delivery_records WHERE json_valid(body) AND json_extract_string(body, '$.order_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(body, '$.order_id') ORDER BY fetched_at DESC, body DESC) = 1
), keys AS (SELECT order_key FROM o UNION SELECT order_key FROM s UNION SELECT order_key FROM d)
SELECT k.order_key, o.status, o.cost, s.total, d.total, o.bonus, s.bonus, list_filter([
    CASE WHEN o.order_key IS NULL THEN 'unknown_order' END,
    CASE WHEN o.status = 'CLOSED' AND s.order_key IS NULL THEN 'no_sales' END,
    CASE WHEN o.status = 'CLOSED' AND d.order_key IS NULL THEN 'no_delivery' END,
    CASE WHEN o.order_key IS NOT NULL AND o.status IS DISTINCT FROM 'CLOSED' AND s.order_key IS NOT NULL THEN 'sales_not_closed' END,
    CASE WHEN o.order_key IS NOT NULL AND o.status IS DISTINCT FROM 'CLOSED' AND d.order_key IS NOT NULL THEN 'delivery_not_closed' END,
    CASE WHEN o.cost <> s.total THEN 'total_differs' END,
    CASE WHEN o.bonus <> s.bonus THEN 'bonus_differs' END,
    CASE WHEN abs(d.total - o.cost) >= 1 THEN 'delivery_sum_differs' END], lambda x: x IS NOT NULL) AS issues
FROM keys k LEFT JOIN o USING (order_key) LEFT JOIN s USING (order_key) LEFT JOIN d USING (order_key)
WHERE k.order_key IS NOT NULL AND len(issues) > 0
"""

# Monthly cohorts of new customers in every later month.
USER_RETENTION_SQL = f"""
WITH o AS (
    SELECT user_key, cost, CAST(date_trunc('month', order_ts) AS DATE) AS month,
           min(CAST(date_trunc('month', order_ts) AS DATE)) OVER (PARTITION BY user_key) AS cohort
    FROM ({FINAL_ORDERS_SQL}) WHERE final_status = 'CLOSED' AND user_key IS NOT NULL AND order_ts IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_key) AS size FROM o GROUP BY cohort
), grid AS (
    SELECT s.cohort, s.size, m.month FROM sizes s
    JOIN (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o) m
      ON m.month >= s.cohort
)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER), g.size, count(DISTINCT o.user_key),
       count(o.user_key), CAST(coalesce(sum(o.cost), 0) AS DECIMAL(18,2)), count(DISTINCT o.user_key) / g.size
FROM grid g LEFT JOIN o ON o.cohort = g.cohort AND o.month = g.month GROUP BY g.cohort, g.month, g.size
"""

# The rank each bonus user's payments have earned.
ASSIGN_BONUS_RANKS_SQL = f"""
WITH {_CURRENT_LINES}, paid AS (
    SELECT user_id, sum(coalesce(total_sum, 0) - coalesce(bonus_payment, 0)) AS paid FROM lines GROUP BY user_id
), reported AS (
    SELECT TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id,
           TRY_CAST(json_extract_string(event_value, '$.rank_id') AS BIGINT) AS rank_id
    FROM outbox WHERE event_type = 'user_rank' AND json_valid(event_value)
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(event_value, '$.user_id') ORDER BY id DESC) = 1
), u AS (
    SELECT b.id, b.order_user_id, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid, r.rank_id
    FROM bonus_users b LEFT JOIN paid p ON p.user_id = b.id LEFT JOIN reported r ON r.user_id = b.id
)
SELECT u.id, u.order_user_id, u.paid, e.id, u.rank_id,
       CASE WHEN e.id IS NULL THEN NULL WHEN r.id IS NULL THEN 'new'
            WHEN e.min_payment_threshold > r.min_payment_threshold THEN 'up'
            WHEN e.min_payment_threshold < r.min_payment_threshold THEN 'down' ELSE 'same' END
FROM u LEFT JOIN ranks e ON e.min_payment_threshold <= u.paid LEFT JOIN ranks r ON r.id = u.rank_id
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY e.min_payment_threshold DESC NULLS LAST, e.id DESC) = 1
"""
