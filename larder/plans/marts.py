"""Marts: daily restaurant settlement and monthly courier ledger, plus courier pay per delivery.

Money is summed exactly as decimal; each output column is rounded once, half
away from zero, from unrounded inputs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import round_money
from larder.functions.pay import pay_corrected, pay_reference
from larder.operators.quality import ConstraintViolation
from larder.plans.decode import staged_deliveries
from larder.plans.dimensions import build_dim_restaurants_history, build_dim_couriers, build_dim_timestamps
from larder.plans.facts import (build_fact_deliveries, build_fact_deliveries_corrected, build_fact_product_sales,
                                build_sales_with_orders, delivery_inputs, sales_inputs)
from larder.functions.time import to_second
from larder.sources.tables import read_table

SINCE = dt.date(2022, 1, 1)
DEFAULT_AS_OF = dt.datetime(2025, 7, 1)
FEE_SHARE = Decimal("0.25")
BONUS_CAP_SHARE = Decimal("0.75")
COURIER_SHARE = Decimal("0.95")

#: How many tasks the orders of one restaurant are dealt to when they are matched with its versions.
RESTAURANT_PARTS = 32

SETTLEMENT_COLUMNS = ["restaurant_key", "restaurant_name", "settlement_date", "orders_count", "orders_total_sum",
                      "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
                      "restaurant_reward_sum"]
LEDGER_COLUMNS = ["courier_key", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                  "courier_reward_sum"]


# --- settlement ------------------------------------------------------------------

def closed_order_sales(sales: DataFrame, orders: DataFrame | None, times: DataFrame | None,
                       since=SINCE) -> DataFrame:
    """Per CLOSED order dated after ``since``: restaurant, date and unrounded sums of its sales rows.

    When ``sales`` already carries its order's status, restaurant and time
    (see ``build_sales_with_orders``), no dimension is joined. Otherwise sales
    are summed per order before joining the order and time tables, so the
    joins move one row per order instead of one per line.
    """
    sums = [F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("bonus_paid"),
            F.sum("bonus_grant").alias("bonus_granted")]
    if times is None:
        closed = sales.where(F.col("order_status") == "CLOSED").withColumn("ts", to_second("order_ts"))
        closed = closed.withColumn("settlement_date", F.to_date("ts"))
        if since is not None:
            closed = closed.where(F.col("settlement_date") > F.lit(since).cast("date"))
        return closed.groupBy("order_key", "restaurant_key", "settlement_date", "ts").agg(*sums)
    per_order = sales.groupBy("order_key").agg(*sums)
    o = orders.where(F.col("order_status") == "CLOSED").select("order_key", "restaurant_key")
    t = times.select("order_key", F.col("date").alias("settlement_date"), "ts")
    t = t.where(F.col("settlement_date") > F.lit(since).cast("date")) if since is not None else t
    return per_order.join(o, "order_key").join(t, "order_key")


def settlement_amounts(grouped: DataFrame) -> list[Column]:
    total, paid = F.col("total"), F.col("bonus_paid")
    fee = total * F.lit(FEE_SHARE)
    return [F.col("orders_count").cast("int").alias("orders_count"),
            round_money(total).alias("orders_total_sum"), round_money(paid).alias("orders_bonus_payment_sum"),
            round_money(F.col("bonus_granted")).alias("orders_bonus_granted_sum"),
            round_money(fee).alias("order_processing_fee"),
            round_money(total - fee - paid).alias("restaurant_reward_sum")]


def settlement_sums(per_order: DataFrame, keys: list[str]) -> DataFrame:
    """Unrounded per-group totals: distinct orders (one row per order) and the three sums."""
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("total").alias("total"),
        F.sum("bonus_paid").alias("bonus_paid"), F.sum("bonus_granted").alias("bonus_granted"))


def build_settlement(sales: DataFrame, orders: DataFrame, times: DataFrame, restaurants: DataFrame,
                     since=SINCE) -> DataFrame:
    """Daily settlement per restaurant over CLOSED orders dated after ``since``."""
    per_order = closed_order_sales(sales, orders, times, since)
    sums = settlement_sums(per_order, ["restaurant_key", "settlement_date"])
    g = sums.join(restaurant_names(restaurants), "restaurant_key")
    return g.select("restaurant_key", "restaurant_name", "settlement_date", *settlement_amounts(g))


def restaurant_names(restaurants: DataFrame) -> DataFrame:
    """One name per restaurant key (the row with the smallest id when ids exist)."""
    if "id" in restaurants.columns:
        return restaurants.groupBy(F.col("restaurant_id").alias("restaurant_key")).agg(
            F.min_by("restaurant_name", "id").alias("restaurant_name"))
    return restaurants.select(F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")


def build_settlement_by_version(sales: DataFrame, orders: DataFrame, times: DataFrame,
                                history: DataFrame) -> DataFrame:
    """Daily settlement per restaurant version valid at the order's second.

    The version lookup is an equi-join on the restaurant with a range
    condition. Each restaurant has few versions, so they are repeated for
    every part of its orders; a busy restaurant's orders then meet in
    ``RESTAURANT_PARTS`` tasks and are added up there first.
    """
    per_order = closed_order_sales(sales, orders, times, SINCE).withColumn(
        "part", F.pmod(F.xxhash64("order_key"), F.lit(RESTAURANT_PARTS)).cast("int"))
    h = history.select(F.col("restaurant_id").alias("h_key"), "active_from", "active_to", "restaurant_name",
                       F.explode(F.sequence(F.lit(0), F.lit(RESTAURANT_PARTS - 1))).alias("h_part"))
    cond = ((F.col("restaurant_key") == F.col("h_key")) & (F.col("part") == F.col("h_part"))
            & (F.col("active_from") <= F.col("ts"))
            & (F.col("ts") < F.col("active_to")))
    credited = per_order.join(h, cond)
    sums = settlement_sums(credited, ["restaurant_key", "active_from", "restaurant_name", "settlement_date"])
    return sums.select("restaurant_key", "restaurant_name", "settlement_date", *settlement_amounts(sums),
                       "active_from")


def build_bonus_cap_breaches(sales: DataFrame, orders: DataFrame, times: DataFrame) -> DataFrame:
    """Restaurant-days whose bonus payments exceed 75% of the day's total (compared unrounded)."""
    sums = settlement_sums(closed_order_sales(sales, orders, times, SINCE), ["restaurant_key", "settlement_date"])
    total, paid = F.col("total"), F.col("bonus_paid")
    return sums.where(paid > total * F.lit(BONUS_CAP_SHARE)).select(
        "restaurant_key", "settlement_date", round_money(total).alias("orders_total_sum"),
        round_money(paid).alias("orders_bonus_payment_sum"),
        round_money(total - total * F.lit(FEE_SHARE) - paid).alias("restaurant_reward_sum"))


def settlement_inputs(spark: SparkSession, data_dir: str, with_ids: bool = False):
    """Sales, orders, time rows, restaurants and users for the settlement jobs.

    Without ids the sales rows carry their order attributes and ``times`` is
    None (the analytics path); with ids the star-schema tables are returned.
    """
    outbox, orders, products, users, rests, times = sales_inputs(spark, data_dir, True, with_ids)
    if with_ids:
        sales, _ = build_fact_product_sales(outbox, orders, products, hold_unresolved=True)
    else:
        sales = build_sales_with_orders(outbox, orders, products)
    return sales, orders, times, rests, users


def settlement_rules(strict: bool) -> dict[str, Column]:
    """Conditions that must not hold for a settlement row; a negative reward is one only when ``strict``."""
    columns = SETTLEMENT_COLUMNS[3:] if strict else SETTLEMENT_COLUMNS[3:-1]
    return {f"negative {column}": F.col(column) < 0 for column in columns}


def mart_restaurant_settlement(spark: SparkSession, data_dir: str, since=SINCE, strict: bool = False) -> DataFrame:
    """Daily restaurant settlement over closed orders. With ``strict`` a negative amount raises an error."""
    sales, orders, times, rests, _ = settlement_inputs(spark, data_dir)
    mart = build_settlement(sales, orders, times, rests, since)
    if strict and not mart.where(reduce(or_, settlement_rules(strict=True).values())).isEmpty():
        raise ConstraintViolation("the settlement has negative amounts")
    return mart


def mart_restaurant_settlement_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settlement credited to the restaurant version valid at order time."""
    sales, orders, times, _, _ = settlement_inputs(spark, data_dir)
    history = build_dim_restaurants_history(read_table(spark, data_dir, "restaurant_docs"), with_ids=False)
    return build_settlement_by_version(sales, orders, times, history)


def check_settlement_bonus_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant-days that would give a negative reward and must fail the settlement load."""
    sales, orders, times, _, _ = settlement_inputs(spark, data_dir)
    return build_bonus_cap_breaches(sales, orders, times)


def build_sales_wide(sales: DataFrame, orders: DataFrame, times: DataFrame, restaurants: DataFrame,
                     users: DataFrame) -> DataFrame:
    """Sales rows with their order, time row, restaurant and user attributes."""
    o = orders.select("order_key", "order_status", "restaurant_key", "user_key", "user_sid")
    t = times.select("order_key", F.col("ts").alias("order_ts"), F.col("date").alias("settlement_date"))
    u = users.select(F.col("id").alias("user_sid"), "user_login")
    w = (sales.join(o, "order_key").join(t, "order_key").join(restaurant_names(restaurants), "restaurant_key")
         .join(u, "user_sid"))
    return w.select("order_key", "product_key", "order_status", "order_ts", "settlement_date", "restaurant_key",
                    "restaurant_name", "user_key", "user_login", "count", "price", "total_sum", "bonus_payment",
                    "bonus_grant")


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact denormalised with order, time, restaurant and user attributes."""
    sales, orders, times, rests, users = settlement_inputs(spark, data_dir, with_ids=True)
    return build_sales_wide(sales, orders, times, rests, users)


# --- courier pay and ledger --------------------------------------------------------

def with_pay(deliveries: DataFrame) -> DataFrame:
    """Add unrounded ``pay_ref`` and ``pay_fix`` from each delivery's own rating and order sum."""
    rate = F.col("rate_exact")
    return (deliveries.withColumn("pay_ref", pay_reference(rate, F.col("order_sum")))
            .withColumn("pay_fix", pay_corrected(rate, F.col("order_sum"))))


def courier_delivery_pay_of(deliveries: DataFrame) -> DataFrame:
    paid = with_pay(deliveries.where(F.col("order_id").isNotNull()))
    return paid.select("order_id", "delivery_id", "rate", "order_sum",
                       round_money(F.col("pay_ref")).alias("pay_reference"),
                       round_money(F.col("pay_fix")).alias("pay_corrected"))


def courier_delivery_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier pay of every staged delivery under the original and the floor-inclusive tiers."""
    return courier_delivery_pay_of(staged_deliveries(read_table(spark, data_dir, "delivery_records")))


def _ledger(facts: DataFrame, couriers: DataFrame, keys: list[str], year: Column, month: Column,
            pay_col: str, tips_inside_commission: bool) -> DataFrame:
    if "id" in couriers.columns:
        names = couriers.groupBy("courier_key").agg(F.min_by("courier_name", "id").alias("courier_name"))
    else:
        names = couriers.select("courier_key", "courier_name")
    g = facts.groupBy(*keys).agg(
        year.alias("settlement_year"), month.alias("settlement_month"),
        F.count(F.lit(1)).cast("int").alias("orders_count"), F.sum("order_sum").alias("total"),
        F.avg("rate_exact").alias("rate_mean"), F.sum(pay_col).alias("pay"),
        F.coalesce(F.sum("tip_sum"), F.lit(Decimal(0))).alias("tips"))
    total, pay, tips = F.col("total"), F.col("pay"), F.col("tips")
    reward = (pay + tips) * F.lit(COURIER_SHARE) if tips_inside_commission else pay + tips * F.lit(COURIER_SHARE)
    out = g.join(names, "courier_key")
    return out.select("courier_key", "courier_name", F.col("settlement_year").cast("int"),
                      F.col("settlement_month").cast("int"), "orders_count", round_money(total).alias("orders_total_sum"),
                      round_money(F.col("rate_mean")).alias("rate_avg"),
                      round_money(total * F.lit(FEE_SHARE)).alias("order_processing_fee"),
                      round_money(pay).alias("courier_order_sum"), round_money(tips).alias("courier_tips_sum"),
                      round_money(reward).alias("courier_reward_sum"))


def build_ledger_reference(facts: DataFrame, couriers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Original ledger: deliveries whose time row's month is last month's, in any year, per courier."""
    last_month = F.month(F.add_months(F.lit(as_of).cast("timestamp_ntz").cast("date"), -1))
    f = with_pay(facts.where(F.col("month") == last_month))
    return _ledger(f, couriers, ["courier_key"], F.max("year"), F.max("month"), "pay_ref", True)


def build_ledger_corrected(facts: DataFrame, couriers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Corrected ledger for the calendar month before ``as_of``."""
    prev = F.add_months(F.lit(as_of).cast("timestamp_ntz").cast("date"), -1)
    ts = F.col("delivery_ts")
    f = with_pay(facts.where((F.year(ts) == F.year(prev)) & (F.month(ts) == F.month(prev))))
    return _ledger(f, couriers, ["courier_key"], F.max(F.year(ts)), F.max(F.month(ts)), "pay_fix", False)


def build_ledger_backfill(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Corrected ledger for every courier and calendar month with deliveries."""
    f = with_pay(facts.withColumn("_y", F.year("delivery_ts")).withColumn("_m", F.month("delivery_ts")))
    return _ledger(f, couriers, ["courier_key", "_y", "_m"], F.max("_y"), F.max("_m"), "pay_fix", False)


def mart_courier_ledger(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly courier ledger as the original mart computes it."""
    deliveries, couriers, final = delivery_inputs(spark, data_dir)
    facts = build_fact_deliveries(deliveries, build_dim_timestamps(final, with_ids=False), couriers)
    return build_ledger_reference(facts, couriers, as_of).select(*LEDGER_COLUMNS)


def mart_courier_ledger_corrected(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly courier ledger with floor-inclusive tiers and commission on tips only."""
    deliveries, couriers, _ = delivery_inputs(spark, data_dir)
    facts = build_fact_deliveries_corrected(deliveries)
    return build_ledger_corrected(facts, couriers, as_of).select(*LEDGER_COLUMNS)


def courier_ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected courier ledger for every month with deliveries."""
    deliveries, couriers, _ = delivery_inputs(spark, data_dir)
    facts = build_fact_deliveries_corrected(deliveries)
    return build_ledger_backfill(facts, couriers).select(*LEDGER_COLUMNS)


# --- reference SQL (DuckDB over the raw tables registered as views) -------------------

_STAGED_DELIVERIES_SQL = """
    staged AS (
        SELECT order_id, body FROM (
            SELECT json_extract_string(body, '$.order_id') AS order_id, body,
                   row_number() OVER (PARTITION BY json_extract_string(body, '$.order_id')
                                      ORDER BY fetched_at DESC, body DESC) AS rn
            FROM delivery_records
            WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.order_id') IS NOT NULL
        ) WHERE rn = 1
    ), typed AS (
        SELECT order_id, json_extract_string(body, '$.delivery_id') AS delivery_id,
               json_extract_string(body, '$.courier_id') AS courier_key,
               TRY_CAST(json_extract_string(body, '$.rate') AS DECIMAL(20,10)) AS rate_exact,
               TRY_CAST(json_extract_string(body, '$.rate') AS DOUBLE) AS rate,
               CAST(round(TRY_CAST(json_extract_string(body, '$.sum') AS DECIMAL(38,18)), 6) AS DECIMAL(14,6)) AS order_sum,
               CAST(round(TRY_CAST(json_extract_string(body, '$.tip_sum') AS DECIMAL(38,18)), 6) AS DECIMAL(14,6)) AS tip_sum,
               json_extract_string(body, '$.delivery_ts') AS delivery_ts_text
        FROM staged
    ), paid AS (
        SELECT *,
               CASE WHEN rate_exact < 4 THEN greatest(coalesce(order_sum * 0.05, 100), 100)
                    WHEN rate_exact < 4.5 THEN greatest(coalesce(order_sum * 0.07, 150), 150)
                    WHEN rate_exact < 4.9 THEN greatest(coalesce(order_sum * 0.08, 175), 175)
                    ELSE greatest(coalesce(order_sum * 0.10, 200), 200) END AS pay_fix
        FROM typed
    )"""

# Courier pay of every staged delivery under the floor-inclusive tiers.
COURIER_CORRECTED_PAY_SQL = "WITH" + _STAGED_DELIVERIES_SQL + """
SELECT order_id, delivery_id, rate, order_sum,
       CAST(round(pay_fix, 2) AS DECIMAL(14,2)) AS pay_corrected
FROM paid
"""

# Corrected ledger for June 2025 (the month before 2025-07-01).
COURIER_LEDGER_CORRECTED_SQL = "WITH" + _STAGED_DELIVERIES_SQL + """, couriers AS (
        SELECT courier_key, courier_name FROM (
            SELECT json_extract_string(body, '$._id') AS courier_key, json_extract_string(body, '$.name') AS courier_name,
                   row_number() OVER (PARTITION BY json_extract_string(body, '$._id') ORDER BY fetched_at, body) AS rn
            FROM courier_records
            WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$._id') IS NOT NULL
              AND json_extract_string(body, '$.name') IS NOT NULL
        ) WHERE rn = 1
    ), facts AS (
        SELECT p.*, CAST(p.delivery_ts_text AS TIMESTAMP) AS delivery_ts
        FROM paid p
        WHERE regexp_matches(p.delivery_ts_text, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$')
          AND p.rate_exact IS NOT NULL AND p.order_sum IS NOT NULL
    )
SELECT f.courier_key, c.courier_name, 2025 AS settlement_year, 6 AS settlement_month,
       CAST(count(*) AS INTEGER) AS orders_count,
       CAST(round(sum(order_sum), 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(round(avg(rate_exact), 2) AS DECIMAL(14,2)) AS rate_avg,
       CAST(round(sum(order_sum) * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(sum(pay_fix), 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(round(coalesce(sum(tip_sum), 0), 2) AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(sum(pay_fix) + coalesce(sum(tip_sum), 0) * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM facts f JOIN couriers c USING (courier_key)
WHERE f.delivery_ts >= TIMESTAMP '2025-06-01 00:00:00' AND f.delivery_ts < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY f.courier_key, c.courier_name
"""

# Daily settlement per restaurant over CLOSED orders, from the raw exports.
RESTAURANT_SETTLEMENT_SQL = """
WITH latest_orders AS (
    SELECT object_id, doc FROM (
        SELECT object_id, doc, row_number() OVER (PARTITION BY object_id
                                                  ORDER BY update_ts DESC, ingested_at DESC, doc DESC) AS rn
        FROM order_docs WHERE json_valid(doc)) WHERE rn = 1
), final_orders AS (
    SELECT object_id AS order_key, json_extract_string(doc, '$.final_status') AS status,
           json_extract_string(doc, '$.restaurant.id."$oid"') AS restaurant_key,
           json_extract_string(doc, '$.user.id."$oid"') AS user_key,
           CAST(replace(replace(json_extract_string(doc, '$.date."$date"'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS order_ts
    FROM latest_orders WHERE json_extract_string(doc, '$.final_status') IN ('CLOSED', 'CANCELLED')
), latest_users AS (
    SELECT object_id, update_ts, doc FROM (
        SELECT object_id, update_ts, doc, row_number() OVER (PARTITION BY object_id
                                                             ORDER BY update_ts DESC, ingested_at DESC, doc DESC) AS rn
        FROM user_docs WHERE json_valid(doc)) WHERE rn = 1
), login_holders AS (
    SELECT object_id AS user_id, json_extract_string(doc, '$.name') AS user_name,
           row_number() OVER (PARTITION BY json_extract_string(doc, '$.login')
                              ORDER BY update_ts DESC, object_id DESC) AS rn
    FROM latest_users
    WHERE json_extract_string(doc, '$.login') IS NOT NULL AND json_extract_string(doc, '$.name') IS NOT NULL
), dim_users AS (
    SELECT DISTINCT user_id FROM login_holders WHERE rn = 1
), restaurant_versions AS (
    SELECT object_id, update_ts, doc FROM (
        SELECT object_id, update_ts, doc, row_number() OVER (PARTITION BY object_id, update_ts
                                                             ORDER BY ingested_at DESC, doc DESC) AS rn
        FROM restaurant_docs WHERE json_valid(doc)) WHERE rn = 1
), dim_restaurants AS (
    SELECT restaurant_key, restaurant_name FROM (
        SELECT object_id AS restaurant_key, json_extract_string(doc, '$.name') AS restaurant_name,
               row_number() OVER (PARTITION BY object_id ORDER BY update_ts) AS rn
        FROM restaurant_versions) WHERE rn = 1
), menu AS (
    SELECT json_extract_string(doc, '$.menu[' || pos || ']._id."$oid"') AS product_key,
           CAST(round(TRY_CAST(json_extract_string(doc, '$.menu[' || pos || '].price') AS DECIMAL(38,18)), 2)
                AS DECIMAL(14,2)) AS price
    FROM (SELECT doc, unnest(range(CAST(coalesce(json_array_length(doc, '$.menu'), 0) AS BIGINT))) AS pos FROM restaurant_versions)
), dim_products AS (
    SELECT DISTINCT product_key FROM menu
    WHERE product_key IS NOT NULL AND price IS NOT NULL AND price >= 0 AND price <= 999000000.99
), dim_orders AS (
    SELECT o.* FROM final_orders o
    WHERE o.user_key IN (SELECT user_id FROM dim_users)
      AND o.restaurant_key IN (SELECT restaurant_key FROM dim_restaurants)
), events AS (
    SELECT id AS event_id, CAST(event_value AS JSON) AS v FROM outbox
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), lines AS (
    SELECT event_id, json_extract_string(v, '$.order_id') AS order_key, pos AS position,
           json_extract_string(v, '$.product_payments[' || pos || '].product_id') AS product_key,
           CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].product_cost')
                               AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS total_sum,
           CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].bonus_payment')
                               AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS bonus_payment,
           CAST(round(TRY_CAST(json_extract_string(v, '$.product_payments[' || pos || '].bonus_grant')
                               AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS bonus_grant
    FROM (SELECT event_id, v, unnest(range(CAST(coalesce(json_array_length(v, '$.product_payments'), 0) AS BIGINT))) AS pos
          FROM events)
), resolved_events AS (
    SELECT e.event_id FROM events e
    WHERE json_extract_string(e.v, '$.order_id') IN (SELECT order_key FROM dim_orders)
      AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.event_id = e.event_id
                      AND (l.product_key IS NULL OR l.product_key NOT IN (SELECT product_key FROM dim_products)))
), sales AS (
    SELECT order_key, product_key, total_sum, bonus_payment, bonus_grant FROM (
        SELECT l.*, row_number() OVER (PARTITION BY order_key, product_key
                                       ORDER BY event_id DESC, position DESC) AS rn
        FROM lines l WHERE l.event_id IN (SELECT event_id FROM resolved_events)) WHERE rn = 1
), per_order AS (
    SELECT s.order_key, o.restaurant_key, CAST(o.order_ts AS DATE) AS settlement_date,
           sum(s.total_sum) AS total, sum(s.bonus_payment) AS paid, sum(s.bonus_grant) AS granted
    FROM sales s JOIN dim_orders o USING (order_key)
    WHERE o.status = 'CLOSED' AND CAST(o.order_ts AS DATE) > DATE '2022-01-01'
    GROUP BY s.order_key, o.restaurant_key, CAST(o.order_ts AS DATE)
)
SELECT p.restaurant_key, r.restaurant_name, p.settlement_date, CAST(count(*) AS INTEGER) AS orders_count,
       CAST(round(sum(total), 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(round(sum(paid), 2) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(round(sum(granted), 2) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(round(sum(total) * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(sum(total) - sum(total) * 0.25 - sum(paid), 2) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM per_order p JOIN dim_restaurants r USING (restaurant_key)
GROUP BY p.restaurant_key, r.restaurant_name, p.settlement_date
"""
