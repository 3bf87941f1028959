"""Histories and trends: ranks, balances, courier ratings, menu prices and order preparation.

- ``rank_changes``: every decodable user_rank event with the rank's bonus
  percent and payment threshold from the staged rank table, the user's
  previous rank event and whether the rank went up, down or stayed.
- ``user_balance_history``: the last reported balance per bonus user and day,
  with the change from the user's previous reported day and the order-system
  user it belongs to.
- ``courier_rating_trend``: per courier and calendar month, deliveries, mean
  rating and the change from the courier's previous month with deliveries,
  with the pay tier the mean rating falls in.
- ``menu_price_changes``: per restaurant and product, the first appearance on
  the menu and every later version whose price differs from the one before.
- ``order_status_durations``: per current order version, each step of its
  status history with when it began, when the next began and the time between.
- ``restaurant_prep_times``: per restaurant and day, how many orders were
  cooked and the mean, median and longest seconds spent in COOKING.

All are grouped aggregates, joins and windows; the rank and price histories
use :func:`with_previous` and the preparation median uses :func:`exact_median`,
so one very active key does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.json_text import decode, decoded_ok
from larder.functions.money import to_money
from larder.functions.pay import TIERS
from larder.functions.time import parse_doc_date
from larder.operators.dedup import latest_per_key
from larder.operators.quantile import exact_median
from larder.operators.sequence import with_previous
from larder.plans.decode import MENU_ITEMS_SQL, menu_items_of, staged_deliveries, staged_users
from larder.plans.dimensions import build_dim_couriers
from larder.plans.facts import build_fact_deliveries_corrected
from larder.plans.staging import latest_documents
from larder.schemas import ORDER_DOC, USER_BALANCE, USER_RANK
from larder.sources.tables import read_table

RANK_CHANGE_COLUMNS = ["event_id", "event_ts", "user_id", "order_user_id", "rank_id", "rank_name", "bonus_percent",
                       "min_payment_threshold", "previous_event_id", "previous_event_ts", "previous_rank_id",
                       "previous_rank_name", "previous_bonus_percent", "change"]
BALANCE_COLUMNS = ["user_id", "order_user_id", "user_name", "user_login", "balance_date", "balance",
                   "balance_change", "events_count", "last_event_id", "last_event_ts"]
PRICE_CHANGE_COLUMNS = ["restaurant_key", "product_key", "product_name", "update_ts", "price", "previous_update_ts",
                        "previous_price", "price_change", "change"]
STATUS_STEP_COLUMNS = ["order_key", "restaurant_key", "final_status", "position", "status", "entered_at", "left_at",
                       "seconds_in_status"]
PREP_TIME_COLUMNS = ["restaurant_key", "prep_date", "orders_cooked", "mean_seconds", "median_seconds", "max_seconds"]
RATING_TREND_COLUMNS = ["courier_key", "courier_name", "year", "month", "deliveries_count", "rated_count",
                        "rating_mean", "previous_rating_mean", "rating_change", "pay_tier"]


def _whole(text: Column) -> Column:
    # A JSON number that is a whole value; anything else (text, fractions) is unknown.
    return F.when(text.rlike(r"^-?\d+(\.0+)?$"), text.try_cast("decimal(38,1)").cast("bigint"))


def _events(outbox: DataFrame, event_type: str, schema) -> DataFrame:
    ev = outbox.where(F.col("event_type") == event_type)
    return (ev.select(F.col("id").alias("event_id"), "event_ts", decode("event_value", schema).alias("p"))
            .where(decoded_ok(F.col("p"))))


# --- rank history --------------------------------------------------------------

def build_rank_changes(outbox: DataFrame, ranks: DataFrame, bonus_users: DataFrame) -> DataFrame:
    """Each user_rank event with its rank's terms and the user's previous rank event.

    ``change`` is ``first`` for a user's earliest event, otherwise ``up``,
    ``down`` or ``same`` by the ranks' payment thresholds (null when either
    rank is missing from the rank table). Events without a whole user id
    cannot belong to a history and are left out.
    """
    ev = _events(outbox, "user_rank", USER_RANK).select(
        "event_id", "event_ts", _whole(F.col("p.user_id")).alias("user_id"),
        _whole(F.col("p.rank_id")).alias("rank_id"), F.col("p.rank_name").alias("rank_name"))
    ev = ev.where(F.col("user_id").isNotNull())
    terms = ranks.select(F.col("id").alias("rank_id"), "bonus_percent", "min_payment_threshold")
    owners = bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
    x = with_previous(ev.join(terms, "rank_id", "left"), ["user_id"], ["event_ts", "event_id"],
                      ["event_id", "event_ts", "rank_id", "rank_name", "bonus_percent", "min_payment_threshold"],
                      F.to_date("event_ts"))
    # Owners come last: nothing after this join needs a user's events together, so a busy user can be split.
    x = x.join(owners, "user_id", "left")
    now, before = F.col("min_payment_threshold"), F.col("previous_min_payment_threshold")
    change = (F.when(F.col("previous_event_id").isNull(), "first")
              .when(now > before, "up").when(now < before, "down").when(now == before, "same"))
    return x.withColumn("change", change).select(*RANK_CHANGE_COLUMNS)


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank history of every bonus user from the outbox's user_rank events."""
    return build_rank_changes(read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "ranks"),
                              read_table(spark, data_dir, "bonus_users"))


# --- balance history -----------------------------------------------------------

def build_user_balance_history(outbox: DataFrame, bonus_users: DataFrame, users: DataFrame) -> DataFrame:
    """Last reported balance per bonus user and day, exact to the cent.

    The day's last event wins (event time, then event id). ``balance_change``
    is the difference from the user's previous day with a report (null on
    the first). The owner columns come from the bonus user table and the
    current staged order-system user; unknown owners stay null.
    """
    ev = _events(outbox, "user_balance", USER_BALANCE).select(
        "event_id", "event_ts", _whole(F.col("p.user_id")).alias("user_id"),
        F.to_date("event_ts").alias("balance_date"), to_money(F.col("p.balance")).alias("balance"))
    ev = ev.where(F.col("user_id").isNotNull())
    daily = latest_per_key(ev, ["user_id", "balance_date"], ["event_ts", "event_id"],
                           extra={"events_count": F.count(F.lit(1)).cast("int")})
    # One row per user and day remains, so a per-user window holds at most one row per calendar day.
    days = Window.partitionBy("user_id").orderBy("balance_date")
    daily = daily.withColumn("balance_change", F.col("balance") - F.lag("balance").over(days))
    owners = bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
    names = users.select(F.col("user_id").alias("order_user_id"), "user_name", "user_login")
    out = daily.join(owners, "user_id", "left").join(names, "order_user_id", "left")
    return out.select(*[c if c not in ("last_event_id", "last_event_ts") else F.col(c[5:]).alias(c)
                        for c in BALANCE_COLUMNS])


def user_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance history of every bonus user from the outbox's user_balance events."""
    return build_user_balance_history(read_table(spark, data_dir, "outbox"),
                                      read_table(spark, data_dir, "bonus_users"),
                                      staged_users(read_table(spark, data_dir, "user_docs")))


# --- courier rating trend ------------------------------------------------------

def pay_tier(rating: Column) -> Column:
    """1-based pay tier of a rating, floor-inclusive (below 4 is tier 1); null for a null rating."""
    expr = None
    for number, (bound, _, _) in enumerate(TIERS, start=1):
        if bound is None:
            return expr.otherwise(F.lit(number))
        hit = rating < F.lit(bound)
        expr = F.when(rating.isNull(), F.lit(None)).when(hit, F.lit(number)) if expr is None else expr.when(
            hit, F.lit(number))
    return expr


def build_courier_rating_trend(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per courier and calendar month of delivery: counts, mean rating and its change.

    ``rating_mean`` is the exact mean of the numeric ratings, rounded to two
    places; ``rating_change`` compares it with the courier's previous month
    that has a mean. ``pay_tier`` is the floor-inclusive tier of the mean.
    """
    f = facts.select("courier_key", F.year("delivery_ts").alias("year"), F.month("delivery_ts").alias("month"),
                     "rate_exact")
    g = f.groupBy("courier_key", "year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries_count"),
        F.count("rate_exact").cast("int").alias("rated_count"),
        F.avg("rate_exact").alias("_mean"))
    g = g.withColumn("rating_mean", F.round(F.col("_mean"), 2).cast("decimal(5,2)"))
    # One row per courier and month: the per-courier window is bounded by the calendar, not by deliveries.
    months = Window.partitionBy("courier_key").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("previous_rating_mean", F.last("rating_mean", ignorenulls=True).over(months))
    names = couriers.select("courier_key", "courier_name")
    out = g.join(names, "courier_key")
    return out.select(
        "courier_key", "courier_name", F.col("year").cast("int"), F.col("month").cast("int"), "deliveries_count",
        "rated_count", "rating_mean", "previous_rating_mean",
        (F.col("rating_mean") - F.col("previous_rating_mean")).cast("decimal(5,2)").alias("rating_change"),
        pay_tier(F.col("rating_mean")).cast("int").alias("pay_tier"))


def courier_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating trend of every courier over the staged deliveries."""
    couriers = build_dim_couriers(read_table(spark, data_dir, "courier_records"), with_ids=False)
    deliveries = staged_deliveries(read_table(spark, data_dir, "delivery_records"))
    trend = build_courier_rating_trend(build_fact_deliveries_corrected(deliveries), couriers)
    return trend.select(*RATING_TREND_COLUMNS)


# --- menu price history --------------------------------------------------------

def build_menu_price_changes(menu_items: DataFrame) -> DataFrame:
    """Menu rows that open or change a product's price at a restaurant.

    Per (restaurant_key, product_key) the rows are taken in version order
    (``update_ts``, then menu position). A row is kept when it is the first or
    its price differs from the previous row's (a null price counts as a value).
    ``change`` is ``new``, ``up``, ``down`` or null when either price is null.
    Items without a product id cannot be followed and are left out.
    """
    items = menu_items.where(F.col("product_key").isNotNull())
    x = with_previous(items, ["restaurant_key", "product_key"], ["update_ts", "position"], ["update_ts", "price"],
                      F.to_date("update_ts"))
    first = F.col("previous_update_ts").isNull()
    price, before = F.col("price"), F.col("previous_price")
    change = F.when(first, "new").when(price > before, "up").when(price < before, "down")
    kept = x.where(first | ~price.eqNullSafe(before))
    return kept.select(*PRICE_CHANGE_COLUMNS[:-2], (price - before).alias("price_change"), change.alias("change"))


def menu_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of every product on every restaurant menu, over all restaurant versions."""
    return build_menu_price_changes(menu_items_of(read_table(spark, data_dir, "restaurant_docs")))


# --- order status steps --------------------------------------------------------

def build_order_status_durations(order_docs: DataFrame) -> DataFrame:
    """One row per status step of every order's current version, in array order.

    ``left_at`` is the time of the next step (null for the last step), and
    ``seconds_in_status`` the exact difference. The next step is read from the
    same array, so no rows move between tasks after the latest version is picked.
    """
    latest = latest_documents(order_docs).select("object_id", decode("doc", ORDER_DOC).alias("d"))
    orders = latest.select(F.col("object_id").alias("order_key"), F.col("d.restaurant.id.$oid").alias("restaurant_key"),
                           F.col("d.final_status").alias("final_status"), F.col("d.statuses").alias("steps"))
    steps = orders.select("order_key", "restaurant_key", "final_status", "steps",
                          F.posexplode("steps").alias("position", "step"))
    following = F.get(F.col("steps"), F.col("position") + 1)
    entered = parse_doc_date(F.col("step.dttm.$date"))
    left = parse_doc_date(following["dttm"]["$date"])
    micros = F.timestamp_diff("MICROSECOND", entered, left)
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return steps.select("order_key", "restaurant_key", "final_status", F.col("position").cast("int").alias("position"),
                        F.col("step.status").alias("status"), entered.alias("entered_at"), left.alias("left_at"),
                        seconds.alias("seconds_in_status"))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status steps of every staged order with the time spent in each."""
    return build_order_status_durations(read_table(spark, data_dir, "order_docs")).select(*STATUS_STEP_COLUMNS)


def build_restaurant_prep_times(steps: DataFrame) -> DataFrame:
    """Per restaurant and day a COOKING step began: count, mean, exact median and longest duration.

    Only finished COOKING steps count (those followed by another step).
    Steps of orders without a restaurant cannot be reported and are left out.
    """
    cooking = (steps.where((F.col("status") == "COOKING") & F.col("seconds_in_status").isNotNull()
                           & F.col("restaurant_key").isNotNull())
               .select("restaurant_key", F.to_date("entered_at").alias("prep_date"), "seconds_in_status"))
    keys = ["restaurant_key", "prep_date"]
    totals = cooking.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("orders_cooked"),
        F.round(F.avg("seconds_in_status"), 6).cast("decimal(18,6)").alias("mean_seconds"),
        F.max("seconds_in_status").alias("max_seconds"))
    medians = exact_median(cooking, keys, "seconds_in_status", "_median")
    out = totals.join(medians, keys, "left")
    return out.select("restaurant_key", "prep_date", "orders_cooked", "mean_seconds",
                      F.col("_median").cast("decimal(19,7)").alias("median_seconds"), "max_seconds")


def restaurant_prep_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily preparation times of every restaurant from its orders' status histories."""
    steps = build_order_status_durations(read_table(spark, data_dir, "order_docs"))
    return build_restaurant_prep_times(steps).select(*PREP_TIME_COLUMNS)


# --- reference SQL (DuckDB over the raw tables registered as views) -------------------

# Rank events with their terms and the previous event of the same user by (event_ts, id).
RANK_CHANGES_SQL = """
WITH raw AS (
  SELECT id AS event_id, event_ts, json_extract_string(event_value, '$.user_id') AS uid,
         json_extract_string(event_value, '$.rank_id') AS rid,
         json_extract_string(event_value, '$.rank_name') AS rank_name
  FROM outbox
  WHERE event_type = 'user_rank' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), ev AS (
  SELECT event_id, event_ts, CAST(CAST(uid AS DECIMAL(38,1)) AS BIGINT) AS user_id,
         CASE WHEN regexp_full_match(rid, '-?[0-9]+(\\.0+)?') THEN CAST(CAST(rid AS DECIMAL(38,1)) AS BIGINT) END
           AS rank_id,
         rank_name
  FROM raw WHERE regexp_full_match(uid, '-?[0-9]+(\\.0+)?')
), x AS (
  SELECT ev.*, r.bonus_percent, r.min_payment_threshold, u.order_user_id,
         lag(event_id) OVER w AS previous_event_id, lag(event_ts) OVER w AS previous_event_ts,
         lag(ev.rank_id) OVER w AS previous_rank_id, lag(ev.rank_name) OVER w AS previous_rank_name,
         lag(r.bonus_percent) OVER w AS previous_bonus_percent,
         lag(r.min_payment_threshold) OVER w AS previous_threshold
  FROM ev LEFT JOIN ranks r ON r.id = ev.rank_id LEFT JOIN bonus_users u ON u.id = ev.user_id
  WINDOW w AS (PARTITION BY ev.user_id ORDER BY event_ts, event_id)
)
SELECT event_id, event_ts, user_id, order_user_id, rank_id, rank_name, bonus_percent, min_payment_threshold,
       previous_event_id, previous_event_ts, previous_rank_id, previous_rank_name, previous_bonus_percent,
       CASE WHEN previous_event_id IS NULL THEN 'first'
            WHEN min_payment_threshold > previous_threshold THEN 'up'
            WHEN min_payment_threshold < previous_threshold THEN 'down'
            WHEN min_payment_threshold = previous_threshold THEN 'same' END AS change
FROM x
"""

# Last balance per bonus user and day, its change from the previous reported day, and its owner.
USER_BALANCE_HISTORY_SQL = """
WITH raw AS (
  SELECT id AS event_id, event_ts, json_extract_string(event_value, '$.user_id') AS uid,
         json_extract_string(event_value, '$.balance') AS balance_text
  FROM outbox
  WHERE event_type = 'user_balance' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), ev AS (
  SELECT event_id, event_ts, CAST(CAST(uid AS DECIMAL(38,1)) AS BIGINT) AS user_id,
         CAST(event_ts AS DATE) AS balance_date,
         CAST(round(TRY_CAST(balance_text AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS balance
  FROM raw WHERE regexp_full_match(uid, '-?[0-9]+(\\.0+)?')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, balance_date ORDER BY event_ts DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, balance_date) AS n
  FROM ev
), latest_users AS (
  SELECT object_id, doc FROM (
    SELECT object_id, doc, row_number() OVER (PARTITION BY object_id
                                              ORDER BY update_ts DESC, ingested_at DESC, doc DESC) AS rn
    FROM user_docs WHERE json_valid(doc)) WHERE rn = 1
)
SELECT d.user_id, u.order_user_id, json_extract_string(su.doc, '$.name') AS user_name,
       json_extract_string(su.doc, '$.login') AS user_login, d.balance_date, d.balance,
       d.balance - lag(d.balance) OVER (PARTITION BY d.user_id ORDER BY d.balance_date) AS balance_change,
       CAST(d.n AS INTEGER) AS events_count, d.event_id AS last_event_id, d.event_ts AS last_event_ts
FROM ranked d LEFT JOIN bonus_users u ON u.id = d.user_id LEFT JOIN latest_users su ON su.object_id = u.order_user_id
WHERE d.rn = 1
"""

# Monthly deliveries and mean rating per courier over staged deliveries with numeric values and a known courier.
COURIER_RATING_TREND_SQL = """
WITH staged AS (
  SELECT order_id, body FROM (
    SELECT json_extract_string(body, '$.order_id') AS order_id, body,
           row_number() OVER (PARTITION BY json_extract_string(body, '$.order_id')
                              ORDER BY fetched_at DESC, body DESC) AS rn
    FROM delivery_records
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.order_id') IS NOT NULL
  ) WHERE rn = 1
), texts AS (
  SELECT json_extract_string(body, '$.courier_id') AS courier_key, json_extract_string(body, '$.rate') AS rate_text,
         json_extract_string(body, '$.sum') AS sum_text, json_extract_string(body, '$.tip_sum') AS tip_text,
         json_extract_string(body, '$.delivery_ts') AS ts_text
  FROM staged
), facts AS (
  SELECT courier_key, CAST(ts_text AS TIMESTAMP) AS delivery_ts,
         CASE WHEN regexp_full_match(rate_text, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(rate_text AS DECIMAL(20,10)) END AS rate_exact
  FROM texts
  WHERE regexp_matches(ts_text, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$')
    AND (rate_text IS NULL OR regexp_full_match(rate_text, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    AND (sum_text IS NULL OR regexp_full_match(sum_text, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
    AND (tip_text IS NULL OR regexp_full_match(tip_text, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
), couriers AS (
  SELECT courier_key, courier_name FROM (
    SELECT json_extract_string(body, '$._id') AS courier_key, json_extract_string(body, '$.name') AS courier_name,
           row_number() OVER (PARTITION BY json_extract_string(body, '$._id') ORDER BY fetched_at, body) AS rn
    FROM courier_records
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$._id') IS NOT NULL
      AND json_extract_string(body, '$.name') IS NOT NULL
  ) WHERE rn = 1
), g AS (
  SELECT f.courier_key, c.courier_name, CAST(year(delivery_ts) AS INTEGER) AS year,
         CAST(month(delivery_ts) AS INTEGER) AS month, CAST(count(*) AS INTEGER) AS deliveries_count,
         CAST(count(rate_exact) AS INTEGER) AS rated_count,
         CAST(round(avg(rate_exact), 2) AS DECIMAL(5,2)) AS rating_mean
  FROM facts f JOIN couriers c USING (courier_key)
  GROUP BY f.courier_key, c.courier_name, year(delivery_ts), month(delivery_ts)
), p AS (
  SELECT *, last_value(rating_mean IGNORE NULLS) OVER (PARTITION BY courier_key ORDER BY year, month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_rating_mean
  FROM g
)
SELECT courier_key, courier_name, year, month, deliveries_count, rated_count, rating_mean, previous_rating_mean,
       CAST(rating_mean - previous_rating_mean AS DECIMAL(5,2)) AS rating_change,
       CASE WHEN rating_mean IS NULL THEN NULL WHEN rating_mean < 4 THEN 1 WHEN rating_mean < 4.5 THEN 2
            WHEN rating_mean < 4.9 THEN 3 ELSE 4 END AS pay_tier
FROM p
"""

# First appearance and every price change of a product on a restaurant's menu, over the exploded menus.
MENU_PRICE_CHANGES_SQL = """
WITH items AS (
""" + MENU_ITEMS_SQL + """
), x AS (
  SELECT *, lag(update_ts) OVER w AS previous_update_ts, lag(price) OVER w AS previous_price
  FROM items WHERE product_key IS NOT NULL
  WINDOW w AS (PARTITION BY restaurant_key, product_key ORDER BY update_ts, position)
)
SELECT restaurant_key, product_key, product_name, update_ts, price, previous_update_ts, previous_price,
       price - previous_price AS price_change,
       CASE WHEN previous_update_ts IS NULL THEN 'new' WHEN price > previous_price THEN 'up'
            WHEN price < previous_price THEN 'down' END AS change
FROM x WHERE previous_update_ts IS NULL OR price IS DISTINCT FROM previous_price
"""

# Status steps of each order's current version, with the next step's time and the seconds between.
ORDER_STATUS_DURATIONS_SQL = """
WITH latest AS (
  SELECT object_id, doc FROM (
    SELECT object_id, doc, row_number() OVER (PARTITION BY object_id
                                              ORDER BY update_ts DESC, ingested_at DESC, doc DESC) AS rn
    FROM order_docs WHERE json_valid(doc)) WHERE rn = 1
), steps AS (
  SELECT object_id, doc, unnest(range(CAST(coalesce(json_array_length(doc, '$.statuses'), 0) AS BIGINT))) AS pos
  FROM latest
), typed AS (
  SELECT object_id AS order_key, json_extract_string(doc, '$.restaurant.id."$oid"') AS restaurant_key,
         json_extract_string(doc, '$.final_status') AS final_status, CAST(pos AS INTEGER) AS position,
         json_extract_string(doc, '$.statuses[' || pos || '].status') AS status,
         TRY_CAST(replace(replace(json_extract_string(doc, '$.statuses[' || pos || '].dttm."$date"'), 'T', ' '), 'Z', '')
                  AS TIMESTAMP) AS entered_at,
         TRY_CAST(replace(replace(json_extract_string(doc, '$.statuses[' || (pos + 1) || '].dttm."$date"'), 'T', ' '),
                          'Z', '') AS TIMESTAMP) AS left_at
  FROM steps
)
SELECT order_key, restaurant_key, final_status, position, status, entered_at, left_at,
       CAST(CAST(epoch_us(left_at) - epoch_us(entered_at) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(18,6))
         AS seconds_in_status
FROM typed
"""

# COOKING durations per restaurant and day, with the median taken from the middle one or two ranks.
RESTAURANT_PREP_TIMES_SQL = """
WITH steps AS (
""" + ORDER_STATUS_DURATIONS_SQL + """
), cooking AS (
  SELECT restaurant_key, CAST(entered_at AS DATE) AS prep_date, seconds_in_status AS s
  FROM steps WHERE status = 'COOKING' AND seconds_in_status IS NOT NULL AND restaurant_key IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_key, prep_date ORDER BY s) AS rn,
         count(*) OVER (PARTITION BY restaurant_key, prep_date) AS n
  FROM cooking
)
SELECT restaurant_key, prep_date, CAST(count(*) AS INTEGER) AS orders_cooked,
       CAST(round(avg(s), 6) AS DECIMAL(18,6)) AS mean_seconds,
       CAST((CAST(max(s) FILTER (WHERE rn = (n + 1) // 2) AS DECIMAL(38,7))
             + CAST(max(s) FILTER (WHERE rn = (n + 2) // 2) AS DECIMAL(38,7))) / 2 AS DECIMAL(19,7)) AS median_seconds,
       max(s) AS max_seconds
FROM ranked GROUP BY restaurant_key, prep_date
"""
