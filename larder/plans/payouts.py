"""Monthly payouts to restaurants and couriers, with corrections for data that arrived late.

A run pays every payee what it has earned by now for each month before the
run's own, less what earlier runs paid for that month. The month just ended
has not been paid before, so its amount is the whole reward; older months give
the signed difference that late orders, deliveries or new document versions
made. The log of paid amounts is the only state: a run that is repeated finds
nothing left to pay, and a payee's payouts always add up to the rewards known
at the last run.

Several runs are computed in one pass over the data. Each row carries the set
of runs at which it holds, as the bits of a long in the column ``known``: a row
is known from the first run after its arrival, and a document version only
until a run sees a newer one. Joined rows hold where all of them do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_text import decode, is_json
from larder.functions.money import round_money, to_money
from larder.functions.time import to_second
from larder.operators.dedup import latest_per_key
from larder.plans.decode import courier_records_typed, decode_orders, payment_lines_of, typed_deliveries
from larder.plans.dimensions import price_ok
from larder.plans.marts import COURIER_SHARE, FEE_SHARE, SINCE, with_pay
from larder.plans.staging import api_records
from larder.schemas import DELIVERY, RESTAURANT_DOC, USER_DOC
from larder.session import new_workspace, prepare
from larder.sources.store import TableStore
from larder.sources.tables import read_table

LAST_RUN = dt.datetime(2025, 8, 10, 9)
#: Runs that fit into the bits of a long; longer histories are paid in several passes.
MAX_RUNS = 60

PAID = "payouts_paid"
PAID_SCHEMA = T.StructType([
    T.StructField("payee_type", T.StringType()), T.StructField("payee_key", T.StringType()),
    T.StructField("month", T.DateType()), T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2))])

SOURCES = ("order_docs", "restaurant_docs", "user_docs", "outbox", "delivery_records", "courier_records")


def run_times(first: dt.datetime, last: dt.datetime) -> Iterator[dt.datetime]:
    """The runs of a monthly schedule from ``first`` to ``last``, on the day and at the time of ``last``."""
    year, month = first.year, first.month
    while (run := last.replace(year=year, month=month)) <= last:
        if run >= first:
            yield run
        year, month = year + month // 12, month % 12 + 1


# --- what is known at which run ------------------------------------------------------

def _at(run: dt.datetime) -> Column:
    return F.lit(run).cast("timestamp_ntz")


def known_from(arrival: str, runs: Sequence[dt.datetime]) -> Column:
    """The runs that see a row which arrived at ``arrival``."""
    bits = [F.when(F.col(arrival) <= _at(run), F.lit(1 << i)).otherwise(0) for i, run in enumerate(runs)]
    return reduce(add, bits).cast("bigint").alias("known")


def current(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Narrow ``known`` to the runs at which a row is the greatest of its ``keys`` by ``order``.

    Rows of one key that are known at the same runs are reduced to the greatest
    before they meet, so a task never gets more of them than there are runs.
    """
    newest = latest_per_key(rows.where("known != 0"), [*keys, "known"], order)
    greater = (Window.partitionBy(*keys).orderBy(*[F.desc(column) for column in order])
               .rowsBetween(Window.unboundedPreceding, -1))
    overtaken = F.coalesce(F.bit_or("known").over(greater), F.lit(0))
    return newest.withColumn("known", F.col("known").bitwiseAND(F.bitwise_not(overtaken))).where("known != 0")


def known_keys(rows: DataFrame, key: str) -> DataFrame:
    """``key, <key>_known``: the runs at which any row of the key holds."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or("known").alias(f"{key}_known"))


def where_known(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` at the runs at which their key is known too."""
    key, known = keys.columns
    both = F.col("known").bitwiseAND(F.col(known))
    return rows.join(keys, key).withColumn("known", both).drop(known).where("known != 0")


def at_each_run(rows: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """One row per run at which a row holds, with ``run_at`` and the ``next_run`` (null after the last)."""
    table = F.array(*[F.struct(F.lit(i).alias("bit"), _at(run).alias("run_at"), (_at(later) if later else F.lit(None))
                               .cast("timestamp_ntz").alias("next_run"))
                      for i, (run, later) in enumerate(zip(runs, [*runs[1:], None]))])
    held = F.filter(table, lambda run: F.getbit("known", run["bit"]) == 1)
    return rows.withColumn("run", F.explode(held)).select(*[c for c in rows.columns if c != "known"], "run.run_at",
                                                          "run.next_run")


# --- rewards ---------------------------------------------------------------------------

def restaurant_rewards(tables: Mapping[str, DataFrame], runs: Sequence[dt.datetime]) -> DataFrame:
    """Rewards per restaurant and month as the daily settlement had them at each run."""
    def versions(name: str, keys: list[str], order: list[str]) -> DataFrame:
        docs = tables[name].where(is_json("doc"))
        return current(docs.select("object_id", "update_ts", "ingested_at", "doc", known_from("ingested_at", runs)),
                       keys, order)

    menus = versions("restaurant_docs", ["object_id", "update_ts"], ["ingested_at", "doc"])
    restaurants = known_keys(menus.withColumnRenamed("object_id", "restaurant_key"), "restaurant_key")
    items = menus.select("known", F.explode(decode("doc", RESTAURANT_DOC)["menu"]).alias("item")).select(
        "known", F.col("item._id.$oid").alias("product_key"), to_money("item.price").alias("price"))
    products = known_keys(items.where(price_ok()), "product_key")

    accounts = (versions("user_docs", ["object_id"], ["update_ts", "ingested_at", "doc"])
                .select(F.col("object_id").alias("user_key"), "update_ts", "known", decode("doc", USER_DOC).alias("d"))
                .where("d.login is not null and d.name is not null")
                .select("user_key", "update_ts", "known", F.col("d.login").alias("login")))
    users = known_keys(current(accounts, ["login"], ["update_ts", "user_key"]), "user_key")

    orders = versions("order_docs", ["object_id"], ["update_ts", "ingested_at", "doc"])
    closed = (decode_orders(orders.select("object_id", "update_ts", "doc", "known")).where("final_status = 'CLOSED'")
              .select("order_key", "restaurant_key", "user_key", "known", F.to_date(to_second("order_ts")).alias("day"))
              .where(F.col("day") > F.lit(SINCE)))
    closed = where_known(where_known(closed, restaurants), users)

    # An event counts once all its products are known; then its lines replace those of earlier events.
    lines = payment_lines_of(tables["outbox"]).withColumn("known", known_from("event_ts", runs)).join(
        products, "product_key", "left")
    complete = F.bit_and(F.coalesce("product_key_known", F.lit(0))).over(Window.partitionBy("event_id"))
    lines = lines.withColumn("known", F.col("known").bitwiseAND(complete)).select(
        "order_key", "product_key", "event_id", "position", "known", "total_sum", "bonus_payment")
    sales = (current(lines, ["order_key", "product_key"], ["event_id", "position"])
             .groupBy("order_key", F.col("known").alias("sold"))
             .agg(F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("paid")))
    sums = [F.sum("total").alias("total"), F.sum("paid").alias("paid")]
    days = (sales.join(closed, "order_key").withColumn("known", F.col("known").bitwiseAND(F.col("sold")))
            .groupBy("restaurant_key", "day", "known").agg(*sums))
    # Each day is rounded on its own, as the settlement does.
    rewards = at_each_run(days, runs).groupBy("restaurant_key", "day", "run_at", "next_run").agg(*sums).select(
        F.col("restaurant_key").alias("payee_key"), F.trunc("day", "month").alias("month"), "run_at", "next_run",
        round_money(F.col("total") - F.col("total") * F.lit(FEE_SHARE) - F.col("paid")).alias("amount"))
    return rewards.groupBy("payee_key", "month", "run_at", "next_run").agg(F.sum("amount").alias("amount"))


def courier_rewards(tables: Mapping[str, DataFrame], runs: Sequence[dt.datetime]) -> DataFrame:
    """Rewards per courier and month as the corrected courier ledger had them at each run."""
    records = api_records(tables["delivery_records"], DELIVERY, "order_id").where("_key is not null")
    staged = current(records.withColumn("known", known_from("fetched_at", runs)), ["_key"], ["fetched_at", "body"])
    deliveries = with_pay(typed_deliveries(staged.select("body", "known")).where("delivery_ts_full is not null and numeric_ok"))
    named = courier_records_typed(tables["courier_records"]).where("courier_name is not null")
    couriers = known_keys(named.withColumn("known", known_from("fetched_at", runs)), "courier_key")
    months = (deliveries.withColumn("month", F.to_date(F.date_trunc("month", "delivery_ts_full")))
              .groupBy("courier_key", "month", "known")
              .agg(F.sum("pay_fix").alias("pay"), F.sum(F.coalesce("tip_sum", F.lit(Decimal(0)))).alias("tips")))
    return (at_each_run(where_known(months, couriers), runs)
            .groupBy(F.col("courier_key").alias("payee_key"), "month", "run_at", "next_run")
            .agg(round_money(F.sum("pay") + F.sum("tips") * F.lit(COURIER_SHARE)).alias("amount")))


# --- payouts -------------------------------------------------------------------------------

def pay(store: TableStore, tables: Mapping[str, DataFrame], runs: Sequence[dt.datetime]) -> None:
    """Pay out at every one of ``runs`` that has not taken place yet, from what was known at its time."""
    paid = store.read_log(PAID, PAID_SCHEMA)
    last = None if paid is None else paid.agg(F.max("run_at")).first()[0]
    runs = [run for run in runs if last is None or run > last]
    for start in range(0, len(runs), MAX_RUNS):
        _pay_unpaid(store, tables, runs[start:start + MAX_RUNS])


def _pay_unpaid(store: TableStore, tables: Mapping[str, DataFrame], runs: Sequence[dt.datetime]) -> None:
    rewards = (restaurant_rewards(tables, runs).withColumn("payee_type", F.lit("restaurant"))
               .unionByName(courier_rewards(tables, runs).withColumn("payee_type", F.lit("courier"))))
    rewards = rewards.where(F.col("month") < F.trunc("run_at", "month"))
    # A reward is owed at its run and taken off again at the next one, which leaves the change between the two.
    owed = F.explode(F.array(F.struct("run_at", "amount"),
                             F.struct(F.col("next_run").alias("run_at"), (-F.col("amount")).alias("amount"))))
    amounts = rewards.select("payee_type", "payee_key", "month", owed.alias("owed")).select(
        "payee_type", "payee_key", "month", "owed.*").where("run_at is not null")
    paid = store.read_log(PAID, PAID_SCHEMA)
    if paid is not None:
        amounts = amounts.unionByName(paid.withColumn("run_at", _at(runs[0])).withColumn("amount", -F.col("amount")))
    due = amounts.groupBy("payee_type", "payee_key", "month", "run_at").agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount")).where("amount != 0")
    store.append(PAID, due)


def payouts(paid: DataFrame) -> DataFrame:
    """Per payee and run, the reward of the month before the run, the corrections to earlier months and their sum."""
    newest = F.col("month") == F.add_months(F.trunc("run_at", "month"), -1)
    sums = [F.sum(F.when(part, F.col("amount")).otherwise(0)).cast("decimal(18,2)").alias(name)
            for name, part in (("month_reward", newest), ("corrections", ~newest), ("payout", F.lit(True)))]
    return paid.groupBy("payee_type", "payee_key", "run_at").agg(*sums).where("month_reward != 0 or corrections != 0")


def payout_runs(spark: SparkSession, data_dir: str, last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """Every monthly payout from the first sale or delivery up to ``last_run``, each from what was known then."""
    prepare(spark)
    tables = {name: read_table(spark, data_dir, name) for name in SOURCES}
    store = TableStore(spark, new_workspace(spark, "payouts"))
    first = [tables["outbox"].agg(F.min("event_ts")).first()[0],
             tables["delivery_records"].agg(F.min("fetched_at")).first()[0]]
    pay(store, tables, list(run_times(min([at for at in first if at], default=last_run), last_run)))
    paid = store.read_log(PAID, PAID_SCHEMA)
    return payouts(paid if paid is not None else spark.createDataFrame([], PAID_SCHEMA))
