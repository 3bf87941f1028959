"""Incremental loads: cursor-bounded landing, stable ids across runs and mart maintenance.

Every load reads its cursor, takes what is new, writes the merged table and
only then saves the cursor. Merges are idempotent, so a run repeated after a
stop leaves the same state. Landed source rows are also kept in an
append-only log per source, which is what the star-schema builders read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.dedup import latest_per_key
from larder.operators.keys import assign_surrogate_keys
from larder.operators.merge import new_log_rows, upsert_by_key
from larder.plans.marts import SINCE, closed_order_sales, restaurant_names, settlement_amounts, settlement_sums
from larder.functions.json_text import canonical_json
from larder.plans.staging import (DEFAULT_AS_OF, INITIAL_TS, OUTBOX_HORIZON_DAYS, api_records, delivery_window_cursor,
                                  document_arrivals, latest_documents, outbox_window, rows_after)
from larder.schemas import API_RECORDS, COURIER, DELIVERY, DOC_EXPORT, OUTBOX
from larder.session import stored
from larder.sources.parts import upsert
from larder.sources.store import TableStore

DOC_STAGING = {"restaurant_docs": "stg_restaurants", "user_docs": "stg_users", "order_docs": "stg_orders"}


def carry_ids(fresh: DataFrame, previous: DataFrame | None, key: str | Sequence[str], order: Sequence[str],
              id_col: str = "id", taken: DataFrame | None = None) -> DataFrame:
    """Give ``fresh`` rows the id their key had in ``previous``; new keys get ids above its maximum.

    New keys are numbered in ``order``. This keeps surrogate ids stable when a
    table is recomputed on every run. When ``previous`` is only a part of a
    table, ``taken`` is the whole one, whose ids new keys must not repeat.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if previous is None and list(order) == [id_col]:
        return fresh
    if id_col in order:  # the builder already ranked the rows in arrival order
        order = ["_arrival" if column == id_col else column for column in order]
        ranked = fresh.withColumnRenamed(id_col, "_arrival")
        return carry_ids(ranked, previous, key, order, id_col, taken).drop("_arrival")
    base = fresh.drop(id_col)
    if previous is None:
        return assign_surrogate_keys(base, order, id_col=id_col)
    known = previous.select(*keys, id_col)
    joined = base.join(known, keys, "left")
    old = joined.where(F.col(id_col).isNotNull())
    start = (previous if taken is None else taken).select(F.max(id_col)).scalar()
    new = assign_surrogate_keys(joined.where(F.col(id_col).isNull()).drop(id_col), order, id_col=id_col,
                                start_after=start)
    return old.unionByName(new.select(*old.columns))


# --- staging ------------------------------------------------------------------------

def number_objects(staged: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Give the first rows of a staging table ids in order of arrival.

    ``arrivals`` holds each staged ``object_id`` and its first time. Only
    these are ranked; the texts stay where they were grouped.
    """
    ids = assign_surrogate_keys(arrivals, [arrivals.columns[1], "object_id"])
    without_key = ids.where(F.col("object_id").isNull()).select(F.max("id")).scalar()
    return (staged.join(ids.select("object_id", "id"), "object_id", "left")
            .withColumn("id", F.coalesce("id", without_key)))


def merge_documents(current: DataFrame | None, versions: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Staging after a batch of document versions: per object the greater (update_ts, ingested_at, doc).

    A version older than the staged one never replaces it; the first id of an
    object is kept. See :func:`carry_ids` for ``taken``.
    """
    cand = latest_documents(versions)
    if current is None:
        return number_objects(cand, document_arrivals(versions))
    both = current.drop("id", "object_value").unionByName(cand)
    merged = latest_per_key(both, ["object_id"], ["update_ts", "ingested_at", "doc"],
                            extra={"first_ingested_at": F.min("first_ingested_at")})
    return carry_ids(merged, current, "object_id", ["first_ingested_at", "object_id"], taken=taken)


def upsert_documents(store: TableStore, table: str, versions: DataFrame) -> DataFrame:
    """Merge document versions into their staging table, rewriting only the parts that hold their objects."""
    return upsert(store, table, versions, ["object_id"], lambda part, whole: merge_documents(part, versions, whole),
                  {"object_value": canonical_json("doc")})


def land_documents(store: TableStore, raw: DataFrame, source: str, limit: int | None = None) -> int:
    """One landing run of a document collection past its ``(update_ts, object_id)`` cursor.

    Takes at most ``limit`` versions (all when None); returns how many.
    """
    table = DOC_STAGING[source]
    cursor = store.cursor(table, [INITIAL_TS, ""])
    rows = rows_after(raw, cursor[0], cursor[1])
    versions = rows.select("update_ts", "object_id").distinct()
    if limit is not None:
        versions = versions.orderBy("update_ts", "object_id").limit(limit)
    top = versions.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("update_ts", "object_id")).alias("c")).first()
    if top["n"] == 0:
        return 0
    last = F.struct(F.lit(top["c"]["update_ts"]).cast("timestamp_ntz"), F.lit(top["c"]["object_id"]))
    rows = rows.where(F.struct("update_ts", "object_id") <= last).select("object_id", "update_ts", "ingested_at", "doc")
    # The log keeps every row, texts that are not JSON included, because the quarantine lists those.
    store.append(f"{source}_log", rows)
    upsert_documents(store, table, rows)
    store.save_cursor(table, [top["c"]["update_ts"], top["c"]["object_id"]])
    return int(top["n"])


def land_by_id(store: TableStore, raw: DataFrame, table: str, limit: int | None = None) -> int:
    """One run of an id-keyed relational copy: rows past the id cursor, upserted on id."""
    cursor = store.cursor(table, -1)
    batch = raw.where(F.col("id") > F.lit(cursor))
    if limit is not None:
        batch = batch.orderBy("id").limit(limit)
    top = batch.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    if top["n"] == 0:
        return 0
    batch = batch.dropDuplicates(["id"])
    upsert(store, table, batch, ["id"], lambda part, _: batch if part is None else upsert_by_key(part, batch, ["id"]))
    store.save_cursor(table, int(top["m"]))
    return int(top["n"])


def land_outbox(store: TableStore, outbox: DataFrame, as_of=DEFAULT_AS_OF,
                horizon_days: int | None = OUTBOX_HORIZON_DAYS) -> int:
    """Append outbox events past the id cursor and inside the horizon; a conflicting repeat fails.

    ``horizon_days=None`` loads the whole history past the cursor (a backfill).
    """
    cursor = store.cursor("stg_outbox", -1)
    if horizon_days is None:
        batch = outbox.where(F.col("id") > F.lit(cursor))
    else:
        batch = outbox_window(outbox, as_of, cursor, horizon_days)
    top = batch.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    if top["n"] == 0:
        return 0
    # Rows past the cursor can only be in the log when a run stopped before it saved the cursor.
    landed = store.read_log("stg_outbox", OUTBOX)
    past_cursor = batch.limit(0) if landed is None else landed.where(F.col("id") > F.lit(cursor))
    store.append("stg_outbox", new_log_rows(past_cursor, batch, "id"))
    store.save_cursor("stg_outbox", int(top["m"]))
    return int(top["n"])


def merge_api_records(current: DataFrame | None, records: DataFrame, as_of, taken: DataFrame | None = None) -> DataFrame:
    """Staging after ``object_id, fetched_at, body`` records: per key the record fetched last (ties: greater body)."""
    good = records.withColumn("first_fetched_at", F.col("fetched_at"))
    if current is not None:
        good = good.unionByName(current.select("object_id", "fetched_at", "body", "first_fetched_at"))
    latest = latest_per_key(good, ["object_id"], ["fetched_at", "body"],
                            extra={"first_fetched_at": F.min("first_fetched_at")})
    staged = latest.withColumn("update_ts", F.lit(as_of).cast("timestamp_ntz"))
    if current is None:
        return number_objects(staged, staged.select("object_id", "first_fetched_at"))
    return carry_ids(staged, current, "object_id", ["first_fetched_at", "object_id"], taken=taken)


def upsert_api_records(store: TableStore, table: str, records: DataFrame, schema, key_field: str,
                       as_of) -> tuple[DataFrame, DataFrame]:
    """Merge API records into their staging table; returns the table and the records without a key."""
    recs = api_records(records, schema, key_field)
    keyed = recs.where(F.col("_key").isNotNull()).select(F.col("_key").alias("object_id"), "fetched_at", "body")
    staged = upsert(store, table, keyed, ["object_id"], lambda part, whole: merge_api_records(part, keyed, as_of, whole),
                    {"object_value": canonical_json("body")})
    return staged, recs.where(F.col("_key").isNull()).select("fetched_at", "body")


def land_api(store: TableStore, records: DataFrame, source: str, as_of=DEFAULT_AS_OF) -> None:
    """Land the courier or delivery records that the source's log lacks.

    Bodies without a key go to ``<source>_rejects``, each once. The log is
    written after the tables built from it, so records of a stopped run are
    taken again. The cursor is the start of the next window to fetch: the
    latest ``delivery_ts`` for deliveries, ``as_of`` for couriers.
    """
    schema, key, table = ((COURIER, "_id", "stg_couriers") if source == "courier_records"
                          else (DELIVERY, "order_id", "stg_deliveries"))
    new = stored(records.select("fetched_at", "body").distinct()
                 .join(source_log(store, source), ["fetched_at", "body"], "left_anti"), source)
    if new.isEmpty():
        return
    _, rejects = upsert_api_records(store, table, new, schema, key, as_of)
    bodies = rejects.groupBy("body").agg(F.min("fetched_at").alias("fetched_at")).select("fetched_at", "body")
    known = store.read_log(f"{source}_rejects", API_RECORDS)
    store.append(f"{source}_rejects", bodies if known is None else bodies.join(known, "body", "left_anti"))
    store.append(f"{source}_log", new)
    if source == "delivery_records":
        as_of = delivery_window_cursor(new, store.cursor(table, INITIAL_TS)).first().cursor_ts
    store.save_cursor(table, as_of)


def source_log(store: TableStore, source: str) -> DataFrame:
    """Every landed row of a source, as an export-shaped frame (empty when nothing landed)."""
    schema = {"restaurant_docs": DOC_EXPORT, "user_docs": DOC_EXPORT, "order_docs": DOC_EXPORT,
              "courier_records": API_RECORDS, "delivery_records": API_RECORDS}[source]
    df = store.read_log(f"{source}_log", schema)
    return df if df is not None else store.spark.createDataFrame([], schema)


# --- settlement maintenance ----------------------------------------------------------

def settle_touched_days(mart: DataFrame | None, touched: DataFrame, sales: DataFrame, orders: DataFrame,
                        times: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Mart after recomputing every (restaurant_key, settlement_date) in ``touched`` from all its facts.

    Untouched rows are kept as they are; touched rows are replaced, and a
    touched day that no longer has facts disappears.
    """
    per_order = closed_order_sales(sales, orders, times, SINCE)
    days = touched.select("restaurant_key", "settlement_date").distinct()
    affected = per_order.join(days, ["restaurant_key", "settlement_date"], "left_semi")
    sums = settlement_sums(affected, ["restaurant_key", "settlement_date"])
    g = sums.join(restaurant_names(restaurants), "restaurant_key")
    fresh = g.select("restaurant_key", "restaurant_name", "settlement_date", *settlement_amounts(g))
    if mart is None:
        return fresh
    kept = mart.join(days, ["restaurant_key", "settlement_date"], "left_anti")
    return kept.unionByName(fresh)


def upsert_settlement(store: TableStore, days: DataFrame, sales: DataFrame, orders: DataFrame,
                      times: DataFrame | None, restaurants: DataFrame) -> DataFrame:
    """Settle the restaurant-days in ``days`` anew; files without any of their dates stay as they are."""
    return upsert(store, "dm_settlement_report", days, ["settlement_date"],
                  lambda part, _: settle_touched_days(part, days, sales, orders, times, restaurants))


def settle_new_sales(store: TableStore, sales: DataFrame, orders: DataFrame, times: DataFrame | None,
                     restaurants: DataFrame) -> DataFrame:
    """Bring the stored settlement up to date with the sales of events past its cursor."""
    new = sales.where(F.col("event_id") > store.cursor("cdm_settlement_events", -1))
    last = new.agg(F.max("event_id")).first()[0]
    if last is None:
        return store.read("dm_settlement_report")
    days = stored(touched_days(new, orders, times), "touched-days")
    mart = upsert_settlement(store, days, sales, orders, times, restaurants)
    store.save_cursor("cdm_settlement_events", last)
    return mart


def touched_days(new_sales: DataFrame, orders: DataFrame, times: DataFrame | None) -> DataFrame:
    """Restaurant-days of the orders that new or changed sales rows belong to.

    With ``times=None`` the sales rows carry their order's restaurant and time.
    """
    if times is None:
        return new_sales.select("restaurant_key", F.to_date("order_ts").alias("settlement_date")).distinct()
    o = orders.select("order_key", "restaurant_key")
    t = times.select("order_key", F.col("date").alias("settlement_date"))
    return new_sales.select("order_key").distinct().join(o, "order_key").join(t, "order_key").select(
        "restaurant_key", "settlement_date").distinct()


def reference_cursor_settlement(sales: DataFrame, events: DataFrame, orders: DataFrame, times: DataFrame,
                                restaurants: DataFrame, every_minutes: int = 15) -> DataFrame:
    """The mart a strict ``date > max(settlement_date)`` cursor leaves behind, run every ``every_minutes``.

    A fact becomes visible at the first run after its event arrived. A date
    is settled at the first run that sees any of its facts, provided no fact
    of a later date was seen before that run; it is then frozen with the
    facts visible at that run, and dates overtaken by a later one are never
    settled. Expressed as aggregates over runs instead of a replay: the run
    table has one row per schedule slot that saw facts.
    """
    step = every_minutes * 60
    arrival = events.select("event_id", "event_ts")
    per_order_run = (sales.join(arrival, "event_id")
                     .withColumn("run", (F.floor(F.unix_micros(F.col("event_ts").cast("timestamp")) / 1e6 / step) + 1)
                                 .cast("bigint"))
                     .groupBy("order_key").agg(F.max("run").alias("run")))
    per_order = closed_order_sales(sales, orders, times, SINCE).join(per_order_run, "order_key")
    date_first = per_order.groupBy("settlement_date").agg(F.min("run").alias("first_run"))
    run_max = per_order.groupBy("run").agg(F.max("settlement_date").alias("run_max_date"))
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    seen_before = run_max.select("run", F.max("run_max_date").over(upto).alias("prior_max"))
    settled = (date_first.join(seen_before, date_first["first_run"] == seen_before["run"])
               .where(F.col("prior_max").isNull() | (F.col("settlement_date") > F.col("prior_max")))
               .select("settlement_date", "first_run"))
    visible = per_order.join(settled, "settlement_date").where(F.col("run") <= F.col("first_run"))
    sums = settlement_sums(visible, ["restaurant_key", "settlement_date"])
    g = sums.join(restaurant_names(restaurants), "restaurant_key")
    return g.select("restaurant_key", "restaurant_name", "settlement_date", *settlement_amounts(g))
