"""Staging layer: raw exports landed one row per source object.

Document collections (restaurants, users, orders) are reduced to the latest
version of each object and stored as canonical JSON; bonus-system tables are
copied by id; courier API records are keyed by a payload field. Each landing
function computes the staging table a full load from an empty staging area
produces; :mod:`larder.plans.incremental` applies the same functions to
cursor-bounded batches and merges them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.json_text import canonical_json, decode, decoded_ok, is_json
from larder.functions.time import parse_api_ts, to_second
from larder.operators.dedup import latest_per_key
from larder.operators.keys import assign_surrogate_keys
from larder.schemas import COURIER, DELIVERY
from larder.sources.tables import read_table

COLLECTIONS = (("restaurants", "restaurant_docs"), ("users", "user_docs"), ("orders", "order_docs"))
INITIAL_TS = dt.datetime(2022, 1, 1)
DEFAULT_AS_OF = dt.datetime(2025, 7, 1)
OUTBOX_HORIZON_DAYS = 8
DOC_BATCH_LIMIT = 10_000

STAGED_COLUMNS = ["id", "object_id", "object_value", "update_ts"]


# --- document collections -------------------------------------------------

def _valid_first(raw: DataFrame) -> DataFrame:
    # The JSON check is a column, not a filter: a filter on it would be pushed
    # into the scan (below any rebalancing) and the parse would run twice.
    return raw.select(is_json("doc").alias("_valid"), "object_id", "update_ts", "ingested_at", "doc")


def document_versions(raw: DataFrame) -> DataFrame:
    """One row per JSON version ``(object_id, update_ts)``: the later ``ingested_at``, then the greater doc.

    Repeated export rows collapse into one; rows whose doc is not JSON are
    never chosen, and a version with no JSON row is left out.
    """
    picked = latest_per_key(_valid_first(raw), ["object_id", "update_ts"], ["_valid", "ingested_at", "doc"])
    return picked.where(F.col("_valid")).drop("_valid")


def latest_documents(raw: DataFrame) -> DataFrame:
    """Per object the latest JSON version (update_ts, then ingested_at, then doc).

    Columns: object_id, update_ts, ingested_at, doc, first_ingested_at.
    Texts that are not JSON are never staged. Validity leads the ordering and
    is checked on the winner, after the aggregate.
    """
    picked = latest_per_key(_valid_first(raw), ["object_id"], ["_valid", "update_ts", "ingested_at", "doc"],
                            extra={"first_ingested_at": F.min(F.when(F.col("_valid"), F.col("ingested_at")))})
    return picked.where(F.col("_valid")).drop("_valid")


def document_arrivals(raw: DataFrame) -> DataFrame:
    """``object_id`` and ``first_ingested_at`` of the objects in :func:`latest_documents`, without moving their texts."""
    return _valid_first(raw).where("_valid").groupBy("object_id").agg(F.min("ingested_at").alias("first_ingested_at"))


def stage_documents(raw: DataFrame) -> DataFrame:
    """Staging envelope for a collection: latest version per object as canonical JSON, with a surrogate id.

    Ids follow arrival order. Only the winning version of each object is
    canonicalised.
    """
    latest = latest_documents(raw).withColumn("object_value", canonical_json("doc"))
    return assign_surrogate_keys(latest, ["first_ingested_at", "object_id"])


def canonical_versions(raw: DataFrame, collection: str) -> DataFrame:
    """Every JSON version of a collection as canonical text, tagged with the collection name."""
    return document_versions(raw).select(F.lit(collection).alias("collection"), "object_id", "update_ts",
                                         canonical_json("doc").alias("object_value"))


def version_summary(raw: DataFrame, collection: str) -> DataFrame:
    """Latest version per object with first arrival, version count and row count."""
    latest = latest_per_key(
        raw.select("object_id", "update_ts", "ingested_at", "doc"), ["object_id"],
        ["update_ts", "ingested_at", "doc"],
        extra={"first_ingested_at": F.min("ingested_at"),
               "versions": F.count_distinct("update_ts"),
               "row_count": F.count(F.lit(1))})
    return latest.select(F.lit(collection).alias("collection"), "object_id", "update_ts", "doc",
                         "first_ingested_at", "versions", "row_count")


def rows_after(raw: DataFrame, cursor_ts, cursor_key: str) -> DataFrame:
    """Export rows strictly after the cursor pair ``(update_ts, object_id)``, compared at full precision."""
    after = F.struct("update_ts", "object_id") > F.struct(
        F.lit(cursor_ts).cast("timestamp_ntz"), F.lit(cursor_key))
    # The comparison of the pair cannot reach the scan; the one of its first part can and skips old row groups.
    return raw.where(F.col("update_ts") >= F.lit(cursor_ts).cast("timestamp_ntz")).where(after)


def versions_after(raw: DataFrame, cursor_ts, cursor_key: str) -> DataFrame:
    """One row per version ``(update_ts, object_id)`` after the cursor: the later ``ingested_at``, then the greater doc.

    A copy takes versions as they are, so texts that are not JSON count too.
    """
    rows = rows_after(raw, cursor_ts, cursor_key).select("object_id", "update_ts", "ingested_at", "doc")
    return latest_per_key(rows, ["object_id", "update_ts"], ["ingested_at", "doc"])


def next_batch(raw: DataFrame, cursor_ts=INITIAL_TS, cursor_key: str = "", n: int = DOC_BATCH_LIMIT) -> DataFrame:
    """The ``n`` smallest versions past the cursor pair, in cursor order (a top-n, planned as TakeOrderedAndProject)."""
    return (versions_after(raw, cursor_ts, cursor_key)
            .orderBy("update_ts", "object_id").limit(n)
            .select("object_id", "update_ts", "doc"))


def catch_up_runs(raw: DataFrame, cursor_ts=INITIAL_TS, cursor_key: str = "",
                  n: int = DOC_BATCH_LIMIT) -> DataFrame:
    """The runs a batch-limited copy makes to catch up from the cursor to the end of the export.

    Run k takes the versions ranked ``(k-1)*n+1 .. k*n`` past the cursor; the
    cursor after a run is its last pair. Ranks come from the exact, distributed
    surrogate-key operator, so no run is simulated on the driver.
    """
    versions = versions_after(raw, cursor_ts, cursor_key).select("update_ts", "object_id")
    ranked = assign_surrogate_keys(versions, ["update_ts", "object_id"], id_col="_rank")
    runs = ranked.withColumn("run", F.floor((F.col("_rank") - 1) / F.lit(n)).cast("bigint") + 1)
    return (runs.groupBy("run")
            .agg(F.count(F.lit(1)).alias("rows_taken"), F.max(F.struct("update_ts", "object_id")).alias("_c"))
            .select("run", "rows_taken", F.col("_c.update_ts").alias("cursor_update_ts"),
                    F.col("_c.object_id").alias("cursor_object_id")))


# --- bonus system ----------------------------------------------------------

def stage_by_id(raw: DataFrame, cursor_id: int = -1) -> DataFrame:
    """Rows with ``id`` above the cursor, one per id (a relational copy keyed by id)."""
    return raw.where(F.col("id") > F.lit(cursor_id)).dropDuplicates(["id"])


def outbox_window(outbox: DataFrame, as_of=DEFAULT_AS_OF, cursor_id: int = -1,
                  horizon_days: int = OUTBOX_HORIZON_DAYS) -> DataFrame:
    """Outbox events past the id cursor and strictly inside the look-back horizon before ``as_of``."""
    start = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return outbox.where((F.col("id") > F.lit(cursor_id)) & (F.col("event_ts") > start))


# --- courier API -------------------------------------------------------------

def api_records(records: DataFrame, schema, key_field: str) -> DataFrame:
    """API records with their decoded key ``_key`` (null when the body is not JSON or lacks the key)."""
    decoded = records.select("fetched_at", "body", decode("body", schema).alias("p"))
    return decoded.select("fetched_at", "body", F.when(decoded_ok(F.col("p")), F.col(f"p.{key_field}")).alias("_key"))


def _latest_keyed(recs: DataFrame) -> DataFrame:
    # Keyless records group together under a null key and are dropped by a
    # flag inside the winner, checked after the aggregate: a filter on the
    # decoded key itself would be pushed into the scan and parse twice.
    flagged = recs.select(F.col("_key").isNotNull().alias("_has_key"), F.col("_key").alias("object_id"),
                          "fetched_at", "body")
    latest = latest_per_key(flagged, ["object_id"], ["_has_key", "fetched_at", "body"],
                            extra={"first_fetched_at": F.min("fetched_at")})
    return latest.where(F.col("_has_key")).drop("_has_key")


def stage_api_records(records: DataFrame, schema, key_field: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Land API records keyed by a payload field: returns ``(staged, rejects)``.

    Staged: one row per key, the body fetched last (ties: greater body text)
    as canonical JSON, stamped with ``as_of``. Rejects: distinct bodies that
    are not JSON or lack the key.
    """
    recs = api_records(records, schema, key_field)
    latest = _latest_keyed(recs)
    staged = (latest.withColumn("object_value", canonical_json("body"))
              .withColumn("update_ts", F.lit(as_of).cast("timestamp_ntz")))
    staged = assign_surrogate_keys(staged, ["first_fetched_at", "object_id"])
    rejects = recs.where(F.col("_key").isNull()).select("body").distinct()
    return staged, rejects


def stage_couriers(records: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    return stage_api_records(records, COURIER, "_id", as_of)


def stage_deliveries(records: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    return stage_api_records(records, DELIVERY, "order_id", as_of)


def latest_deliveries(records: DataFrame) -> DataFrame:
    """Staged delivery bodies without ids: per order_id the record fetched last."""
    return _latest_keyed(api_records(records, DELIVERY, "order_id")).drop("first_fetched_at")


def delivery_window_cursor(staged_bodies: DataFrame, previous=INITIAL_TS) -> DataFrame:
    """Next fetch window start: greatest ``delivery_ts`` among loaded records, cut to the second."""
    ts = parse_api_ts(decode("body", DELIVERY)["delivery_ts"])
    return staged_bodies.agg(F.greatest(F.max(to_second(ts)), F.lit(previous).cast("timestamp_ntz")).alias("cursor_ts"))


# --- jobs over raw export folders ------------------------------------------

def land_documents_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stage_documents(read_table(spark, data_dir, table)).select(*STAGED_COLUMNS)


def land_restaurant_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging table of restaurant documents."""
    return land_documents_job(spark, data_dir, "restaurant_docs")


def land_user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging table of user documents."""
    return land_documents_job(spark, data_dir, "user_docs")


def land_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging table of order documents."""
    return land_documents_job(spark, data_dir, "order_docs")


def land_bonus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging copy of the bonus ranks, one row per id."""
    return stage_by_id(read_table(spark, data_dir, "ranks")).select(
        "id", "name", "bonus_percent", "min_payment_threshold")


def land_bonus_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging copy of bonus-system users, mapping bonus ids to order-system user ids."""
    return stage_by_id(read_table(spark, data_dir, "bonus_users")).select("id", "order_user_id")


def land_outbox_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outbox events inside the look-back horizon, copied unchanged."""
    return outbox_window(read_table(spark, data_dir, "outbox"), as_of).select(
        "id", "event_ts", "event_type", "event_value")


def land_courier_records(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staging envelope of couriers, keyed by the courier's ``_id``."""
    staged, _ = stage_couriers(read_table(spark, data_dir, "courier_records"), as_of)
    return staged.select(*STAGED_COLUMNS)


def land_delivery_records(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staging envelope of deliveries, keyed by ``order_id``."""
    staged, _ = stage_deliveries(read_table(spark, data_dir, "delivery_records"), as_of)
    return staged.select(*STAGED_COLUMNS)


def canonical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document version of the three collections as canonical JSON."""
    parts = [canonical_versions(read_table(spark, data_dir, t), c) for c, t in COLLECTIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per document of each collection, with arrival and version counts."""
    parts = [version_summary(read_table(spark, data_dir, t), c) for c, t in COLLECTIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def next_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first batch of order versions past the initial cursor."""
    return next_batch(read_table(spark, data_dir, "order_docs"))


def catch_up_document_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a 10,000-version copy of the order collection from the initial cursor to the end."""
    return catch_up_runs(read_table(spark, data_dir, "order_docs"))


# --- reference SQL (DuckDB over the raw tables registered as views) -------------------

# The rank table copied as it is, one row per id.
BONUS_RANKS_SQL = """
SELECT DISTINCT id, name, bonus_percent, min_payment_threshold FROM ranks
"""

# The bonus user table copied as it is, one row per id.
BONUS_USERS_SQL = """
SELECT DISTINCT id, order_user_id FROM bonus_users
"""

# Outbox events strictly inside the 8 days before 2025-07-01.
OUTBOX_IN_HORIZON_SQL = """
SELECT id, event_ts, event_type, event_value FROM outbox
WHERE event_ts > TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 8 DAY
"""

# Latest version per document of each collection, with first arrival and counts.
LATEST_DOCUMENT_VERSIONS_SQL = """
WITH all_docs AS (
    SELECT 'restaurants' AS collection, object_id, update_ts, ingested_at, doc FROM restaurant_docs
    UNION ALL SELECT 'users', object_id, update_ts, ingested_at, doc FROM user_docs
    UNION ALL SELECT 'orders', object_id, update_ts, ingested_at, doc FROM order_docs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY collection, object_id
                                 ORDER BY update_ts DESC, ingested_at DESC, doc DESC) AS rn
    FROM all_docs
), stats AS (
    SELECT collection, object_id, min(ingested_at) AS first_ingested_at,
           count(DISTINCT update_ts) AS versions, count(*) AS row_count
    FROM all_docs GROUP BY collection, object_id
)
SELECT r.collection, r.object_id, r.update_ts, r.doc, s.first_ingested_at,
       CAST(s.versions AS BIGINT) AS versions, CAST(s.row_count AS BIGINT) AS row_count
FROM ranked r JOIN stats s USING (collection, object_id)
WHERE r.rn = 1
"""

# The first 10,000 order versions after the initial cursor, in cursor order.
NEXT_ORDER_BATCH_SQL = """
WITH ranked AS (
    SELECT object_id, update_ts, doc,
           row_number() OVER (PARTITION BY object_id, update_ts ORDER BY ingested_at DESC, doc DESC) AS rn
    FROM order_docs
    WHERE (update_ts, object_id) > (TIMESTAMP '2022-01-01 00:00:00', '')
)
SELECT object_id, update_ts, doc FROM ranked WHERE rn = 1
ORDER BY update_ts, object_id LIMIT 10000
"""
