"""Reports over several systems, against DuckDB and against counting in plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from larder.operators.resolve import gate_until_first_miss
from larder.plans import insights
from tests.helpers import duckdb_rows, normalized, spark_rows

CASES = [
    ("reconcile_orders", insights.reconcile_orders, insights.RECONCILE_ORDERS_SQL),
    ("user_retention", insights.user_retention, insights.USER_RETENTION_SQL),
    ("assign_bonus_ranks", insights.assign_bonus_ranks, insights.ASSIGN_BONUS_RANKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    got = normalized(spark_rows(job(spark, sf001)))
    want = normalized(duckdb_rows(sf001, sql))
    assert len(got) > 0
    assert got == want


def test_product_pairs_match_counting(spark):
    orders = {"o1": ("r1", "abc"), "o2": ("r1", "ab"), "o3": ("r1", "d"), "o4": ("r2", "ba"), "o5": ("r1", "ca")}
    rows = [(restaurant, order, item) for order, (restaurant, items) in orders.items() for item in items]
    sales = spark.createDataFrame(rows + rows[:2], "restaurant_key string, order_key string, product_key string")
    together, alone, n = Counter(), Counter(), Counter()
    for restaurant, items in orders.values():
        n[restaurant] += 1
        alone.update((restaurant, item) for item in items)
        together.update((restaurant, *pair) for pair in combinations(sorted(items), 2))
    want = [(r, a, b, k, alone[r, a], alone[r, b], k * n[r] / (alone[r, a] * alone[r, b]))
            for (r, a, b), k in together.items()]
    assert normalized(spark_rows(insights.build_product_pairs(sales))) == normalized(want)
    assert insights.build_product_pairs(sales.limit(0)).count() == 0


def test_retention_laws(spark, sf001):
    cohorts = defaultdict(dict)
    for row in insights.user_retention(spark, sf001).collect():
        cohorts[row.cohort_month][row.months_since] = row
    assert all(months[0].retention == 1 and sorted(months) == list(range(len(months))) for months in cohorts.values())


def test_gate_reads_its_input_once(spark, tmp_path):
    path = str(tmp_path / "orders")
    spark.createDataFrame([(1, True), (2, True), (3, False), (4, True)], "id int, ok boolean").write.parquet(path)
    accepted, held = gate_until_first_miss(spark.read.parquet(path), ["id"], "ok")
    assert [r.id for r in accepted.orderBy("id").collect()] == [1, 2]
    assert [r.id for r in held.orderBy("id").collect()] == [3, 4]
    assert not any(path in file for file in accepted.inputFiles())
