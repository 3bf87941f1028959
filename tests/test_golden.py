"""The hand-built dataset end to end: both marts in both modes."""

import datetime as dt
from decimal import Decimal

import pytest

from larder.plans import marts
from tests import golden

AS_OF = dt.datetime(2022, 11, 10)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return golden.write(spark, str(tmp_path_factory.mktemp("golden")))


def D(x):
    return Decimal(x)


def test_settlement(spark, golden_dir):
    rows = sorted(tuple(r) for r in marts.mart_restaurant_settlement(spark, golden_dir).collect())
    assert rows == [
        ("r1", "r1", dt.date(2022, 10, 5), 2, D("550.50"), D("70.00"), D("25.03"), D("137.63"), D("342.88")),
        ("r2", "r2", dt.date(2022, 10, 6), 1, D("99.99"), D("0.00"), D("5.00"), D("25.00"), D("74.99")),
    ]


def test_courier_ledger_original(spark, golden_dir):
    rows = sorted(tuple(r) for r in marts.mart_courier_ledger(spark, golden_dir, AS_OF).collect())
    assert rows == [
        ("c1", "c1", 2022, 10, 2, D("5000.00"), D("4.00"), D("1250.00"), D("450.00"), D("110.00"), D("532.00")),
        ("c2", "c2", 2022, 10, 1, D("1000.00"), D("4.00"), D("250.00"), D("150.00"), D("0.00"), D("142.50")),
    ]


def test_courier_ledger_corrected(spark, golden_dir):
    rows = sorted(tuple(r) for r in marts.mart_courier_ledger_corrected(spark, golden_dir, AS_OF).collect())
    assert rows == [
        ("c1", "c1", 2022, 10, 2, D("5000.00"), D("4.00"), D("1250.00"), D("400.00"), D("110.00"), D("504.50")),
        ("c2", "c2", 2022, 10, 2, D("1500.00"), D("4.50"), D("375.00"), D("350.00"), D("20.00"), D("369.00")),
    ]


def test_settlement_by_version_matches_single_version(spark, golden_dir):
    by_version = marts.mart_restaurant_settlement_by_version(spark, golden_dir)
    plain = marts.mart_restaurant_settlement(spark, golden_dir)
    assert sorted(tuple(r)[:9] for r in by_version.collect()) == sorted(tuple(r) for r in plain.collect())
