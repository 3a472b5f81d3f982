"""Landed files that are unlike the usual ones, read by triggered runs. All rows are made up."""

import datetime as dt
import os
from collections import Counter

import pytest
from tallyhall.operators.components import connected_components
from tallyhall.schema import SALES_COLUMNS
from tallyhall.streaming import ingest


def land(folder, name, rows, columns=SALES_COLUMNS, days_old=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as file:
        file.write("\n".join([",".join(columns), *rows]) + "\n")
    at = os.path.getmtime(path) - days_old * 86400
    os.utime(path, (at, at))


def line(product, address="1 Low Road", columns=SALES_COLUMNS):
    values = {"transaction_id": "TX1", "product_id": product, "delivery_address": f'"{address}"', "zip_code": "02134", "price": "2.50"}
    return ",".join(values.get(c, "") for c in columns)


@pytest.fixture
def paths(scratch):
    p = ingest.IngestPaths(f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/state")
    os.makedirs(p.landing)
    return p


def products(spark, paths):
    ingest.ingest_available(spark, paths)
    return Counter(r["product_id"] for r in ingest.read_bronze(spark, paths).collect())


def test_types_do_not_depend_on_the_first_files(spark, paths):
    assert products(spark, paths) == {}
    land(paths.landing, "a.csv", [])
    land(paths.landing, "b.csv", [line("123")])
    assert products(spark, paths) == {"123": 1}
    land(paths.landing, "c.csv", [line("SKU-1")])
    assert products(spark, paths) == {"123": 1, "SKU-1": 1}
    assert {str(r["price"]) for r in ingest.read_bronze(spark, paths).collect()} == {"2.50"}


def test_old_files_are_read_and_overwrites_ignored(spark, paths):
    land(paths.landing, "new.CSV", [line("1")], days_old=10)
    land(paths.landing, "old.csv", [line("2")], days_old=30)
    assert products(spark, paths) == {"1": 1, "2": 1}
    land(paths.landing, "new.CSV", [line("3")])
    land(paths.landing, "next.csv", [line("4")])
    assert products(spark, paths) == {"1": 1, "2": 1, "4": 1}


def test_wide_files_and_line_breaks_inside_values(spark, paths):
    wide = [*[f"extra{i}" for i in range(60)], *SALES_COLUMNS]
    land(paths.landing, "wide.csv", [line("1", "2 High Road\nBack door", wide), line("2", columns=wide)], wide)
    assert products(spark, paths) == {"1": 1, "2": 1}
    assert {r["delivery_address"] for r in ingest.read_bronze(spark, paths).collect()} == {"2 High Road\nBack door", "1 Low Road"}


def test_long_chain_is_one_component_after_few_rounds(spark):
    order = [0, 1023, *range(1, 1023)]
    links = [*zip(order, order[1:]), (5000, 5001), (7, 7), (None, 3)]
    rounds = []
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), rounds).collect()}
    assert found == {**dict.fromkeys(range(1024), 0), 5000: 5000, 5001: 5000}
    assert len(rounds) < 20
