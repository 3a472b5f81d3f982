"""Run-by-run maintenance ends equal to the full build, and never rewrites what it need not."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import gold, quality, star
from tallyhall.plans import incremental
from tallyhall.streaming import ingest
from tests import fixture


def _runs(spark):
    silver = quality.expect_or_drop(fixture.bronze(spark), [quality.VALID_TRANSACTION])
    # Two made-up runs: the first file, then the second.
    return silver, [silver.where(F.col("filesource").endswith("sales_01.csv")), silver.where(F.col("filesource").endswith("sales_02.csv"))]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_gold_merge_equals_full_build(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-merge-")
    silver, runs = _runs(spark)
    for i, new in enumerate(runs, start=1):
        incremental.append_silver_by_day(new, f"{root}/silver", i)
        incremental.merge_daily_gold(spark, f"{root}/silver", new, f"{root}/gold", i)
    merged = incremental.current_rows(spark, f"{root}/gold", ("sale_date", "category"))
    assert _same(merged.select(*gold.daily_sales_gold(silver).columns), gold.daily_sales_gold(silver))
    # The second run touched only 2024-01-03 and the null date, so only those groups got a second version.
    versions = spark.read.parquet(f"{root}/gold").where("version = 2").select("sale_date").distinct().collect()
    assert sorted(str(r[0]) for r in versions) == ["2024-01-03", "None"]


def test_corrected_files_replace_their_rows(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-corrected-")
    silver, (first, second) = _runs(spark)
    # Made-up corrections: the first file comes again without its pens, then the second one empty.
    shorter = first.where("product_name != 'Pen'")
    for i, (landed, rows) in enumerate([(silver, silver), (first, shorter), (second, second.limit(0))]):
        incremental.merge_corrected_files(spark, landed.select("file_path"), rows, root, i)
        incremental.merge_corrected_files(spark, landed.select("file_path"), rows, root, i)  # a repeated run changes nothing
    merged = incremental.corrected_daily_gold(spark, root)
    full = gold.daily_sales_gold(shorter)
    assert _same(merged.select(*full.columns), full)
    touched = spark.read.parquet(f"{root}/corrected_daily_gold").where("version = 1").select("category").collect()
    assert [r[0] for r in touched] == ["Office"]


def test_customer_upsert_equals_full_build(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-upsert-")
    silver, runs = _runs(spark)
    so_far = None
    for i, new in enumerate(runs, start=1):
        so_far = new if so_far is None else so_far.unionByName(new)
        incremental.upsert_customer_gold(so_far, new, f"{root}/cust", i)
    merged = incremental.current_rows(spark, f"{root}/cust", ("customer_name",))
    full = gold.customer_metrics_gold(silver)
    assert _same(merged.select(*full.columns), full)
    second = {r[0] for r in spark.read.parquet(f"{root}/cust").where("version = 2").select("customer_name").collect()}
    assert second == {"Ann", "Bob", "Dee", "Eve"}
    assert spark.read.parquet(f"{root}/cust").where("version = 2 AND customer_name = 'Cy'").count() == 0


def test_dimension_grows_with_stable_keys(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-dim-")
    silver, runs = _runs(spark)
    incremental.merge_product_dimension(spark, runs[0], f"{root}/dim", 1)
    first = {tuple(r[1:5]): r[0] for r in incremental.read_product_dimension(spark, f"{root}/dim").collect()}
    incremental.merge_product_dimension(spark, runs[1], f"{root}/dim", 2)
    incremental.merge_product_dimension(spark, runs[1], f"{root}/dim", 3)
    after = incremental.read_product_dimension(spark, f"{root}/dim")
    assert after.count() == star.dim_product(silver).count()
    for r in after.collect():
        if tuple(r[1:5]) in first:
            assert first[tuple(r[1:5])] == r["product_key"] and r["first_run_id"] == 1
        else:
            assert r["first_run_id"] == 2


def test_fact_appends_once_per_clean_row(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-facts-")
    silver, runs = _runs(spark)
    for i, new in enumerate(runs, start=1):
        incremental.merge_star(spark, new, root, i)
    facts = incremental.read_facts(spark, root)
    assert _same(facts.drop("run_id"), star.fact_sales_exact(silver))
    cust = spark.read.parquet(f"{root}/dim_customer_null_safe")
    assert cust.count() == 6


class Stopped(Exception):
    """Stands for a lost process."""


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(fixture.csv_text(lines))


def test_fact_rows_are_added_when_their_last_part_arrives(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-fact-")
    silver, runs = _runs(spark)
    for run_id, new in enumerate([*runs, runs[0].limit(0)], start=1):
        incremental.append_silver_by_day(new, f"{root}/sales_silver", run_id)
        incremental.merge_star(spark, new, root, run_id)
        for _ in range(2):  # a repeated run changes nothing
            incremental.merge_fact_sales(spark, new, root, run_id)
    facts = incremental.read_facts(spark, root, "fact_sales")
    location = star.dim_location(silver)
    assert _same(facts.drop("run_id"), star.fact_sales(silver, star.dim_customer(silver, location), star.dim_product(silver), location))
    first = star.dim_location(runs[0])
    assert _same(
        facts.where("run_id = 1").drop("run_id"), star.fact_sales(runs[0], star.dim_customer(runs[0], first), star.dim_product(runs[0]), first)
    )
    # The second file brings a new address of a known customer, so that customer's first sales get further rows.
    assert facts.where("run_id = 2 and transaction_id = 'TX1'").count() > 0 and facts.where("run_id = 3").count() == 0


def test_a_run_stopped_after_any_write_is_made_up_for(spark, monkeypatch):
    silver, _ = _runs(spark)
    store = incremental.store_version
    for writes in range(1, 12):
        root = tempfile.mkdtemp(prefix="tallyhall-stopped-")
        paths = ingest.IngestPaths(landing=f"{root}/landing", bronze=f"{root}/bronze", state=f"{root}/state")
        done = []

        def stop_after(*args, **options):
            store(*args, **options)
            done.append(args)
            if len(done) == writes:
                raise Stopped

        _land(paths.landing, "sales_01.csv", fixture.SALES_01)
        monkeypatch.setattr(incremental, "store_version", stop_after)
        with pytest.raises(Stopped):
            incremental.incremental_run(spark, paths, f"{root}/wh", 1, "2024-01-02 00:10:00")
        monkeypatch.setattr(incremental, "store_version", store)
        _land(paths.landing, "sales_02.csv", fixture.SALES_02)
        incremental.incremental_run(spark, paths, f"{root}/wh", 2, "2024-01-02 01:10:00")

        daily = incremental.current_rows(spark, f"{root}/wh/daily_sales_gold", ("sale_date", "category"))
        assert _same(daily.select(*gold.daily_sales_gold(silver).columns), gold.daily_sales_gold(silver))
        customers = incremental.current_rows(spark, f"{root}/wh/customer_metrics_gold", ("customer_name",))
        assert _same(customers.select(*gold.customer_metrics_gold(silver).columns), gold.customer_metrics_gold(silver))
        assert _same(incremental.read_facts(spark, f"{root}/wh").drop("run_id"), star.fact_sales_exact(silver))
        dims = incremental.current_star(spark, f"{root}/wh")
        assert _same(dims["dim_product"], star.dim_product(silver)) and _same(dims["dim_date"], star.dim_date(silver))
        assert spark.read.parquet(f"{root}/wh/sales_quarantine").count() == 2
        assert spark.read.parquet(f"{root}/wh/fact_sales").count() == 19
