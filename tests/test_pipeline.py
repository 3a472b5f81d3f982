"""The refresh entry point over real files: counts per table, and reruns change nothing."""

import os
import tempfile

from tallyhall.plans import jobs, pipeline
from tallyhall.schema import SALES_COLUMNS
from tallyhall.streaming import ingest
from tests import fixture
from tests.helpers import data_folder


def _put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_refresh_all_tables_counts_and_rerun(spark):
    root = tempfile.mkdtemp(prefix="tallyhall-refresh-")
    paths = ingest.IngestPaths(landing=f"{root}/landing", bronze=f"{root}/bronze", state=f"{root}/state")
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    _put(paths.landing, "sales_02.csv", fixture.csv_text(fixture.SALES_02))
    first = {r["table_name"]: r["row_count"] for r in pipeline.refresh_all_tables(spark, paths, f"{root}/wh").collect()}
    assert first == {
        "sales_bronze": 9,
        "sales_silver": 7,
        "daily_sales_gold": 4,
        "customer_metrics_gold": 4,
        "dim_location": 6,
        "dim_customer": 5,
        "dim_product": 3,
        "dim_date": 2,
        "fact_sales": 19,
        "fact_sales_exact": 7,
    }
    by_name = {name: spark.table(name).count() for name in first}
    assert by_name == first
    assert spark.table("sales_bronze").columns == [*SALES_COLUMNS, "filesource", "inserted_timestamp", "batch_id"]
    assert all(spark.catalog.getTable(name).description for name in first)
    keys_before = sorted(r[0] for r in spark.read.parquet(f"{root}/wh/fact_sales_exact").select("customer_key").collect())
    again = {r["table_name"]: r["row_count"] for r in pipeline.refresh_all_tables(spark, paths, f"{root}/wh").collect()}
    assert again == first
    keys_after = sorted(r[0] for r in spark.read.parquet(f"{root}/wh/fact_sales_exact").select("customer_key").collect())
    assert keys_before == keys_after


def test_refresh_silver_writes_silver_quarantine_and_metrics_in_one_pass(spark):
    from tallyhall.operators import quality

    root = tempfile.mkdtemp(prefix="tallyhall-silver-")
    bronze = fixture.bronze(spark)
    rules = [quality.VALID_TRANSACTION, quality.Rule("positive_quantity", "quantity > 0", "warn")]
    silver = pipeline.refresh_silver(bronze, root, rules)
    assert silver.count() == 7
    quarantine = pipeline.read_gated(spark, root, "rejected")
    assert quarantine.count() == 2
    assert {tuple(r["failed_rules"]) for r in quarantine.collect()} == {("valid_transaction",)}
    metrics = {r["rule_name"]: (r["total_rows"], r["passed_rows"], r["failed_rows"]) for r in spark.read.parquet(f"{root}/quality_metrics_log").collect()}
    assert metrics == {"valid_transaction": (9, 7, 2), "positive_quantity": (9, 9, 0)}


def test_a_further_drop_rule_takes_effect_everywhere(spark):
    from tallyhall.operators import quality

    root = tempfile.mkdtemp(prefix="tallyhall-rules-")
    dated = quality.Rule("has_date", "transaction_date IS NOT NULL", "warn")
    rules = quality.enforced([quality.VALID_TRANSACTION, dated], ("has_date", "unknown"))
    written = pipeline.rebuild_tables(fixture.bronze(spark), root, rules)
    assert written["sales_silver"].count() == written["fact_sales_exact"].count() == 6
    assert written["daily_sales_gold"].where("sale_date IS NULL").count() == 0
    assert pipeline.read_gated(spark, root, "rejected").count() == 3


def test_rule_table_refresh_adds_up(spark):
    from tallyhall.plans import jobs
    from tests.helpers import data_folder

    folder = data_folder("sf0.001")
    got = {r["table_name"]: (r["row_count"], r["revenue"]) for r in jobs.refresh_with_rule_table(spark, folder).collect()}
    inputs = jobs.Inputs(spark, folder)
    drops = [r.predicate for r in inputs.rules if r.action == "drop" or r.name == "has_transaction_date"]
    assert got["sales_silver"][0] == inputs.bronze.where(" AND ".join(f"({p})" for p in drops)).count()
    assert got["sales_silver"][0] + got["rejected_rows"][0] == inputs.bronze.count()
    assert len({revenue for name, (_, revenue) in got.items() if name != "rejected_rows"}) == 1


def test_kept_and_rejected_rows_are_written_side_by_side(spark, scratch, monkeypatch):
    """Otherwise every task sorts all its rows by folder before it writes them."""
    from pyspark.sql import DataFrameWriter

    during, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        if path.endswith("/gated"):
            during.append(int(spark.conf.get(pipeline.OPEN_WRITERS)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(pipeline.OPEN_WRITERS)
    bronze = jobs.Inputs(spark, data_folder("sf0.001")).bronze
    kept = pipeline.refresh_silver(bronze, scratch).count()
    assert during and min(during) >= 2 and spark.conf.get(pipeline.OPEN_WRITERS) == before
    assert kept + pipeline.read_gated(spark, scratch, "rejected").count() == bronze.count()
