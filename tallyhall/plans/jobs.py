"""Row-level jobs over a folder of input tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
``sales_feed`` (rows of each landed file), ``landing_files`` (the landing log),
``ingest_runs`` (when ingestion ran) and ``quality_rules``. Bronze is what
exactly-once-per-path ingestion admits from the landing log; silver is bronze
through the quality gate. Jobs that the pipeline stores write their tables to
a fresh workspace under the shared checkpoint folder and return the stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import audits, gold, identity, landing_audits, quality, spelling, star
from tallyhall.plans.pipeline import SILVER_COLUMNS, read_gated, refresh_gold, refresh_silver, rerun_and_compare
from tallyhall.schema import SALES_COLUMNS, pinned_schema
from tallyhall.sources import landing_log, tables

CASE_CHECKED_COLUMNS = ("customer_name", "email", "city", "product_name", "category", "payment_method")


@dataclass
class Inputs:
    """The input tables of one folder, with bronze and silver derived from them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return tables.read_input(self.spark, self.folder, name)

    @cached_property
    def sales_feed(self) -> DataFrame:
        return self.table("sales_feed")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def ingest_runs(self) -> DataFrame:
        return self.table("ingest_runs")

    @cached_property
    def rules(self) -> list[quality.Rule]:
        return quality.load_rules(self.table("quality_rules"))

    @cached_property
    def bronze(self) -> DataFrame:
        """Ingested rows with their landing, plus the ingest time of this job."""
        return landing_log.ingested_rows(self.sales_feed, self.landing_files).withColumn(
            "inserted_timestamp", F.current_timestamp()
        )

    @cached_property
    def silver(self) -> DataFrame:
        return quality.expect_or_drop(self.bronze, [quality.VALID_TRANSACTION])


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def _stored_silver(inp: Inputs, workspace: str) -> DataFrame:
    """Silver's sales columns, derived once for a job that reads them several times."""
    return tables.materialize(inp.silver.select(*SALES_COLUMNS), f"{workspace}/sales_silver")


# Quality gate ---------------------------------------------------------------


def sales_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales: bronze rows with a transaction id and a product id.

    Stores silver, the quarantine of dropped rows with the rule they failed, and
    the gate's pass/fail counts; returns the stored silver rows.
    """
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "silver")
    return refresh_silver(inp.bronze, ws).select(*SILVER_COLUMNS)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return quality.apply_quality_rules(inp.bronze, inp.rules, keep=("filesource",))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: rows failing a drop rule, with every rule they fail; stored."""
    inp = _inputs(spark, folder)
    rejected = quality.rejected_rows(inp.bronze, inp.rules, keep=("filesource",))
    return tables.materialize(rejected, f"{tables.new_workspace(spark, 'quarantine')}/rejected_rows")


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule pass/fail counts, stored with the id of the run that produced them."""
    inp = _inputs(spark, folder)
    metrics = quality.quality_metrics(inp.bronze, inp.rules)
    path = f"{tables.new_workspace(spark, 'metrics')}/quality_metrics"
    run_tag = F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")
    tables.append(metrics.withColumn("metrics_run", run_tag), path)
    return tables.read_table(spark, path).drop("metrics_run")


def lineage_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lineage_by_file(_inputs(spark, folder).bronze)


def quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return quality.failures_by(inp.bronze, inp.rules, ("file_path",))


def daily_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    dated = inp.bronze.withColumn("landing_date", F.to_date("landed_at"))
    return quality.failures_by(dated, inp.rules, ("landing_date",))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile_gated(_inputs(spark, folder).bronze, [quality.VALID_TRANSACTION])


# Gold -----------------------------------------------------------------------


def daily_sales_gold(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "gold")
    return tables.materialize(gold.daily_sales_gold(inp.silver), f"{ws}/daily_sales_gold")


def customer_metrics_gold(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "gold")
    return tables.materialize(gold.customer_metrics_gold(inp.silver), f"{ws}/customer_metrics_gold")


def category_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return gold.category_payment_mix(_inputs(spark, folder).silver)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return gold.product_price_history(_inputs(spark, folder).silver)


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return gold.approx_daily_unique_customers(_inputs(spark, folder).silver)


def approx_category_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return gold.approx_category_amount_quantiles(_inputs(spark, folder).silver)


def late_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return gold.late_rows_by_day(_inputs(spark, folder).silver)


# Star schema ----------------------------------------------------------------


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return tables.materialize(star.dim_location(inp.silver), f"{tables.new_workspace(spark, 'dim')}/dim_location")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return tables.materialize(star.dim_product(inp.silver), f"{tables.new_workspace(spark, 'dim')}/dim_product")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return tables.materialize(star.dim_date(inp.silver), f"{tables.new_workspace(spark, 'dim')}/dim_date")


def dim_date_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date_calendar(_inputs(spark, folder).silver)


def _dim_customer(spark: SparkSession, folder: str, null_safe: bool) -> DataFrame:
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "dim")
    silver = _stored_silver(inp, ws)
    loc = tables.materialize(star.dim_location(silver), f"{ws}/dim_location")
    build = star.dim_customer_null_safe if null_safe else star.dim_customer
    name = "dim_customer_null_safe" if null_safe else "dim_customer"
    return tables.materialize(build(silver, loc), f"{ws}/{name}")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_customer(spark, folder, null_safe=False)


def dim_customer_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_customer(spark, folder, null_safe=True)


def _project_fact(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Silver, the four dimensions (written first) and the partial-key fact."""
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "star")
    silver = _stored_silver(inp, ws)
    loc = tables.materialize(star.dim_location(silver), f"{ws}/dim_location")
    cust = tables.materialize(star.dim_customer(silver, loc), f"{ws}/dim_customer")
    prod = tables.materialize(star.dim_product(silver), f"{ws}/dim_product")
    tables.materialize(star.dim_date(silver), f"{ws}/dim_date")
    fact = tables.materialize(star.fact_sales(silver, cust, prod, loc), f"{ws}/fact_sales")
    return {"sales_silver": silver, "fact_sales": fact}


def _exact_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The dimensions the exact fact refers to (null-safe customers) and the exact fact."""
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "star")
    silver = _stored_silver(inp, ws)
    loc = tables.materialize(star.dim_location(silver), f"{ws}/dim_location")
    out = {
        "dim_location": loc,
        "dim_customer_null_safe": tables.materialize(star.dim_customer_null_safe(silver, loc), f"{ws}/dim_customer_null_safe"),
        "dim_product": tables.materialize(star.dim_product(silver), f"{ws}/dim_product"),
        "dim_date": tables.materialize(star.dim_date(silver), f"{ws}/dim_date"),
    }
    out["fact_sales_exact"] = tables.materialize(star.fact_sales_exact(silver), f"{ws}/fact_sales_exact")
    return out


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _project_fact(spark, folder)["fact_sales"]


def fact_sales_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The exact fact; its keys are hashes of natural keys, so it is a projection of
    silver. The dimensions it refers to are written alongside."""
    return _exact_star(spark, folder)["fact_sales_exact"]


def revenue_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _exact_star(spark, folder)
    return gold.revenue_by_state_month(s["fact_sales_exact"], s["dim_location"], s["dim_date"])


def star_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _exact_star(spark, folder)
    dims = {
        "dim_location": (s["dim_location"], "location_key", ("delivery_address", "city", "state", "zip_code")),
        "dim_customer_null_safe": (s["dim_customer_null_safe"], "customer_key", ("customer_name", "email", "location_key")),
        "dim_product": (s["dim_product"], "product_key", ("product_id", "product_name", "category", "price")),
        "dim_date": (s["dim_date"], "date_key", ("date_key",)),
    }
    return audits.key_integrity(dims, "fact_sales_exact", s["fact_sales_exact"])


def row_preservation(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that the partial-key fact loses or multiplies, counted without building that fact."""
    ws = tables.new_workspace(spark, "preservation")
    silver = _stored_silver(_inputs(spark, folder), ws)
    loc = tables.materialize(star.dim_location(silver), f"{ws}/dim_location")
    counts = star.fact_rows_by_transaction(silver, star.dim_customer(silver, loc), star.dim_product(silver), loc)
    return counts.where(F.col("silver_rows") != F.col("fact_rows"))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "dim")
    silver = _stored_silver(inp, ws)
    loc = tables.materialize(star.dim_location(silver), f"{ws}/dim_location")
    cust = tables.materialize(star.dim_customer(silver, loc), f"{ws}/dim_customer")
    orphans = audits.orphan_rows(silver, cust, ("customer_name", "email"))
    return orphans.select("transaction_id", "customer_name", "email", "reason")


# Audits ---------------------------------------------------------------------


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_dates(gold.daily_sales_gold(_inputs(spark, folder).silver), "sale_date")


def missing_keys(spark: SparkSession, folder: str, cutoff: str = "2024-04-15 00:00:00") -> DataFrame:
    """Categories and customers of all clean rows missing from gold refreshed at ``cutoff``."""
    inp = _inputs(spark, folder)
    early = inp.silver.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    daily = gold.daily_sales_gold(early)
    cust = gold.customer_metrics_gold(early)
    return audits.missing_keys(inp.silver, daily, F.col("category"), F.col("category"), "category").unionByName(
        audits.missing_keys(inp.silver, cust, F.col("customer_name"), F.col("customer_name"), "customer")
    )


def invalid_ranges(spark: SparkSession, folder: str) -> DataFrame:
    cust = gold.customer_metrics_gold(_inputs(spark, folder).silver)
    return audits.invalid_ranges(cust, "customer_name", "first_purchase_date", "last_purchase_date")


def ambiguous_identity(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ambiguous_identity(_inputs(spark, folder).silver, "customer_name", "email")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_keys(_inputs(spark, folder).bronze, ("transaction_id", "product_id"))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_rows(_inputs(spark, folder).bronze)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    silver = _inputs(spark, folder).silver
    return audits.revenue_reconciliation(silver, gold.daily_sales_gold(silver))


def gold_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    silver = _inputs(spark, folder).silver
    return audits.gold_reconciliation_report(silver, gold.daily_sales_gold(silver), gold.customer_metrics_gold(silver))


def transaction_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    silver = _inputs(spark, folder).silver
    return audits.conflicting_values(
        silver, "transaction_id", ("transaction_date", "customer_name", "email"), ("dates", "names", "emails")
    ).select("transaction_id", "dates", "names", "emails", "row_count")


def zip_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.zip_city_conflicts(_inputs(spark, folder).silver)


def case_variant_values(spark: SparkSession, folder: str) -> DataFrame:
    return audits.case_variant_values(_inputs(spark, folder).bronze, CASE_CHECKED_COLUMNS)


# Identity -------------------------------------------------------------------


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.identity_clusters(_inputs(spark, folder).silver)


def customer_metrics_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    return identity.metrics_by_identity(_inputs(spark, folder).silver)


# Landing log ----------------------------------------------------------------


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing_audits.file_audit(_inputs(spark, folder).bronze)


def ignored_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.ignored_overwrites(inp.sales_feed, inp.landing_files)


def duplicate_file_content(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.duplicate_file_content(inp.sales_feed, inp.landing_files)


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing_audits.header_mismatch_files(_inputs(spark, folder).landing_files)


def hourly_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.hourly_landing_volume(inp.sales_feed, inp.landing_files)


def run_file_assignment(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.run_file_assignment(inp.landing_files, inp.ingest_runs)


def ingest_latency_sla(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.ingest_latency_sla(inp.landing_files, inp.ingest_runs)


def run_affected_days(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.run_affected_days(inp.sales_feed, inp.landing_files, inp.ingest_runs)


def resend_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.resend_revenue_impact(inp.sales_feed, inp.landing_files)


def overwrite_revenue_drift(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return landing_audits.overwrite_revenue_drift(inp.sales_feed, inp.landing_files)


# Refresh behaviour --------------------------------------------------------------

SILVER_DESCRIPTION = "Clean sales: ingested rows that carry both a transaction id and a product id."


def idempotent_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Build every table twice from the same stored bronze and compare the versions."""
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "rerun")
    bronze = tables.materialize(inp.bronze, f"{ws}/sales_bronze")
    return rerun_and_compare(spark, bronze, f"{ws}/warehouse")


def table_comment(
    spark: SparkSession, folder: str, name: str = "sales_silver", description: str = SILVER_DESCRIPTION
) -> DataFrame:
    """Store silver as catalog table ``name`` with a description, refresh it once
    more, and read name, description and row count back from the catalog."""
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "named")
    bronze = tables.materialize(inp.bronze, f"{ws}/sales_bronze")
    for _ in range(2):
        silver = quality.expect_or_drop(bronze, [quality.VALID_TRANSACTION]).select(*SILVER_COLUMNS)
        tables.save_named_table(silver, name, f"{ws}/{name}", description)
    info = spark.catalog.getTable(name)
    count = spark.table(name).count()
    return spark.createDataFrame([(info.name, info.description, count)], "table_name string, description string, row_count bigint")


def quarantine_reasons_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day and combination of failed rules: quarantined rows, files and amount."""
    inp = _inputs(spark, folder)
    rejected = quality.rejected_rows(inp.bronze, inp.rules, keep=("file_path", "landed_at"))
    dated = rejected.withColumn("landing_date", F.to_date("landed_at"))
    return quality.rejection_reasons(dated, ("landing_date",))


def customer_first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first purchase, with their activity and revenue per later month."""
    return gold.first_purchase_cohorts(_inputs(spark, folder).silver)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products sold in one transaction, and how much more often than by chance."""
    baskets = _inputs(spark, folder).silver.select("transaction_id", "product_id").distinct()
    return gold.products_bought_together(tables.materialize(baskets, f"{tables.new_workspace(spark, 'baskets')}/baskets"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored from 1 to 5 on recency, frequency and spending."""
    customers = gold.customer_values(_inputs(spark, folder).silver)
    return gold.customer_rfm_scores(tables.materialize(customers, f"{tables.new_workspace(spark, 'scores')}/customer_values"))


def landing_to_gold_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long each landed file took to reach both gold tables."""
    inp = _inputs(spark, folder)
    return landing_audits.landing_to_gold_latency(inp.landing_files, inp.ingest_runs, inp.table("table_refreshes"))


def refresh_with_rule_table(spark: SparkSession, folder: str, enforce: tuple[str, ...] = ("has_transaction_date",)) -> DataFrame:
    """Silver, its rejected rows, gold and the exact fact under the rule table's rules; rows and revenue of each.

    Rules named in ``enforce`` drop rows too, whatever the table says.
    """
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "ruled")
    silver = refresh_silver(inp.bronze, ws, quality.enforced(inp.rules, enforce)).select(*SILVER_COLUMNS)
    gold_tables = refresh_gold(silver, ws)
    written = {
        "sales_silver": (silver, "total_amount"),
        "rejected_rows": (read_gated(spark, ws, "rejected", pinned_schema()), "total_amount"),
        "daily_sales_gold": (gold_tables["daily_sales_gold"], "total_revenue"),
        "customer_metrics_gold": (gold_tables["customer_metrics_gold"], "total_spent"),
        "fact_sales_exact": (tables.materialize(star.fact_sales_exact(silver), f"{ws}/fact_sales_exact"), "total_amount"),
    }
    reports = [
        rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast("decimal(32,2)").alias("revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "revenue"
        )
        for name, (rows, amount) in written.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def price_change_effect(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Each product's sales in the ``days`` before and after every change of its price."""
    return gold.price_change_effect(_inputs(spark, folder).silver, days)


def standardize_sales_values(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales with one spelling for every text value, stored."""
    inp = _inputs(spark, folder)
    ws = tables.new_workspace(spark, "standardized")
    return spelling.standardize_values(spark, _stored_silver(inp, ws), ws)


def daily_revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's published revenue moved from one version of daily gold to the next."""
    inp = _inputs(spark, folder)
    return landing_audits.daily_revenue_revisions(inp.silver, inp.ingest_runs, inp.table("table_refreshes"))
