"""The refresh pipeline: bronze -> silver -> gold and star schema, as stored tables.

Silver is written once and read back by every later table, so the quality
gate runs once per refresh however many tables read it. Dimensions are
written before the facts that read them. Every table is replaced whole, so a
rerun with no new input reproduces the same contents (surrogate keys are
hashes of natural keys, hence equal across reruns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.operators import gold, quality, star
from tallyhall.schema import SALES_COLUMNS
from tallyhall.sources import snapshots, tables

SILVER_COLUMNS = (*SALES_COLUMNS, "filesource", "inserted_timestamp")
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

STAR_ORDER = (
    "dim_location",
    "dim_customer",
    "dim_customer_null_safe",
    "dim_product",
    "dim_date",
    "fact_sales",
    "fact_sales_exact",
)


def refresh_silver(bronze: DataFrame, workspace: str, rules: list[quality.Rule] | None = None) -> DataFrame:
    """Gate bronze into silver and the quarantine in one pass; store the gate metrics.

    Every row is evaluated once and written once, into ``gated/gate=kept`` (the
    silver table) or ``gated/gate=rejected`` (the quarantine, with the names of
    the rules each row failed). The per-rule counts are gathered by an
    ``Observation`` during that same write, so the metrics cost no extra scan.
    Returns the stored silver rows.
    """
    from pyspark.sql import Observation

    rules = [quality.VALID_TRANSACTION] if rules is None else list(rules)
    keep = tuple(c for c in ("filesource", "inserted_timestamp") if c in bronze.columns)
    extra = tuple(c for c in bronze.columns if c not in SALES_COLUMNS and c not in keep)
    flagged = quality.with_rule_flags(bronze, rules)
    ok = quality.drop_ok(rules)
    obs = Observation("quality_gate")
    observed = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(~F.col(quality.flag(i))).alias(f"failed_{i}") for i in range(len(rules))],
    )
    gated = observed.select(
        *SALES_COLUMNS,
        *keep,
        *extra,
        F.when(~ok, quality.failed_rule_names(rules, list(range(len(rules))))).alias("failed_rules"),
        F.when(ok, F.lit("kept")).otherwise(F.lit("rejected")).alias("gate"),
    )
    spark = bronze.sparkSession
    # Both folders are written side by side. Otherwise each task sorts its rows by folder first, which takes memory and disk.
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, "4")
    try:
        gated.write.mode("overwrite").partitionBy("gate").parquet(f"{workspace}/gated")
    finally:
        spark.conf.set(OPEN_WRITERS, before)
    counts = obs.get
    total = int(counts.get("total_rows", 0) or 0)
    rows = [
        (r.name, r.action, total, total - int(counts[f"failed_{i}"]), int(counts[f"failed_{i}"]))
        for i, r in enumerate(rules)
    ]
    metrics = spark.createDataFrame(
        rows, "rule_name string, violation_action string, total_rows bigint, passed_rows bigint, failed_rows bigint"
    ).withColumn("refreshed_at", F.current_timestamp())
    tables.append(metrics, f"{workspace}/quality_metrics_log")
    stored = read_gated(spark, workspace, "kept", gated.drop("gate").schema)
    return stored.select(*SALES_COLUMNS, *keep, *extra)


def read_gated(spark, workspace: str, gate: str, schema=None) -> DataFrame:
    """The silver (``kept``) or quarantine (``rejected``) rows of a refresh."""
    from pyspark.sql.utils import AnalysisException

    try:
        df = spark.read.parquet(f"{workspace}/gated").where(F.col("gate") == gate).drop("gate")
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema)  # an empty refresh writes no partition
    return df.drop("failed_rules") if gate == "kept" else df


def refresh_gold(silver: DataFrame, workspace: str) -> dict[str, DataFrame]:
    return _write_all(
        {
            "daily_sales_gold": (gold.daily_sales_gold(silver), f"{workspace}/daily_sales_gold"),
            "customer_metrics_gold": (gold.customer_metrics_gold(silver), f"{workspace}/customer_metrics_gold"),
        }
    )


def _write_all(jobs: dict) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently: Spark runs jobs submitted
    from several driver threads side by side, which keeps the cluster busy
    while each small table waits on its own write."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(tables.materialize, df, path) for name, (df, path) in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def build_star(silver: DataFrame, workspace: str) -> dict[str, DataFrame]:
    """Write the four dimensions, then both facts; return every stored table.

    Dimensions that need no other table are written together; the customer
    dimensions follow the stored location dimension; the facts come last.
    """
    out = {"sales_silver": silver}
    out.update(
        _write_all(
            {
                "dim_location": (star.dim_location(silver), f"{workspace}/dim_location"),
                "dim_product": (star.dim_product(silver), f"{workspace}/dim_product"),
                "dim_date": (star.dim_date(silver), f"{workspace}/dim_date"),
            }
        )
    )
    loc = out["dim_location"]
    out.update(
        _write_all(
            {
                "dim_customer": (star.dim_customer(silver, loc), f"{workspace}/dim_customer"),
                "dim_customer_null_safe": (star.dim_customer_null_safe(silver, loc), f"{workspace}/dim_customer_null_safe"),
            }
        )
    )
    out.update(
        _write_all(
            {
                "fact_sales": (
                    star.fact_sales(silver, out["dim_customer"], out["dim_product"], loc),
                    f"{workspace}/fact_sales",
                ),
                "fact_sales_exact": (star.fact_sales_exact(silver), f"{workspace}/fact_sales_exact"),
            }
        )
    )
    return out


TABLE_ORDER = (
    "sales_bronze",
    "sales_silver",
    "daily_sales_gold",
    "customer_metrics_gold",
    "dim_location",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales",
    "fact_sales_exact",
)


DESCRIPTIONS = {
    "sales_bronze": "Every sales row of every landed file as it came, with its file and ingest time.",
    "sales_silver": "Clean sales: ingested rows that pass every drop rule.",
    "daily_sales_gold": "Transactions, customers, items, revenue and discounts per sale day and category.",
    "customer_metrics_gold": "Purchases, spending and savings per customer name.",
    "dim_location": "Delivery addresses of clean sales, one row for each.",
    "dim_customer": "Customers by name, e-mail and complete address.",
    "dim_customer_null_safe": "Customers by name, e-mail and address, incomplete addresses included.",
    "dim_product": "Product variants by id, name, category and price.",
    "dim_date": "Days with sales, with year, month and day.",
    "fact_sales": "Sales looked up by partial keys; rows repeat for each match and vanish without one.",
    "fact_sales_exact": "One row for each clean sale, with keys of all dimensions.",
}


def name_tables(written: dict[str, DataFrame], warehouse: str, bronze: str) -> dict[str, DataFrame]:
    """Make refreshed tables available under their names, with descriptions.

    ``sales_bronze`` also shows the ``batch_id`` that its files are stored by. Name it
    between ingestion runs: a batch being written would be visible in part.
    """
    places = {"sales_bronze": bronze, "sales_silver": f"{warehouse}/gated/gate=kept"}
    return {
        name: tables.name_stored_rows(rows, name, places.get(name, f"{warehouse}/{name}"), DESCRIPTIONS[name])
        for name, rows in written.items()
    }


def rebuild_tables(bronze: DataFrame, warehouse: str, rules: list[quality.Rule] | None = None) -> dict[str, DataFrame]:
    """Rebuild silver, both gold tables and the star schema from stored bronze.

    Silver is written once and every later table reads the stored copy;
    dimensions are written before the facts read them.
    """
    silver = refresh_silver(bronze, warehouse, rules).select(*SILVER_COLUMNS)
    out = {"sales_bronze": bronze, "sales_silver": silver}
    out.update(refresh_gold(silver, warehouse))
    out.update(build_star(silver, warehouse))
    return out


def table_counts(spark, written: dict[str, DataFrame], names=TABLE_ORDER) -> DataFrame:
    """One row per written table with its row count (one count job per table)."""
    rows = [(n, written[n].count()) for n in names if n in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_all_tables(spark, paths, warehouse: str, rules: list[quality.Rule] | None = None) -> DataFrame:
    """Ingest new files, then rebuild every downstream table; return row counts.

    ``rules`` decide which rows reach silver (by default a sale needs a transaction
    and a product). Afterwards every table can be queried by its name.

    Bronze only appends files it has not read; everything after it is replaced,
    so calling this again with no new files leaves every table unchanged.
    """
    from tallyhall.streaming import ingest

    ingest.ingest_available(spark, paths)
    bronze = ingest.read_bronze(spark, paths)
    written = name_tables(rebuild_tables(bronze, warehouse, rules), warehouse, paths.bronze)
    counts = table_counts(spark, written)
    return tables.materialize(counts, f"{warehouse}/refresh_counts")


TOGETHER = {
    "daily_sales_gold": gold.daily_sales_gold,
    "customer_metrics_gold": gold.customer_metrics_gold,
    "fact_sales_exact": star.fact_sales_exact,
}


def refresh_together(bronze: DataFrame, root: str, rules: list[quality.Rule] | None = None, build=TOGETHER) -> int:
    """Refresh silver and the tables of ``build`` so that readers never find them from different refreshes.

    Readers use ``snapshots.read_snapshot(spark, root)``. Until every table is stored they
    find those of the refresh before, also if this one ends early; then all switch in
    one step. Returns the snapshot's number.
    """
    folder = snapshots.new_folder(root)
    spark, silver = bronze.sparkSession, refresh_silver(bronze, folder, rules)
    # The gate's rejected rows are stored beside the kept ones.
    silver = snapshots.read_files(spark, [f for f in snapshots.data_files(silver) if "/gate=kept/" in f], silver.schema)
    written = _write_all({name: (made(silver), f"{folder}/{name}") for name, made in build.items()})
    return snapshots.publish(spark, root, {"sales_silver": silver, **written})


def full_refresh(spark, paths, new_root: str):
    """Re-read every file as it stands now into a new bronze generation.

    The new bronze and its checkpoint are created together under ``new_root``;
    the previous generation is left untouched for readers until they switch.
    Returns the new generation's paths.
    """
    from dataclasses import replace

    from tallyhall.streaming import ingest

    fresh = replace(paths, bronze=f"{new_root}/bronze", state=f"{new_root}/state")
    ingest.ingest_available(spark, fresh)
    return fresh


def run_report(spark, warehouse: str, paths=None) -> DataFrame:
    """Per run that ingested files: files and rows it ingested, and bronze rows after it."""
    from pyspark.sql import Window

    from tallyhall.streaming.monitor import batch_files

    log = spark.read.parquet(f"{warehouse}/run_log")
    per_batch = batch_files(spark, paths)
    # One row per (run, batch it made), so the batch statistics join on equality.
    run_batches = log.withColumn(
        "batch_id",
        F.explode_outer(F.when(F.col("last_batch") >= F.col("first_batch"), F.sequence("first_batch", "last_batch"))),
    )
    joined = run_batches.join(per_batch, "batch_id", "left")
    per_run = joined.groupBy("run_id", "started_at").agg(
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files_ingested"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_ingested"),
    )
    running = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_run.withColumn("bronze_rows_after", F.sum("rows_ingested").over(running).cast("bigint"))
        .where(F.col("files_ingested") > 0)
        .select("run_id", "started_at", "files_ingested", "rows_ingested", "bronze_rows_after")
    )


IDEMPOTENT_TABLES = (
    "sales_silver",
    "daily_sales_gold",
    "customer_metrics_gold",
    "dim_location",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales_exact",
)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold equal multisets of rows (over all columns)."""
    extra = a.exceptAll(b).limit(1).count()
    missing = b.exceptAll(a).limit(1).count()
    return extra == 0 and missing == 0


def rerun_and_compare(spark, bronze: DataFrame, warehouse: str) -> DataFrame:
    """Build every table, keep a copy, rebuild in place from a differently
    partitioned bronze, and compare each table's two versions."""
    first = rebuild_tables(bronze, warehouse)
    before = {n: tables.materialize(first[n], f"{warehouse}/_before/{n}") for n in IDEMPOTENT_TABLES}
    second = rebuild_tables(bronze.repartition("transaction_id", "product_id"), warehouse)
    rows = []
    for n in IDEMPOTENT_TABLES:
        rows.append((n, before[n].count(), second[n].count(), same_rows(before[n], second[n])))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, same_content boolean")
