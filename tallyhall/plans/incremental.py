"""Run-by-run maintenance of gold and star tables without full rebuilds.

Every run stores its part of a table in a folder of its own, ``version=<number>``.
Plain Parquet has no in-place update, so an upsert stores the new version of each
changed group there and readers take the latest version per key (merge on read).
Untouched groups are never rewritten; the read costs one shuffle on the key.
Dimensions grow append-only: natural keys new to the stored dimension get their
(hash) surrogate key, and existing rows never change. Facts are added for new
clean rows only.

Numbers ascend from run to run. Repeating the last run with its number replaces
whatever it had stored, so a run that was interrupted is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyhall.operators import gold, star
from tallyhall.schema import ADDRESS_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS, sale_date
from tallyhall.sources import tables

VERSION = "version"


def null_safe(left: DataFrame, right: DataFrame, keys) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def store_version(rows: DataFrame, path: str, version: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store what one run adds to the table at ``path``, replacing an earlier attempt of that run."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{VERSION}={int(version)}")


def current_rows(spark: SparkSession, path: str, keys: tuple[str, ...]) -> DataFrame:
    """Latest stored version of each key."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c not in keys and c != VERSION]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(VERSION)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _touched(silver: DataFrame, new_clean: DataFrame, keys: dict[str, F.Column]) -> DataFrame:
    """Rows of ``silver`` whose group key occurs among ``new_clean`` (null equals null)."""
    touched = new_clean.select(*[c.alias(k) for k, c in keys.items()]).distinct()
    keyed = silver.withColumns(keys)
    return keyed.join(touched, null_safe(keyed, touched, list(keys)), "left_semi")


def append_silver_by_day(new_clean: DataFrame, path: str, version: int) -> None:
    """Add new clean rows to a silver table partitioned by sale date."""
    store_version(new_clean.withColumn("sale_date", sale_date()), path, version, partition_by=("sale_date",))


def read_silver(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The silver table of ``append_silver_by_day`` with the columns of ``like`` and ``sale_date``."""
    schema = T.StructType([*like.schema.fields, T.StructField("sale_date", T.DateType())])
    # Runs without clean rows store no file to take a schema from.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def on_days_of(touched: DataFrame) -> F.Column:
    """Condition that prunes a table partitioned by ``sale_date`` to the days in ``touched``, a short list."""
    days = [r[0] for r in touched.select("sale_date").distinct().collect()]
    known = [d for d in days if d is not None]
    cond = F.col("sale_date").isin(known) if known else F.lit(False)
    return cond | F.col("sale_date").isNull() if len(known) < len(days) else cond


def _daily_groups(silver_by_day: DataFrame, touched: DataFrame) -> DataFrame:
    """Daily gold of the ``touched`` (sale_date, category) groups, reading only their days."""
    pruned = silver_by_day.where(on_days_of(touched))
    picked = pruned.join(touched, null_safe(pruned, touched, ["sale_date", "category"]), "left_semi")
    return gold.daily_sales_gold(picked.drop("sale_date"))


def merge_daily_gold(spark: SparkSession, silver_by_day: str, new_clean: DataFrame, path: str, version: int) -> None:
    """Recompute the (sale_date, category) groups that new rows touch and upsert them.

    ``silver_by_day`` is silver partitioned by sale date (``append_silver_by_day``).
    The touched days are a short list (calendar days), so the read is pruned to
    their partitions before the touched groups are picked with a semi-join.
    """
    touched = new_clean.select(sale_date().alias("sale_date"), "category").distinct()
    store_version(_daily_groups(read_silver(spark, silver_by_day, new_clean), touched), path, version)


def replaced_files(spark: SparkSession, warehouse: str, version: int | None = None) -> DataFrame:
    """Per file that landed again: each ``version`` whose rows no longer count, and the ``newest`` one, which does."""
    log = spark.read.schema(f"file_path string, {VERSION} long").parquet(f"{warehouse}/corrected_files")
    log = log if version is None else log.where(F.col(VERSION) <= version)
    return log.withColumn("newest", F.max(VERSION).over(Window.partitionBy("file_path"))).where(F.col(VERSION) < F.col("newest"))


def replace_file_rows(
    spark: SparkSession, landed: DataFrame, clean: DataFrame, warehouse: str, version: int
) -> tuple[DataFrame, DataFrame]:
    """Replace the stored rows of files that landed again; return what changed and the rows that count now.

    ``landed`` has one ``file_path`` for each file of this run, empty files too, and
    ``clean`` their clean rows with ``file_path``. A path's rows of earlier runs no
    longer count. What changed is each distinct row with the number of copies gained
    or, below zero, lost in ``change``; rows that a correction left as they were aren't in it.
    """
    silver = f"{warehouse}/corrected_silver"
    store_version(landed.select("file_path").distinct(), f"{warehouse}/corrected_files", version)
    append_silver_by_day(clean, silver, version)
    older = tables.materialize(replaced_files(spark, warehouse, version), f"{warehouse}/replaced_files")

    schema = T.StructType([*clean.schema.fields, T.StructField("sale_date", T.DateType()), T.StructField(VERSION, T.LongType())])
    stored = spark.read.schema(schema).parquet(silver).where(F.col(VERSION) <= version)
    # A path replaced before this run has more than one older version; the last of them held its rows.
    replaced = older.where(F.col("newest") == version).groupBy("file_path").agg(F.max(VERSION).alias(VERSION))
    runs = [r[0] for r in replaced.select(VERSION).distinct().collect()]  # at most one for each run
    lost = stored.where(F.col(VERSION).isin(runs)).join(replaced, ["file_path", VERSION], "left_semi")
    change = lost.withColumn("change", F.lit(-1)).unionByName(stored.where(F.col(VERSION) == version).withColumn("change", F.lit(1)))
    change = change.groupBy("sale_date", *SALES_COLUMNS).agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    return tables.materialize(change, f"{warehouse}/changed_rows"), stored.join(older, ["file_path", VERSION], "left_anti")


def merge_corrected_files(spark: SparkSession, landed: DataFrame, clean: DataFrame, warehouse: str, version: int) -> None:
    """Replace the stored rows of files that landed again (``replace_file_rows``) and bring daily gold up to date.

    Only the gold groups that lost or gained rows are computed anew (``corrected_daily_gold`` reads them).
    """
    change, current = replace_file_rows(spark, landed, clean, warehouse, version)
    touched = change.select("sale_date", "category").distinct()
    groups = _daily_groups(current, touched)
    # Groups without rows are stored with nulls, which hides their earlier versions.
    store_version(
        touched.join(groups, null_safe(touched, groups, ["sale_date", "category"]), "left").select(
            touched["sale_date"], touched["category"], *[groups[c] for c in groups.columns if c not in touched.columns]
        ),
        f"{warehouse}/corrected_daily_gold",
        version,
    )


def corrected_daily_gold(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily gold as ``merge_corrected_files`` left it."""
    rows = current_rows(spark, f"{warehouse}/corrected_daily_gold", ("sale_date", "category"))
    return rows.where(F.col("total_transactions").isNotNull())


def upsert_customer_gold(silver: DataFrame, new_clean: DataFrame, path: str, version: int) -> None:
    """Recompute customers with new clean rows over all their rows and upsert them."""
    keys = {"customer_name": F.col("customer_name")}
    store_version(gold.customer_metrics_gold(_touched(silver, new_clean, keys)), path, version)


def _append_new_keys(
    spark: SparkSession, rows: DataFrame, path: str, natural: tuple[str, ...], run_id: int, version: int | None = None
) -> None:
    version = run_id if version is None else version
    new = rows.select(*natural).distinct()
    try:
        stored = spark.read.parquet(path).where(F.col(VERSION) < version).select(*natural)
        new = new.join(stored, null_safe(new, stored, natural), "left_anti")
    except AnalysisException as error:  # the first run finds no stored dimension yet
        if not tables.is_missing(error):
            raise
    store_version(new.withColumn("first_run_id", F.lit(int(run_id)).cast("long")), path, version)


def merge_product_dimension(spark: SparkSession, new_clean: DataFrame, path: str, run_id: int) -> None:
    """Append product variants new to the stored dimension, keyed by their hash."""
    _append_new_keys(spark, new_clean, path, PRODUCT_COLUMNS, run_id)


def read_product_dimension(spark: SparkSession, path: str) -> DataFrame:
    dim = spark.read.parquet(path)
    return dim.select(star.product_key().alias("product_key"), *PRODUCT_COLUMNS, "first_run_id")


STAR_KEYS = {
    "dim_location": ADDRESS_COLUMNS,
    "dim_customer_null_safe": ("customer_name", "email", *ADDRESS_COLUMNS),
    "dim_product": PRODUCT_COLUMNS,
}


def merge_star(spark: SparkSession, new_clean: DataFrame, warehouse: str, run_id: int, version: int | None = None) -> None:
    """Upsert the dimensions the exact fact refers to, then add the new facts.

    The run's folders are numbered ``version``, by default ``run_id``.
    """
    for name, natural in STAR_KEYS.items():
        _append_new_keys(spark, new_clean, f"{warehouse}/{name}", natural, run_id, version)
    facts = star.fact_sales_exact(new_clean).withColumn("run_id", F.lit(int(run_id)).cast("long"))
    store_version(facts, f"{warehouse}/fact_sales_exact", run_id if version is None else version)


LOOKUPS = {
    "dim_customer": ("customer_name", "email"),
    "dim_product": ("product_id",),
    "dim_location": ("city", "state", "zip_code"),
}


def merge_fact_sales(spark: SparkSession, new_clean: DataFrame, warehouse: str, run_id: int, version: int | None = None) -> None:
    """Add the rows that a run brings to the partial-key fact; stored ones stay as they are.

    The run's clean rows (``append_silver_by_day``) and dimension rows (``merge_star``)
    are stored before. A fact row appears with the last of the sale and the three dimension
    rows it is made of. So new sales meet all dimension rows, and earlier sales meet only new
    ones: first new customers, then new products with customers known before, then new
    locations with customers and products known before. No pair is met twice, and only
    earlier sales that a new dimension row matches are joined at all.
    """
    version = run_id if version is None else version
    dimensions = stored_dimensions(spark, warehouse)
    known, new, every = (lookup_tables(dimensions, f"{VERSION} {sign} {version}") for sign in ("<", "=", "<="))
    stored = T.StructType([*new_clean.schema.fields, T.StructField(VERSION, T.LongType())])
    earlier = spark.read.schema(stored).parquet(f"{warehouse}/sales_silver").where(F.col(VERSION) < version)
    facts = star.fact_sales(new_clean, *[every[name] for name in LOOKUPS])
    for place, (name, keys) in enumerate(LOOKUPS.items()):
        if new[name].isEmpty():
            continue
        matched = earlier.join(new[name].select(*keys).distinct(), list(keys), "left_semi")
        met = [(known, new, every)[(i >= place) + (i > place)][other] for i, other in enumerate(LOOKUPS)]
        facts = facts.unionByName(star.fact_sales(matched, *met))
    store_version(facts.withColumn("run_id", F.lit(int(run_id)).cast("long")), f"{warehouse}/fact_sales", version)


def read_facts(spark: SparkSession, warehouse: str, name: str = "fact_sales_exact") -> DataFrame:
    """The rows of ``fact_sales_exact`` or ``fact_sales``, each with the run that added it."""
    return spark.read.parquet(f"{warehouse}/{name}").select(*star.FACT_COLUMNS, F.col("run_id").cast("long"))


def stored_dimensions(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{warehouse}/{name}") for name in ("dim_location", "dim_customer_null_safe", "dim_product")}


def lookup_tables(stored: dict[str, DataFrame], part: str = "true", added: Column | None = None) -> dict[str, DataFrame]:
    """The dimensions with their (hash) keys, as far as ``part`` holds for the version that added a row.

    ``added``, an expression over the stored columns, stays beside each row under that name.
    """
    kept = [] if added is None else ["added"]
    stored = {name: rows.where(part) if added is None else rows.where(part).withColumn("added", added) for name, rows in stored.items()}
    customers = stored["dim_customer_null_safe"].withColumn("location_key", star.location_key())
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ADDRESS_COLUMNS])
    columns = (star.customer_key().alias("customer_key"), "location_key", "customer_name", "email", *kept)
    return {
        "dim_location": stored["dim_location"].select(star.location_key().alias("location_key"), *ADDRESS_COLUMNS, *kept),
        # Plain-equality matching on the address loses exactly the rows with a null address part.
        "dim_customer": customers.where(complete).select(*columns).distinct(),
        "dim_customer_null_safe": customers.select(*columns),
        "dim_product": stored["dim_product"].select(star.product_key().alias("product_key"), *PRODUCT_COLUMNS, *kept),
    }


def current_star(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The append-only dimensions of ``merge_star`` with their (hash) keys."""
    days = spark.read.parquet(f"{warehouse}/dim_date_keys").select("date_key")
    dates = days.select(
        "date_key", F.year("date_key").alias("year"), F.month("date_key").alias("month"), F.dayofmonth("date_key").alias("day")
    )
    return {**lookup_tables(stored_dimensions(spark, warehouse)), "dim_date": dates}


def last_maintained_batch(spark: SparkSession, warehouse: str) -> int:
    """The last bronze batch that a finished run brought to every table, or -1."""
    try:
        log = spark.read.parquet(f"{warehouse}/run_log")
    except AnalysisException as error:
        if not tables.is_missing(error):
            raise
        return -1
    return log.agg(F.coalesce(F.max("last_batch"), F.lit(-1))).first()[0]


def incremental_run(spark: SparkSession, paths, warehouse: str, run_id: int, started_at) -> None:
    """One scheduled run, maintained incrementally.

    Ingest new files; gate only the rows of the new bronze batches; add them to
    silver (partitioned by sale day) and the quarantine; merge the gold groups they
    touch; append new dimension keys, the new exact facts, and what new sales and new
    dimension rows bring to the partial-key fact.

    The run log is written last. A run that stops before that is made up for by the
    next one: it starts from the last logged batch, and as its folders are numbered
    by their first batch, it replaces what the stopped run had stored.
    """
    from tallyhall.operators import quality
    from tallyhall.streaming import ingest

    first = last_maintained_batch(spark, warehouse) + 1
    last = ingest.ingest_available(spark, paths)
    if last >= first:
        new_bronze = spark.read.parquet(paths.bronze).where(F.col("batch_id").between(first, last)).drop("batch_id")
        rules = [quality.VALID_TRANSACTION]
        new_clean = quality.expect_or_drop(new_bronze, rules)
        append_silver_by_day(new_clean, f"{warehouse}/sales_silver", first)
        run = F.lit(int(run_id)).cast("long").alias("run_id")
        rejected = quality.rejected_rows(new_bronze, rules, keep=("filesource", "inserted_timestamp"))
        store_version(rejected.select("*", run), f"{warehouse}/sales_quarantine", first)
        store_version(quality.quality_metrics(new_bronze, rules).select("*", run), f"{warehouse}/quality_metrics_log", first)
        silver = read_silver(spark, f"{warehouse}/sales_silver", new_clean).drop("sale_date")
        merge_daily_gold(spark, f"{warehouse}/sales_silver", new_clean, f"{warehouse}/daily_sales_gold", first)
        upsert_customer_gold(silver, new_clean, f"{warehouse}/customer_metrics_gold", first)
        merge_star(spark, new_clean, warehouse, run_id, first)
        new_days = new_clean.where(F.col("transaction_date").isNotNull()).select(sale_date().alias("date_key"))
        _append_new_keys(spark, new_days, f"{warehouse}/dim_date_keys", ("date_key",), run_id, first)
        merge_fact_sales(spark, new_clean, warehouse, run_id, first)
    started = started_at.isoformat(sep=" ") if hasattr(started_at, "isoformat") else str(started_at)
    log = spark.createDataFrame([(int(run_id), started, first, last)], "run_id long, started string, first_batch long, last_batch long")
    tables.append(log.withColumn("started_at", F.col("started").cast("timestamp_ntz")).drop("started"), f"{warehouse}/run_log")
