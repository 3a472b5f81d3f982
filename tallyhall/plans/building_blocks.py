"""Single-operator jobs over the clean sales: one projection, filter, join,
aggregate or scalar function each, as the larger jobs use them.

Each takes ``(spark, folder)`` like the jobs in ``tallyhall.plans.jobs`` and
returns the operator's result over the whole input, so every building block can
be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions import keys
from tallyhall.operators import quality, star
from tallyhall.plans.jobs import Inputs
from tallyhall.schema import ADDRESS_COLUMNS, SALES_COLUMNS, sale_date



def _day_category():
    return (sale_date().alias("sale_date"), F.col("category"))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).silver


def project(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales column plus computed, aliased columns (sale date, line value)."""
    s = _silver(spark, folder).alias("s")
    return s.select(
        *[F.col(f"s.{c}") for c in SALES_COLUMNS],
        sale_date("s.transaction_date").alias("sale_date"),
        (F.col("s.price") * F.col("s.quantity")).alias("gross_amount"),
    )


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested rows whose transaction id and product id are both present."""
    bronze = Inputs(spark, folder).bronze
    return bronze.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()).select(*SALES_COLUMNS)


def expect_or_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested rows passing every drop rule of the rule table, columns unchanged."""
    inp = Inputs(spark, folder)
    return quality.expect_or_drop(inp.bronze, inp.rules).select(*SALES_COLUMNS)


def join_full_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale with its location key, matched on the full address (plain equality)."""
    silver = _silver(spark, folder)
    loc = star.dim_location(silver)
    return silver.join(loc, list(ADDRESS_COLUMNS)).select("transaction_id", "product_id", "location_key")


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale with every customer key of its (name, e-mail): many to many."""
    silver = _silver(spark, folder)
    cust = star.dim_customer(silver, star.dim_location(silver))
    return silver.join(cust, ["customer_name", "email"]).select("transaction_id", "product_id", "customer_key")


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale with every product key of its product id: many to many."""
    silver = _silver(spark, folder)
    return silver.join(star.dim_product(silver).select("product_key", "product_id"), "product_id").select(
        "transaction_id", "product_id", "product_key"
    )


def join_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale with every location key of its (city, state, zip): many to many."""
    silver = _silver(spark, folder)
    loc = star.dim_location(silver).select("location_key", "city", "state", "zip_code")
    return silver.join(loc, ["city", "state", "zip_code"]).select("transaction_id", "product_id", "location_key")


def group_by(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per sale day and category; null keys form their own groups."""
    return _silver(spark, folder).groupBy(*_day_category()).agg(F.count(F.lit(1)).alias("rows"))


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct transactions and customers per sale day and category."""
    return _silver(spark, folder).groupBy(*_day_category()).agg(
        F.count_distinct("transaction_id").alias("transactions"), F.count_distinct("customer_name").alias("customers")
    )


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Items, revenue and discounts per sale day and category."""
    return _silver(spark, folder).groupBy(*_day_category()).agg(
        F.sum("quantity").cast("bigint").alias("items"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("discount").cast("decimal(22,2)").alias("discounts"),
    )


def agg_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price and mean line total per category, over non-null values."""
    return _silver(spark, folder).groupBy("category").agg(
        F.try_divide(F.sum("price").cast("double"), F.count("price").cast("double")).alias("average_price"),
        F.try_divide(F.sum("total_amount").cast("double"), F.count("total_amount").cast("double")).alias("average_amount"),
    )


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase time per customer name."""
    return _silver(spark, folder).groupBy("customer_name").agg(
        F.min("transaction_date").alias("first_purchase_date"), F.max("transaction_date").alias("last_purchase_date")
    )


def agg_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per distinct transaction, per sale day and category."""
    return _silver(spark, folder).groupBy(*_day_category()).agg(
        F.try_divide(F.sum("total_amount").cast("double"), F.count_distinct("transaction_id").cast("double")).alias(
            "average_transaction_value"
        )
    )


def dedup_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct delivery address of the clean sales, nulls included
    (a grouping with no aggregate, planned as a partial and a final distinct)."""
    return _silver(spark, folder).select(*ADDRESS_COLUMNS).dropDuplicates()


def select_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sale dates with their year, month and day, dates present only."""
    s = _silver(spark, folder).where(F.col("transaction_date").isNotNull())
    return s.select(
        sale_date().alias("date_key"),
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        F.dayofmonth("transaction_date").alias("day"),
    ).distinct()


def to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale's time truncated to its calendar date."""
    return _silver(spark, folder).select("transaction_id", "transaction_date", sale_date().alias("sale_date"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of month of each clean sale's time."""
    return _silver(spark, folder).select(
        "transaction_id",
        "transaction_date",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        F.dayofmonth("transaction_date").alias("day"),
    )


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses of the clean sales with their UUID-shaped hashed keys."""
    s = _silver(spark, folder).select(*ADDRESS_COLUMNS).distinct()
    return s.select(keys.surrogate_key(*ADDRESS_COLUMNS).alias("location_key"), *ADDRESS_COLUMNS)


def source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each source file brought to bronze."""
    return Inputs(spark, folder).bronze.groupBy(F.col("filesource")).agg(F.count(F.lit(1)).alias("rows"))


def ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: its rows and the processing time they were stored at."""
    return Inputs(spark, folder).bronze.groupBy("filesource").agg(
        F.count(F.lit(1)).alias("rows"), F.max("inserted_timestamp").alias("inserted_timestamp")
    )
