"""Star schema: four dimensions and two fact tables over clean sales.

Dimensions are distinct projections of silver with a surrogate key. Two facts
are offered:

* ``fact_sales`` looks keys up on partial keys with plain equality: customers
  by (name, e-mail), products by id, locations by (city, state, zip). A sale
  repeats once per matching customer location, product variant and address in
  its zip, and is lost when any lookup finds nothing (nulls never match). It is
  kept to show what partial-key lookups do to row counts and revenue.
* ``fact_sales_exact`` keeps exactly one row per clean sale. Because keys are
  hashes of the full natural key (nulls included), each key is a projection
  of the sale itself: no join and no shuffle, and every key exists in its
  dimension by construction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.keys import surrogate_key
from tallyhall.schema import ADDRESS_COLUMNS, PRODUCT_COLUMNS, sale_date

FACT_COLUMNS = (
    "transaction_id",
    "customer_key",
    "product_key",
    "location_key",
    "date_key",
    "quantity",
    "price",
    "discount",
    "total_amount",
    "payment_method",
)


def location_key() -> F.Column:
    return surrogate_key(*ADDRESS_COLUMNS)


def product_key() -> F.Column:
    return surrogate_key(*PRODUCT_COLUMNS)


def customer_key(location_key_col: str = "location_key") -> F.Column:
    return surrogate_key("customer_name", "email", location_key_col)


def dim_location(silver: DataFrame) -> DataFrame:
    """One row per distinct (delivery_address, city, state, zip_code), nulls included."""
    return silver.select(*ADDRESS_COLUMNS).distinct().select(location_key().alias("location_key"), *ADDRESS_COLUMNS)


def dim_product(silver: DataFrame) -> DataFrame:
    """One row per distinct (product_id, product_name, category, price)."""
    return silver.select(*PRODUCT_COLUMNS).distinct().select(product_key().alias("product_key"), *PRODUCT_COLUMNS)


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per observed calendar date of a sale, with year, month and day."""
    days = silver.where(F.col("transaction_date").isNotNull()).select(sale_date().alias("date_key")).distinct()
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
    )


def dim_date_calendar(silver: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last sale date, flagging days with sales.

    The calendar is generated from the two bounds (one row), so its size is the
    span in days, whatever the data volume.
    """
    observed = silver.where(F.col("transaction_date").isNotNull()).select(sale_date().alias("date_key")).distinct()
    bounds = observed.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    flagged = calendar.join(observed.withColumn("has_sales", F.lit(True)), "date_key", "left")
    return flagged.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        F.coalesce("has_sales", F.lit(False)).alias("has_sales"),
    )


def _customers(silver: DataFrame) -> DataFrame:
    # Reduce to distinct buyer-address combinations before any join.
    return silver.select("customer_name", "email", *ADDRESS_COLUMNS).distinct()


def _with_location(customers: DataFrame, dim_loc: DataFrame, null_safe: bool) -> DataFrame:
    c, d = customers.alias("c"), dim_loc.alias("d")
    if null_safe:
        cond = reduce(lambda a, b: a & b, [F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}")) for k in ADDRESS_COLUMNS])
    else:
        cond = reduce(lambda a, b: a & b, [F.col(f"c.{k}") == F.col(f"d.{k}") for k in ADDRESS_COLUMNS])
    return c.join(d, cond, "inner").select("c.customer_name", "c.email", "d.location_key")


def dim_customer(silver: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Customers matched to the stored location dimension on the full address by
    plain equality, so a sale with any null address part finds no location and
    its buyer is left out; one row per (name, email, location)."""
    joined = _with_location(_customers(silver), dim_loc, null_safe=False).distinct()
    return joined.select(customer_key().alias("customer_key"), "location_key", "customer_name", "email")


def dim_customer_null_safe(silver: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Customers matched to the location dimension with nulls equal to nulls, so
    every clean sale's buyer has a row."""
    joined = _with_location(_customers(silver), dim_loc, null_safe=True).distinct()
    return joined.select(customer_key().alias("customer_key"), "location_key", "customer_name", "email")


def fact_sales(silver: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, dim_loc: DataFrame, latest: str | None = None) -> DataFrame:
    """The fact by partial-key lookups with plain equality. Rows repeat per match
    and vanish when a lookup misses.

    ``latest`` names a column of all four tables whose greatest value stays beside each row.
    """

    def kept(name: str) -> list:
        return [] if latest is None else [F.col(latest).alias(f"_{name}")]

    sales = silver.select(
        "transaction_id",
        "customer_name",
        "email",
        "product_id",
        "city",
        "state",
        "zip_code",
        sale_date().alias("date_key"),
        "quantity",
        "price",
        "discount",
        "total_amount",
        "payment_method",
        *kept("sale"),
    )
    joined = (
        sales.join(dim_cust.select("customer_key", "customer_name", "email", *kept("customer")), ["customer_name", "email"])
        .join(dim_prod.select("product_key", "product_id", *kept("product")), "product_id")
        .join(dim_loc.select("location_key", "city", "state", "zip_code", *kept("location")), ["city", "state", "zip_code"])
    )
    if latest is None:
        return joined.select(*FACT_COLUMNS)
    return joined.select(*FACT_COLUMNS, F.greatest("_sale", "_customer", "_product", "_location").alias(latest))


def fact_rows_by_transaction(silver: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Per transaction: its clean rows and the rows ``fact_sales`` has for them.

    A sale's fact rows are the product of its matches in each dimension, so the
    multiplied fact itself is never built.
    """
    lookups = {
        "customers": (dim_cust, ["customer_name", "email"]),
        "products": (dim_prod, ["product_id"]),
        "locations": (dim_loc, ["city", "state", "zip_code"]),
    }
    rows = silver.groupBy("transaction_id", *[k for _, keys in lookups.values() for k in keys]).agg(F.count(F.lit(1)).alias("rows"))
    fact_rows = F.col("rows")
    for name, (dim, keys) in lookups.items():
        rows = rows.join(dim.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys, "left")
        fact_rows = fact_rows * F.coalesce(name, F.lit(0))
    return rows.groupBy("transaction_id").agg(F.sum("rows").alias("silver_rows"), F.sum(fact_rows).alias("fact_rows"))


def fact_sales_exact(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per clean sale; keys computed from the full natural keys. Columns in ``keep`` stay beside it."""
    with_loc = silver.withColumn("location_key", location_key())
    return with_loc.select(
        "transaction_id",
        customer_key().alias("customer_key"),
        product_key().alias("product_key"),
        "location_key",
        sale_date().alias("date_key"),
        "quantity",
        "price",
        "discount",
        "total_amount",
        "payment_method",
        *keep,
    )
