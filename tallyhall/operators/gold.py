"""Gold aggregates over clean sales, and related sales reports.

Each function takes the clean (silver) rows and returns one grouped
aggregate. Sums of money stay exact decimals; means and ratios are the exact
sum cast to double over the count. Distinct counts are exact. Null keys form
their own group; text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.times import seconds_between
from tallyhall.schema import sale_date


def _mean(col: str) -> Column:
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def daily_sales_gold(silver: DataFrame) -> DataFrame:
    """Per sale day and category: transactions, customers, items, revenue, discounts,
    mean unit price per line and revenue per distinct transaction."""
    return (
        silver.groupBy(sale_date().alias("sale_date"), F.col("category"))
        .agg(
            F.count_distinct("transaction_id").alias("total_transactions"),
            F.count_distinct("customer_name").alias("unique_customers"),
            F.sum("quantity").cast("bigint").alias("total_items_sold"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("discount").cast("decimal(22,2)").alias("total_discounts"),
            _mean("price").alias("average_price"),
        )
        .withColumn(
            "average_transaction_value",
            F.try_divide(F.col("total_revenue").cast("double"), F.col("total_transactions").cast("double")),
        )
    )


def customer_metrics_gold(silver: DataFrame) -> DataFrame:
    """Per customer name: purchases, spend, mean line amount, categories, first and
    last purchase time, items and savings."""
    return silver.groupBy("customer_name").agg(
        F.count_distinct("transaction_id").alias("total_purchases"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
        _mean("total_amount").alias("average_purchase_value"),
        F.count_distinct("category").alias("unique_categories_bought"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.sum("quantity").cast("bigint").alias("total_items_bought"),
        F.sum("discount").cast("decimal(22,2)").alias("total_savings"),
    )


def category_payment_mix(silver: DataFrame) -> DataFrame:
    """Per category and payment method: lines, revenue and the method's share of
    the category's revenue. The share window runs over the already aggregated
    (category, method) rows, so it partitions a small frame by category."""
    per = silver.groupBy("category", "payment_method").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    )
    cat_total = F.sum("revenue").over(Window.partitionBy("category"))
    share = F.when(cat_total != 0, F.try_divide(F.col("revenue").cast("double"), cat_total.cast("double")))
    return per.withColumn("revenue_share", share)


def product_price_history(silver: DataFrame) -> DataFrame:
    """Per product and price: lines, first and last sale time, and how many
    distinct prices the product sold at overall."""
    per = silver.groupBy("product_id", "price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
    )
    prices = F.count("price").over(Window.partitionBy("product_id"))
    return per.withColumn("prices_for_product", prices.cast("bigint"))


def approx_daily_unique_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sale day: HyperLogLog++ estimate of distinct customer names."""
    return silver.groupBy(sale_date().alias("sale_date")).agg(
        F.approx_count_distinct("customer_name", rsd).cast("bigint").alias("est_unique_customers")
    )


def approx_category_amount_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: approximate median and 90th percentile of line totals.

    Greenwald-Khanna summaries merge map-side, so no category is sorted or
    gathered whole; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        silver.where(F.col("total_amount").isNotNull())
        .groupBy("category")
        .agg(q.alias("q"))
        .select(
            "category",
            F.col("q")[0].cast("decimal(12,2)").alias("p50_amount"),
            F.col("q")[1].cast("decimal(12,2)").alias("p90_amount"),
        )
    )


def late_rows_by_day(clean_with_landing: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Per sale day: clean rows that landed more than ``max_delay_hours`` after the sale."""
    delay_hours = seconds_between("transaction_date", "landed_at") / F.lit(3600.0)
    return (
        clean_with_landing.withColumn("_delay", delay_hours)
        .where(F.col("_delay") > F.lit(max_delay_hours))
        .groupBy(sale_date().alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.sum("total_amount").cast("decimal(22,2)").alias("late_revenue"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def revenue_by_state_month(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Star-schema report: per delivery state and calendar month, revenue,
    distinct transactions and items. Facts with no date key are left out.

    The date dimension has one row per observed day, so the optimizer
    broadcasts it; the location join is planned by size at run time.
    """
    return (
        fact.where(F.col("date_key").isNotNull())
        .join(dim_location.select("location_key", "state"), "location_key")
        .join(dim_date.select("date_key", "year", "month"), "date_key")
        .groupBy("state", "year", "month")
        .agg(
            F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("quantity").cast("bigint").alias("items"),
        )
    )


def first_purchase_cohorts(silver: DataFrame) -> DataFrame:
    """Per month of customers' first purchase and month of activity: active customers and revenue.

    A customer is a name, as in the customer gold table. First purchases are a
    grouped minimum joined back on the name (not a window over the name, which
    would sort a heavy buyer's rows in one task). Rows without a date or a name
    are left out.
    """
    dated = silver.where(F.col("transaction_date").isNotNull() & F.col("customer_name").isNotNull())
    firsts = dated.groupBy("customer_name").agg(F.min("transaction_date").alias("_first"))
    joined = dated.join(firsts, "customer_name")
    return joined.groupBy(
        F.trunc(F.to_date("_first"), "month").alias("cohort_month"),
        F.trunc(F.to_date("transaction_date"), "month").alias("activity_month"),
    ).agg(
        F.count_distinct("customer_name").alias("customers"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    )


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Per pair of products sold in one transaction: shared baskets, each product's baskets, and lift.

    A basket is a transaction's distinct products, so repeated lines count once.
    Lift is how much more often the two meet than if they were bought independently.
    """
    baskets = silver.select("transaction_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    counted = pairs.join(sold.toDF("product_a", "baskets_a"), "product_a").join(sold.toDF("product_b", "baskets_b"), "product_b")
    all_baskets = baskets.agg(F.count_distinct("transaction_id")).scalar()
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return counted.select(
        "product_a",
        "product_b",
        "baskets_together",
        "baskets_a",
        "baskets_b",
        (F.col("baskets_together").cast("double") * all_baskets / expected).alias("lift"),
    )


def customer_values(silver: DataFrame) -> DataFrame:
    """Per customer name: latest purchase, distinct transactions and total spent."""
    return (
        silver.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            F.max("transaction_date").alias("last_purchase_date"),
            F.count_distinct("transaction_id").alias("total_purchases"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
        )
    )


def _score_steps(rows: DataFrame, value: str, scores: int) -> DataFrame:
    """One row with the ascending values at which the score rises by one.

    Equal values are counted first. Ranks are then summed within value ranges, whose
    approximate bounds only spread the work, and offset by the ranges before.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.percentile_approx(value, [i / 200 for i in range(1, 200)], 1000)).scalar()
    ranged = counts.withColumn("bounds", bounds).withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col(value)))).drop("bounds")
    sizes = ranged.groupBy("range").agg(F.sum("n").alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most 200 rows
    offsets = sizes.select(
        "range",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("all"),
    )
    smaller = Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("inside", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    below = inside.join(offsets, "range").withColumn("below", F.col("before") + F.col("inside"))
    steps = [F.min(F.when(F.col("below") * scores >= F.col("all") * k, F.col(value))) for k in range(1, scores)]
    return below.agg(F.array(*steps))


def _score(steps: str, value: str) -> Column:
    reached = F.size(F.filter(steps, lambda step: step <= F.col(value)))
    return F.when(F.col(value).isNotNull(), reached + 1)


def customer_rfm_scores(customers: DataFrame, scores: int = 5) -> DataFrame:
    """``customer_values`` with scores from 1 to ``scores`` for recency, frequency and spending.

    A score is one plus the whole fifths (for five scores) of customers with a
    smaller value, so equal values share a score. A null value has a null score.
    """
    rated = {"recency_score": "last_purchase_date", "frequency_score": "total_purchases", "monetary_score": "total_spent"}
    out = customers.withColumns({name: _score_steps(customers, value, scores).scalar() for name, value in rated.items()})
    return out.withColumns({name: _score(name, value) for name, value in rated.items()})


def price_change_effect(silver: DataFrame, days: int = 14) -> DataFrame:
    """Per product and day on which its price changed: items and revenue in the ``days`` before and from then on.

    A day's price is the one on most of its lines, ties going to the lower. Sales are
    first added up to days, so the windows run over a product's days, not its lines.
    """
    dated = silver.where(F.col("transaction_date").isNotNull()).withColumn("day", sale_date())
    per_price = dated.groupBy("product_id", "day", "price").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("items"), F.sum("total_amount").alias("revenue")
    )
    daily = per_price.groupBy("product_id", "day").agg(
        F.min_by("price", F.when(F.col("price").isNotNull(), F.struct(-F.col("lines"), "price"))).alias("new_price"),
        F.sum("items").alias("items"),
        F.sum("revenue").alias("revenue"),
    )
    in_order = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    before, after = in_order.rangeBetween(-days, -1), in_order.rangeBetween(0, days - 1)
    old_price = F.last("new_price", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    sums = {
        f"{name}_{side}": F.coalesce(F.sum(name).over(frame), F.lit(0)).cast(kind)
        for name, kind in (("items", "bigint"), ("revenue", "decimal(22,2)"))
        for side, frame in (("before", before), ("after", after))
    }
    changes = daily.withColumns({"old_price": old_price, **sums}).where(F.col("new_price") != F.col("old_price"))
    return changes.select("product_id", F.col("day").alias("change_date"), "old_price", "new_price", *sums)
