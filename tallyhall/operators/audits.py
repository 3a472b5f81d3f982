"""Table audits: reconciliation, completeness, duplicates and key integrity.

Each audit is a distributed query returning the offending rows (or a small
report); none collects data to the driver. Comparisons that must treat null as
a value use null-safe equality or group by the column, which puts nulls in one
group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.keys import row_digest
from tallyhall.schema import SALES_COLUMNS, sale_date


def _null_safe_on(left: str, right: str, cols) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def reconcile_totals(
    left: DataFrame, left_measure: str, right: DataFrame, right_measure: str, key: str, left_key=None, right_key=None
) -> DataFrame:
    """Per key present on either side: both totals and left minus right (null as 0)."""
    lk = left_key if left_key is not None else F.col(key)
    rk = right_key if right_key is not None else F.col(key)
    a = left.groupBy(lk.alias(key)).agg(F.sum(left_measure).alias("left_total"))
    b = right.groupBy(rk.alias(key)).agg(F.sum(right_measure).alias("right_total"))
    joined = a.alias("a").join(b.alias("b"), F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    return joined.select(
        F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
        F.col("left_total"),
        F.col("right_total"),
        (F.coalesce("left_total", F.lit(0)) - F.coalesce("right_total", F.lit(0))).alias("difference"),
    )


def revenue_reconciliation(silver: DataFrame, daily_gold: DataFrame) -> DataFrame:
    """Revenue per sale day: silver against daily gold, and their difference."""
    rec = reconcile_totals(
        silver, "total_amount", daily_gold, "total_revenue", "sale_date", left_key=sale_date(), right_key=F.col("sale_date")
    )
    return rec.select(
        "sale_date",
        F.col("left_total").cast("decimal(22,2)").alias("silver_revenue"),
        F.col("right_total").cast("decimal(22,2)").alias("gold_revenue"),
        F.col("difference").cast("decimal(22,2)").alias("difference"),
    )


def gold_reconciliation_report(silver: DataFrame, daily_gold: DataFrame, customer_gold: DataFrame) -> DataFrame:
    """One row: silver totals against both gold tables, and whether all balance."""
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum("total_amount").cast("decimal(22,2)").alias("silver_revenue"),
        F.sum("quantity").cast("bigint").alias("silver_items"),
    )
    d = daily_gold.agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("daily_gold_revenue"),
        F.sum("total_items_sold").cast("bigint").alias("daily_gold_items"),
    )
    c = customer_gold.agg(
        F.sum("total_spent").cast("decimal(22,2)").alias("customer_gold_revenue"),
        F.sum("total_items_bought").cast("bigint").alias("customer_gold_items"),
    )
    # Three single-row aggregates side by side.
    row = s.withColumn("_k", F.lit(0)).join(d.withColumn("_k", F.lit(0)), "_k").join(c.withColumn("_k", F.lit(0)), "_k")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    balanced = (
        (z("silver_revenue") == z("daily_gold_revenue"))
        & (z("silver_revenue") == z("customer_gold_revenue"))
        & (z("silver_items") == z("daily_gold_items"))
        & (z("silver_items") == z("customer_gold_items"))
    )
    return row.select(
        "silver_rows",
        "silver_revenue",
        "daily_gold_revenue",
        "customer_gold_revenue",
        "silver_items",
        "daily_gold_items",
        "customer_gold_items",
        balanced.alias("balanced"),
    )


def missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Calendar days between the smallest and largest non-null date with no row."""
    days = df.where(F.col(date_col).isNotNull()).select(F.col(date_col).alias("d")).distinct()
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return calendar.join(days, "d", "left_anti").select(F.col("d").alias("missing_date"))


def missing_keys(source: DataFrame, target: DataFrame, source_key, target_key, kind: str) -> DataFrame:
    """Values of ``source_key`` in source with no equal (null-safe) value in target."""
    s = source.select(source_key.alias("k")).distinct().alias("s")
    t = target.select(target_key.alias("k")).distinct().alias("t")
    missing = s.join(t, F.col("s.k").eqNullSafe(F.col("t.k")), "left_anti")
    return missing.select(F.lit(kind).alias("kind"), F.col("k").cast("string").alias("key_value"))


def invalid_ranges(df: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """Rows whose range is invalid: an end missing ('null') or first after last ('reversed')."""
    reason = (
        F.when(F.col(first).isNull() | F.col(last).isNull(), F.lit("null"))
        .when(F.col(first) > F.col(last), F.lit("reversed"))
    )
    return df.select(key, first, last, reason.alias("reason")).where(F.col("reason").isNotNull())


def ambiguous_identity(df: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys that map to more than one distinct non-null attribute value.

    Values are first reduced to distinct (key, attr) pairs, so a hot key
    contributes one row per distinct value to the final grouping.
    """
    pairs = df.where(F.col(attr).isNotNull()).select(key, attr).distinct()
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias(f"{attr}_count"), F.sort_array(F.collect_list(attr)).alias(f"{attr}s"))
        .where(F.col(f"{attr}_count") > 1)
    )


def duplicate_keys(df: DataFrame, keys: tuple[str, ...], row_cols=SALES_COLUMNS, file_col: str = "file_path") -> DataFrame:
    """Natural keys (all parts non-null) that occur in more than one row, with the
    number of distinct full rows and files among them.

    Rows are told apart by their digests, so the shuffles don't carry whole rows."""
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(nonnull)
        .select(*keys, row_digest(*row_cols).alias("row_digest"), file_col)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("row_digest").alias("distinct_rows"),
            F.count_distinct(file_col).alias("files"),
        )
        .where(F.col("occurrences") > 1)
    )


def duplicate_rows(df: DataFrame, row_cols=SALES_COLUMNS, file_col: str = "file_path") -> DataFrame:
    """Full rows (null equal to null) that occur at least twice, with copies and files.

    Equal rows are brought together once, and both groupings use that one shuffle."""
    per_file = df.select(*row_cols, file_col).repartition(*row_cols).groupBy(*row_cols, file_col).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_file.groupBy(*row_cols)
        .agg(F.sum("copies").alias("copies"), F.count(file_col).alias("files"))
        .where(F.col("copies") > 1)
    )


def orphan_rows(child: DataFrame, parent: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Child rows whose key matches no parent by plain equality, with a reason:
    'null key' when a key part is null, else 'no parent'."""
    parent_keys = parent.select(*keys).distinct()
    anynull = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    orphans = child.join(parent_keys, list(keys), "left_anti")
    return orphans.withColumn("reason", F.when(anynull, F.lit("null key")).otherwise(F.lit("no parent")))


def row_preservation(silver: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Keys whose row count differs between silver and the fact (lost or multiplied)."""
    s = silver.groupBy(key).agg(F.count(F.lit(1)).alias("silver_rows"))
    f = fact.groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = s.alias("s").join(f.alias("f"), F.col(f"s.{key}").eqNullSafe(F.col(f"f.{key}")), "full_outer")
    out = joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"f.{key}")).alias(key),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    return out.where(F.col("silver_rows") != F.col("fact_rows"))


def key_integrity(
    dims: dict[str, tuple[DataFrame, str, tuple[str, ...]]], fact_name: str, fact: DataFrame
) -> DataFrame:
    """Integrity checks of a star schema, one row per (table, check, key column).

    For each dimension: ``duplicate_key`` (rows whose key occurs more than once)
    and ``duplicate_natural`` (rows whose natural key, null equal to null, occurs
    more than once). For the fact and each dimension key: ``orphan_key`` (non-null
    keys absent from the dimension) and ``null_key``.
    """
    parts = []
    for name, (dim, key, natural) in dims.items():
        dup_key = (
            dim.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(F.sum("n").alias("v"))
        )
        dup_nat = (
            dim.groupBy(*natural).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(F.sum("n").alias("v"))
        )
        parts.append(dup_key.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("key_column"), "v"))
        parts.append(dup_nat.select(F.lit(name), F.lit("duplicate_natural"), F.lit(key), "v"))
        keys = dim.select(key).distinct()
        orphan = fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("v"))
        parts.append(orphan.select(F.lit(fact_name), F.lit("orphan_key"), F.lit(key), "v"))
    # Null keys of every dimension column counted in one pass over the fact.
    key_cols = [key for _, key, _ in dims.values()]
    nulls = fact.agg(*[F.count_if(F.col(k).isNull()).alias(f"_null_{i}") for i, k in enumerate(key_cols)])
    stack = F.stack(
        F.lit(len(key_cols)),
        *[x for i, k in enumerate(key_cols) for x in (F.lit(k), F.col(f"_null_{i}"))],
    ).alias("key_column", "v")
    parts.append(nulls.select(stack).select(F.lit(fact_name), F.lit("null_key"), "key_column", "v"))
    out = reduce(lambda a, b: a.union(b), parts)
    return out.select(
        "table_name", "check_name", "key_column", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")
    )


def conflicting_values(df: DataFrame, key: str, attrs: tuple[str, ...], names: tuple[str, ...]) -> DataFrame:
    """Keys (non-null) whose rows hold more than one distinct value of any attribute,
    null counted as a value. Distinct values are reduced per key first."""
    base = df.where(F.col(key).isNotNull())
    counts = []
    for a, n in zip(attrs, names):
        # Count distinct values including null: distinct on (key, attr), then count rows.
        c = base.select(key, a).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(n))
        counts.append(c)
    rows = base.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    joined = reduce(lambda x, y: x.join(y, key), counts + [rows])
    cond = reduce(lambda x, y: x | y, [F.col(n) > 1 for n in names])
    return joined.where(cond)


def zip_city_conflicts(silver: DataFrame) -> DataFrame:
    """Zip codes written with more than one (city, state) pair."""
    pairs = silver.where(F.col("zip_code").isNotNull()).select("zip_code", "city", "state").distinct()
    return (
        pairs.groupBy("zip_code")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.array_distinct(F.collect_list("city"))).alias("cities"),
        )
        .where(F.col("variants") > 1)
    )


def case_variant_values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Values written several ways that differ only in case or surrounding white space.

    Rows are first reduced to (column, raw value) counts, so each distinct raw
    value is one row before grouping by its normal form.
    """
    parts = []
    for c in columns:
        parts.append(
            df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "raw", "n")
        )
    raw = reduce(lambda a, b: a.unionByName(b), parts)
    normal = F.lower(F.regexp_replace("raw", r"^(?U)\s+|(?U)\s+$", ""))
    return (
        raw.withColumn("normalized_value", normal)
        .groupBy("column_name", "normalized_value")
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").cast("bigint").alias("row_count"))
        .where(F.size("variants") > 1)
    )
