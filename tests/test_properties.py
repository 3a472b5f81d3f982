"""Properties that hold for any input: the gate partitions rows, the exact fact
keeps every sale, and hashed keys do not depend on partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.operators import gold, quality, star
from tallyhall.schema import SALES_COLUMNS, pinned_schema

# Made-up values with the oddities real feeds carry: nulls, case and space variants.
TEXT = st.one_of(st.none(), st.sampled_from(["A", "a", " A", "A ", "Bé", "北京", "x,y"]))
ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from(["TX1", "TX1 ", "TX2"])),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2099, 12, 31))),
    TEXT, TEXT, TEXT, TEXT, TEXT,
    st.one_of(st.none(), st.sampled_from(["02134", "2134"])),
    st.one_of(st.none(), st.sampled_from(["SKU-1", "SKU-2"])),
    TEXT, TEXT,
    st.one_of(st.none(), st.decimals(min_value=-100, max_value=100, places=2)),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=500)),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=10, places=2)),
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2)),
    st.one_of(st.none(), st.sampled_from(["card", "CARD", "cash"])),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    return spark.createDataFrame(rows, pinned_schema())


def _multiset(df):
    return sorted((tuple(map(str, r)) for r in df.select(*SALES_COLUMNS).collect()))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_gate_and_quarantine_partition_the_input(spark, rows):
    df = _frame(spark, rows)
    rules = [quality.VALID_TRANSACTION, quality.Rule("adds_up", "total_amount = price * quantity - discount", "drop")]
    kept, rejected = quality.expect_or_drop(df, rules), quality.rejected_rows(df, rules)
    assert sorted(_multiset(kept) + _multiset(rejected)) == _multiset(df)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_exact_fact_keeps_rows_and_revenue(spark, rows):
    silver = quality.expect_or_drop(_frame(spark, rows), [quality.VALID_TRANSACTION])
    fact = star.fact_sales_exact(silver)
    assert fact.count() == silver.count()
    assert fact.agg(F.sum("total_amount")).first()[0] == silver.agg(F.sum("total_amount")).first()[0]
    loc = star.dim_location(silver)
    assert fact.join(star.dim_customer_null_safe(silver, loc), "customer_key", "left_anti").count() == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_keys_and_gold_ignore_partitioning(spark, rows):
    silver = quality.expect_or_drop(_frame(spark, rows), [quality.VALID_TRANSACTION])
    again = silver.repartition(5)
    for build in (star.dim_location, star.dim_product):
        a, b = build(silver), build(again)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    g1, g2 = gold.daily_sales_gold(silver), gold.daily_sales_gold(again)
    assert g1.exceptAll(g2).count() == 0 and g2.exceptAll(g1).count() == 0


def test_null_and_empty_parts_give_different_keys(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("", "a"), ("a", None), ("a|", ""), ("a", "|")], "x string, y string"
    ).select(star.surrogate_key("x", "y").alias("k"))
    assert df.distinct().count() == 5


def test_decimal_text_is_stable(spark):
    a = spark.createDataFrame([(Decimal("5.00"),)], "p decimal(12,2)").select(star.surrogate_key("p")).first()[0]
    b = spark.createDataFrame([(Decimal("5"),)], "p decimal(12,2)").select(star.surrogate_key("p")).first()[0]
    assert a == b
