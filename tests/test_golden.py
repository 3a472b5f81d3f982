"""Hand-computed answers on the nine-row fixture."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhall.operators import audits, gold, quality, star
from tests import fixture


@pytest.fixture(scope="module")
def bronze(spark):
    return fixture.bronze(spark).cache()


@pytest.fixture(scope="module")
def silver(bronze):
    return quality.expect_or_drop(bronze, [quality.VALID_TRANSACTION]).cache()


def _revenue(df):
    return df.agg(F.sum("total_amount")).first()[0]


def test_silver_keeps_rows_with_both_ids(bronze, silver):
    assert bronze.count() == 9
    assert silver.count() == 7
    assert _revenue(silver) == Decimal("74.00")


def test_rejected_rows_are_the_complement(bronze, silver):
    rejected = quality.rejected_rows(bronze, [quality.VALID_TRANSACTION])
    assert rejected.count() == 2
    assert {tuple(r["failed_rules"]) for r in rejected.collect()} == {("valid_transaction",)}
    assert silver.count() + rejected.count() == bronze.count()


def test_quality_metrics(bronze):
    m = quality.quality_metrics(bronze, [quality.VALID_TRANSACTION]).first()
    assert (m["total_rows"], m["passed_rows"], m["failed_rows"]) == (9, 7, 2)
    assert round(m["pass_pct"], 2) == 77.78


def test_null_predicate_is_a_failure(bronze):
    rule = quality.Rule("has_zip", "zip_code = zip_code", "drop")
    kept = quality.expect_or_drop(bronze, [rule])
    dropped = quality.rejected_rows(bronze, [rule])
    assert kept.count() == 8 and dropped.count() == 1


def test_daily_sales_gold(silver):
    rows = {(str(r["sale_date"]), r["category"]): r for r in gold.daily_sales_gold(silver).collect()}
    assert len(rows) == 4
    office = rows[("2024-01-01", "Office")]
    assert (office["total_transactions"], office["unique_customers"], office["total_items_sold"]) == (2, 2, 3)
    assert office["total_revenue"] == Decimal("31.00") and office["total_discounts"] == Decimal("1.00")
    assert office["average_price"] == pytest.approx(11.0)
    assert office["average_transaction_value"] == pytest.approx(15.5)
    home3 = rows[("2024-01-03", "Home")]
    assert (home3["total_transactions"], home3["total_items_sold"], home3["total_revenue"]) == (3, 6, Decimal("28.00"))
    assert home3["average_transaction_value"] == pytest.approx(28 / 3)
    nodate = rows[("None", "Home")]
    assert (nodate["total_transactions"], nodate["total_revenue"]) == (1, Decimal("10.00"))


def test_customer_metrics_gold(silver):
    rows = {r["customer_name"]: r for r in gold.customer_metrics_gold(silver).collect()}
    assert set(rows) == {"Ann", "Bob", "Dee", "Eve"}
    ann = rows["Ann"]
    assert (ann["total_purchases"], ann["total_spent"], ann["unique_categories_bought"]) == (2, Decimal("42.00"), 2)
    assert ann["average_purchase_value"] == pytest.approx(14.0)
    assert (ann["total_items_bought"], ann["total_savings"]) == (7, Decimal("3.00"))
    assert str(ann["first_purchase_date"]) == "2024-01-01 09:00:00"
    bob = rows["Bob"]
    assert (bob["total_purchases"], bob["total_spent"]) == (2, Decimal("22.00"))
    assert str(bob["first_purchase_date"]) == str(bob["last_purchase_date"]) == "2024-01-01 15:00:00"


def test_dimensions(silver):
    loc = star.dim_location(silver)
    assert loc.count() == 6 and loc.where(F.col("zip_code").isNull()).count() == 1
    assert star.dim_customer(silver, loc).count() == 5
    assert star.dim_customer_null_safe(silver, loc).count() == 6
    assert star.dim_product(silver).count() == 3
    assert [str(r["date_key"]) for r in star.dim_date(silver).orderBy("date_key").collect()] == ["2024-01-01", "2024-01-03"]


def test_keys_are_uuid_shaped_and_unique(silver):
    loc = star.dim_location(silver)
    keys = [r["location_key"] for r in loc.collect()]
    assert len(set(keys)) == len(keys)
    assert all(len(k) == 36 and [len(p) for p in k.split("-")] == [8, 4, 4, 4, 12] for k in keys)


def test_project_fact_multiplies_and_loses_rows(silver):
    loc = star.dim_location(silver)
    fact = star.fact_sales(silver, star.dim_customer(silver, loc), star.dim_product(silver), loc)
    assert fact.count() == 19
    assert _revenue(fact) == Decimal("266.00")
    pres = {r["transaction_id"]: (r["silver_rows"], r["fact_rows"]) for r in audits.row_preservation(silver, fact, "transaction_id").collect()}
    assert pres == {"TX1": (2, 12), "TX2": (1, 4), "TX4": (1, 2), "TX5": (1, 0), "TX7": (1, 0)}


def test_exact_fact_keeps_every_row(silver):
    fact = star.fact_sales_exact(silver)
    assert fact.count() == 7 and _revenue(fact) == Decimal("74.00")
    assert fact.where(F.col("date_key").isNull()).count() == 1
    loc = star.dim_location(silver)
    cust = star.dim_customer_null_safe(silver, loc)
    assert fact.join(cust, "customer_key", "left_anti").count() == 0
    assert fact.join(star.dim_product(silver), "product_key", "left_anti").count() == 0
    assert fact.join(loc, "location_key", "left_anti").count() == 0


def test_missing_dates_and_ambiguous_identity(silver):
    daily = gold.daily_sales_gold(silver)
    assert [str(r[0]) for r in audits.missing_dates(daily, "sale_date").collect()] == ["2024-01-02"]
    amb = audits.ambiguous_identity(silver, "customer_name", "email").collect()
    assert [(r["customer_name"], r["email_count"]) for r in amb] == [("Bob", 2)]


def test_reconciliation_balances(silver):
    daily, cust = gold.daily_sales_gold(silver), gold.customer_metrics_gold(silver)
    report = audits.gold_reconciliation_report(silver, daily, cust).first()
    assert report["balanced"] and report["silver_revenue"] == Decimal("74.00")
    planted = daily.where(F.col("category") != "Office")
    assert not audits.gold_reconciliation_report(silver, planted, cust).first()["balanced"]
    rec = audits.revenue_reconciliation(silver, planted).where("difference <> 0").collect()
    assert [str(r["sale_date"]) for r in rec] == ["2024-01-01"]


def test_audits_find_planted_faults(silver):
    cust = gold.customer_metrics_gold(silver)
    swapped = cust.withColumn("first_purchase_date", F.col("last_purchase_date") + F.expr("INTERVAL 1 DAY"))
    assert audits.invalid_ranges(swapped, "customer_name", "first_purchase_date", "last_purchase_date").count() == 4
    loc = star.dim_location(silver)
    doubled = loc.unionByName(loc)
    integrity = audits.key_integrity({"dim_location": (doubled, "location_key", ("delivery_address", "city", "state", "zip_code"))}, "fact", star.fact_sales_exact(silver))
    found = {(r["check_name"]): r["violations"] for r in integrity.collect()}
    assert found["duplicate_key"] == 12 and found["duplicate_natural"] == 12 and found["orphan_key"] == 0
    missing = audits.missing_keys(silver, cust.where("customer_name <> 'Dee'"), F.col("customer_name"), F.col("customer_name"), "customer")
    assert [r["key_value"] for r in missing.collect()] == ["Dee"]
