"""Queries without reference SQL, checked against brute-force answers on the input tables."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhall.plans import jobs
from tests.helpers import data_folder

SCALE = "sf0.01"


def _clean_rows(spark):
    inp = jobs.Inputs(spark, data_folder(SCALE))
    return inp.silver


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    emails, addr_of = set(), defaultdict(set)
    for r in rows:
        if r["email"] is None:
            continue
        e = ("e", r["email"].strip(" ").lower())
        emails.add(e)
        find(e)
        addr = (r["delivery_address"], r["city"], r["state"], r["zip_code"])
        if all(v is not None for v in addr):
            union(e, ("a", addr))
            addr_of[e].add(addr)
    members = defaultdict(list)
    for e in emails:
        members[find(e)].append(e[1])
    cluster_of = {}
    for root, es in members.items():
        cid = min(es)
        for e in es:
            cluster_of[e] = (cid, len(es))
    return cluster_of


def test_identity_clusters_match_union_find(spark):
    rows = _clean_rows(spark).select("email", "delivery_address", "city", "state", "zip_code").collect()
    want = _brute_force_clusters(rows)
    got = {r["email"]: (r["cluster_id"], r["cluster_emails"]) for r in jobs.customer_identity_clusters(spark, data_folder(SCALE)).collect()}
    assert got == want


def test_identity_chain_needs_several_rounds(spark):
    from tallyhall.operators import identity

    # Made-up buyers: a chain a-1-b-2-c-3-d linking four e-mails through three addresses.
    data = [
        ("T1", "a@x", "1 St", "C", "S", "00001"),
        ("T2", "b@x", "1 St", "C", "S", "00001"),
        ("T3", "b@x", "2 St", "C", "S", "00002"),
        ("T4", "c@x", "2 St", "C", "S", "00002"),
        ("T5", "c@x", "3 St", "C", "S", "00003"),
        ("T6", " D@X", "3 St", "C", "S", "00003"),
        ("T7", "e@x", None, "C", "S", "00004"),
    ]
    df = spark.createDataFrame(data, "transaction_id string, email string, delivery_address string, city string, state string, zip_code string")
    df = df.withColumn("customer_name", F.lit("n")).withColumn("product_id", F.lit("p"))
    out = {r["email"]: (r["cluster_id"], r["cluster_emails"], r["cluster_addresses"]) for r in identity.identity_clusters(df).collect()}
    assert out["d@x"] == ("a@x", 4, 3)
    assert out["e@x"] == ("e@x", 1, 0)


def test_approx_distinct_customers_within_bounds(spark):
    clean = _clean_rows(spark)
    exact = {r[0]: r[1] for r in clean.groupBy(F.to_date("transaction_date")).agg(F.count_distinct("customer_name")).collect()}
    est = {r["sale_date"]: r["est_unique_customers"] for r in jobs.approx_daily_unique_customers(spark, data_folder(SCALE)).collect()}
    assert set(est) == set(exact)
    errors = []
    for day, n in exact.items():
        err = abs(est[day] - n) / n if n else float(est[day] != 0)
        assert err <= 0.15
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.05


def test_approx_quantiles_within_rank_bounds(spark):
    clean = _clean_rows(spark).where(F.col("total_amount").isNotNull())
    values = defaultdict(list)
    for r in clean.select("category", "total_amount").collect():
        values[r[0]].append(r[1])
    got = {r["category"]: (r["p50_amount"], r["p90_amount"]) for r in jobs.approx_category_amount_quantiles(spark, data_folder(SCALE)).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[cat]):
            assert v in vs
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("name", ["file_audit", "sales_silver"])
def test_processing_time_columns_are_set(spark, name):
    df = getattr(jobs, name)(spark, data_folder(SCALE))
    col = "ingested_at" if name == "file_audit" else "inserted_timestamp"
    assert df.where(F.col(col).isNull()).count() == 0
    if name == "file_audit":
        assert df.where(F.col(col).cast("timestamp_ntz") < F.col("landed_at")).count() == 0
