"""The physical plans keep the properties that matter at scale."""

import io
from contextlib import redirect_stdout

from tallyhall.operators import gold, star
from tallyhall.plans import jobs
from tests.helpers import data_folder


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_gold_pushes_the_gate_into_the_scan_and_prunes_columns(spark):
    silver = jobs.Inputs(spark, data_folder("sf0.001")).silver
    plan = _plan(gold.daily_sales_gold(silver))
    scan = next(block for block in plan.split("\n\n") if "sales_feed.parquet" in block)
    assert "IsNotNull(transaction_id)" in scan and "IsNotNull(product_id)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("email", "delivery_address", "zip_code", "payment_method", "product_name"):
        assert unused not in read_schema


def test_exact_fact_needs_no_join(spark):
    silver = jobs.Inputs(spark, data_folder("sf0.001")).silver
    tree = _plan(star.fact_sales_exact(silver)).split("\n\n")[0]
    joins = [line for line in tree.splitlines() if "Join" in line]
    # The only join is the one that picks each path's first landing; keys are projections.
    assert len(joins) == 1
