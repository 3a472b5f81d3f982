"""Tables published together: readers find one refresh, whole."""

import pytest

from tallyhall.operators import gold, quality
from tallyhall.plans import pipeline
from tallyhall.sources import snapshots, tables
from tests import fixture


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_readers_find_one_refresh(spark, scratch):
    root = f"{scratch}/a folder"
    bronze = fixture.bronze(spark)
    assert snapshots.read_snapshot(spark, root) == {}
    first = bronze.where("filesource like '%sales_01.csv'")
    pipeline.refresh_together(first, root)
    held = snapshots.read_snapshot(spark, root)  # a reader that goes on while the tables change
    counts = {name: rows.count() for name, rows in held.items()}
    assert counts == {"sales_silver": 3, "daily_sales_gold": 2, "customer_metrics_gold": 2, "fact_sales_exact": 3}

    def stop(silver):
        raise RuntimeError("stopped on purpose")

    with pytest.raises(RuntimeError):
        pipeline.refresh_together(bronze, root, build={**pipeline.TOGETHER, "fact_sales_exact": stop})
    assert {name: rows.count() for name, rows in snapshots.read_snapshot(spark, root).items()} == counts
    pipeline.refresh_together(bronze, root)
    assert {name: rows.count() for name, rows in held.items()} == counts
    clean = quality.expect_or_drop(bronze, [quality.VALID_TRANSACTION])
    found = snapshots.read_snapshot(spark, root)
    assert _same(found["daily_sales_gold"], gold.daily_sales_gold(clean)) and found["sales_silver"].count() == 7


def test_merged_files_hold_the_same_rows(spark, scratch):
    rows = tables.materialize(spark.range(1000).repartition(9), f"{scratch}/many")
    other = tables.materialize(spark.range(5).coalesce(1), f"{scratch}/one")
    snapshots.publish(spark, scratch, {"many": rows, "one": other, "none": spark.range(0)})
    number = snapshots.merge_files(spark, scratch)
    found = snapshots.read_snapshot(spark, scratch)
    assert len(snapshots.data_files(found["many"])) == 1 and _same(found["many"], rows)
    assert found["one"].count() == 5 and found["none"].count() == 0
    assert len(snapshots.data_files(snapshots.read_snapshot(spark, scratch, number - 1)["many"])) == 9
