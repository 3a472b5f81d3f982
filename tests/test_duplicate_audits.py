from tallyhall.operators import audits
from tallyhall.schema import pinned_schema


def _sales(spark):
    """Made up for the test: four copies of a row in two files, one row that differs in a null, and one of its own."""
    row = dict.fromkeys(pinned_schema().names) | {"transaction_id": "T1", "product_id": "P1", "city": "Rome"}
    rows = [(row, "a")] * 3 + [(row, "b"), (row | {"city": None}, "b"), (row | {"transaction_id": "T2"}, "b")]
    files = spark.createDataFrame([(tuple(r.values()), f) for r, f in rows], f"row {pinned_schema().simpleString()}, file_path string")
    return files.select("row.*", "file_path")


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_equal_rows_are_shuffled_once(spark):
    found = audits.duplicate_rows(_sales(spark))
    assert [(r["city"], r["copies"], r["files"]) for r in found.collect()] == [("Rome", 4, 2)]
    assert len(_shuffles(audits.duplicate_rows(_sales(spark)))) == 1


def test_duplicate_keys_are_found_without_shuffling_whole_rows(spark):
    found = audits.duplicate_keys(_sales(spark), ("transaction_id", "product_id"))
    assert [tuple(r) for r in found.collect()] == [("T1", "P1", 5, 2, 2)]
    shuffles = _shuffles(audits.duplicate_keys(_sales(spark), ("transaction_id", "product_id")))
    assert shuffles and not any("city" in line for line in shuffles)
