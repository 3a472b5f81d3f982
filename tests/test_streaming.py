"""Ingestion over real files in a fresh folder: exactly once per path, by-name columns."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tallyhall.streaming import ingest
from tests import fixture


def _paths(**extra):
    root = tempfile.mkdtemp(prefix="tallyhall-stream-")
    os.makedirs(f"{root}/landing")
    return ingest.IngestPaths(landing=f"{root}/landing", bronze=f"{root}/bronze", state=f"{root}/state", **extra), root


def _put(folder, name, text):
    target = os.path.join(folder, name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target + ".tmp", "w", encoding="utf-8") as fh:
        fh.write(text)
    os.replace(target + ".tmp", target)


def _files(df):
    return sorted({os.path.basename(r[0]) for r in df.select("filesource").distinct().collect()})


def test_each_path_exactly_once(spark):
    paths, _ = _paths()
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    ingest.ingest_available(spark, paths)
    bronze = ingest.read_bronze(spark, paths)
    assert bronze.count() == 5
    assert bronze.where("transaction_id = 'TX1'").first()["zip_code"] == "02134"
    ingest.ingest_available(spark, paths)
    assert ingest.read_bronze(spark, paths).count() == 5
    _put(paths.landing, "sales_02.csv", fixture.csv_text(fixture.SALES_02))
    ingest.ingest_available(spark, paths)
    bronze = ingest.read_bronze(spark, paths)
    assert bronze.count() == 9 and _files(bronze) == ["sales_01.csv", "sales_02.csv"]
    # An overwrite of a read path is never read again.
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01[:1]))
    ingest.ingest_available(spark, paths)
    assert ingest.read_bronze(spark, paths).count() == 9
    # The same content under a new path is a new file.
    _put(paths.landing, "sales_02_resend.csv", fixture.csv_text(fixture.SALES_02))
    ingest.ingest_available(spark, paths)
    bronze = ingest.read_bronze(spark, paths)
    assert bronze.count() == 13
    per_file = bronze.groupBy("filesource").agg(F.count_distinct("inserted_timestamp").alias("n"))
    assert per_file.where("n <> 1").count() == 0


def _json_lines(lines):
    names = fixture.HEADER.split(",")
    out = []
    for line in lines:
        values = line.split(",")
        obj = {}
        for n, v in zip(names, values):
            if v == "":
                obj[n] = None
            elif n in ("price", "discount", "total_amount", "quantity"):
                obj[n] = json.loads(v)
            else:
                obj[n] = v
        out.append(json.dumps(obj))
    return "".join(x + "\n" for x in out)


def test_csv_and_json_give_the_same_rows(spark):
    a, _ = _paths()
    _put(a.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    _put(a.landing, "sales_02.csv", fixture.csv_text(fixture.SALES_02))
    ingest.ingest_available(spark, a)
    b, _ = _paths()
    _put(b.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    _put(b.landing, "sales_02.json", _json_lines(fixture.SALES_02))
    ingest.ingest_available(spark, b)
    cols = [c for c in ingest.read_bronze(spark, a).columns if c not in ("filesource", "inserted_timestamp")]
    left, right = ingest.read_bronze(spark, a).select(cols), ingest.read_bronze(spark, b).select(cols)
    assert left.count() == 9 and left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_reordered_header_is_read_by_name_and_missing_column_is_null(spark):
    paths, _ = _paths()
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    names = fixture.HEADER.split(",")
    order = [names[7], *names[:7], *names[8:15]]  # zip first, payment_method dropped
    lines = []
    for line in fixture.SALES_02:
        v = dict(zip(names, line.split(",")))
        lines.append(",".join(v[n] for n in order))
    _put(paths.landing, "sales_02.csv", ",".join(order) + "\n" + "".join(x + "\n" for x in lines))
    ingest.ingest_available(spark, paths)
    rows = {r["transaction_id"]: r for r in ingest.read_bronze(spark, paths).collect()}
    assert rows["TX4"]["zip_code"] == "73301" and rows["TX4"]["city"] == "Austin"
    assert rows["TX4"]["payment_method"] is None and rows["TX1"]["payment_method"] == "card"


def test_malformed_value_becomes_null_and_row_is_kept(spark):
    paths, _ = _paths()
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    ingest.ingest_available(spark, paths)
    bad = fixture.SALES_02[0].replace(",4,2.00,", ",abc,2.00,")
    _put(paths.landing, "sales_bad.csv", fixture.csv_text([bad]))
    ingest.ingest_available(spark, paths)
    row = ingest.read_bronze(spark, paths).where("transaction_id = 'TX4'").first()
    assert row is not None and row["quantity"] is None


def test_schema_is_inferred_once_and_reused(spark):
    paths, _ = _paths()
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    ingest.ingest_available(spark, paths)
    from tallyhall.sources import files

    first = {r["column_name"]: r["data_type"] for r in files.load_or_infer_schema(spark, paths.landing, paths.schema_dir).collect()}
    assert first["zip_code"] == "string" and first["price"] == "decimal(12,2)"
    assert first["quantity"] == "int" and first["transaction_date"] == "timestamp_ntz"
    _put(paths.landing, "sales_bad.csv", fixture.csv_text([fixture.SALES_02[0].replace(",4,", ",abc,")]))
    ingest.ingest_available(spark, paths)
    again = {r["column_name"]: r["data_type"] for r in files.load_or_infer_schema(spark, paths.landing, paths.schema_dir).collect()}
    assert again == first


def test_uncommitted_batches_are_invisible(spark):
    paths, _ = _paths()
    _put(paths.landing, "sales_01.csv", fixture.csv_text(fixture.SALES_01))
    ingest.ingest_available(spark, paths)
    # A batch directory without a commit (as left by a crash mid-write).
    stray = ingest.read_bronze(spark, paths).limit(1)
    stray.write.parquet(f"{paths.bronze}/batch_id=99")
    assert ingest.read_bronze(spark, paths).count() == 5
