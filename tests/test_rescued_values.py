"""Values that a changed file format would lose stay beside their row."""

import os

from tallyhall.sources import files
from tallyhall.streaming import ingest
from tests import fixture


def test_malformed_and_unknown_values_are_kept(spark, scratch):
    paths = ingest.IngestPaths(landing=f"{scratch}/landing", bronze=f"{scratch}/bronze", state=f"{scratch}/state")
    os.makedirs(paths.landing)
    # Made-up files: one with a further column and a quantity in brackets, one with a nested key and a wrong date.
    line = fixture.SALES_01[0].replace(",2,1.00", ",(2),1.00")
    with open(f"{paths.landing}/a.csv", "w", encoding="utf-8") as file:
        file.write(fixture.csv_text([f"web,{line},x", f",{fixture.SALES_01[1]}"], "channel," + fixture.HEADER))
    with open(f"{paths.landing}/b.json", "w", encoding="utf-8") as file:
        file.write('{"transaction_id":"J1","transaction_date":"soon","price":1.50,"tag":{"a":[1,2]},"none":null}\n')
    ingest.ingest_available(spark, paths, ingest.IngestOptions(rescue=True))
    found = {r.product_id or r.transaction_id: r for r in ingest.read_bronze(spark, paths).collect()}
    assert (found["SKU1"].rescued_columns, found["SKU1"].rescued_values) == ([None, "channel", "quantity"], ["x", "web", "(2)"])
    assert found["SKU1"].quantity is None and found["SKU1"].customer_name == "Ann"
    assert found["SKU2"].rescued_columns == [] and found["SKU2"].quantity == 1
    assert (found["J1"].rescued_columns, found["J1"].rescued_values) == (["tag", "transaction_date"], ['{"a":[1,2]}', "soon"])
    assert str(found["J1"].price) == "1.50" and found["J1"].transaction_date is None


def test_a_folder_without_files_has_the_same_columns(spark, scratch):
    rows = files.with_rescued(files.decode_text(files.raw_batch(spark, f"{scratch}/nothing", rescue=True)))
    assert rows.columns[-2:] == ["rescued_columns", "rescued_values"] and rows.count() == 0
