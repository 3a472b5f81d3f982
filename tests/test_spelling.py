"""One spelling for each text value."""

import os

from pyspark.sql import functions as F

from tallyhall.operators.spelling import SPELLED_COLUMNS, standardize_values
from tallyhall.schema import PINNED_TYPES


def sales(spark, cities):
    rows = spark.createDataFrame([(c,) for c in cities], "given string")
    same = {c: F.lit("Same" if c in SPELLED_COLUMNS else None).cast(t) for c, t in PINNED_TYPES.items()}
    return rows.select(*[F.col("given").alias(c) if c == "city" else v.alias(c) for c, v in same.items()])


def test_only_columns_with_other_spellings_are_looked_up(spark, tmp_path):
    cities = ["Bern", "Bern", "BERN", " bern ", "Genf ", None, "", " ", "La  Paz"]
    found = standardize_values(spark, sales(spark, cities), str(tmp_path))
    assert sorted(str(r["city"]) for r in found.collect()) == sorted(["Bern"] * 4 + ["Genf", "None", "", "", "La  Paz"])
    assert [n for n in os.listdir(tmp_path / "other_spellings") if n.startswith("of=")] == ["of=city"]


def test_values_with_one_spelling_stay(spark, tmp_path):
    assert [r["city"] for r in standardize_values(spark, sales(spark, ["Bern"]), str(tmp_path)).collect()] == ["Bern"]
