"""Large CSV files read by many tasks, against Python's own reader. All rows are made up."""

import csv
import io
import os
import random

import pytest

from tallyhall.schema import SALES_COLUMNS
from tallyhall.sources import files


@pytest.fixture
def short_ranges(spark):
    """Let Spark read files in ranges of a few hundred bytes, as it reads large files in ranges of many megabytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def read_back(spark, folder):
    raw = files.raw_batch(spark, folder, ("csv",))
    rows = files.decode_text(raw, bounded_files=False).collect()
    return raw.rdd.getNumPartitions(), sorted((os.path.basename(r["filesource"]), *(r[c] or "" for c in SALES_COLUMNS)) for r in rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_with_line_breaks_are_put_together(spark, scratch, short_ranges, line_end):
    draw = random.Random(4)
    parts = ["Oak St", "\n", "\n\n", "\r\n", '"', ",", 'a "b" c', "é", "x" * 500, "\n," * 40, " "]
    want = []
    for name in "a.csv", "b.csv", "c.csv":
        rows = [
            {c: "".join(draw.choices(parts, k=draw.randrange(4))).strip() if draw.random() < 0.1 * "abc".index(name[0]) else draw.choice(["", "v", "12"]) for c in SALES_COLUMNS}
            | {"transaction_id": f"TX{i}"}
            for i in range(60)
        ]
        order = list(SALES_COLUMNS)
        draw.shuffle(order)
        text = io.StringIO()
        writer = csv.DictWriter(text, order, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8-sig" if name == "b.csv" else "utf-8") as file:
            file.write(text.getvalue())
        want += [(name, *(r[c] for c in SALES_COLUMNS)) for r in rows]
    tasks, found = read_back(spark, scratch)
    assert tasks > 30
    assert found == sorted(want)


def test_stray_quotes_do_not_swallow_other_rows(spark, scratch, short_ranges):
    with open(f"{scratch}/stray.csv", "w") as file:
        file.write("transaction_id,product_name\n" + "".join(f'TX{i},{"5" + chr(34) + " pipe" if i % 7 == 0 else "pen"}\n' for i in range(200)))
    with open(f"{scratch}/open.csv", "w") as file:
        file.write("transaction_id,product_name\n" + "".join(f'TX{i},{chr(34) if i == 50 else ""}pen\n' for i in range(200)))
    _, found = read_back(spark, scratch)
    assert len([r for r in found if r[0] == "stray.csv"]) == 200
    assert len([r for r in found if r[0] == "open.csv"]) == 200
