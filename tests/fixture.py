"""The nine-row golden fixture: two small landed files with known answers.

The rows are made up for the tests; names and addresses are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.schema import pinned_schema

HEADER = (
    "transaction_id,transaction_date,customer_name,email,delivery_address,city,state,zip_code,"
    "product_id,product_name,category,price,quantity,discount,total_amount,payment_method"
)

SALES_01 = [
    "TX1,2024-01-01 09:00:00,Ann,ann@example.com,1 Oak St,Boston,MA,02134,SKU1,Pen,Office,10.00,2,1.00,19.00,card",
    "TX1,2024-01-01 09:00:00,Ann,ann@example.com,1 Oak St,Boston,MA,02134,SKU2,Mug,Home,5.00,1,0.00,5.00,card",
    "TX2,2024-01-01 15:00:00,Bob,bob@example.com,2 Oak St,Boston,MA,02134,SKU1,Pen,Office,12.00,1,0.00,12.00,cash",
    ",2024-01-01 16:00:00,Bob,bob@example.com,2 Oak St,Boston,MA,02134,SKU2,Mug,Home,5.00,1,0.00,5.00,cash",
    "TX3,2024-01-02 10:00:00,Cy,cy@example.com,9 Elm St,Austin,TX,73301,,Mug,Home,5.00,1,0.00,5.00,card",
]

SALES_02 = [
    "TX4,2024-01-03 11:00:00,Ann,ann@example.com,9 Elm St,Austin,TX,73301,SKU2,Mug,Home,5.00,4,2.00,18.00,wallet",
    "TX5,2024-01-03 12:00:00,Dee,,7 Fir St,Reno,NV,89501,SKU2,Mug,Home,5.00,1,0.00,5.00,card",
    "TX6,,Bob,bob2@example.com,3 Ash St,Salem,OR,97301,SKU2,Mug,Home,5.00,2,0.00,10.00,cash",
    "TX7,2024-01-03 13:00:00,Eve,eve@example.com,4 Yew St,Reno,NV,,SKU2,Mug,Home,5.00,1,0.00,5.00,card",
]


def csv_text(lines: list[str], header: str = HEADER) -> str:
    return header + "\n" + "".join(line + "\n" for line in lines)


def _value(name: str, text: str):
    if text == "":
        return None
    if name == "transaction_date":
        return dt.datetime.fromisoformat(text)
    if name in ("price", "discount", "total_amount"):
        return Decimal(text)
    if name == "quantity":
        return int(text)
    return text


def _rows(lines: list[str], source: str) -> list[tuple]:
    names = HEADER.split(",")
    out = []
    for line in lines:
        parts = line.split(",")
        out.append(tuple(_value(n, p) for n, p in zip(names, parts)) + (source,))
    return out


def bronze(spark: SparkSession) -> DataFrame:
    """The nine rows as bronze: sales columns plus source file and ingest time."""
    schema = pinned_schema().add("filesource", "string")
    rows = _rows(SALES_01, "landing/sales_01.csv") + _rows(SALES_02, "landing/sales_02.csv")
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("inserted_timestamp", F.current_timestamp()).withColumn("file_path", F.col("filesource"))
