"""The sales record: column names, the pinned file schema and helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen sales columns in the standard header order of a landed file.
SALES_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "transaction_date",
    "customer_name",
    "email",
    "delivery_address",
    "city",
    "state",
    "zip_code",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
    "discount",
    "total_amount",
    "payment_method",
)

MONEY = T.DecimalType(12, 2)

# Types a landed file is read with. Zip codes stay text so leading zeros
# survive; money is an exact decimal; timestamps carry no time zone.
PINNED_TYPES: dict[str, T.DataType] = {
    "transaction_id": T.StringType(),
    "transaction_date": T.TimestampNTZType(),
    "customer_name": T.StringType(),
    "email": T.StringType(),
    "delivery_address": T.StringType(),
    "city": T.StringType(),
    "state": T.StringType(),
    "zip_code": T.StringType(),
    "product_id": T.StringType(),
    "product_name": T.StringType(),
    "category": T.StringType(),
    "price": MONEY,
    "quantity": T.IntegerType(),
    "discount": MONEY,
    "total_amount": MONEY,
    "payment_method": T.StringType(),
}

# Overrides applied on top of type inference: inference would turn zip codes
# into integers and money into doubles.
TYPE_OVERRIDES: dict[str, T.DataType] = {
    "zip_code": T.StringType(),
    "price": MONEY,
    "discount": MONEY,
    "total_amount": MONEY,
}

ADDRESS_COLUMNS: tuple[str, ...] = ("delivery_address", "city", "state", "zip_code")
PRODUCT_COLUMNS: tuple[str, ...] = ("product_id", "product_name", "category", "price")


def pinned_schema() -> T.StructType:
    """The sixteen sales columns as a nullable StructType."""
    return T.StructType([T.StructField(c, PINNED_TYPES[c], True) for c in SALES_COLUMNS])


def sales_columns() -> list[Column]:
    return [F.col(c) for c in SALES_COLUMNS]


def sales_only(df: DataFrame) -> DataFrame:
    """Project a frame down to the sixteen sales columns, in standard order."""
    return df.select(*SALES_COLUMNS)


def sale_date(col: str = "transaction_date") -> Column:
    """Calendar date of a sale; null stays null."""
    return F.to_date(F.col(col))
