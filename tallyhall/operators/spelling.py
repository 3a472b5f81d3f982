"""One spelling for every text value, so that groups no longer split by case, outer spaces or lost zeros."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.schema import PINNED_TYPES, SALES_COLUMNS
from tallyhall.sources.tables import is_missing, materialize

SPELLED_COLUMNS = tuple(c for c, t in PINNED_TYPES.items() if isinstance(t, T.StringType) and c != "zip_code")
OUTER_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"  # any Unicode white space


def trimmed(column: str) -> Column:
    # Few values have outer spaces, and looking at two characters costs far less than searching the value.
    ends = F.concat(F.left(F.col(column), F.lit(1)), F.right(F.col(column), F.lit(1)))
    return F.when(ends.rlike(r"(?U)\s"), F.regexp_replace(column, OUTER_SPACE, "")).otherwise(F.col(column))


def other_spellings(trimmed_rows: DataFrame) -> DataFrame:
    """Per column ``of``: each ``spelling`` that isn't the usual one of its value, and the ``usual`` one.

    Spellings of one value are equal in lower case. The usual one is on most rows, ties
    going to the smallest by code point. Values written in one way only aren't listed,
    so the list is short however many values there are.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("spelling")) for c in SPELLED_COLUMNS]))
    counted = trimmed_rows.select(values.alias("v")).select("v.*").where(F.col("spelling").isNotNull()).groupBy("of", "spelling").count()
    by_value = counted.groupBy("of", F.lower("spelling").alias("value")).agg(
        F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("usual"), F.count(F.lit(1)).alias("spellings")
    )
    split = by_value.where(F.col("spellings") > 1).drop("spellings")
    return (
        counted.withColumn("value", F.lower("spelling")).join(split, ["of", "value"]).where(F.col("spelling") != F.col("usual"))
        .select("of", "spelling", "usual")
    )


def _usual_spellings(spark: SparkSession, folder: str, column: str) -> DataFrame | None:
    """The stored ``spelling, usual`` of one column, or None if all its values have one spelling."""
    try:
        return spark.read.schema("spelling string, usual string").parquet(f"{folder}/of={column}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def standardize_values(spark: SparkSession, sales: DataFrame, workspace: str) -> DataFrame:
    """The sales with one spelling for each text value, stored in ``workspace``.

    Zip codes of fewer than five digits get their leading zeros back. Numbers, dates,
    nulls and the number of rows stay as they are.
    """
    zip_code = F.when(trimmed("zip_code").rlike("^[0-9]{1,4}$"), F.lpad(trimmed("zip_code"), 5, "0")).otherwise(trimmed("zip_code"))
    rows = sales.select(*SALES_COLUMNS).withColumns({**{c: trimmed(c) for c in SPELLED_COLUMNS}, "zip_code": zip_code})
    # Each column's list is stored on its own, so a long one doesn't make the joins with short ones shuffle the sales.
    folder = f"{workspace}/other_spellings"
    other_spellings(rows).write.mode("overwrite").partitionBy("of").parquet(folder)
    for c in SPELLED_COLUMNS:
        usual = _usual_spellings(spark, folder, c)
        if usual is not None:
            rows = rows.join(usual.withColumnRenamed("spelling", c), c, "left").withColumn(c, F.coalesce("usual", c)).drop("usual")
    return materialize(rows.select(*SALES_COLUMNS), f"{workspace}/standardized_sales")
