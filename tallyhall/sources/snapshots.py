"""Tables that change together: a snapshot is a list of data files, published in one step.

A refresh writes every table into a folder of its own, where no reader looks. Then one
manifest file names the data files of all tables. It appears as a whole or not at all,
and readers follow the newest manifest, so they find all tables of one refresh: the earlier
ones while a refresh runs or after it failed, the new ones once it is published. Earlier
files stay, so whoever is reading them can finish.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.sources.tables import is_missing, materialize

MANIFEST = "snapshot long, published_at timestamp, table_name string, columns string, files array<string>"


def _manifests(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST).json(f"{root}/manifests")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], MANIFEST)


def new_folder(root: str) -> str:
    """A folder for the tables of one refresh, unknown to readers until it is published."""
    return f"{root}/data/{uuid.uuid4().hex}"


def data_files(rows: DataFrame) -> list[str]:
    """Paths of the files that a stored table is read from."""
    return [unquote(file) for file in rows.inputFiles()]


def read_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some Parquet files; no files hold no rows."""
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def publish(spark: SparkSession, root: str, written: dict[str, DataFrame]) -> int:
    """Make stored tables the current ones, all at once, and return the snapshot's number.

    ``written`` holds tables as read from their files. Tables of the snapshot before that
    aren't among them stay current. One refresh at a time may publish.
    """
    current = _manifests(spark, root)
    number = (current.agg(F.max("snapshot")).first()[0] or 0) + 1
    rows = [(number, name, rows.schema.json(), data_files(rows)) for name, rows in written.items()]
    new = spark.createDataFrame(rows, "snapshot long, table_name string, columns string, files array<string>")
    kept = current.where((F.col("snapshot") == number - 1) & ~F.col("table_name").isin(list(written)))
    manifest = new.unionByName(kept.select(F.lit(number).cast("long").alias("snapshot"), "table_name", "columns", "files"))
    # One task writes one file, which the job's commit moves into place.
    manifest.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{root}/manifests")
    return number


def read_snapshot(spark: SparkSession, root: str, snapshot: int | None = None) -> dict[str, DataFrame]:
    """The tables of the newest snapshot, or of an earlier one; empty before the first."""
    manifests = _manifests(spark, root)
    if snapshot is None:
        snapshot = manifests.agg(F.max("snapshot")).first()[0]
    tables = {}
    for row in manifests.where(F.col("snapshot") == snapshot).collect():  # one row for each table
        tables[row["table_name"]] = read_files(spark, row["files"], T.StructType.fromJson(json.loads(row["columns"])))
    return tables


def merge_files(spark: SparkSession, root: str, file_bytes: int = 256 << 20) -> int:
    """Publish the same rows in fewer files of about ``file_bytes``; tables that have no more than that stay as they are."""
    folder, merged = new_folder(root), {}
    for name, rows in read_snapshot(spark, root).items():
        files = data_files(rows)
        sizes = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if len(files) > 1 else 0
        wanted = max(1, -(-(sizes or 0) // file_bytes))
        if wanted < len(files):
            merged[name] = materialize(rows.coalesce(wanted), f"{folder}/{name}")
    return publish(spark, root, merged)
