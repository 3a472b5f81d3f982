"""Stored tables: reading inputs, materializing results, catalog names.

A materialized table is replaced whole on each refresh (``overwrite``) and read
back from storage, so downstream readers share one stored copy instead of
recomputing its lineage. Working folders live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Only a local-mode session without that setting gets a fresh temporary
    folder (and uses it as its checkpoint folder); on a cluster the setting is
    required, since a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's stored tables, under the shared folder."""
    return f"{shared_folder(spark)}/tallyhall/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether reading failed because nothing was ever stored at the path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def save_named_table(df: DataFrame, name: str, path: str, description: str | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name`` at ``path`` and (re)set its description.

    Replacing a table drops its comment, so the description is set again after
    every refresh.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    if description is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_text(description)}")
    return spark.table(name)


def name_stored_rows(rows: DataFrame, name: str, path: str, description: str) -> DataFrame:
    """Let users query the Parquet files at ``path`` as catalog table ``name``, without copying them.

    ``rows`` gives the columns. An earlier table of that name is replaced if its files
    were not the catalog's own to delete; otherwise this raises ``ValueError``.
    """
    catalog = rows.sparkSession.catalog
    if catalog.tableExists(name):
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and keeps its own data; drop or rename it first")
        rows.sparkSession.sql(f"DROP TABLE {name}")
    catalog.createTable(name, path, "parquet", rows.schema, description)
    return rows.sparkSession.table(name)
