"""Streaming ingestion of landed files into bronze, exactly once per file path.

The file source's checkpoint records which paths were read, so a rerun reads
only new paths and an overwritten path is never read again. Each micro-batch
is decoded by header name (see ``tallyhall.sources.files``) and written with
``foreachBatch`` into its own ``batch_id=<n>`` partition with ``overwrite``: a
batch replayed after a crash replaces its own partial output instead of
appending twice. Readers only see batches the checkpoint has committed, so a
batch interrupted mid-write is never visible.

Side outputs of the same micro-batch (per-file counts, per-rule counts, the
quality gate's clean and quarantined rows) are written the same way, keyed by
the batch id, so every table stays consistent with bronze.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tallyhall.operators import quality
from tallyhall.schema import SALES_COLUMNS
from tallyhall.sources import files
from tallyhall.sources.tables import is_missing

BATCH = "batch_id"


@dataclass
class IngestPaths:
    """Where one ingestion job keeps its state and outputs.

    ``state`` holds the stream checkpoint and the pinned schema together: keep
    or replace them as one unit with ``bronze``.
    """

    landing: str
    bronze: str
    state: str
    silver: str | None = None
    quarantine: str | None = None
    file_counts: str | None = None
    rule_counts: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    @property
    def schema_dir(self) -> str:
        return f"{self.state}/schema"


@dataclass
class IngestOptions:
    formats: tuple[str, ...] = ("csv", "json")
    audit: bool = True
    rules: list[quality.Rule] = field(default_factory=list)
    gate_rules: list[quality.Rule] = field(default_factory=lambda: [quality.VALID_TRANSACTION])
    max_files_per_trigger: int = 1000
    rescue: bool = False  # keep malformed values and unknown columns beside each row


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def _batch_writer(paths: IngestPaths, opts: IngestOptions):
    side_outputs = paths.silver or paths.file_counts or paths.rule_counts

    def write(raw: DataFrame, batch_id: int) -> None:
        # A stream's session plans without adaptive execution, so each shuffle of a small
        # batch would run as many tasks as one of a large table.
        raw.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        raw = raw.persist()
        try:
            text = files.decode_text(raw, broken_records=files.has_broken_records(raw))
            rows = files.with_rescued(text) if opts.rescue else files.typed(text)
            if opts.audit:
                rows = rows.withColumn("inserted_timestamp", F.current_timestamp())
            if side_outputs:
                rows = rows.persist()
            bronze_cols = [*SALES_COLUMNS, "filesource"] + (["inserted_timestamp"] if opts.audit else [])
            bronze_cols += ["rescued_columns", "rescued_values"] if opts.rescue else []
            _write_batch(rows.select(*bronze_cols), paths.bronze, batch_id)
            if paths.silver:
                keep = tuple(c for c in ("filesource", "inserted_timestamp") if c in rows.columns)
                _write_batch(quality.expect_or_drop(rows, opts.gate_rules).select(*SALES_COLUMNS, *keep), paths.silver, batch_id)
                if paths.quarantine:
                    _write_batch(quality.rejected_rows(rows, opts.gate_rules, keep=keep), paths.quarantine, batch_id)
            if paths.file_counts:
                ok = quality.VALID_TRANSACTION.passes()
                counts = rows.groupBy("filesource").agg(
                    F.count(F.lit(1)).alias("row_count"), F.count_if(ok).alias("clean_rows")
                )
                _write_batch(counts, paths.file_counts, batch_id)
            if paths.rule_counts and opts.rules:
                _write_batch(quality.rule_counts(rows, opts.rules), paths.rule_counts, batch_id)
            if side_outputs:
                rows.unpersist()
        finally:
            raw.unpersist()
            raw.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")

    return write


def start_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    opts: IngestOptions | None = None,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stream.

    Without ``processing_time`` the stream reads everything available now (in
    batches of at most ``max_files_per_trigger`` files) and stops: one scheduled
    run. With it, the stream stays up and polls the folder at that interval.
    """
    opts = opts or IngestOptions()
    raw = files.raw_stream(spark, paths.landing, opts.formats, opts.max_files_per_trigger, opts.rescue)
    writer = raw.writeStream.foreachBatch(_batch_writer(paths, opts)).option("checkpointLocation", paths.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(spark: SparkSession, paths: IngestPaths, opts: IngestOptions | None = None) -> int:
    """One triggered run: ingest every new file, wait, and return the last committed batch id."""
    q = start_ingest(spark, paths, opts)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return last_committed_batch(spark, paths.checkpoint)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Highest batch id in the checkpoint's commit log, or -1 before the first commit."""
    try:
        names = spark.read.text(f"{checkpoint}/commits").select(F.col("_metadata.file_name").alias("n"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return -1
    row = names.where(F.col("n").rlike("^[0-9]+$")).agg(F.max(F.col("n").cast("long")).alias("m")).first()
    return -1 if row is None or row["m"] is None else int(row["m"])


def read_committed(spark: SparkSession, root: str, checkpoint: str, schema: str | None = None) -> DataFrame:
    """Rows of a batch-partitioned table from committed batches only."""
    last = last_committed_batch(spark, checkpoint)
    try:
        df = spark.read.parquet(root)
    except AnalysisException as error:
        if schema is None or not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col(BATCH) <= F.lit(last)).drop(BATCH)


def bronze_schema(audit: bool = True) -> str:
    from tallyhall.schema import PINNED_TYPES

    cols = [f"{c} {PINNED_TYPES[c].simpleString()}" for c in SALES_COLUMNS] + ["filesource string"]
    if audit:
        cols.append("inserted_timestamp timestamp")
    return ", ".join(cols)


def read_bronze(spark: SparkSession, paths: IngestPaths, audit: bool = True) -> DataFrame:
    return read_committed(spark, paths.bronze, paths.checkpoint, bronze_schema(audit))
