"""The landing log: which file versions arrived, and which ones ingestion reads.

A landing is one arrival of a file at a path. Ingestion is exactly once per
path: the first landing of a path (earliest ``landed_at``, then smallest
``landing_id``) is read, later landings at that path are overwrites that are
never read. Re-sent content under a new path is a new path and is read again.

These functions state that rule over the landing log and the rows each landing
carried, so every row-level job can be computed from the log without replaying
files. Each is a grouped aggregate or an equi-join; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.schema import SALES_COLUMNS

LANDING_COLUMNS = ("landing_id", "file_path", "file_format", "landed_at", "column_order")


def _pick_landing(landing_files: DataFrame, latest: bool) -> DataFrame:
    order = F.struct("landed_at", "landing_id")
    pick = F.max_by if latest else F.min_by
    cols = [c for c in LANDING_COLUMNS if c in landing_files.columns]
    return (
        landing_files.groupBy("file_path")
        .agg(pick(F.struct(*cols), order).alias("pick"))
        .select("pick.*")
    )


def first_landings(landing_files: DataFrame) -> DataFrame:
    """One row per file path: the landing that exactly-once ingestion reads."""
    return _pick_landing(landing_files, latest=False)


def latest_landings(landing_files: DataFrame) -> DataFrame:
    """One row per file path: the version a full re-read of the folder sees now."""
    return _pick_landing(landing_files, latest=True)


def _rows_of(sales_feed: DataFrame, landings: DataFrame) -> DataFrame:
    meta = landings.select("landing_id", "file_path", "file_format", "landed_at")
    return sales_feed.join(meta, "landing_id").select(
        *SALES_COLUMNS,
        "landing_id",
        "file_path",
        "file_format",
        "landed_at",
        F.col("file_path").alias("filesource"),
    )


def ingested_rows(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Rows bronze holds after exactly-once ingestion of every landed path.

    Repeated rows stay. Columns: the sixteen sales columns, the landing's id,
    path, format and time, and ``filesource`` (the path the row came from).
    """
    return _rows_of(sales_feed, first_landings(landing_files))


def refreshed_rows(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Rows a full refresh reads: each path's latest landing, overwrites applied."""
    return _rows_of(sales_feed, latest_landings(landing_files))


def run_intervals(ingest_runs: DataFrame) -> DataFrame:
    """Each run with the start of the run before it.

    A run picks up what landed in ``(previous_started_at, started_at]``. The
    run schedule grows with calendar time, not with data volume, so ordering it
    in one window is bounded.
    """
    w = Window.orderBy("started_at", "run_id")
    return ingest_runs.select(
        "run_id",
        "started_at",
        F.lag("started_at").over(w).alias("previous_started_at"),
    )


def assign_runs(landings: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Attach to each landing the first run that started at or after it landed.

    This is an as-of join. It is made an equi-join by exploding every run's
    interval into the calendar days it covers and joining on the landing's
    day; the interval bounds then pick the one run. Landings before the first
    run go to the first run; landings after the last run get no run.
    Adds ``run_id`` and ``run_started_at``.
    """
    runs = run_intervals(ingest_runs)
    # The first run of the schedule, as two literals (one row of a small table).
    first = ingest_runs.orderBy("started_at", "run_id").select("run_id", "started_at").first()
    run_days = runs.where(F.col("previous_started_at").isNotNull()).select(
        "run_id",
        "started_at",
        "previous_started_at",
        F.explode(
            F.sequence(F.to_date("previous_started_at"), F.to_date("started_at"))
        ).alias("_day"),
    )
    keyed = landings.withColumn("_day", F.to_date("landed_at"))
    joined = keyed.alias("l").join(
        run_days.alias("r"),
        (F.col("l._day") == F.col("r._day"))
        & (F.col("l.landed_at") > F.col("r.previous_started_at"))
        & (F.col("l.landed_at") <= F.col("r.started_at")),
        "left",
    )
    if first is None:
        early = F.lit(False)
        first_id, first_start = F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz")
    else:
        first_id = F.lit(first["run_id"])
        first_start = F.lit(first["started_at"].isoformat(sep=" ")).cast("timestamp_ntz")
        early = F.col("l.landed_at") <= first_start
    return joined.select(
        "l.*",
        F.when(early, first_id).otherwise(F.col("r.run_id")).alias("run_id"),
        F.when(early, first_start).otherwise(F.col("r.started_at")).alias("run_started_at"),
    ).drop("_day")


def ingested_rows_by_run(
    sales_feed: DataFrame, landing_files: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Ingested rows tagged with the run that read their file (null if none did)."""
    firsts = assign_runs(first_landings(landing_files), ingest_runs)
    meta = firsts.select("landing_id", "file_path", "file_format", "landed_at", "run_id", "run_started_at")
    return sales_feed.join(meta, "landing_id").select(
        *SALES_COLUMNS,
        "landing_id",
        "file_path",
        "file_format",
        "landed_at",
        F.col("file_path").alias("filesource"),
        "run_id",
        "run_started_at",
    )
