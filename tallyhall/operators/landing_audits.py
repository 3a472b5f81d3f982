"""Audits of the landing log: what arrived, what was read, and what it cost.

All functions work on the landing log and the rows each landing carried; they
answer operational questions (ignored overwrites, re-sent content, header
drift, arrival volume, wait for the next run) with joins and grouped
aggregates. Row multisets are compared by grouping on all sixteen columns, so
null equals null and repeats count, without any pairwise comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.times import full_hour, seconds_between
from tallyhall.operators.quality import VALID_TRANSACTION, expect_or_drop
from tallyhall.schema import SALES_COLUMNS, sale_date
from tallyhall.sources import landing_log


def _rows_per_landing(sales_feed: DataFrame) -> DataFrame:
    return sales_feed.groupBy("landing_id").agg(F.count(F.lit(1)).alias("row_count"))


def file_audit(bronze: DataFrame) -> DataFrame:
    """Per ingested file: rows it brought, its format and landing time, and when it was stored."""
    return bronze.groupBy("file_path", "file_format", "landed_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("inserted_timestamp").alias("ingested_at"),
    ).select("file_path", "file_format", "landed_at", "row_count", "ingested_at")


def multiset_difference(sales_feed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Size of the multiset symmetric difference of the rows of two landings.

    ``pairs`` has columns ``left_id`` and ``right_id``. Rows of the left landing
    count +1 and rows of the right landing -1 under the pair; grouping on the
    pair and all sixteen columns then leaves, per distinct row, the difference
    of its two counts. Returns ``left_id, right_id, rows_changed``.
    """
    left = sales_feed.join(pairs, sales_feed["landing_id"] == pairs["left_id"]).select(
        "left_id", "right_id", *SALES_COLUMNS, F.lit(1).alias("_sign")
    )
    right = sales_feed.join(pairs, sales_feed["landing_id"] == pairs["right_id"]).select(
        "left_id", "right_id", *SALES_COLUMNS, F.lit(-1).alias("_sign")
    )
    per_row = left.unionByName(right).groupBy("left_id", "right_id", *SALES_COLUMNS).agg(F.sum("_sign").alias("_d"))
    changed = per_row.groupBy("left_id", "right_id").agg(F.sum(F.abs("_d")).alias("rows_changed"))
    return pairs.join(changed, ["left_id", "right_id"], "left").select(
        "left_id", "right_id", F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed")
    )


def ignored_overwrites(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Landings at an already landed path: never read; rows and rows changed vs the first."""
    firsts = landing_log.first_landings(landing_files).select("file_path", F.col("landing_id").alias("first_landing_id"))
    others = landing_files.join(firsts, "file_path").where(F.col("landing_id") != F.col("first_landing_id"))
    counts = _rows_per_landing(sales_feed)
    pairs = others.select(F.col("landing_id").alias("left_id"), F.col("first_landing_id").alias("right_id"))
    diff = multiset_difference(sales_feed, pairs)
    return (
        others.join(counts, "landing_id", "left")
        .join(diff, (others["landing_id"] == diff["left_id"]), "left")
        .select(
            "landing_id",
            "file_path",
            "landed_at",
            "first_landing_id",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("rows_changed", F.lit(0)).cast("bigint").alias("rows_changed"),
        )
    )


def content_fingerprints(sales_feed: DataFrame, landings: DataFrame) -> DataFrame:
    """Order-independent fingerprint of each landing's row multiset.

    Row hashes are summed as exact decimals (no overflow) together with the row
    count; equal multisets always get equal fingerprints. Candidates sharing a
    fingerprint are then confirmed row by row.
    """
    row = [F.col(c) for c in SALES_COLUMNS]
    rows = sales_feed.join(landings.select("landing_id"), "landing_id")
    return rows.groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.xxhash64(*row).cast("decimal(20,0)")).alias("_h1"),
        F.sum(F.hash(*row).cast("decimal(20,0)")).alias("_h2"),
        F.sum(F.xxhash64(F.to_json(F.struct(*row))).cast("decimal(20,0)")).alias("_h3"),
    )


def duplicate_file_content(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """First landings whose rows exactly repeat an earlier first landing under another path.

    Landings are grouped by content fingerprint; each member is compared with
    the earliest member of its group (one comparison per landing, so a large
    group of copies costs linear work) and kept when the multisets are equal.
    """
    firsts = landing_log.first_landings(landing_files).select("landing_id", "file_path", "landed_at")
    fp = content_fingerprints(sales_feed, firsts).join(firsts, "landing_id")
    group = ["row_count", "_h1", "_h2", "_h3"]
    earliest = fp.groupBy(*group).agg(
        F.min_by(F.struct("landing_id", "file_path"), F.struct("landed_at", "landing_id")).alias("orig"),
        F.count(F.lit(1)).alias("_members"),
    )
    cand = (
        fp.join(earliest.where("_members > 1"), group)
        .where(F.col("landing_id") != F.col("orig.landing_id"))
        .select(
            "landing_id",
            "file_path",
            F.col("orig.landing_id").alias("original_landing_id"),
            F.col("orig.file_path").alias("original_file_path"),
            "row_count",
        )
    )
    pairs = cand.select(F.col("landing_id").alias("left_id"), F.col("original_landing_id").alias("right_id"))
    same = multiset_difference(sales_feed, pairs).where("rows_changed = 0")
    return cand.join(same, (cand["landing_id"] == same["left_id"]) & (cand["original_landing_id"] == same["right_id"]), "left_semi").select(
        "landing_id", "file_path", "original_landing_id", "original_file_path", F.col("row_count").cast("bigint")
    )


def header_mismatch_files(landing_files: DataFrame, standard=SALES_COLUMNS) -> DataFrame:
    """Landings whose header or key list is not exactly the standard order."""
    std = F.array(*[F.lit(c) for c in standard])
    present_in_file_order = F.filter("column_order", lambda x: F.array_contains(std, x))
    present_in_standard_order = F.filter(std, lambda x: F.array_contains(F.col("column_order"), x))
    return landing_files.where(F.col("column_order") != std).select(
        "landing_id",
        "file_path",
        "file_format",
        F.array_sort(F.array_except(std, "column_order")).alias("missing_columns"),
        F.array_sort(F.array_except("column_order", std)).alias("extra_columns"),
        (present_in_file_order != present_in_standard_order).alias("reordered"),
    )


def hourly_landing_volume(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per landing hour: landings, by format, rows they carried and empty landings."""
    counts = _rows_per_landing(sales_feed)
    per = landing_files.join(counts, "landing_id", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    return per.groupBy(full_hour("landed_at").alias("landing_hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("file_format") == "csv").alias("csv_files"),
        F.count_if(F.col("file_format") == "json").alias("json_files"),
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.count_if(F.col("row_count") == 0).alias("empty_files"),
    )


def run_file_assignment(landing_files: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Per landing: the run that read it, or whether it was ignored as an overwrite."""
    firsts = landing_log.assign_runs(landing_log.first_landings(landing_files), ingest_runs).select(
        "file_path",
        F.col("landing_id").alias("first_landing_id"),
        F.col("run_id").alias("path_run_id"),
        F.col("run_started_at").alias("path_run_started_at"),
    )
    joined = landing_files.join(firsts, "file_path")
    is_first = F.col("landing_id") == F.col("first_landing_id")
    return joined.select(
        "landing_id",
        "file_path",
        "landed_at",
        F.when(is_first, F.col("path_run_id")).alias("run_id"),
        F.when(is_first, F.col("path_run_started_at")).alias("run_started_at"),
        (~is_first & F.col("path_run_id").isNotNull()).alias("ignored"),
    )


def ingest_latency_sla(landing_files: DataFrame, ingest_runs: DataFrame, target_minutes: float = 15.0) -> DataFrame:
    """Per landing day: files read by a run, how many waited at most the target, max and mean wait."""
    firsts = landing_log.assign_runs(landing_log.first_landings(landing_files), ingest_runs).where(
        F.col("run_id").isNotNull()
    )
    wait = seconds_between("landed_at", "run_started_at") / F.lit(60.0)
    return (
        firsts.withColumn("_wait", wait)
        .groupBy(F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("_wait") <= F.lit(target_minutes)).alias("within_target"),
            F.max("_wait").alias("max_wait_minutes"),
            F.avg("_wait").alias("avg_wait_minutes"),
        )
    )


def run_affected_days(sales_feed: DataFrame, landing_files: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Per run and sale day: clean rows the run brought in, and how many days back the day lies."""
    rows = landing_log.ingested_rows_by_run(sales_feed, landing_files, ingest_runs).where(F.col("run_id").isNotNull())
    clean = expect_or_drop(rows, [VALID_TRANSACTION])
    return clean.groupBy("run_id", sale_date().alias("sale_date")).agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.max(F.to_date("run_started_at")).alias("_run_day"),
    ).select(
        "run_id", "sale_date", "new_rows", F.datediff(F.col("_run_day"), F.col("sale_date")).cast("int").alias("days_back")
    )


def resend_revenue_impact(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per sale day: clean rows and revenue from landings that repeat earlier content."""
    repeats = duplicate_file_content(sales_feed, landing_files).select("landing_id")
    clean = expect_or_drop(landing_log.ingested_rows(sales_feed, landing_files), [VALID_TRANSACTION])
    flagged = clean.join(repeats.withColumn("_repeat", F.lit(True)), "landing_id", "left")
    is_rep = F.coalesce(F.col("_repeat"), F.lit(False))
    per_day = flagged.groupBy(sale_date().alias("sale_date")).agg(
        F.count_if(is_rep).alias("repeat_rows"),
        F.sum(F.when(is_rep, F.col("total_amount"))).cast("decimal(22,2)").alias("repeat_revenue"),
        F.sum("total_amount").cast("decimal(22,2)").alias("day_revenue"),
    )
    return per_day.where(F.col("repeat_rows") > 0)


def overwrite_revenue_drift(sales_feed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per sale day where they differ: clean rows and revenue of exactly-once ingestion
    against a full refresh that reads each path's latest version.

    Each landing is tagged as its path's first and/or latest version, so one scan
    of the rows feeds both views through conditional sums.
    """
    firsts = landing_log.first_landings(landing_files).select("landing_id", F.lit(True).alias("_first"))
    latest = landing_log.latest_landings(landing_files).select("landing_id", F.lit(True).alias("_latest"))
    tags = firsts.join(latest, "landing_id", "full_outer")
    clean = expect_or_drop(sales_feed.join(tags, "landing_id"), [VALID_TRANSACTION])
    inc, ref = F.coalesce(F.col("_first"), F.lit(False)), F.coalesce(F.col("_latest"), F.lit(False))
    per_day = clean.groupBy(sale_date().alias("sale_date")).agg(
        F.count_if(inc).alias("incremental_rows"),
        F.count_if(ref).alias("refresh_rows"),
        F.sum(F.when(inc, F.col("total_amount"))).cast("decimal(22,2)").alias("incremental_revenue"),
        F.sum(F.when(ref, F.col("total_amount"))).cast("decimal(22,2)").alias("refresh_revenue"),
    )
    differ = (F.col("incremental_rows") != F.col("refresh_rows")) | ~F.col("incremental_revenue").eqNullSafe(
        F.col("refresh_revenue")
    )
    return per_day.where(differ)


GOLD_TABLES = ("daily_sales_gold", "customer_metrics_gold")


def landing_to_gold_latency(
    landing_files: DataFrame, ingest_runs: DataFrame, table_refreshes: DataFrame, target_minutes: float = 15.0
) -> DataFrame:
    """Per file read: when both gold tables contained it, and whether that took less than the target.

    A gold table contains a file once any refresh of a run that started after the
    landing has finished. The run schedule and its refreshes grow with the
    calendar, not with the data, so one window over them is bounded.
    """
    runs = ingest_runs.where(F.col("started_at").isNotNull())
    refreshes = table_refreshes.select("run_id", "table_name", "finished_at")
    finished = [F.min(F.when(F.col("table_name") == t, F.col("finished_at"))).alias(t) for t in GOLD_TABLES]
    per_start = runs.select("run_id", "started_at").join(refreshes, "run_id", "left").groupBy("started_at").agg(*finished)
    from_here = Window.orderBy(F.col("started_at").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ready = per_start.select(F.col("started_at").alias("run_started_at"), *[F.min(t).over(from_here).alias(t) for t in GOLD_TABLES])
    landings = landing_log.assign_runs(landing_log.first_landings(landing_files), runs)
    both = reduce(lambda a, b: a & b, [F.col(t).isNotNull() for t in GOLD_TABLES])
    timed = landings.join(ready, "run_started_at", "left").withColumn("gold_at", F.when(both, F.greatest(*GOLD_TABLES)))
    return timed.withColumn("latency_minutes", seconds_between("landed_at", "gold_at") / F.lit(60.0)).select(
        "landing_id",
        "file_path",
        "landed_at",
        "gold_at",
        "latency_minutes",
        F.coalesce(F.col("latency_minutes") < target_minutes, F.lit(False)).alias("within_target"),
    )


def daily_revenue_revisions(clean: DataFrame, ingest_runs: DataFrame, refreshes: DataFrame, table_name: str = "daily_sales_gold") -> DataFrame:
    """Each version of ``table_name`` that changed a day's published revenue, with the new figure and the change.

    ``clean`` are ingested clean rows with ``landing_id``, ``file_path`` and ``landed_at``. A version
    shows what had landed when its run started. It differs from the version before only by
    files that landed between the starts of their two runs, so only those days' sums are
    looked at; a version with older data takes them back.
    """
    runs = ingest_runs.where(F.col("started_at").isNotNull()).groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    # Run schedule and refresh log grow with time, not with sales, so one task can put them in order.
    places = runs.withColumn("place", F.dense_rank().over(Window.orderBy("started_at")))
    published = refreshes.where((F.col("table_name") == table_name) & F.col("finished_at").isNotNull())
    in_order = Window.orderBy("finished_at", "refresh_id")
    versions = published.join(places, "run_id").select("refresh_id", "finished_at", "place")
    versions = versions.withColumn("earlier", F.coalesce(F.lag("place").over(in_order), F.lit(0)))
    moved = F.when(F.col("place") > F.col("earlier"), F.sequence(F.col("earlier") + 1, F.col("place")))
    taken_back = F.when(F.col("place") < F.col("earlier"), F.sequence(F.col("place") + 1, F.col("earlier")))
    steps = versions.select(
        "refresh_id", "finished_at", F.signum(F.col("place") - F.col("earlier")).cast("int").alias("sign"), F.explode(F.coalesce(moved, taken_back)).alias("place")
    )
    by_landing = clean.groupBy(F.to_date("transaction_date").alias("sale_date"), "landed_at").agg(F.sum("total_amount").alias("revenue"))
    by_run = landing_log.assign_runs(by_landing, runs).join(places.select("run_id", "place"), "run_id")
    by_run = by_run.groupBy("sale_date", "place").agg(F.sum("revenue").alias("revenue"))
    changes = (
        by_run.join(steps, "place")
        .groupBy("sale_date", "refresh_id", "finished_at")
        .agg(F.sum(F.col("revenue") * F.col("sign")).cast("decimal(22,2)").alias("revenue_change"))
        .where(F.col("revenue_change") != 0)
    )
    so_far = Window.partitionBy("sale_date").orderBy("finished_at", "refresh_id").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "sale_date",
        "refresh_id",
        F.col("finished_at").alias("published_at"),
        F.sum("revenue_change").over(so_far).cast("decimal(22,2)").alias("revenue"),
        "revenue_change",
    )
