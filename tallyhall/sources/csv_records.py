"""CSV records from lines of text, however many tasks read one file.

Spark reads a text file in byte ranges, but a quoted value may hold line breaks, so a
range alone doesn't tell whether its first line starts a record. Quotes do: a line
starts inside a value if an odd number of quotes stands before it in the file. Each
range is counted on its own, a running sum over the ranges of a file tells where each
begins, and only ranges that hold a broken value are looked at line by line. There,
the lines of one record are put together; no file and no range passes through the
memory of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE, RANGE, LINE = "filesource", "block_start", "line_number"
RECORD = (FILE, RANGE, LINE, "record")
# A quote inside an unquoted value (5" pipe) has neither a separator nor another quote beside it.
STRAY_QUOTE = r'(?<=[^",])"(?=[^",\r])'


def _odd_quotes(line: Column) -> Column:
    """1 if the line opens or closes a quoted value without the other, else 0."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    paired = F.regexp_replace(line, STRAY_QUOTE, "")
    structural = F.length(paired) - F.length(F.replace(paired, F.lit('"')))
    return F.when(quotes % 2 == 0, 0).otherwise(structural % 2).cast("int")


def has_open_quotes(line: Column) -> Column:
    """Whether a quoted value may start or end in the line without doing both."""
    return _odd_quotes(line) == 1


def whole_lines(lines: DataFrame) -> DataFrame:
    """The records of ``csv_records`` for lines without open quotes: each line is one."""
    return _records(lines.select(FILE, RANGE, LINE, F.col("line").alias("record")))


def _records(found: DataFrame) -> DataFrame:
    return found.withColumn("record", F.rtrim("record", F.lit("\r"))).where(F.col("record") != "")


def csv_records(lines: DataFrame, bounded_files: bool) -> DataFrame:
    """Whole records of the CSV files whose ``lines`` are given, with ``filesource``, ``block_start`` and ``line_number``.

    ``lines`` has the file, where the byte range begins that a line was read in, its number
    in order of reading, and the line, parted by line feeds. The result names each record's
    first line. Empty lines between records are left out. In a file whose quotes don't
    pair up every line is a record, so a stray quote can't swallow the rest.

    There is one row for each range of a file. With ``bounded_files`` their number is known
    to be small, and they are broadcast to the lines.
    """
    counted = lines.withColumn("odd", _odd_quotes(F.col("line")))
    in_file = Window.partitionBy(FILE).orderBy(RANGE)
    before = F.coalesce(F.sum("odd").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (
        counted.groupBy(FILE, RANGE)
        .agg(F.sum("odd").alias("odd"))
        .select(FILE, RANGE, "odd", before.alias("before"), F.sum("odd").over(Window.partitionBy(FILE)).alias("in_file"))
        .select(FILE, RANGE, (F.col("before") % 2).alias("opened"), ((F.col("in_file") % 2 == 0) & (F.col("odd") + F.col("before") % 2 > 0)).alias("broken"))
    )
    placed = counted.join(F.broadcast(ranges) if bounded_files else ranges, [FILE, RANGE])
    whole = placed.where(~F.col("broken")).select(FILE, RANGE, LINE, F.col("line").alias("record"))

    so_far = Window.partitionBy(FILE, RANGE).orderBy(LINE)
    opened = F.col("opened") + F.coalesce(F.sum("odd").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    followed = placed.where("broken").withColumn("inside", opened % 2 == 1)
    alone = followed.where(~F.col("inside") & (F.col("odd") == 0)).select(FILE, RANGE, LINE, F.col("line").alias("record"))

    parts = followed.where(F.col("inside") | (F.col("odd") == 1)).withColumn("starts", (~F.col("inside")).cast("int"))
    parts = parts.withColumn("number", F.sum("starts").over(so_far))
    started = parts.groupBy(FILE, RANGE).agg(F.sum("starts").alias("starts"))
    earlier = started.select(FILE, RANGE, (F.sum("starts").over(in_file) - F.col("starts")).alias("earlier"))
    joined = (
        parts.join(F.broadcast(earlier) if bounded_files else earlier, [FILE, RANGE])
        .groupBy(FILE, (F.col("earlier") + F.col("number")).alias("number"))
        .agg(F.sort_array(F.collect_list(F.struct(RANGE, LINE, "line"))).alias("parts"))  # the lines of one record
        .select(FILE, f"parts.{RANGE}", f"parts.{LINE}", F.array_join("parts.line", "\n").alias("record"))
        .select(FILE, F.get(RANGE, F.lit(0)).alias(RANGE), F.get(LINE, F.lit(0)).alias(LINE), "record")
    )
    return _records(whole.unionByName(alone).unionByName(joined))
