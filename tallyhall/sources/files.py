"""Reading landed sales files: CSV with a header and JSON lines, matched by name.

Spark's CSV reader applies a schema by position, so a file whose header lists
the columns in another order would be read misaligned. Files are therefore
read as raw text tokens and mapped through their own header:

* CSV files are read as lines of text, large ones by many tasks, and put together to
  records (``tallyhall.sources.csv_records``), as quoted values may hold line breaks. A
  record has up to ``RAW_WIDTH`` tokens; a wider one ends the run with an error, so no
  column is lost. The header is a file's first record and is joined back to the others.
  Each sales column takes the token at its header position, and a column missing from
  the header is null.
* JSON objects are read with every sales key as a string, so keys match by
  name and numbers keep their exact text.

With ``rescue``, values of unknown columns are kept in ``others``, and ``with_rescued``
keeps them and the malformed values beside each row, so nothing landed is lost.

Both yield the sixteen sales columns as text, then one typed projection casts
them to the pinned schema (``try_cast``: a malformed value becomes null and
the row is kept). Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyhall.schema import PINNED_TYPES, SALES_COLUMNS, TYPE_OVERRIDES
from tallyhall.sources.csv_records import csv_records, has_open_quotes, whole_lines
from tallyhall.sources.tables import is_missing

RAW_WIDTH = 128
FILE_NAMES = {
    "csv": "*.{csv,CSV,csv.gz,CSV.gz}",
    "json": "*.{json,JSON,jsonl,JSONL,ndjson,json.gz,jsonl.gz}",
}
FOREVER = "36500d"  # the stream forgets files older than this and would skip or repeat them
TEXT_STRUCT = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS])
RAW_CSV_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(RAW_WIDTH + 1)])


def _csv_options(reader):
    return reader.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", FILE_NAMES["csv"])


def _json_options(reader):
    return reader.schema(TEXT_STRUCT).option("recursiveFileLookup", True).option("pathGlobFilter", FILE_NAMES["json"])


def _raw_csv(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit("csv").alias("fmt"),
        F.col("value").alias("line"),
        F.lit(None).cast(TEXT_STRUCT).alias("fields"),
        F.col("_metadata.file_path").alias("filesource"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


# Within a lambda the many columns are read only for records that were parsed. Beside the other
# columns they would make the code of every row too long for the JVM to compile.
PARSED_VALUES = f"transform(array(parsed), p -> array({', '.join(f'p.{f.name}' for f in RAW_CSV_SCHEMA)}))[0]"


def _with_tokens(rows: DataFrame, record: str) -> DataFrame:
    """Replace a CSV record by the array of its values, of which there are up to ``RAW_WIDTH``."""
    schema = ", ".join(f"{f.name} string" for f in RAW_CSV_SCHEMA)
    # Parsing costs far more than splitting, and only records with quotes or control characters need it.
    special = F.when(F.col(record).rlike(r'["\x00-\x1f]'), F.col(record))
    # Parsed in a column of its own, a record is parsed once for all its values.
    parsed = rows.withColumn("parsed", F.from_csv(special, schema, {"escape": '"', "multiLine": "true"}))
    split = F.transform(F.split(record, ","), lambda value: F.nullif(value, F.lit("")))
    values = F.when(F.col("parsed").isNull(), split).otherwise(F.expr(PARSED_VALUES))
    found = parsed.withColumn(record, values).drop("parsed")
    too_wide = F.raise_error(F.lit(f"A sales file has more than {RAW_WIDTH} columns"))
    return found.withColumn(record, F.when(F.get(record, F.lit(RAW_WIDTH)).isNull(), F.slice(record, 1, RAW_WIDTH)).otherwise(too_wide))


OTHERS = "array<struct<name: string, value: string>>"


def _raw_json_text(df: DataFrame) -> DataFrame:
    """JSON lines with every key: the sales columns in ``fields``, further keys in ``others``."""
    found = F.from_json("value", "map<string, string>")
    further = F.filter(F.map_entries("found"), lambda e: ~e["key"].isin(*SALES_COLUMNS) & e["value"].isNotNull())
    return df.withColumns({"found": found, "source": F.col("_metadata")}).select(
        F.lit("json").alias("fmt"),
        F.lit(None).cast("string").alias("line"),
        F.struct(*[F.col("found")[c].alias(c) for c in SALES_COLUMNS]).alias("fields"),
        F.col("source.file_path").alias("filesource"),
        F.col("source.file_block_start").alias("block_start"),
        further.cast(OTHERS).alias("others"),
    )


def _raw_json(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit("json").alias("fmt"),
        F.lit(None).cast("string").alias("line"),
        F.struct(*[F.col(c) for c in SALES_COLUMNS]).alias("fields"),
        F.col("_metadata.file_path").alias("filesource"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _read(reader, landing: str, fmt: str, rescue: bool) -> DataFrame:
    if fmt == "csv":
        rows = _raw_csv(_csv_options(reader).text(landing))
        # Unknown columns of a CSV file are found by its header, once lines are put together.
        return rows.withColumn("others", F.lit(None).cast(OTHERS)) if rescue else rows
    if fmt == "json":
        return _raw_json_text(_json_options(reader).schema("value string").text(landing)) if rescue else _raw_json(_json_options(reader).json(landing))
    raise ValueError(f"unsupported file format: {fmt}")


def raw_stream(
    spark: SparkSession, landing: str, formats=("csv", "json"), max_files_per_trigger: int | None = 1000, rescue: bool = False
) -> DataFrame:
    """Streaming raw rows of the landing folder: one source per format, unioned.

    ``max_files_per_trigger`` bounds each micro-batch, and with it the number of
    headers a batch joins back to its lines.
    """
    parts = []
    for fmt in formats:
        reader = spark.readStream.option("maxFileAge", FOREVER)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(_read(reader, landing, fmt, rescue))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_batch(spark: SparkSession, landing: str, formats=("csv", "json"), rescue: bool = False) -> DataFrame:
    """The same raw rows as ``raw_stream``, read once as a batch."""
    parts = []
    for fmt in formats:
        try:
            parts.append(_read(spark.read, landing, fmt, rescue))
        except AnalysisException as error:
            if not is_missing(error):
                raise
    if not parts:
        return spark.createDataFrame([], "fmt string, line string, fields " + TEXT_STRUCT.simpleString() + ", filesource string, block_start bigint" + (f", others {OTHERS}" if rescue else ""))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Where in a record the value of each sales column stands, or -1 if the header lacks the column.
PLACES = f"transform(array({', '.join(repr(c) for c in SALES_COLUMNS)}), c -> int(array_position(header, c)) - 1)"


def has_broken_records(raw: DataFrame) -> bool:
    """Whether a CSV record may go over several lines, so that lines have to be put together."""
    return bool(raw.where(F.col("fmt") == "csv").agg(F.max(has_open_quotes(F.col("line")))).first()[0])


def decode_text(raw: DataFrame, bounded_files: bool = True, broken_records: bool = True) -> DataFrame:
    """Raw rows to ``filesource`` plus the sixteen sales columns as text, by name.

    The per-file headers are one row per file. In a micro-batch their number is
    bounded by the files per trigger, so they are broadcast to the lines
    (``bounded_files``); over a whole folder the join is left to the optimizer.
    Where ``has_broken_records`` found none, ``broken_records=False`` saves the work of
    putting lines together.
    """
    csv = raw.where(F.col("fmt") == "csv").select("filesource", "block_start", F.monotonically_increasing_id().alias("line_number"), "line")
    records = csv_records(csv, bounded_files) if broken_records else whole_lines(csv)
    headers = (
        records.where(F.col("block_start") == 0)
        .groupBy("filesource")
        .agg(F.min_by("record", "line_number").alias("header"), F.min("line_number").alias("header_line"))
        .withColumn("header", F.ltrim("header", F.lit("\ufeff")))
    )
    headers = _with_tokens(headers, "header").withColumn("places", F.expr(PLACES))
    lines = _with_tokens(records, "record").join(F.broadcast(headers) if bounded_files else headers, "filesource").where(
        F.col("line_number") != F.col("header_line")
    )
    rescue = "others" in raw.columns
    named = F.zip_with("header", "record", lambda name, value: F.struct(name.alias("name"), value.alias("value")))
    further = F.filter(named, lambda v: v["value"].isNotNull() & ~F.coalesce(v["name"].isin(*SALES_COLUMNS), F.lit(False)))
    csv_text = lines.select(
        "filesource",
        *[F.expr(f"get(record, places[{i}])").alias(c) for i, c in enumerate(SALES_COLUMNS)],
        *([further.alias("others")] if rescue else []),
    )
    json_text = raw.where(F.col("fmt") == "json").select(
        "filesource", *[F.col(f"fields.{c}").alias(c) for c in SALES_COLUMNS], *(["others"] if rescue else [])
    )
    return csv_text.unionByName(json_text)


PINNED_TYPE_NAMES = {c: t.simpleString() for c, t in PINNED_TYPES.items()}


def typed(text: DataFrame, types: dict[str, str] = PINNED_TYPE_NAMES) -> DataFrame:
    """Cast the text columns to the given type names; unparsable values become null."""
    cols = []
    for c in SALES_COLUMNS:
        t = types.get(c, "string")
        cols.append(F.col(c).alias(c) if t == "string" else F.col(c).try_cast(t).alias(c))
    others = [c for c in text.columns if c not in SALES_COLUMNS]
    return text.select(*cols, *others)


def with_rescued(text: DataFrame, types: dict[str, str] = PINNED_TYPE_NAMES) -> DataFrame:
    """Like ``typed``, but values that would be lost stay beside their row.

    ``rescued_columns`` names their columns in ascending order, and ``rescued_values`` has
    their texts in the same order: values that don't parse as their column's type, and the
    ``others`` of unknown columns (those under no header at all have a null name, and come
    first). Amounts with more decimals than their column are rounded, not rescued.
    """
    unfit = F.array(*[
        F.struct(F.lit(c).alias("name"), F.when(F.col(c).try_cast(t).isNull(), F.col(c)).alias("value"))
        for c, t in types.items() if t != "string"
    ])
    lost = F.filter(unfit, lambda v: v["value"].isNotNull())
    kept = text.withColumn("rescued", F.sort_array(F.concat(lost, F.coalesce("others", F.array().cast(OTHERS)))))
    rows = typed(kept.drop("others"), types)
    return rows.withColumns({"rescued_columns": F.col("rescued.name"), "rescued_values": F.col("rescued.value")}).drop("rescued")


def _inferred_type(col: str) -> Column:
    v = F.col("value")
    checks = [
        ("int", "int"),
        ("bigint", "bigint"),
        ("double", "double"),
        ("timestamp_ntz", "timestamp_ntz"),
        ("boolean", "boolean"),
    ]
    expr = F.lit("string")
    for name, t in reversed(checks):
        ok = F.count_if(v.isNotNull() & v.try_cast(t).isNull()) == 0
        expr = F.when(ok & (F.count(v) > 0), F.lit(name)).otherwise(expr)
    return expr


def infer_schema_rows(text: DataFrame, overrides: dict[str, T.DataType] = TYPE_OVERRIDES) -> DataFrame:
    """One row per standard column: ordinal, column_name, data_type.

    Types come from the values (the narrowest of int, bigint, double,
    timestamp_ntz, boolean that parses every non-null value, else string);
    ``overrides`` then pin zip codes to text and money to decimals.
    """
    long = text.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(c) for c in SALES_COLUMNS]).alias("name"),
                               F.array(*[F.col(c) for c in SALES_COLUMNS]).alias("value"))).alias("kv")
    ).select(F.col("kv.name").alias("column_name"), F.col("kv.value").alias("value"))
    inferred = long.groupBy("column_name").agg(_inferred_type("value").alias("inferred"))
    order = F.array_position(F.array(*[F.lit(c) for c in SALES_COLUMNS]), F.col("column_name")).cast("int")
    override = F.create_map(*[x for k, t in overrides.items() for x in (F.lit(k), F.lit(t.simpleString()))])
    return inferred.select(
        order.alias("ordinal"),
        "column_name",
        F.coalesce(override[F.col("column_name")], F.col("inferred")).alias("data_type"),
    )


def load_or_infer_schema(spark: SparkSession, landing: str, schema_dir: str) -> DataFrame:
    """The file schema as the landed files suggest it, inferred once and stored.

    Later calls read the stored rows back unchanged. Ingestion itself always casts
    to the pinned types, whatever the first files hold.
    """
    try:
        return spark.read.schema("ordinal int, column_name string, data_type string").json(schema_dir).orderBy("ordinal")
    except AnalysisException as error:
        if not is_missing(error):
            raise
    rows = infer_schema_rows(decode_text(raw_batch(spark, landing), bounded_files=False))
    rows.coalesce(1).write.mode("errorifexists").json(schema_dir)
    return spark.read.schema("ordinal int, column_name string, data_type string").json(schema_dir).orderBy("ordinal")
