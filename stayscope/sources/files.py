"""File formats the jobs exchange: raw exports in, text tables out.

* Raw listing export files: read line by line with each line's file name.
* Business JSON lines and incident CSV: read with declared schemas, never
  inferred (inference costs a full extra pass and drifts with the data).
* The feature table as headerless comma-separated text, and cleaned tables
  as tab-separated snapshots, written with ``errorifexists`` so an existing
  result is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.schemas import (
    BUSINESS_SCHEMA,
    CLEAN_BUSINESS_COLUMNS,
    CLEAN_BUSINESS_SCHEMA,
    CLEAN_INCIDENT_COLUMNS,
    CLEAN_INCIDENT_SCHEMA,
    CLEAN_LISTING_COLUMNS,
    CLEAN_LISTING_SCHEMA,
    FEATURE_SCHEMA,
    INCIDENT_FILE_SCHEMA, INCIDENT_SCHEMA,
    LISTING_EXPORT_WIDTH,
)

FEATURE_WIDTH = len(FEATURE_SCHEMA.fields)
_PRICE_POSITION = [f.name for f in FEATURE_SCHEMA.fields].index("price")


# ---------------------------------------------------------------- raw inputs


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every export file under ``path`` as (file_name, line).

    The text source splits files into blocks, so large exports are read in
    parallel; a record broken by a line break stays broken, as in the export.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def read_listing_records(spark: SparkSession, path: str) -> DataFrame:
    """Listing export files read record by record, as (file_name, fields).

    Unlike :func:`read_listing_files`, a quoted field may span lines, so a
    record whose summary holds a line break stays whole. Records whose width
    is not exactly 62 are dropped, like lines of the wrong width; ``fields``
    holds the 62 unquoted fields, empty text as ''. Files are read whole by
    the CSV reader in this mode, one task per file.
    """
    columns = [T.StructField(f"_c{i}", T.StringType()) for i in range(LISTING_EXPORT_WIDTH)]
    schema = T.StructType(columns + [T.StructField("_bad", T.StringType())])
    df = (spark.read.schema(schema)
          .options(multiLine="true", escape='"', mode="PERMISSIVE",
                   columnNameOfCorruptRecord="_bad", emptyValue="", nullValue=None)
          .option("recursiveFileLookup", "true")
          .csv(path))
    return (df.where(F.col("_bad").isNull())
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.array(*[F.coalesce(F.col(c.name), F.lit("")) for c in columns])
                    .alias("fields")))


def read_business_json(spark: SparkSession, path: str,
                       schema: T.StructType | None = BUSINESS_SCHEMA) -> DataFrame:
    """Business JSON lines under a declared schema; unknown keys are ignored.

    ``schema=None`` infers the schema instead, which costs one extra pass
    over the files.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (value), where a quoted field may span lines.

    Files are read block by block in parallel. A line belongs to the record
    before it if the quotes up to there are odd in number. Blocks in which no
    record spans lines, usually all, give their lines as they are; only the
    lines of the others are put in order and joined.
    """
    line = F.col("value")
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        (F.length(F.regexp_replace(line, '[^"]', "")) % 2).alias("odd"),
        F.monotonically_increasing_id().alias("place"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.sum("odd").alias("odd_lines"))
              .withColumn("open", F.coalesce(F.sum("odd_lines").over(before), F.lit(0)) % 2))
    broken = blocks.where("odd_lines > 0 OR open = 1").select("file", "block", "open")
    whole = lines.join(broken, ["file", "block"], "left_anti").select("value")

    in_block = Window.partitionBy("file", "block").orderBy("place")
    numbered = lines.join(broken, ["file", "block"]).withColumn("line_no", F.row_number().over(in_block))
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    starts = (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) + F.col("open")) % 2 == 0
    placed = (numbered.withColumn("record", F.when(starts, F.struct("block", "line_no")))
              .withColumn("record", F.last("record", ignorenulls=True).over(in_block)))
    # Lines at the head of a block may continue the last record of an earlier one.
    carried = (placed.groupBy("file", "block").agg(F.max("record").alias("last_record"))
               .withColumn("carried", F.last("last_record", ignorenulls=True).over(before)).drop("last_record"))
    joined = (placed.join(carried, ["file", "block"])
              .groupBy("file", F.coalesce("record", "carried").alias("record"))
              .agg(F.sort_array(F.collect_list(F.struct("block", "line_no", "value"))).alias("lines")))
    return whole.unionByName(joined.select(F.array_join(F.col("lines.value"), "\n").alias("value")))


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incident export files, read by field position, as rows of the incidents table.

    Header lines are dropped wherever they stand, whatever their names: in
    place of the row id and the report date, which every record has, they hold
    words. A quoted field may span lines; large files are still read in parallel.
    """
    record = F.from_csv("value", INCIDENT_FILE_SCHEMA.toDDL(), {"escape": '"', "mode": "PERMISSIVE"})
    return (read_csv_records(spark, path).select(record.alias("record")).select("record.*")
            .where("objectid IS NOT NULL OR reporteddate IS NOT NULL").select(INCIDENT_SCHEMA.names))


# ---------------------------------------------------------------- tables and quarantines


def write_table(df: DataFrame, path: str) -> None:
    """A result table as Parquet; fails if the path exists."""
    df.write.mode("errorifexists").parquet(path)


def kept_table(df: DataFrame, path: str) -> DataFrame:
    """The rows written with :func:`write_table` and read back, so that they are computed once."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(report: DataFrame, path: str, status_col: str = "status",
                     ok_value: str = "ok") -> None:
    """Append the rejected rows of a status report (every status but ``ok_value``).

    Works for the raw line report (``status``) and, with ``status_col="reason"``
    and no ok value, for incident rejects, which hold rejected rows only.
    """
    rejected = report.where(F.col(status_col).isNull() | (F.col(status_col) != ok_value))
    rejected.write.mode("append").parquet(path)


# ---------------------------------------------------------------- feature table as text


def write_feature_text(features: DataFrame, path: str) -> None:
    """Headerless comma-separated lines, the twelve columns in order, NULL as empty."""
    (features.select(*[f.name for f in FEATURE_SCHEMA.fields])
     .write.mode("errorifexists")
     .option("header", "false").option("nullValue", "").option("emptyValue", "")
     .csv(path))


def parse_feature_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Typed feature rows from text lines that pass the line checks.

    A line is kept when it has exactly twelve fields, none empty, and no '$'
    in the price field; the others are dropped silently.
    """
    fields = F.split(F.col(line_col), ",", -1)
    valid = ((F.size(fields) == FEATURE_WIDTH)
             & F.forall(fields, lambda f: f != "")
             & ~F.get(fields, _PRICE_POSITION).contains("$"))
    typed = [F.get(F.col("_f"), i).try_cast(f.dataType).alias(f.name)
             for i, f in enumerate(FEATURE_SCHEMA.fields)]
    return lines.where(valid).select(fields.alias("_f")).select(*typed)


def read_feature_text(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows read back from headerless comma-separated text."""
    return parse_feature_lines(spark.read.text(path))


# ---------------------------------------------------------------- snapshots


# NULL is written as \N so that it stays distinct from empty text; quoted
# fields may hold line breaks, so snapshots are read in multi-line mode (one
# task per part file, and the writer makes one part file per partition).
_SNAPSHOT_OPTIONS = {"sep": "\t", "header": "true", "escape": '"', "nullValue": "\\N",
                     "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}
_LABEL_JOIN = ", "


def write_snapshot(df: DataFrame, path: str) -> None:
    """A cleaned table as tab-separated text; label arrays joined by ', '."""
    cols = [F.array_join(F.col(c), _LABEL_JOIN).alias(c)
            if isinstance(df.schema[c].dataType, T.ArrayType) else F.col(c)
            for c in df.columns]
    (df.select(*cols).write.mode("errorifexists").options(**_SNAPSHOT_OPTIONS).csv(path))


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                  array_columns: tuple[str, ...] = ()) -> DataFrame:
    """A snapshot written by :func:`write_snapshot`, under its declared schema."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType()) if f.name in array_columns else f
        for f in schema.fields])
    df = spark.read.schema(text_schema).options(**_SNAPSHOT_OPTIONS).csv(path)
    return df.select(*[F.split(F.col(c), _LABEL_JOIN, -1).alias(c) if c in array_columns
                       else F.col(c) for c in df.columns])


def write_snapshots(listings: DataFrame, businesses: DataFrame, incidents: DataFrame,
                    folder: str) -> None:
    """The three cleaned tables under ``folder``/listings, /businesses, /incidents."""
    write_snapshot(listings.select(*CLEAN_LISTING_COLUMNS), f"{folder}/listings")
    write_snapshot(businesses.select(*CLEAN_BUSINESS_COLUMNS), f"{folder}/businesses")
    write_snapshot(incidents.select(*CLEAN_INCIDENT_COLUMNS), f"{folder}/incidents")


def read_snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three snapshots written by :func:`write_snapshots`, typed."""
    return (read_snapshot(spark, f"{folder}/listings", CLEAN_LISTING_SCHEMA),
            read_snapshot(spark, f"{folder}/businesses", CLEAN_BUSINESS_SCHEMA, ("categories",)),
            read_snapshot(spark, f"{folder}/incidents", CLEAN_INCIDENT_SCHEMA))
