"""File sources and sinks: CSV with a header, Parquet, ORC, binary files.

CSV is always read with an explicit schema (no inference) and written with a
header; leading and trailing spaces are kept, timestamps keep microseconds.
A file whose header does not match the schema is rejected, not silently
mapped by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
}

#: Keeps text exactly, if it is escaped before writing and unescaped after reading:
#: missing values are written as \\N, so empty text stays empty, and quoted text may
#: hold line breaks.
EXACT_CSV_OPTIONS = CSV_OPTIONS | {"nullValue": "\\N", "lineSep": "\n", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Multi-file CSV with a header line in every file."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]


def escape_texts(df: DataFrame) -> DataFrame:
    """Put a backslash before texts that start with one, so that none looks like a missing value."""
    return df.withColumns({
        c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _text_columns(df)
    })


def unescape_texts(df: DataFrame) -> DataFrame:
    """Undo ``escape_texts``."""
    return df.withColumns({
        c: F.when(F.col(c).startswith("\\"), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in _text_columns(df)
    })


def read_csv(
    spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8", line_breaks: bool = True
) -> DataFrame:
    """CSV read with an explicit schema; a header that differs from it is an error.

    Without ``line_breaks`` in texts, large files are split over several tasks; a
    row that has one all the same is an error.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
        .option("encoding", encoding)
        .schema(schema)
        .csv(path)
    )


def csv_to_parquet(
    spark: SparkSession, csv_path: str, schema: str, parquet_path: str, line_breaks: bool = False
) -> DataFrame:
    """Convert CSV (of any size) to typed Parquet; rows stream through the executors.

    Texts with line breaks must be announced, as files are then read whole.
    """
    read_csv(spark, csv_path, schema, line_breaks=line_breaks).write.mode("errorifexists").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def read_merged_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files of differing schemas read as the union of their columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def attach_bytes(spark: SparkSession, rows: DataFrame, path_col: str, folder: str) -> DataFrame:
    """Add ``content``: the bytes of the file each row names, null when it cannot be read.

    The folder is listed once as a binary-file source and joined on the path,
    so no executor opens files row by row.
    """
    found = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("_path"), "content")
    norm = F.regexp_replace(F.col(path_col), r"^file:(//)?", "")
    keyed = found.withColumn("_path", F.regexp_replace("_path", r"^file:(//)?", ""))
    return rows.join(keyed, norm == keyed["_path"], "left").drop("_path")
