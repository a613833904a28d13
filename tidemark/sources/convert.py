"""Bringing existing data under management: CSV loads, in-place Parquet
conversion and migration from another file format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.sources import files
from tidemark.versioned import VersionedTable

# Spaces and tabs at either end of a value.
EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def trim_blanks(col: str) -> F.Column:
    return F.regexp_replace(F.col(col), EDGE_BLANKS, "")


def csv_to_table(
    spark: SparkSession, csv_path: str, schema: str, root: str, trim: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> VersionedTable:
    """Load header CSV with an explicit schema into a new versioned table.

    The header must match the schema; ``trim`` columns lose spaces and tabs at
    both ends.  Creating a table that already exists fails.
    """
    rows = files.read_csv(spark, csv_path, schema)
    rows = rows.select(*[trim_blanks(c).alias(c) if c in trim else F.col(c) for c in rows.columns])
    table = VersionedTable(spark, root)
    table.create(rows, partition_by=partition_by, operation="CREATE",
                 parameters={"source": csv_path, "format": "csv"})
    return table


def convert_to_table(
    spark: SparkSession, path: str, name: str, partition_by: Sequence[str], statistics: bool = False
) -> DataFrame:
    """Declare a partitioned Parquet folder a named table in place; data files stay where they are.

    Partitions found on disk are registered.  With ``statistics``, per-file
    row counts and min/max values are stored in ``<path>/_file_stats`` (a
    folder Spark's readers skip).
    """
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    found = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if found != list(partition_by):
        spark.sql(f"DROP TABLE {name}")
        raise ValueError(f"{path} is partitioned by {found}, not {list(partition_by)}")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    if statistics:
        data_cols = [c for c in spark.table(name).columns if c not in partition_by]
        stats = spark.table(name).groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.count(F.lit(1)).alias("num_records"),
            *[F.min(c).alias(f"min_{c}") for c in data_cols],
            *[F.max(c).alias(f"max_{c}") for c in data_cols],
        )
        stats.write.mode("errorifexists").parquet(f"{path}/_file_stats")
    return spark.table(name)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition keys of a Hive-style folder, from the first nested ``key=value`` directories."""
    keys: list[str] = []
    current = path
    while True:
        dirs = [n for n, is_dir, _ in storage.list_dir(spark, current) if is_dir and "=" in n
                and not n.startswith(("_", "."))]
        if not dirs:
            return keys
        keys.append(dirs[0].split("=", 1)[0])
        current = f"{current}/{dirs[0]}"


def migrate(
    spark: SparkSession, source_path: str, fmt: str, root: str, columns: Sequence[str] | None = None
) -> VersionedTable:
    """Copy a table stored in another format into a versioned table with the same partitioning.

    The copy is verified both ways with ``exceptAll`` (multiplicity included)
    before the call returns; a difference raises.
    """
    keys = partition_columns(spark, source_path)
    src = spark.read.format(fmt).load(source_path)
    if columns:
        src = src.select(*columns)
    table = VersionedTable(spark, root)
    table.create(src, partition_by=keys, operation="CONVERT",
                 parameters={"source": source_path, "format": fmt})
    copy = table.read()
    if src.exceptAll(copy).limit(1).count() or copy.exceptAll(src).limit(1).count():
        raise RuntimeError("migrated rows differ from the source")
    return table
