"""Group-by benchmark rows under different layouts: deletes and Z-order clustering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.operators import layout
from tidemark.sources.tables import read_table, table_path

#: About so many rows at most go into a merged file.
MERGED_FILE_ROWS = 2_000_000


def _h2o(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "h2o_groupby")


def totals(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("v1").alias("v1_sum"), F.sum("v3").alias("v3_sum"))


def soft_delete_positions(spark: SparkSession, path: str, predicate: F.Column, tombs: str) -> DataFrame:
    """Hide matching rows of a Parquet folder by (file, row position) tombstones; rewrite nothing.

    The tombstones are written once; reading the folder through them is a
    left anti join on file path and row index.
    """
    rows = spark.read.parquet(path)
    with_pos = rows.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    with_pos.where(F.coalesce(predicate, F.lit(False))).select("_file", "_row").write.mode(
        "errorifexists").parquet(tombs)
    return read_through_tombstones(spark, path, tombs)


def read_through_tombstones(spark: SparkSession, path: str, tombs: str) -> DataFrame:
    rows = spark.read.parquet(path)
    with_pos = rows.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    hidden = spark.read.parquet(tombs)
    return with_pos.join(hidden, ["_file", "_row"], "left_anti").drop("_file", "_row")


def rewrite_delete(spark: SparkSession, path: str, predicate: F.Column, out: str) -> DataFrame:
    """Delete by rewriting: keep rows where the predicate is not true, into a new folder."""
    spark.read.parquet(path).where(~F.coalesce(predicate, F.lit(False))).write.mode(
        "errorifexists").parquet(out)
    return spark.read.parquet(out)


def delete_then_total(spark: SparkSession, folder: str, soft: bool = True) -> DataFrame:
    """Delete rows with v2 < 3 (soft or by rewrite), then total the remaining rows."""
    root = storage.run_folder(spark, "delete_then_total")
    data = f"{root}/data"
    _h2o(spark, folder).write.parquet(data)
    pred = F.col("v2") < 3
    if soft:
        rest = soft_delete_positions(spark, data, pred, f"{root}/tombstones")
    else:
        rest = rewrite_delete(spark, data, pred, f"{root}/rewritten")
    return totals(rest)


DELETE_THEN_TOTAL_SQL = """
SELECT COUNT(*) AS rows, CAST(SUM(v1) AS BIGINT) AS v1_sum, SUM(v3) AS v3_sum
FROM h2o_groupby WHERE NOT COALESCE(v2 < 3, FALSE)
"""


def zorder_h2o(spark: SparkSession, folder: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the rows clustered on id1 and id2 (Z-order) and read them back."""
    path = f"{storage.run_folder(spark, 'zorder_h2o')}/data"
    layout.rewrite_clustered(spark, table_path(folder, "h2o_groupby"), path, ["id1", "id2"], rows_per_file)
    return spark.read.parquet(path)


ALL_H2O_SQL = "SELECT * FROM h2o_groupby"


def compare_table_layouts(spark: SparkSession, folder: str, rows_per_file: int | None = None) -> DataFrame:
    """Three selective queries on one table in four layouts, with the files that each must open.

    Layouts: 0 as first written, 1 with small files merged, 2 clustered on id1, 3 on id1
    and id2. A file must be opened if its recorded smallest and largest values
    admit those asked for. By default the clustered layouts have 64 files.
    """
    root = storage.run_folder(spark, "table_layouts")
    rows = _h2o(spark, folder)
    count = rows.count()
    rows_per_file = rows_per_file or count // 64 + 1
    rows.repartition(100).write.parquet(f"{root}/0")
    # A task reads many small files and writes one, so merging needs no shuffle.
    spark.read.parquet(f"{root}/0").coalesce(count // MERGED_FILE_ROWS + 1).write.parquet(f"{root}/1")
    layout.rewrite_clustered(spark, f"{root}/1", f"{root}/2", ["id1"], rows_per_file)
    layout.rewrite_clustered(spark, f"{root}/1", f"{root}/3", ["id1", "id2"], rows_per_file)
    asked = {"a": {"id1": "id016"}, "b": {"id2": "id047"}, "c": {"id1": "id016", "id2": "id047"}}
    reports = []
    for version in range(4):
        path = f"{root}/{version}"
        spark.read.parquet(path).createOrReplaceTempView(f"h2o_layout_{version}")
        layout.file_ranges(path, spark, ["id1", "id2"]).write.parquet(f"{path}-ranges")
        ranges = spark.read.parquet(f"{path}-ranges").collect()
        for query, values in asked.items():
            admits = [r.file for r in ranges if all((r[f"min_{c}"] or "~") <= v <= (r[f"max_{c}"] or "") for c, v in values.items())]
            where = " AND ".join(f"{c} = '{v}'" for c, v in values.items())
            found = spark.read.schema(rows.schema).parquet(*admits) if admits else spark.table(f"h2o_layout_{version}").limit(0)
            reports.append(found.where(where).agg(F.sum("v1").alias("v1")).select(
                F.lit(version).cast("bigint").alias("version"), F.lit(query).alias("query"), "v1",
                F.lit(len(ranges)).cast("bigint").alias("files"), F.lit(len(admits)).cast("bigint").alias("files_read"),
            ))
    return reduce(DataFrame.unionByName, reports)
