"""Layout jobs on versioned datasets: compaction, clustering and per-file statistics.

None of them changes the bag of rows; they change how rows are spread over
files, so that later scans open fewer and larger files, or skip files whose
value ranges cannot match a filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.versioned import VersionedTable


def files_per_partition(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Live data files per partition, from the files' own metadata column."""
    spec = table.spec(version)
    rows = table.read(version, with_file=True)
    return rows.select(*spec.partition_by, "_file").distinct().groupBy(*spec.partition_by).agg(
        F.count(F.lit(1)).alias("files"))


def compact(
    table: VersionedTable, partitions: Sequence[Sequence] | None = None, min_files: int = 2
) -> DataFrame:
    """Rewrite partitions into as few files as the target size allows.

    Only ``partitions`` (default: every partition with at least ``min_files``
    files) are rewritten.  The commit is marked as no data change, so it adds
    nothing to the change feed.  Returns files removed and added per partition,
    and stores this report beside the table under the new version's number.
    """
    spark = table.spark
    spec = table.spec()
    pcols = spec.partition_by
    before = {tuple(r[:-1]): r["files"] for r in files_per_partition(table).collect()}
    if partitions is None:
        chosen = [p for p, n in before.items() if n >= min_files]
    else:
        wanted = {tuple(p) for p in partitions}
        chosen = [p for p in before if p in wanted]
    schema = "files_removed bigint, files_added bigint"
    pschema = ", ".join(f"`{c}` {spec.schema[c].dataType.simpleString()}" for c in pcols)
    if not chosen:
        return spark.createDataFrame([], f"{pschema}, {schema}" if pcols else schema)
    rows = table.read()
    if pcols:
        rows = rows.where(table.partitions_predicate(spec, chosen))
    version = table.replace_partitions(rows, chosen, operation="OPTIMIZE", data_change=False,
                                       parameters={"partitions": len(chosen)})
    after = {tuple(r[:-1]): r["files"] for r in files_per_partition(table, version).collect()}
    report = [(*p, before[p], after.get(p, 0)) for p in chosen]
    path = f"{table.root}/compactions/version={version}"
    spark.createDataFrame(report, f"{pschema}, {schema}" if pcols else schema).write.parquet(path)
    return spark.read.parquet(path)


def _interleave(codes: Sequence[Column], bits: int) -> Column:
    """Morton (Z-order) key: bit i of column k goes to position i * len(codes) + k."""
    z = F.lit(0).cast("bigint")
    n = len(codes)
    for i in range(bits):
        for k, c in enumerate(codes):
            bit = F.shiftright(c, i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit.cast("bigint"), i * n + k))
    return z


def value_borders(df: DataFrame, col: str, cells: int, sampled: int = 20_000) -> list:
    """Values that cut ``col`` into up to ``cells`` ranges of about equally many rows.

    They come from a sample of bounded size; a frequent value gives one border only.
    """
    rows = df.where(F.col(col).isNotNull()).select(col)
    share = min(1.0, sampled / max(1, rows.count()))
    values = sorted(r[0] for r in rows.sample(share, seed=1).collect())
    return sorted({values[i * len(values) // cells] for i in range(1, cells)}) if values else []


def zorder(df: DataFrame, cols: Sequence[str], rows_per_file: int) -> DataFrame:
    """Rows in partitions of about ``rows_per_file``, by grid cells over ``cols`` in Z-order.

    Each column is cut into ranges, about as many cells in all as files are
    needed, 4096 at most. The borders are part of the plan, so finding a row's
    cell needs no join. A null lies below every value. A partition holds rows of one
    cell; a fuller cell is dealt over several by a hash.
    """
    files = max(1, math.ceil(df.count() / rows_per_file))
    bits = int(math.log2(min(files, 4096)) / len(cols))
    codes = [
        sum(((F.col(c) >= F.lit(b)).cast("int") for b in value_borders(df, c, 1 << bits)), F.lit(0)) for c in cols
    ]
    cell = _interleave([F.coalesce(c, F.lit(0)).cast("bigint") for c in codes], max(1, bits))
    keyed = df.withColumn("_cell", cell)
    sizes = {r["_cell"]: max(1, round(r["count"] / rows_per_file)) for r in keyed.groupBy("_cell").count().collect()}
    if not sizes:
        return df
    first = dict(zip(sorted(sizes), accumulate((sizes[c] for c in sorted(sizes)), initial=0), strict=False))

    def known(values: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("_cell")]

    number = known(first) + F.pmod(F.xxhash64(*df.columns), known(sizes)).cast("int")
    return keyed.repartitionById(sum(sizes.values()), number).sortWithinPartitions(*cols).select(*df.columns)


def file_ranges(path: str, spark, cols: Sequence[str]) -> DataFrame:
    """Per file of a Parquet folder: row count and min/max of ``cols``."""
    rows = spark.read.parquet(path)
    return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.min(c).alias(f"min_{c}") for c in cols],
        *[F.max(c).alias(f"max_{c}") for c in cols],
    )


def rewrite_clustered(spark, path: str, target: str, cols: Sequence[str], rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the Parquet folder ``path`` clustered on ``cols`` into the new folder ``target``.

    The number of files follows that of the rows. Returns, and stores beside the
    target, how many files the new ones replace: (files_removed, files_added).
    """
    df = spark.read.parquet(path)
    if len(cols) == 1:
        clustered = df.repartitionByRange(max(1, math.ceil(df.count() / rows_per_file)), *cols).sortWithinPartitions(*cols)
    else:
        clustered = zorder(df, cols, rows_per_file)
    clustered.write.parquet(target)
    counts = [(len(storage.list_files(spark, path)), len(storage.list_files(spark, target)))]
    spark.createDataFrame(counts, "files_removed bigint, files_added bigint").write.parquet(f"{target}-report")
    return spark.read.parquet(f"{target}-report")
