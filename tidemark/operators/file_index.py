"""File-level views of tables from their commit logs.

Live files, per-file statistics, skipping and size reports, table details,
per-commit impact, history and expiry planning.  Everything is an aggregate
keyed by (table, path) or (table, version): a path's latest action is the
``max`` of a struct led by its version, so no window has to gather a table's
whole log into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources import commit_log as cl

# Size buckets of the file size report: (name, upper bound in bytes, exclusive).
SIZE_BUCKETS = [
    ("lt_64KiB", 65_536),
    ("64KiB_1MiB", 1_048_576),
    ("1MiB_16MiB", 16_777_216),
    ("ge_16MiB", None),
]


def latest_versions(log: DataFrame) -> DataFrame:
    return log.groupBy("table_name").agg(F.max("version").alias("latest_version"))


def live_files(log: DataFrame, version: int | None = None) -> DataFrame:
    """Paths live at the latest version (or at ``version``) of each table.

    A path is live when its last add/remove action at or before the version
    is an add; the add that made it live supplies size, partition and stats.
    """
    actions = cl.file_actions(log)
    if version is not None:
        actions = actions.where(F.col("version") <= version)
    last = F.max(
        F.struct("version", "is_add", "size_bytes", "obs_date", "stats", "line_no")
    ).alias("last")
    return (
        actions.groupBy("table_name", "path").agg(last)
        .where(F.col("last.is_add"))
        .select(
            "table_name", "path",
            F.col("last.obs_date").alias("obs_date"),
            F.col("last.size_bytes").alias("size_bytes"),
            F.get_json_object("last.stats", "$.numRecords").cast("bigint").alias("num_records"),
            F.col("last.version").alias("added_version"),
            F.col("last.stats").alias("stats"),
        )
    )


def live_files_report(log: DataFrame) -> DataFrame:
    return live_files(log).drop("stats")


def file_statistics(log: DataFrame) -> DataFrame:
    """Live files with their column statistics flattened."""
    s = F.from_json("stats", cl.STATS_SCHEMA)
    return live_files(log).select(
        "table_name", "path", "obs_date", "size_bytes",
        s["numRecords"].alias("num_records"),
        s["minValues"]["value"].alias("min_value"),
        s["maxValues"]["value"].alias("max_value"),
        s["nullCount"]["value"].alias("null_values"),
        s["minValues"]["sensor"].alias("min_sensor"),
        s["maxValues"]["sensor"].alias("max_sensor"),
    )


def skipping_report(log: DataFrame, below: float = 5.0) -> DataFrame:
    """Files and bytes a ``value < below`` filter can skip using min statistics."""
    stats = file_statistics(log)
    skip = F.coalesce(F.col("min_value") >= F.lit(below), F.lit(False))
    return stats.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(skip).alias("files_skipped"),
        F.coalesce(F.sum(F.when(skip, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_skipped"),
    )


def file_size_report(log: DataFrame) -> DataFrame:
    """Live files per table and size bucket."""
    size = F.col("size_bytes")
    bucket = None
    for name, bound in SIZE_BUCKETS:
        if bound is None:
            bucket = bucket.otherwise(F.lit(name))
        elif bucket is None:
            bucket = F.when(size < bound, F.lit(name))
        else:
            bucket = bucket.when(size < bound, F.lit(name))
    return (
        live_files(log).withColumn("bucket", bucket)
        .groupBy("table_name", "bucket")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def table_detail(log: DataFrame) -> DataFrame:
    """Latest version, partition columns, live files, bytes, rows and times per table."""
    latest = latest_versions(log)
    parsed = cl.parse_actions(log)
    meta0 = parsed.where((F.col("version") == 0) & F.array_contains("keys", "metaData")).groupBy(
        "table_name"
    ).agg(F.first("a.metaData.partitionColumns", ignorenulls=True).alias("partition_columns"))
    commits = cl.commits(log)
    created = commits.where(F.col("version") == 0).groupBy("table_name").agg(
        F.max("timestamp_ms").alias("created_ms")
    )
    modified = (
        commits.join(latest, "table_name")
        .where(F.col("version") == F.col("latest_version"))
        .groupBy("table_name").agg(F.max("timestamp_ms").alias("modified_ms"))
    )
    files = live_files(log).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.sum("num_records").alias("_records"),
        F.count_if(F.col("num_records").isNull()).alias("_no_stats"),
    )
    return (
        latest.join(meta0, "table_name", "left")
        .join(files, "table_name", "left")
        .join(created, "table_name", "left")
        .join(modified, "table_name", "left")
        .select(
            "table_name", "latest_version", "partition_columns",
            F.coalesce("num_files", F.lit(0)).cast("bigint").alias("num_files"),
            F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
            F.when(F.coalesce("_no_stats", F.lit(0)) == 0, F.coalesce("_records", F.lit(0)))
            .cast("bigint").alias("num_records"),
            F.timestamp_millis("created_ms").alias("created_at"),
            F.timestamp_millis("modified_ms").alias("last_modified"),
        )
    )


def write_impact(log: DataFrame) -> DataFrame:
    """Per table and version: operation, files and bytes added and removed, partitions."""
    versions = log.select("table_name", "version").distinct()
    ops = cl.commits(log).groupBy("table_name", "version").agg(
        F.first("operation", ignorenulls=True).alias("operation")
    )
    fa = cl.file_actions(log)
    impact = fa.groupBy("table_name", "version").agg(
        F.count_if("is_add").alias("files_added"),
        F.count_if(~F.col("is_add")).alias("files_removed"),
        F.sum(F.when(F.col("is_add"), F.col("size_bytes"))).alias("bytes_added"),
        F.sum(F.when(~F.col("is_add"), F.col("size_bytes"))).alias("bytes_removed"),
        F.array_sort(F.collect_set("obs_date")).alias("partitions"),
        F.bool_or(F.coalesce("data_change", F.lit(False))).alias("data_change"),
    )
    return versions.join(ops, ["table_name", "version"], "left").join(
        impact, ["table_name", "version"], "left"
    ).select(
        "table_name", "version", "operation",
        F.coalesce("files_added", F.lit(0)).cast("bigint").alias("files_added"),
        F.coalesce("files_removed", F.lit(0)).cast("bigint").alias("files_removed"),
        F.coalesce("bytes_added", F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce("bytes_removed", F.lit(0)).cast("bigint").alias("bytes_removed"),
        F.coalesce("partitions", F.array().cast("array<string>")).alias("partitions"),
        F.coalesce("data_change", F.lit(False)).alias("data_change"),
    )


def commit_history(log: DataFrame) -> DataFrame:
    """Commits per table, newest first, with parameters and the version's action count."""
    counts = log.groupBy("table_name", "version").agg(F.count(F.lit(1)).alias("num_actions"))
    return (
        cl.commits(log).join(counts, ["table_name", "version"])
        .select(
            "table_name", "version",
            F.timestamp_millis("timestamp_ms").alias("committed_at"),
            "operation", "parameters", "num_actions",
        )
        .orderBy("table_name", F.desc("version"))
    )


MIN_RETENTION_HOURS = 168


def expire_candidates(
    log: DataFrame, retention_hours: float = MIN_RETENTION_HOURS, override: bool = False
) -> DataFrame:
    """Paths that expiring old versions would delete, with the removing action's size.

    A path qualifies when it is not live at the latest version and its latest
    remove happened before the table's last commit time minus the retention.
    Retention below the 7-day minimum is refused unless ``override`` is set.
    """
    if retention_hours < MIN_RETENTION_HOURS and not override:
        raise ValueError(
            f"retention of {retention_hours} hours is below the {MIN_RETENTION_HOURS}-hour "
            "minimum; pass override=True to allow it"
        )
    threshold = cl.commits(log).groupBy("table_name").agg(
        (F.max("timestamp_ms") - F.lit(int(retention_hours * 3_600_000))).alias("threshold_ms")
    )
    fa = cl.file_actions(log)
    state = fa.groupBy("table_name", "path").agg(
        F.max(F.struct("version", "is_add")).alias("last"),
        F.max_by(F.struct("deleted_at_ms", "size_bytes"),
                 F.when(~F.col("is_add"), F.col("version"))).alias("last_remove"),
    )
    return (
        state.where(~F.col("last.is_add"))
        .join(threshold, "table_name")
        .where(F.col("last_remove.deleted_at_ms") < F.col("threshold_ms"))
        .select("table_name", "path", F.col("last_remove.size_bytes").alias("size_bytes"))
    )


def last_live_version(log: DataFrame) -> DataFrame:
    """Per (table, path), the last version at which the path was live, if any.

    A path stops being live at a remove whose previous action was an add; its
    last live version is then the version just before that remove.
    """
    fa = cl.file_actions(log).select("table_name", "path", "version", "is_add")
    paired = fa.groupBy("table_name", "path").agg(
        F.array_sort(F.collect_list(F.struct("version", "is_add"))).alias("acts")
    )
    ends = F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("acts") - 1, F.lit(1))),
            lambda i: F.when(
                (F.size("acts") > i)
                & F.element_at("acts", i)["is_add"]
                & ~F.element_at("acts", i + 1)["is_add"],
                F.element_at("acts", i + 1)["version"] - 1,
            ),
        ),
        lambda x: x.isNotNull(),
    )
    return paired.select("table_name", "path", F.array_max(ends).alias("last_live"))


def expire_report(
    log: DataFrame, retention_hours: float = MIN_RETENTION_HOURS, override: bool = False
) -> DataFrame:
    """Per table: files and bytes to delete and the oldest version still fully readable."""
    doomed = expire_candidates(log, retention_hours, override)
    lives = last_live_version(log)
    per_table = doomed.join(lives, ["table_name", "path"], "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files_deleted"),
        F.sum("size_bytes").alias("bytes_deleted"),
        F.max("last_live").alias("_last_live"),
    )
    first = log.groupBy("table_name").agg(F.min("version").alias("_first"))
    return first.join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("files_deleted", F.lit(0)).cast("bigint").alias("files_deleted"),
        F.coalesce("bytes_deleted", F.lit(0)).cast("bigint").alias("bytes_deleted"),
        F.greatest(F.col("_first"), F.coalesce(F.col("_last_live") + 1, F.col("_first")))
        .cast("bigint").alias("oldest_readable_version"),
    )
