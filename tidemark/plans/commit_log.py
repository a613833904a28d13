"""Reports over the commit logs of many small partitioned tables.

Each job reads the ``table_log`` lines, parses every JSON action once and
answers one question about the logged tables: which files are live, what
their statistics say, what a filter can skip, what each commit changed and
what expiring old versions would delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import file_index as fi
from tidemark.sources import commit_log as cl
from tidemark.sources.tables import read_table
from tidemark.versioned import VersionNotFoundError


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_log")


def live_files(spark: SparkSession, folder: str) -> DataFrame:
    """Live data files of each table at its latest version."""
    return fi.live_files_report(_log(spark, folder))


def file_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Column statistics of each live file, flattened."""
    return fi.file_statistics(_log(spark, folder))


def skipping_report(spark: SparkSession, folder: str, below: float = 5.0) -> DataFrame:
    """Files and bytes per table that a ``value < below`` filter can skip."""
    return fi.skipping_report(_log(spark, folder), below)


def file_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Live file sizes per table in fixed buckets."""
    return fi.file_size_report(_log(spark, folder))


def table_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One descriptive row per logged table."""
    return fi.table_detail(_log(spark, folder))


def write_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and partitions each commit added or removed."""
    return fi.write_impact(_log(spark, folder))


def commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per table, newest first."""
    return fi.commit_history(_log(spark, folder))


def expire_dry_run(spark: SparkSession, folder: str, retention_hours: float = 168) -> DataFrame:
    """Files that expiring versions older than the retention would delete; deletes nothing."""
    return fi.expire_candidates(_log(spark, folder), retention_hours)


def expire_versions_report(
    spark: SparkSession, folder: str, retention_hours: float = 168
) -> DataFrame:
    """Per table: what expiry deletes and the oldest version still fully readable."""
    return fi.expire_report(_log(spark, folder), retention_hours)


def extract_add_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines holding an ``add`` action, with its fields."""
    return cl.add_actions(_log(spark, folder))


def files_at_version(
    spark: SparkSession, folder: str, table: str | None = None, version: int = 2
) -> DataFrame:
    """Files of one table live at an older version; a version past the latest fails."""
    log = _log(spark, folder)
    if table is None:
        table = log.agg(F.min("table_name")).first()[0]
    one = log.where(F.col("table_name") == table)
    latest = one.agg(F.max("version")).first()[0]
    if latest is None or version > latest or version < 0:
        raise VersionNotFoundError(f"table {table} has no version {version} (latest {latest})")
    return fi.live_files(one, version).select("path", "obs_date", "size_bytes")


_ACTIONS_SQL = """
WITH a AS (
  SELECT table_name, version, line_no, json_keys(line) AS keys,
         CASE WHEN list_contains(json_keys(line), 'add') THEN TRUE
              WHEN list_contains(json_keys(line), 'remove') THEN FALSE END AS is_add,
         COALESCE(json_extract_string(line, '$.add.path'),
                  json_extract_string(line, '$.remove.path')) AS path,
         CAST(COALESCE(json_extract(line, '$.add.size'),
                       json_extract(line, '$.remove.size')) AS BIGINT) AS size_bytes,
         COALESCE(json_extract_string(line, '$.add.partitionValues.obs_date'),
                  json_extract_string(line, '$.remove.partitionValues.obs_date')) AS obs_date,
         json_extract_string(line, '$.add.stats') AS stats
  FROM table_log),
f AS (SELECT * FROM a WHERE is_add IS NOT NULL),
last AS (SELECT * FROM f QUALIFY ROW_NUMBER() OVER (
           PARTITION BY table_name, path ORDER BY version DESC, is_add DESC) = 1),
live AS (SELECT * FROM last WHERE is_add)
"""

LIVE_FILES_SQL = _ACTIONS_SQL + """
SELECT table_name, path, obs_date, size_bytes,
       CAST(json_extract(stats, '$.numRecords') AS BIGINT) AS num_records,
       version AS added_version
FROM live
"""

FILE_STATISTICS_SQL = _ACTIONS_SQL + """
SELECT table_name, path, obs_date, size_bytes,
       CAST(json_extract(stats, '$.numRecords') AS BIGINT) AS num_records,
       CAST(json_extract(stats, '$.minValues.value') AS DOUBLE) AS min_value,
       CAST(json_extract(stats, '$.maxValues.value') AS DOUBLE) AS max_value,
       CAST(json_extract(stats, '$.nullCount.value') AS BIGINT) AS null_values,
       json_extract_string(stats, '$.minValues.sensor') AS min_sensor,
       json_extract_string(stats, '$.maxValues.sensor') AS max_sensor
FROM live
"""

SKIPPING_REPORT_SQL = _ACTIONS_SQL + """
, s AS (SELECT *, COALESCE(CAST(json_extract(stats, '$.minValues.value') AS DOUBLE) >= 5.0,
                           FALSE) AS skip FROM live)
SELECT table_name, COUNT(*) AS files, CAST(SUM(size_bytes) AS BIGINT) AS bytes,
       COUNT(*) FILTER (WHERE skip) AS files_skipped,
       CAST(COALESCE(SUM(size_bytes) FILTER (WHERE skip), 0) AS BIGINT) AS bytes_skipped
FROM s GROUP BY table_name
"""

FILE_SIZE_REPORT_SQL = _ACTIONS_SQL + """
SELECT table_name,
       CASE WHEN size_bytes < 65536 THEN 'lt_64KiB'
            WHEN size_bytes < 1048576 THEN '64KiB_1MiB'
            WHEN size_bytes < 16777216 THEN '1MiB_16MiB' ELSE 'ge_16MiB' END AS bucket,
       COUNT(*) AS files, CAST(SUM(size_bytes) AS BIGINT) AS bytes
FROM live GROUP BY 1, 2
"""

WRITE_IMPACT_SQL = _ACTIONS_SQL + """
, v AS (SELECT DISTINCT table_name, version FROM table_log),
c AS (SELECT table_name, version, json_extract_string(line, '$.commitInfo.operation') AS operation
      FROM table_log WHERE list_contains(json_keys(line), 'commitInfo')),
d AS (SELECT table_name, version,
             COUNT(*) FILTER (WHERE is_add) AS files_added,
             COUNT(*) FILTER (WHERE NOT is_add) AS files_removed,
             CAST(COALESCE(SUM(size_bytes) FILTER (WHERE is_add), 0) AS BIGINT) AS bytes_added,
             CAST(COALESCE(SUM(size_bytes) FILTER (WHERE NOT is_add), 0) AS BIGINT) AS bytes_removed,
             list_sort(list_distinct(list(obs_date) FILTER (WHERE obs_date IS NOT NULL))) AS partitions,
             bool_or(COALESCE(CAST(COALESCE(json_extract(line_dc, '$'), 'false') AS BOOLEAN), FALSE)) AS data_change
      FROM (SELECT f.*, COALESCE(json_extract(t.line, '$.add.dataChange'),
                                 json_extract(t.line, '$.remove.dataChange')) AS line_dc
            FROM f JOIN table_log t USING (table_name, version, line_no))
      GROUP BY 1, 2)
SELECT v.table_name, v.version, c.operation,
       COALESCE(d.files_added, 0) AS files_added, COALESCE(d.files_removed, 0) AS files_removed,
       COALESCE(d.bytes_added, 0) AS bytes_added, COALESCE(d.bytes_removed, 0) AS bytes_removed,
       COALESCE(d.partitions, []::VARCHAR[]) AS partitions,
       COALESCE(d.data_change, FALSE) AS data_change
FROM v LEFT JOIN c USING (table_name, version) LEFT JOIN d USING (table_name, version)
"""

EXPIRE_DRY_RUN_SQL = _ACTIONS_SQL + """
, th AS (SELECT table_name,
                MAX(CAST(json_extract(line, '$.commitInfo.timestamp') AS BIGINT)) - 168 * 3600000 AS t
         FROM table_log WHERE list_contains(json_keys(line), 'commitInfo') GROUP BY 1),
lr AS (SELECT a.table_name, a.path, a.size_bytes,
              CAST(json_extract(t.line, '$.remove.deletionTimestamp') AS BIGINT) AS deleted_ms
       FROM f a JOIN table_log t USING (table_name, version, line_no) WHERE NOT a.is_add
       QUALIFY ROW_NUMBER() OVER (PARTITION BY a.table_name, a.path ORDER BY a.version DESC) = 1)
SELECT lr.table_name, lr.path, lr.size_bytes
FROM lr JOIN last USING (table_name, path) JOIN th USING (table_name)
WHERE NOT last.is_add AND lr.deleted_ms < th.t
"""

ADD_ACTIONS_SQL = """
SELECT table_name, version, line_no,
       json_extract_string(line, '$.add.path') AS path,
       CAST(json_extract(line, '$.add.size') AS BIGINT) AS size_bytes,
       CAST(json_extract(line, '$.add.dataChange') AS BOOLEAN) AS data_change,
       make_timestamp(CAST(json_extract(line, '$.add.modificationTime') AS BIGINT) * 1000) AS modified_at,
       json_extract_string(line, '$.add.partitionValues.obs_date') AS obs_date,
       list_contains(json_keys(json_extract(line, '$.add')), 'stats') AS has_stats
FROM table_log WHERE list_contains(json_keys(line), 'add')
"""
