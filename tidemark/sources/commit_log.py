"""Parsing table commit logs: one JSON action per line.

A log holds, per table and version, ``commitInfo``, ``protocol``,
``metaData``, ``add`` and ``remove`` actions.  Each line is parsed once with
``from_json`` against one schema that covers every action kind; a top-level
key is recognised only with its exact case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION_SCHEMA = """
commitInfo struct<timestamp: bigint, operation: string,
                  operationParameters: map<string, string>>,
metaData struct<schemaString: string, partitionColumns: array<string>>,
add struct<path: string, partitionValues: map<string, string>, size: bigint,
           modificationTime: bigint, dataChange: boolean, stats: string>,
remove struct<path: string, deletionTimestamp: bigint, dataChange: boolean,
              partitionValues: map<string, string>, size: bigint>
"""

STATS_SCHEMA = """
numRecords bigint,
minValues struct<value: double, sensor: string>,
maxValues struct<value: double, sensor: string>,
nullCount struct<value: bigint>
"""


def parse_actions(log: DataFrame) -> DataFrame:
    """Log lines with the parsed action ``a`` and the list of top-level ``keys``."""
    return log.select(
        "table_name", "version", "line_no",
        F.from_json("line", ACTION_SCHEMA).alias("a"),
        F.json_object_keys("line").alias("keys"),
        F.get_json_object("line", "$.add").alias("add_json"),
    )


def file_actions(log: DataFrame) -> DataFrame:
    """One row per add or remove action: where, which path, size, partition, stats."""
    parsed = parse_actions(log)
    adds = parsed.where(F.array_contains("keys", "add")).select(
        "table_name", "version", "line_no",
        F.lit(True).alias("is_add"),
        F.col("a.add.path").alias("path"),
        F.col("a.add.size").alias("size_bytes"),
        F.col("a.add.partitionValues")["obs_date"].alias("obs_date"),
        F.col("a.add.dataChange").alias("data_change"),
        F.col("a.add.stats").alias("stats"),
        F.lit(None).cast("bigint").alias("deleted_at_ms"),
    )
    removes = parsed.where(F.array_contains("keys", "remove")).select(
        "table_name", "version", "line_no",
        F.lit(False).alias("is_add"),
        F.col("a.remove.path").alias("path"),
        F.col("a.remove.size").alias("size_bytes"),
        F.col("a.remove.partitionValues")["obs_date"].alias("obs_date"),
        F.col("a.remove.dataChange").alias("data_change"),
        F.lit(None).cast("string").alias("stats"),
        F.col("a.remove.deletionTimestamp").alias("deleted_at_ms"),
    )
    return adds.unionByName(removes)


def commits(log: DataFrame) -> DataFrame:
    """One row per commitInfo action."""
    parsed = parse_actions(log)
    return parsed.where(F.array_contains("keys", "commitInfo")).select(
        "table_name", "version",
        F.col("a.commitInfo.timestamp").alias("timestamp_ms"),
        F.col("a.commitInfo.operation").alias("operation"),
        F.col("a.commitInfo.operationParameters").alias("parameters"),
    )


def add_actions(log: DataFrame) -> DataFrame:
    """Lines holding an ``add`` action, with its fields extracted."""
    parsed = parse_actions(log)
    return parsed.where(F.array_contains("keys", "add")).select(
        "table_name", "version", "line_no",
        F.col("a.add.path").alias("path"),
        F.col("a.add.size").alias("size_bytes"),
        F.col("a.add.dataChange").alias("data_change"),
        F.timestamp_millis(F.col("a.add.modificationTime")).alias("modified_at"),
        F.col("a.add.partitionValues")["obs_date"].alias("obs_date"),
        F.coalesce(
            F.array_contains(F.json_object_keys("add_json"), "stats"), F.lit(False)
        ).alias("has_stats"),
    )
