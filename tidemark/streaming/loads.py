"""Incremental loads with Structured Streaming.

Each load reads a landing folder as a file stream with an explicit schema,
applies the same transform as the batch job, and writes with a checkpoint,
so a stopped run resumes where it left off.  Sinks are either the Parquet
file sink (exactly-once through its own log) or ``foreachBatch`` into a
versioned table that records every micro-batch id it applied, so a batch
delivered again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import split_student_name
from tidemark.operators import rules
from tidemark.plans.purchases import IDENTITY, PurchaseTotals
from tidemark.sources import files
from tidemark.versioned import VersionedTable

STUDENT_FILE_SCHEMA = (
    "file_name string, line_no int, student_name string, graduation_year string, major string"
)
STUDENT_COLUMNS = ["file_name", "line_no", "first_name", "last_name", "graduation_year", "major"]


def normalize_students(df: DataFrame) -> DataFrame:
    """Split names on the first two 'XX' markers; the whole name is kept as stored."""
    name = split_student_name(F.col("student_name"))
    return df.select(
        "file_name", "line_no", name["first"].alias("first_name"), name["last"].alias("last_name"),
        "graduation_year", "major",
    )


def student_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Landed student files, escaped and written with ``files.EXACT_CSV_OPTIONS``."""
    reader = spark.readStream.schema(STUDENT_FILE_SCHEMA).options(**files.EXACT_CSV_OPTIONS)
    return normalize_students(files.unescape_texts(reader.csv(landing)))


def load_students_once(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Load every landed file not loaded before, then stop."""
    query = (
        student_stream(spark, landing).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", target)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def start_periodic_student_load(
    spark: SparkSession, landing: str, target: str, checkpoint: str, interval: str = "2 seconds"
) -> StreamingQuery:
    """Load all new files every ``interval`` until the returned query is stopped."""
    return (
        student_stream(spark, landing).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", target)
        .trigger(processingTime=interval).start()
    )


READING_LINE_SCHEMA = "line_id bigint, received_at timestamp, line string"


def ingest_lines_batch(table: VersionedTable, quarantine: VersionedTable, batch: DataFrame,
                       batch_id: int) -> None:
    """Append one micro-batch of JSON lines: accepted rows once per line id, rejects aside."""
    if batch_id in table.applied_batches():
        return
    parsed = rules.parse_reading_lines(batch.distinct()).persist()
    try:
        rejected = parsed.where(F.col("reason").isNotNull()).select(
            "line_id", "received_at", "line", "reason")
        if batch_id not in quarantine.applied_batches():
            quarantine.append(rejected, batch_id=batch_id)
        accepted = parsed.where(F.col("reason").isNull()).select(
            "line_id", "received_at", "sensor", "obs_ts", "value").dropDuplicates(["line_id"])
        accepted = accepted.join(table.read().select("line_id"), "line_id", "left_anti")
        table.append(accepted, batch_id=batch_id)
    finally:
        parsed.unpersist()


def run_reading_lines(
    spark: SparkSession, landing: str, table: VersionedTable, quarantine: VersionedTable,
    checkpoint: str, files_per_batch: int = 16,
) -> None:
    """Stream landed JSON line files in arrival order into the typed readings table."""
    schema = "line_id bigint, received_at timestamp, sensor string, obs_ts timestamp, value double"
    if not table.exists():
        table.create(spark.createDataFrame([], schema))
    if not quarantine.exists():
        quarantine.create(spark.createDataFrame(
            [], "line_id bigint, received_at timestamp, line string, reason string"))
    stream = spark.readStream.schema(READING_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: ingest_lines_batch(table, quarantine, df, bid))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


@contextmanager
def small_state_commits(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep one part of their state per core, in RocksDB.

    Every micro-batch commits every part, however few rows it has, so parts
    beyond the cores only cost time. RocksDB holds large parts on disk.
    """
    store = "spark.sql.streaming.stateStore"
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_purchase_totals(spark: SparkSession, landing: str, totals: PurchaseTotals, checkpoint: str,
                        schema: str, files_per_batch: int = 1) -> None:
    """Add landed purchases to running totals, each purchase once.

    Which purchases were accepted is kept in the query's state store, so no
    micro-batch reads earlier ones again. A micro-batch repeated after a failure
    replaces what it added before.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    accepted = stream.where("price IS NOT NULL").select(*IDENTITY).dropDuplicates(IDENTITY)
    with small_state_commits(spark):
        query = (
            accepted.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: totals.add(df.withColumn("batch_id", F.lit(bid))))
            .trigger(availableNow=True).start()
        )
    query.awaitTermination()


def run_partitioned_append(spark: SparkSession, landing: str, table: VersionedTable,
                           checkpoint: str, schema: str, files_per_batch: int = 32) -> None:
    """Append each micro-batch as one version of the partitioned table."""

    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id not in table.applied_batches():
            table.append(df, batch_id=batch_id)

    stream = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
