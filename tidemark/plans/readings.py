"""Jobs over sensor readings: rule splits, partitioned loads, overwrites and compaction.

The readings table is a versioned dataset partitioned by observation date.
Hourly arrivals append one version per arrival batch (late rows land in
older partitions); overwrites replace chosen date partitions; compaction
rewrites small files without changing any row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import storage
from tidemark.operators import layout, rules
from tidemark.plans.people import utc_date
from tidemark.sources.tables import READING_COLUMNS, read_table
from tidemark.versioned import VersionedTable, WriteRejectedError

PARTITION_BY = ["obs_date"]
# Rule names of reading checks, in report order.
READING_RULES = ["value_present", "value_number", "date_matches", "sensor_format"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def reading_rules() -> dict:
    return {
        "value_present": F.col("value").isNotNull(),
        "value_number": ~F.isnan("value"),
        "date_matches": F.col("obs_date") == utc_date(F.col("obs_ts")),
        "sensor_format": F.col("sensor").rlike(r"^sensor-[0-9]{4}\z"),
    }


def keep_valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged with the rules they fail; valid and rejected rows are stored apart."""
    root = storage.run_folder(spark, "valid_readings")
    tagged = rules.split_valid(_readings(spark, folder), reading_rules())
    valid_rows = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    valid_rows.hint("rebalance", *PARTITION_BY).write.mode("errorifexists").partitionBy(
        *PARTITION_BY).parquet(f"{root}/valid")
    tagged.where(F.size("failed_rules") > 0).write.mode("errorifexists").parquet(
        f"{root}/quarantine")
    valid = spark.read.schema(valid_rows.schema).parquet(f"{root}/valid").withColumn(
        "failed_rules", F.array().cast("array<string>"))
    rejected = spark.read.schema(tagged.schema).parquet(f"{root}/quarantine")
    return valid.unionByName(rejected).select(*READING_COLUMNS, "failed_rules")


VALID_READINGS_SQL = """
SELECT *, list_filter([
  CASE WHEN value IS NULL THEN 'value_present' END,
  CASE WHEN isnan(value) THEN 'value_number' END,
  CASE WHEN obs_date <> CAST(timezone('UTC', obs_ts) AS DATE) THEN 'date_matches' END,
  CASE WHEN NOT regexp_full_match(sensor, 'sensor-[0-9]{4}') THEN 'sensor_format' END
], lambda x: x IS NOT NULL) AS failed_rules
FROM readings
"""


def new_readings_table(spark: SparkSession, readings: DataFrame, job: str) -> VersionedTable:
    table = VersionedTable(spark, storage.run_folder(spark, job))
    table.create(readings.select(*READING_COLUMNS).limit(0), partition_by=PARTITION_BY)
    return table


def hourly_loaded(spark: SparkSession, folder: str) -> VersionedTable:
    """Readings appended batch by batch (one version per arrival hour) by date partition."""
    readings = _readings(spark, folder).select(*READING_COLUMNS)
    table = new_readings_table(spark, readings, "readings_hourly")
    table.append_batches(readings, "batch")
    return table


def hourly_partitioned_append(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table after appending every arrival batch in order."""
    return hourly_loaded(spark, folder).read()


ALL_READINGS_SQL = "SELECT * FROM readings"


def compact_readings(
    spark: SparkSession, folder: str, partitions: list[dt.date] | None = None
) -> DataFrame:
    """Compact the hourly-loaded readings table (all partitions or the chosen dates)."""
    table = hourly_loaded(spark, folder)
    chosen = None if partitions is None else [(d,) for d in partitions]
    layout.compact(table, chosen)
    return table.read()


def compaction_points(
    rows: DataFrame, batch_col: str, max_files: int, held: DataFrame | None = None
) -> dict[int, list[tuple]]:
    """Batches after which some partition would pass ``max_files`` files, with those partitions.

    Each arrival batch adds one file to each partition it touches, besides the
    ``files`` that ``held`` counts; a compaction leaves one file.  So a partition
    is compacted at its (max_files + 1)-th file and then after every further
    ``max_files`` touches.  The window runs per date partition over the batches touching it.
    """
    touches = rows.select(*PARTITION_BY, batch_col).distinct()
    w = Window.partitionBy(*PARTITION_BY).orderBy(batch_col)
    k = F.row_number().over(w)
    if held is not None:
        touches = touches.join(F.broadcast(held), PARTITION_BY, "left")
        k = k + F.coalesce("files", F.lit(0))
    due = touches.withColumn("_k", k).where(
        (F.col("_k") > max_files) & (((F.col("_k") - 1) % max_files) == 0))
    points: dict[int, list[tuple]] = {}
    for r in due.collect():
        points.setdefault(r[batch_col], []).append(tuple(r[c] for c in PARTITION_BY))
    return points


def auto_compact(
    table: VersionedTable, rows: DataFrame, batch_col: str = "batch", max_files: int = 50
) -> VersionedTable:
    """Append batches in order and compact every partition that passes the file limit.

    Each append and each compaction is a version of its own; one job writes the
    files of all of them. Partitions that a stopped load left over the limit are compacted first.
    """
    held = layout.files_per_partition(table).persist()
    over = [tuple(r[c] for c in PARTITION_BY) for r in held.where(F.col("files") > max_files).collect()]
    if over:
        layout.compact(table, over, min_files=1)
        held.unpersist()
        held = layout.files_per_partition(table).persist()
    done = list(table.applied_batches())
    new = rows.where(~F.col(batch_col).isin(done)) if done else rows
    points = compaction_points(new, batch_col, max_files, held)
    held.unpersist()
    versions = table.append_batches(rows, batch_col, merged_after=points)
    if points:
        # The same report as of single compactions: each merges one file more than the limit.
        merges = [e["version"] for e in table.commits() if e["version"] >= versions[0] and e["operation"] == "OPTIMIZE"]
        report = [(version, *p, max_files + 1, 1) for version, b in zip(merges, sorted(points), strict=True) for p in points[b]]
        columns = [table.spec().schema[c] for c in PARTITION_BY]
        numbers = [T.StructField(c, T.LongType()) for c in ("version", "files_removed", "files_added")]
        table.spark.createDataFrame(report, T.StructType([numbers[0], *columns, *numbers[1:]])).repartition(
            "version").write.mode("append").partitionBy("version").parquet(f"{table.root}/compactions")
    return table


def auto_compact_load(spark: SparkSession, folder: str, max_files: int = 50) -> DataFrame:
    """Hourly appends with compaction of any date partition over ``max_files`` files."""
    readings = _readings(spark, folder).select(*READING_COLUMNS)
    table = new_readings_table(spark, readings, "readings_auto_compact")
    return auto_compact(table, readings, "batch", max_files).read()


def readings_table(spark: SparkSession, folder: str, job: str) -> VersionedTable:
    """Readings written as one version, partitioned by date."""
    readings = _readings(spark, folder).select(*READING_COLUMNS)
    table = VersionedTable(spark, storage.run_folder(spark, job))
    table.create(readings, partition_by=PARTITION_BY)
    return table


def overwrite_partitions(
    table: VersionedTable, incoming: DataFrame, predicate: F.Column, operation: str = "WRITE"
) -> int:
    """Replace the partitions matching ``predicate`` with ``incoming``.

    Every incoming row must satisfy the predicate, otherwise nothing is
    written.  Partitions in the filter that receive no rows are emptied; the
    current rows are never read, only the partition list.  A filter on other
    columns is refused: it would also remove rows outside it.
    """
    spec = table.spec()
    partitions = T.StructType([spec.schema[c] for c in spec.partition_by])
    try:
        incoming.sparkSession.createDataFrame([], partitions).where(predicate).schema
    except AnalysisException as error:
        raise WriteRejectedError("the overwrite filter must use partition columns only") from error
    bad = incoming.where(~F.coalesce(predicate, F.lit(False))).limit(1).count()
    if bad:
        raise WriteRejectedError("incoming rows lie outside the overwrite filter")
    existing = table.read().select(*spec.partition_by).where(predicate).distinct()
    parts = existing.unionByName(incoming.select(*spec.partition_by)).distinct().collect()
    return table.replace_partitions(incoming, [tuple(r) for r in parts], operation=operation,
                                    parameters={"mode": "Overwrite", "filter": str(predicate)})


def december(spark: SparkSession) -> F.Column:
    return F.col("obs_date").between(F.lit(dt.date(2024, 12, 1)), F.lit(dt.date(2024, 12, 31)))


def overwrite_date_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the December date partitions with their de-duplicated rows (twice: idempotent)."""
    table = readings_table(spark, folder, "readings_overwrite")
    pred = december(spark)
    incoming = _readings(spark, folder).select(*READING_COLUMNS).where(pred).distinct()
    overwrite_partitions(table, incoming, pred)
    overwrite_partitions(table, incoming, pred)
    return table.read()


DECEMBER_OVERWRITE_SQL = """
SELECT * FROM readings WHERE NOT (obs_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
UNION ALL
SELECT DISTINCT * FROM readings WHERE obs_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""


def overwrite_dynamic(table: VersionedTable, incoming: DataFrame) -> int:
    """Replace exactly the partitions present in ``incoming``; others never change."""
    spec = table.spec()
    parts = [tuple(r) for r in incoming.select(*spec.partition_by).distinct().collect()]
    return table.replace_partitions(incoming, parts, operation="WRITE",
                                    parameters={"mode": "Overwrite", "partitionOverwriteMode": "dynamic"})


def overwrite_dynamic_partitions(spark: SparkSession, folder: str, since_batch: int = 8736) -> DataFrame:
    """Reload the distinct readings of the last arrivals into the dates they touch."""
    table = readings_table(spark, folder, "readings_dynamic")
    incoming = _readings(spark, folder).select(*READING_COLUMNS).where(
        F.col("batch") >= since_batch).distinct()
    overwrite_dynamic(table, incoming)
    return table.read()


DYNAMIC_OVERWRITE_SQL = """
WITH inc AS (SELECT DISTINCT * FROM readings WHERE batch >= 8736)
SELECT * FROM readings WHERE obs_date NOT IN (SELECT obs_date FROM inc)
UNION ALL SELECT * FROM inc
"""


def delete_partitions(table: VersionedTable, values: list) -> int:
    """Remove whole partitions without rewriting any other."""
    return table.replace_partitions(None, [(v,) for v in values], operation="DELETE",
                                    parameters={"partitions": ",".join(map(str, values))})


def delete_date_partition(
    spark: SparkSession, folder: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """Readings after removing whole date partitions (default 2024-02-29)."""
    table = readings_table(spark, folder, "readings_delete_dates")
    delete_partitions(table, dates or [dt.date(2024, 2, 29)])
    return table.read()


DELETE_LEAP_DAY_SQL = "SELECT * FROM readings WHERE obs_date <> DATE '2024-02-29'"


def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from JSON lines; rejected lines go to a quarantine with their reason."""
    lines = read_table(spark, folder, "reading_lines").distinct()
    parsed = rules.parse_reading_lines(lines)
    root = storage.run_folder(spark, "reading_lines")
    parsed.where(F.col("reason").isNotNull()).select("line_id", "received_at", "line", "reason") \
        .write.mode("errorifexists").parquet(f"{root}/quarantine")
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "received_at", "sensor", "obs_ts", "value")


READING_LINES_SQL = """
SELECT DISTINCT line_id, received_at, json_extract_string(line, '$.sensor') AS sensor,
       timezone('UTC', TRY_CAST(json_extract_string(line, '$.obs_ts') AS TIMESTAMP)) AS obs_ts,
       CAST(json_extract(line, '$.value') AS DOUBLE) AS value
FROM reading_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.sensor') = 'VARCHAR'
  AND json_type(line, '$.obs_ts') = 'VARCHAR'
  AND TRY_CAST(json_extract_string(line, '$.obs_ts') AS TIMESTAMP) IS NOT NULL
  AND COALESCE(json_type(line, '$.value') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'), TRUE)
"""


class DailySummary:
    """Observations by day, and a summary per sensor and day that follows them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.observations, self.summary = spark, f"{root}/observations", f"{root}/summary"

    def load(self, rows: DataFrame) -> None:
        """Add observations (source, id, sensor, obs_ts, value) and renew the days that they touch.

        Rows with a known source and id are skipped. The observations of a touched
        day are written anew with the new ones, so a load that is repeated after
        a stop changes nothing.
        """
        new = rows.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn(
            "day", F.date_from_unix_date(F.floor(F.unix_micros("obs_ts") / 86_400_000_000).cast("int")))
        days = [r.day for r in new.select("day").distinct().collect()]
        if not days:
            return
        if storage.exists(self.spark, self.observations):
            new = new.unionByName(self.spark.read.parquet(self.observations).where(F.col("day").isin(days)))
        merged = storage.run_folder(self.spark, "daily_summary")
        new.dropDuplicates(["source", "id"]).write.parquet(merged)
        self._replace(self.spark.read.parquet(merged), self.observations)
        own = self.spark.read.parquet(self.observations).where(F.col("day").isin(days))
        self._replace(own.groupBy("sensor", "day").agg(
            F.count("*").alias("observations"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
            F.median("value").alias("median_value"), F.max(F.struct("obs_ts", "value"))["value"].alias("last_value"),
        ), self.summary)

    @staticmethod
    def _replace(rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def daily_sensor_summary(spark: SparkSession, folder: str, loads: int = 3) -> DataFrame:
    """Daily figures per sensor from readings and JSON lines, kept current over several loads."""
    root = storage.run_folder(spark, "daily_sensor_summary")
    lines = rules.parse_reading_lines(read_table(spark, folder, "reading_lines"))
    lines.where("reason IS NOT NULL").select("line_id", "line", "reason").write.parquet(f"{root}/rejected")
    observed = ["sensor", "obs_ts", "value"]
    hour = F.floor((F.unix_seconds("received_at") - F.lit(1_704_067_200)) / 3600)  # since the start of 2024, as in batch
    rows = _readings(spark, folder).select(F.lit("reading").alias("source"), F.col("reading_id").alias("id"), *observed, "batch").unionByName(
        lines.where("reason IS NULL").select(F.lit("line").alias("source"), F.col("line_id").alias("id"), *observed, hour.alias("batch")))
    summary = DailySummary(spark, root)
    first, last = rows.agg(F.min("batch"), F.max("batch")).first()
    if first is None:
        return spark.createDataFrame([], "sensor string, day date, observations bigint, min_value double, max_value double, "
                                         "median_value double, last_value double")
    step = (last - first) // loads + 1
    for start in range(first, last + 1, step):
        summary.load(rows.where((F.col("batch") >= start) & (F.col("batch") < start + step)).drop("batch"))
    return spark.read.parquet(summary.summary).select(
        "sensor", "day", "observations", "min_value", "max_value", "median_value", "last_value")


DAILY_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT ON (reading_id) sensor, obs_ts, value FROM readings
           UNION ALL SELECT sensor, obs_ts, value FROM ({READING_LINES_SQL}))
SELECT sensor, timezone('UTC', obs_ts)::DATE AS day, count(*) AS observations, min(value) AS min_value, max(value) AS max_value,
       median(value) AS median_value, max(struct_pack(a := obs_ts, b := value)).b AS last_value
FROM o WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""
