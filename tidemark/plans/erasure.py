"""Erasing persons who asked for it from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.operators.erasure import Snapshots, erase_keys
from tidemark.sources.tables import read_table

#: Tables that hold persons, and the column with the person's id.
PERSON_TABLES = {"people": "id", "people_changes": "id", "purchases": "customer_id"}


def erase_people(spark: SparkSession, folder: str) -> DataFrame:
    """Erase every person whom a DELETE change names; one row of proof per table.

    The ids to erase are looked up in the source each time: a stored list of
    them would itself be a trace.
    """
    gone = read_table(spark, folder, "people_changes").where(F.col("op") == "DELETE").select("id")
    root = storage.run_folder(spark, "erase_people")
    report = []
    for name, key in PERSON_TABLES.items():
        table = Snapshots(spark, f"{root}/{name}")
        table.write(0, read_table(spark, folder, name))
        _, n = erase_keys(table, 0, key, gone)
        report.append((name, n["rows_before"], n["rows_left"], n["keys_erased"], n["traces"]))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_left bigint, persons_erased bigint, traces bigint"
    )


ERASED_PEOPLE_SQL = """
WITH gone AS (SELECT DISTINCT id FROM people_changes WHERE op = 'DELETE'),
held AS (
    SELECT 'people' AS table_name, id FROM people
    UNION ALL SELECT 'people_changes', id FROM people_changes
    UNION ALL SELECT 'purchases', customer_id FROM purchases
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone.id IS NULL) AS rows_left,
       count(DISTINCT gone.id) AS persons_erased, 0::BIGINT AS traces
FROM held LEFT JOIN gone ON held.id = gone.id
GROUP BY table_name
"""
