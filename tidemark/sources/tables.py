"""Reading the input tables of a data folder.

Every input table is a Parquet dataset named ``<folder>/<name>.parquet``.
Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PEOPLE_COLUMNS = [
    "id", "first_name", "last_name", "age", "country", "continent",
    "signup_ts", "last_seen", "status",
]
# Columns a change row carries as new values for a person.
CHANGE_VALUE_COLUMNS = ["first_name", "last_name", "age", "country", "last_seen"]
H2O_COLUMNS = ["id1", "id2", "id3", "id4", "id5", "id6", "v1", "v2", "v3"]
READING_COLUMNS = ["reading_id", "sensor", "obs_ts", "obs_date", "value", "batch"]
PURCHASE_COLUMNS = ["customer_id", "transaction_date", "price", "batch_id", "loaded_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
