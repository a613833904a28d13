"""Soft deletes: keys of deleted rows beside a table, until a purge removes the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark import storage
from tidemark.versioned import VersionedTable


class Tombstones:
    """The deleted keys of one table, as a Parquet folder that only grows."""

    def __init__(self, table: VersionedTable, key: str = "id"):
        self.table, self.key, self.path = table, key, f"{table.root}/tombstones"

    def add(self, keys: DataFrame) -> None:
        """Delete the rows with these keys; no data file is touched, and repeats change nothing."""
        keys.select(self.key).distinct().write.mode("append").parquet(self.path)

    def keys(self) -> DataFrame:
        spark = self.table.spark
        if not storage.exists(spark, self.path):
            return self.table.read().select(self.key).limit(0)
        return spark.read.parquet(self.path).distinct()

    def visible(self) -> DataFrame:
        """The rows of the table that are not deleted."""
        return self.table.read().join(self.keys(), self.key, "left_anti")

    def purge(self) -> list[tuple]:
        """Rewrite the partitions that hold deleted rows, without them; returns these partitions."""
        spec = self.table.spec()
        hidden = self.table.read().join(self.keys(), self.key, "left_semi")
        touched = self.table.partitions_of(hidden)
        if touched:
            left = self.visible().where(self.table.partitions_predicate(spec, touched))
            self.table.replace_partitions(left, touched, operation="PURGE", data_change=False)
        return touched
