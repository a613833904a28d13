"""Erasing keys from a stored table for good, old versions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.versioned import TableExistsError, VersionNotFoundError


class Snapshots:
    """A table whose versions are whole states, each in a Parquet folder of its own.

    A version counts once its mark is written, which comes last, and expires by
    losing the mark first. So reading gives all of its rows or fails, also after
    an interrupted run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.root}/version-{version}"

    def _mark(self, version: int) -> str:
        return f"{self._folder(version)}/_complete"

    def write(self, version: int, rows: DataFrame) -> None:
        """Store ``rows``, repeated ones included, as ``version``."""
        if storage.exists(self.spark, self._mark(version)):
            raise TableExistsError(f"{self.root} already has version {version}")
        rows.write.parquet(self._folder(version))
        self._made.append(version)
        storage.create_text(self.spark, self._mark(version), rows.schema.json())

    def read(self, version: int) -> DataFrame:
        if not storage.exists(self.spark, self._mark(version)):
            raise VersionNotFoundError(f"{self.root} has no version {version}, or no longer")
        return self.spark.read.parquet(self._folder(version))

    def expire(self, version: int) -> None:
        """Delete the files of ``version``, which this object must have written."""
        if version not in self._made:
            raise ValueError(f"version {version} of {self.root} was written by someone else")
        files = [path for path, _ in storage.list_files(self.spark, self._folder(version))]
        storage.delete_inside(self.spark, self.root, [self._mark(version), *files])

    def stored_rows(self) -> DataFrame:
        """The rows of all data files below the table's folder, whether a version uses them or not."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(self.root)


def erase_keys(table: Snapshots, version: int, key: str, gone: DataFrame) -> tuple[int, dict[str, int]]:
    """Erase the keys in the one column of ``gone`` from ``table``, whose latest version is ``version``.

    What remains becomes the next version, and ``version`` expires. If no row has
    such a key, nothing changes. Rows with a null key stay. Returns the latest
    version and counts: ``rows_before``, ``rows_left``, ``keys_erased``, and
    ``traces``, the rows with such keys in all files that are still stored.
    """
    gone = gone.toDF(key).distinct()
    before = table.read(version)
    counts = {"rows_before": before.count()}
    counts["keys_erased"] = before.join(gone, key, "left_semi").agg(F.count_distinct(key)).first()[0]
    if counts["keys_erased"]:
        table.write(version + 1, before.join(gone, key, "left_anti"))
        table.expire(version)
        version += 1
    counts["rows_left"] = table.read(version).count()
    counts["traces"] = table.stored_rows().join(gone, key, "left_semi").count()
    return version, counts
