"""Keyed tables with a history, as plain Parquet: the first rows and the changes since.

``base-*`` folders hold whole states, ``changes-*/version=<v>`` the rows that version
``v`` inserted, updated or deleted, each with its values before and after. A
version is the last whole state before it, merged with every key's latest change
since. So a batch writes about as many rows as it changes, whatever the table's
size, and the change feed is read, not computed.

The ``versions`` folder holds one row per version and is written last: folders
that it doesn't name, left by an interrupted run, are never read. One writer per
table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark import storage
from tidemark.versioned import TableExistsError, VersionNotFoundError

_VERSIONS = {
    "version": "bigint", "operation": "string", "batch_id": "int",
    "num_inserted": "bigint", "num_updated": "bigint", "num_deleted": "bigint", "committed_at": "timestamp",
    "changes": "string", "base": "string", "source": "string", "source_version": "bigint", "schema": "string",
    "partition_by": "array<string>", "properties": "map<string,string>",
}


class History:
    """A table with one row per key and numbered versions; see the module's description."""

    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self._log: list[Row] | None = None
        self._made: set[str] = set()

    # ------------------------------------------------------------ versions
    def log(self) -> list[Row]:
        """What was recorded, oldest first: one row per version, and one per expiry."""
        if self._log is None:
            path, schema = f"{self.root}/versions", ", ".join(f"{c} {t}" for c, t in _VERSIONS.items())
            found = storage.exists(self.spark, path)
            rows = self.spark.read.schema(schema).parquet(path).collect() if found else []
            self._log = sorted(rows, key=lambda r: (r.version, r.operation == "EXPIRE"))
        return self._log

    def versions(self) -> list[Row]:
        return [r for r in self.log() if r.operation != "EXPIRE"]

    def exists(self) -> bool:
        return bool(self.log())

    def latest_version(self) -> int:
        if not self.exists():
            raise VersionNotFoundError(f"{self.root} has no versions")
        return self.versions()[-1].version

    def first_readable(self) -> int:
        return max((r.version for r in self.log() if r.operation == "EXPIRE"), default=0)

    def applied_batches(self) -> set[int]:
        return {r.batch_id for r in self.log() if r.batch_id is not None}

    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.log()[0].schema))

    def _record(self, rows: Sequence[Mapping[str, object]]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        values = [tuple(({"committed_at": now} | dict(r)).get(c) for c in _VERSIONS) for r in rows]
        schema = ", ".join(f"{c} {t}" for c, t in _VERSIONS.items())
        self.spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self._log = None

    def _new_folder(self, kind: str) -> str:
        name = f"{kind}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        return name

    # ---------------------------------------------------------------- read
    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the latest); an unknown or expired one is an error."""
        latest = self.latest_version()
        version = latest if version is None else version
        if not self.first_readable() <= version <= latest:
            raise VersionNotFoundError(f"{self.root} has versions {self.first_readable()} to {latest}, not {version}")
        start = [r for r in self.log() if r.version <= version and (r.base or r.source)][-1]
        if start.source:
            rows = History(self.spark, start.source, self.key).read(start.source_version)
        else:
            rows = self.spark.read.schema(self.schema()).parquet(f"{self.root}/{start.base}").select(*self.schema().names)
        changes = self.changes(start.version + 1, version)
        if changes is None:
            return rows
        last = changes.groupBy(self.key).agg(F.max_by("new", "version").alias("new"))
        return rows.join(last, self.key, "left_anti").unionByName(last.where("new IS NOT NULL").select("new.*"))

    def changes(self, first: int, last: int) -> DataFrame | None:
        """The stored changes of some versions: key, ``old`` and ``new`` row (null if absent), ``version``."""
        folders = {r.changes for r in self.log() if first <= r.version <= last and r.changes}
        if not folders:
            return None
        row = self.schema()
        schema = T.StructType([T.StructField(self.key, row[self.key].dataType), T.StructField("old", row),
                               T.StructField("new", row), T.StructField("version", T.LongType())])
        parts = [self.spark.read.schema(schema).parquet(f"{self.root}/{f}") for f in sorted(folders)]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole.where(F.col("version").between(first, last))

    def change_feed(self, first: int, last: int) -> DataFrame:
        """Rows inserted and deleted, and both images of updated rows, for versions ``first`` to ``last``."""
        if not self.first_readable() < first <= last <= self.latest_version():
            raise VersionNotFoundError(f"{self.root} has no changes of versions {first} to {last}")
        changes = self.changes(first, last)
        if changes is None:
            rows = self.read().limit(0)
            return rows.withColumns({"_change_type": F.lit(""), "_commit_version": F.lit(0).cast("bigint")})
        image = {
            "insert": F.col("old").isNull(), "delete": F.col("new").isNull(),
            "update_preimage": F.col("old").isNotNull() & F.col("new").isNotNull(),
            "update_postimage": F.col("old").isNotNull() & F.col("new").isNotNull(),
        }
        images = F.array(*[
            F.when(holds, F.struct(F.col("old" if kind in ("delete", "update_preimage") else "new").alias("row"), F.lit(kind).alias("kind")))
            for kind, holds in image.items()
        ])
        return changes.select("version", F.explode(F.array_compact(images)).alias("i")).select(
            "i.row.*", F.col("i.kind").alias("_change_type"), F.col("version").alias("_commit_version")
        )

    # --------------------------------------------------------------- write
    def create(self, rows: DataFrame, partition_by: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
        """Store ``rows``, one per key, as version 0; fails if the table exists.

        The partition columns lay out whole states in folders; an empty text can't be one of their values.
        """
        if self.exists():
            raise TableExistsError(f"{self.root} already exists")
        base = self._write_base(rows, partition_by)
        stored = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{base}").count()
        self._record([{
            "version": 0, "operation": "CREATE", "num_inserted": stored, "num_updated": 0, "num_deleted": 0, "base": base,
            "schema": rows.schema.json(), "partition_by": list(partition_by), "properties": dict(properties or {}),
        }])

    def _write_base(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        base = self._new_folder("base")
        for c in partition_by:
            if isinstance(rows.schema[c].dataType, T.StringType):
                rows = rows.withColumn(c, F.when(F.col(c) == "", F.raise_error(F.lit(f"{c} is empty"))).otherwise(F.col(c)))
        rows = rows.hint("rebalance", *partition_by) if partition_by else rows
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{base}")
        return base

    def write_changes(self, changes: DataFrame, versions: Mapping[int, int | None], operation: str, **more: object) -> None:
        """Store changes (key, ``old``, ``new``, ``version``) and record ``versions`` with their batches.

        Changes whose old and new row are equal are left out.
        """
        folder = self._new_folder("changes")
        row = self.schema()
        typed = changes.select(self.key, *[F.col(c).cast(row).alias(c) for c in ("old", "new")], F.col("version").cast("bigint"))
        kept = typed.where(~F.col("old").eqNullSafe(F.col("new")))
        kept.hint("rebalance", "version").write.partitionBy("version").parquet(f"{self.root}/{folder}")
        stored = self.spark.read.schema(kept.schema).parquet(f"{self.root}/{folder}")
        counts = {r.version: r for r in stored.groupBy("version").agg(
            F.count_if(F.col("old").isNull()).alias("num_inserted"), F.count_if(F.col("new").isNull()).alias("num_deleted"),
            F.count("*").alias("n"),
        ).collect()}
        self._record([{
            "version": v, "operation": operation, "batch_id": b, "changes": folder if v in counts else None,
            "num_inserted": counts[v].num_inserted if v in counts else 0,
            "num_deleted": counts[v].num_deleted if v in counts else 0,
            "num_updated": counts[v].n - counts[v].num_inserted - counts[v].num_deleted if v in counts else 0,
        } | more for v, b in versions.items()])

    def apply_batches(self, changes: DataFrame, values: Sequence[str], last_batch: int, keep_old: bool = False) -> None:
        """Apply batches 1 to ``last_batch`` in order, one version each, but for those already recorded.

        ``changes`` has the key, ``op``, ``batch_id`` and the columns ``values``,
        one row per key and batch. INSERT adds an absent key, whose other
        columns are null, UPDATE replaces the values of a present one, and DELETE
        removes it; anything else has no effect. With ``keep_old``, a null in
        an UPDATE keeps the old value. All batches are worked out together:
        each key's changes are put in order and followed from its current row.
        """
        done, latest = self.applied_batches(), self.latest_version()
        new = [b for b in range(1, last_batch + 1) if b not in done]
        if not new:
            return
        versions = {latest + i: b for i, b in enumerate(new, 1)}
        number = F.create_map(*[F.lit(x) for v, b in versions.items() for x in (b, v)])
        changes = changes.where(F.col("batch_id").isin(new)).select(self.key, "op", "batch_id", *values)
        current = self.read()
        touched = current.join(changes.select(self.key).distinct(), self.key, "left_semi").select(
            self.key, F.struct(*current.columns).alias("start")
        )
        rows = changes.join(touched, self.key, "left")
        order = Window.partitionBy(self.key).orderBy("batch_id")
        is_in = F.when(F.col("op").isin("INSERT", "DELETE"), F.col("op") == "INSERT")
        present = F.coalesce(
            F.last(is_in, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.col("start").isNotNull()
        )
        rows = rows.withColumn("present", present).where(F.when(F.col("op") == "INSERT", ~F.col("present")).otherwise(F.col("present")))
        # what an inserted row starts with doesn't depend on the rows before it
        rows = rows.withColumn("life", F.count_if(F.col("op") == "INSERT").over(order))
        life = Window.partitionBy(self.key, "life").orderBy("batch_id")

        def value(c: str) -> Column:
            before = F.when(F.col("life") == 0, F.col("start")[c])
            if c == self.key:
                return F.col(c)
            if c not in values:
                return before
            return F.coalesce(F.last(c, ignorenulls=True).over(life), before) if keep_old else F.col(c)

        after = F.struct(*[value(c).alias(c) for c in current.columns])
        rows = rows.withColumn("new", F.when(F.col("op") != "DELETE", after))
        rows = rows.withColumn("old", F.when(F.row_number().over(order) == 1, F.col("start")).otherwise(F.lag("new").over(order)))
        self.write_changes(rows.withColumn("version", number[F.col("batch_id")].cast("bigint")), versions, "MERGE")

    def delete_where(self, predicate: Column) -> None:
        """Delete the rows for which ``predicate`` is true, as a new version."""
        rows = self.read().where(predicate)
        version = self.latest_version() + 1
        gone = rows.select(self.key, F.struct(*rows.columns).alias("old"), F.lit(None).alias("new"), F.lit(version).alias("version"))
        self.write_changes(gone, {version: None}, "DELETE")

    def restore(self, version: int) -> int:
        """Make the rows of ``version`` current again, as a new version; later versions stay readable.

        Only rows that changed since are written.
        """
        self.read(version)
        new, latest = self.latest_version() + 1, self.latest_version()
        since = self.changes(version + 1, latest)
        if since is None:
            since = self.read().select(self.key, F.struct("*").alias("old"), F.struct("*").alias("new"), F.lit(0).alias("version")).limit(0)
        back = since.groupBy(self.key).agg(F.min_by("old", "version").alias("_first"), F.max_by("new", "version").alias("_last"))
        back = back.select(self.key, F.col("_last").alias("old"), F.col("_first").alias("new"), F.lit(new).alias("version"))
        self.write_changes(back, {new: None}, "RESTORE", source_version=version)
        return new

    def branch(self, version: int, root: str) -> History:
        """A table of its own that starts from ``version`` and shares its data."""
        self.read(version)
        branch = History(self.spark, root, self.key)
        if branch.exists():
            raise TableExistsError(f"{root} already exists")
        branch._record([{"version": 0, "operation": "BRANCH", "source": self.root, "source_version": version,
                         "schema": self.schema().json(), "partition_by": self.log()[0].partition_by,
                         "properties": self.log()[0].properties}])
        return branch

    def copy(self, root: str) -> History:
        """A copy of the current rows with partitioning and properties, but without the history."""
        copy = History(self.spark, root, self.key)
        copy.create(self.read(), self.log()[0].partition_by, self.log()[0].properties)
        return copy

    def expire(self, first_kept: int) -> int:
        """Let the versions before ``first_kept`` go; reading them fails from then on.

        The state of ``first_kept`` is stored as a whole, and what only older
        versions need is deleted, if this object has written it; other
        folders are left to whoever owns them. Returns the number of files deleted.
        """
        if first_kept > self.latest_version():
            raise ValueError(f"version {self.latest_version()} is the latest and cannot expire")
        if first_kept > self.first_readable():
            base = self._write_base(self.read(first_kept), self.log()[0].partition_by)
            self._record([{"version": first_kept, "operation": "EXPIRE", "base": base}])
        first_kept = self.first_readable()
        whole = [r.base for r in self.log() if r.base]
        folders = [b for b in whole[:-1] if b in self._made]
        folders += [f"{r.changes}/version={r.version}" for r in self.versions()
                    if r.changes in self._made and r.version <= first_kept]
        files = [path for f in folders for path, _ in storage.list_files(self.spark, f"{self.root}/{f}")]
        return storage.delete_inside(self.spark, self.root, files)
