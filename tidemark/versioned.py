"""Versioned Parquet datasets: history, time travel and partition rewrites.

A dataset lives in one folder:

* ``data/_commit=<id>/<partition>=<value>/part-*.parquet`` holds the rows each
  commit wrote: appended rows, or complete replacements of some partitions
  (or of all of them).
* ``_log/<version>.json`` holds one small JSON entry per version: time,
  operation, parameters, metrics, which partitions it replaced, and the table
  spec (schema, partition columns, properties, constraints, generated columns).

Version ``v`` is, per partition, the rows written by the commits from that
partition's last replacement at or before ``v`` up to ``v``.  A read turns this
into a predicate over the ``_commit`` and partition columns, which Spark
evaluates against the directory listing (partition pruning): only the files
of live commits are opened.

A commit writes its data into a fresh directory first and creates its log
entry last; a directory without a log entry (an interrupted write) is never
read, and a retried write simply takes a new directory.  Nothing is ever
overwritten.  One writer per dataset is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import storage
from tidemark.operators import rules


#: A batch with more rows is appended by several tasks.
ROWS_PER_TASK = 1_000_000


class TableExistsError(RuntimeError):
    """Creating a dataset that already has versions."""


class VersionNotFoundError(LookupError):
    """Reading a version that does not exist, or no longer exists."""


class WriteRejectedError(ValueError):
    """A write failed a schema rule or constraint; nothing was written."""


@dataclass
class Spec:
    """What a version's rows look like and which rules govern writes."""

    schema: T.StructType
    partition_by: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)
    constraints: dict[str, str] = field(default_factory=dict)
    generated: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "properties": self.properties,
            "constraints": self.constraints,
            "generated": self.generated,
        }

    @staticmethod
    def from_json(d: dict) -> Spec:
        return Spec(
            T.StructType.fromJson(d["schema"]),
            list(d.get("partition_by", [])),
            dict(d.get("properties", {})),
            dict(d.get("constraints", {})),
            dict(d.get("generated", {})),
        )


def _jsonable(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _sql_text(v) -> str:
    """A SQL literal for a partition value or commit id."""
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _now_ms() -> int:
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)


@dataclass
class Live:
    """The data of one version.

    ``added``: commits that hold rows of any partition. ``since``: per replaced
    partition the commit that replaced it, before which nothing of it is live.
    """

    added: list[str] = field(default_factory=list)
    since: dict[tuple, str] = field(default_factory=dict)


class VersionedTable:
    """A dataset folder with numbered versions; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.log_dir = f"{self.root}/_log"
        self._cache: dict[str, dict] = {}

    # ----------------------------------------------------------------- log
    def log(self) -> list[dict]:
        """All log entries in version order (metadata only, never row data)."""
        entries = []
        for name, is_dir, _ in storage.list_dir(self.spark, self.log_dir):
            if is_dir or not name.endswith(".json"):
                continue
            if name not in self._cache:
                text = storage.read_text(self.spark, f"{self.log_dir}/{name}")
                self._cache[name] = json.loads(text)
            entries.append(self._cache[name])
        return sorted(entries, key=lambda e: (e["version"], e.get("seq", 0)))

    def commits(self) -> list[dict]:
        return [e for e in self.log() if e["kind"] == "commit"]

    def exists(self) -> bool:
        return bool(self.commits())

    def latest_version(self) -> int:
        commits = self.commits()
        if not commits:
            raise VersionNotFoundError(f"{self.root} has no versions")
        return commits[-1]["version"]

    def spec(self, version: int | None = None) -> Spec:
        return Spec.from_json(self._entry(version)["spec"])

    def _entry(self, version: int | None) -> dict:
        commits = self.commits()
        if not commits:
            raise VersionNotFoundError(f"{self.root} has no versions")
        if version is None:
            return commits[-1]
        for e in commits:
            if e["version"] == version:
                return e
        raise VersionNotFoundError(f"version {version} of {self.root} does not exist")

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        rows = [
            (
                e["version"],
                dt.datetime.fromtimestamp(e["committed_at"] / 1000, dt.timezone.utc),
                e["operation"],
                {k: str(v) for k, v in e.get("parameters", {}).items()},
                {k: str(v) for k, v in e.get("metrics", {}).items()},
                # text batch ids are among the parameters
                e["batch_id"] if isinstance(e.get("batch_id"), int) else None,
                e.get("data_change", True),
            )
            for e in self.commits()
        ]
        schema = (
            "version bigint, committed_at timestamp, operation string, "
            "parameters map<string,string>, metrics map<string,string>, batch_id bigint, "
            "data_change boolean"
        )
        return self.spark.createDataFrame(rows, schema).orderBy(F.desc("version"))

    def applied_batches(self) -> set[int]:
        """Batch ids recorded by earlier commits, for restartable loads."""
        return {e["batch_id"] for e in self.commits() if e.get("batch_id") is not None}

    # ---------------------------------------------------------------- read
    def _pmatch_sql(self, spec: Spec, values: Sequence) -> str:
        conds = []
        for c, v in zip(spec.partition_by, values):
            dtype = spec.schema[c].dataType.simpleString()
            if v is None:
                conds.append(f"`{c}` IS NULL")
            else:
                conds.append(f"`{c}` = CAST({_sql_text(v)} AS {dtype})")
        return "(" + " AND ".join(conds) + ")"

    def _pmatch(self, spec: Spec, values: Sequence) -> Column:
        """A predicate matching one partition (null matches null)."""
        return F.expr(self._pmatch_sql(spec, values))

    def partitions_predicate(self, spec: Spec, partitions: Sequence[Sequence]) -> Column:
        """A predicate matching any of ``partitions``, built as one SQL expression."""
        if not partitions:
            return F.lit(False)
        return F.expr(" OR ".join(self._pmatch_sql(spec, p) for p in partitions))

    def _live_state(self, version: int, commits: list[dict]) -> Live:
        """Which data ``version`` consists of.

        An append adds its commit; a partition replacement hides what older
        commits hold of the partitions it names; a full replacement starts over.
        """
        live = Live()
        for e in commits:
            if e["version"] > version:
                break
            cid, kind = e["commit_id"], e["replaced"]
            if kind == "all":
                live = Live([cid])
            elif kind == "partitions":
                live.since.update({tuple(p): cid for p in e["replaced_partitions"]})
            else:
                live.added.append(cid)
        return live

    def _live(self, version: int) -> tuple[Spec, Live]:
        """Schema and live data of a readable version."""
        commits = [e for e in self.commits() if e["version"] <= version]
        if not commits or commits[-1]["version"] != version:
            raise VersionNotFoundError(f"version {version} of {self.root} does not exist")
        return Spec.from_json(commits[-1]["spec"]), self._live_state(version, commits)

    def live_filter(self, spec: Spec, live: Live) -> str:
        """SQL that is true for the live rows of the live commits.

        Commit ids sort by version, so one comparison per replaced partition is
        enough, however many appends there are.
        """
        if not live.since:
            return "TRUE"
        branches = " ".join(
            f"WHEN {self._pmatch_sql(spec, p)} THEN {_sql_text(cid)}" for p, cid in live.since.items()
        )
        return f"_commit >= CASE {branches} ELSE '' END"

    def _live_rows(self, spec: Spec, live: Live) -> DataFrame:
        """The rows of a version, with their ``_commit``."""
        ids = sorted({*live.added, *live.since.values()})
        return self._scan(spec, ids).where(F.expr(self.live_filter(spec, live)))

    def _scan(self, spec: Spec, ids: Sequence[str]) -> DataFrame:
        """Rows of the given commits only: only their directories are listed."""
        schema = T.StructType(list(spec.schema.fields) + [T.StructField("_commit", T.StringType())])
        stored = {name for name, _, _ in storage.list_dir(self.spark, self.data)}
        paths = [f"{self.data}/_commit={i}" for i in ids if f"_commit={i}" in stored]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.data).parquet(*paths)

    def read(
        self, version: int | None = None, with_commit: bool = False, with_file: bool = False
    ) -> DataFrame:
        """The rows of ``version`` (default: the latest) with that version's schema.

        ``with_file`` adds ``_file``, the data file each row comes from.
        """
        if version is None:
            version = self.latest_version()
        spec, live = self._live(version)
        rows = self._live_rows(spec, live)
        if with_file:
            rows = rows.withColumn("_file", F.col("_metadata.file_path"))
        extra = ["_commit"] * with_commit + ["_file"] * with_file
        return rows.select(*[f.name for f in spec.schema.fields], *extra)

    def read_at_time(self, ts: dt.datetime) -> DataFrame:
        """The latest version committed at or before ``ts``."""
        ms = int(ts.replace(tzinfo=ts.tzinfo or dt.timezone.utc).timestamp() * 1000)
        commits = self.commits()
        # a version is there once all before it are
        times = accumulate((e["committed_at"] for e in commits), max)
        before = [e for e, at in zip(commits, times, strict=True) if at <= ms]
        if not before:
            raise VersionNotFoundError(f"{ts} is before the first version of {self.root}")
        return self.read(before[-1]["version"])

    # --------------------------------------------------------------- write
    def _next_version(self) -> int:
        commits = self.commits()
        return commits[-1]["version"] + 1 if commits else 0

    def _log_entry(self, entry: dict) -> None:
        name = f"{self.log_dir}/{entry['version']:012d}-{entry.get('seq', 0)}.json"
        if not storage.create_text(self.spark, name, json.dumps(entry)):
            raise RuntimeError(f"concurrent commit of version {entry['version']} to {self.root}")

    def _write(self, df: DataFrame, spec: Spec, commit_id: str) -> None:
        """Write one commit's rows.

        Partitioned writes are rebalanced on the partition columns first, so
        each partition is written by one task (a few files, not one per input
        split), while adaptive execution still splits an oversized partition.
        """
        df = df.select(*[f.name for f in spec.schema.fields])
        if spec.partition_by:
            df = df.hint("rebalance", *spec.partition_by)
        writer = df.write.mode("errorifexists")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(f"{self.data}/_commit={commit_id}")

    def _laid_out(self, df: DataFrame, spec: Spec, besides: Sequence[str] = ()) -> tuple[DataFrame, dict[str, Column]]:
        """``df`` laid out for ``spec``, and the checks of its rows; every write passes here.

        Refused are unknown columns (but for ``besides``) and columns of another
        type. Generated columns that are absent are computed, other absent ones
        are null. The checks refuse rows that fail a constraint, values that
        differ from their generated column, and empty texts as partition values,
        which would read back as null.
        """
        kept = [c for c in besides if c not in spec.schema.names]
        unknown = [c for c in df.columns if c not in spec.schema.names and c not in kept]
        if unknown:
            raise WriteRejectedError(f"unknown columns: {', '.join(unknown)}")
        for f in spec.schema.fields:
            if f.name in df.columns:
                own = df.schema[f.name].dataType
                if own.simpleString() not in ("void", f.dataType.simpleString()):
                    raise WriteRejectedError(
                        f"column {f.name} is {own.simpleString()}, the table has {f.dataType.simpleString()}"
                    )
            elif f.name not in spec.generated:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        checks = {f"it fails the constraint {name}": F.expr(rule) for name, rule in spec.constraints.items()}
        checks |= {f"its {c} is empty and can't name a partition": F.col(f"`{c}`") != "" for c in spec.partition_by
                   if isinstance(spec.schema[c].dataType, T.StringType)}
        for name, rule in spec.generated.items():
            if name in df.columns:
                checks[f"its {name} differs from the column's rule"] = F.col(f"`{name}`").eqNullSafe(F.expr(rule))
            else:
                df = df.withColumn(name, F.expr(rule))
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in spec.schema.fields], *kept)
        return df, checks

    def commit(
        self,
        df: DataFrame | None,
        *,
        operation: str,
        replaced: str = "none",
        replaced_partitions: Sequence[Sequence] = (),
        spec: Spec | None = None,
        parameters: Mapping[str, object] | None = None,
        metrics: Mapping[str, object] | None = None,
        batch_id: int | None = None,
        data_change: bool = True,
        committed_at_ms: int | None = None,
    ) -> int:
        """Write ``df`` as the next version and log it; returns the version."""
        version = self._next_version()
        if spec is None:
            spec = self.spec()
        commit_id = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        if df is not None:
            with rules.refusals():
                self._write(rules.guarded(*self._laid_out(df, spec)), spec, commit_id)
        if not spec.partition_by and replaced == "partitions":
            replaced = "all"
        entry = {
            "kind": "commit",
            "version": version,
            "commit_id": commit_id,
            "committed_at": committed_at_ms if committed_at_ms is not None else _now_ms(),
            "operation": operation,
            "parameters": {k: str(v) for k, v in (parameters or {}).items()},
            "metrics": {k: _jsonable(v) for k, v in (metrics or {}).items()},
            "replaced": replaced,
            "replaced_partitions": [[_jsonable(v) for v in p] for p in replaced_partitions],
            "batch_id": batch_id,
            "data_change": data_change,
            "spec": spec.to_json(),
        }
        self._log_entry(entry)
        return version

    def create(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        constraints: Mapping[str, str] | None = None,
        generated: Mapping[str, str] | None = None,
        operation: str = "CREATE",
        **kw,
    ) -> int:
        """Version 0 from ``df``; fails when the dataset already exists."""
        if self.exists():
            raise TableExistsError(f"{self.root} already exists")
        storage.mkdirs(self.spark, self.data)
        spec = Spec(
            df.schema, list(partition_by), dict(properties or {}),
            dict(constraints or {}), dict(generated or {}),
        )
        return self.commit(df, operation=operation, replaced="all", spec=spec, **kw)

    def append(self, df: DataFrame, operation: str = "WRITE", **kw) -> int:
        """Add rows as a new version; the spec's column order is applied by name."""
        spec = kw.pop("spec", None) or self.spec()
        return self.commit(df, operation=operation, replaced="none", spec=spec,
                           parameters={"mode": "Append", **kw.pop("parameters", {})}, **kw)

    def append_batches(
        self,
        df: DataFrame,
        batch_col: str,
        committed_at: Mapping[int, int] | None = None,
        operation: str = "WRITE",
        merged_after: Mapping[int, Sequence[Sequence]] | None = None,
    ) -> list[int]:
        """Append each value of ``batch_col``, in ascending order, as its own version.

        All batches are written by one distributed job into per-version
        directories, then one log entry per batch is created in batch order;
        the result is the same as appending the batches one by one, without a
        Spark job per batch.  Batches already recorded in the log are skipped,
        so a rerun after an interruption adds only what is missing.
        ``committed_at`` optionally gives a commit time (ms) per batch. Rows
        without a batch are refused, as a rerun could not tell that they are in.
        ``merged_after`` names, per batch, partitions whose files are merged into
        one each right after it, in a version that changes no rows.
        """
        spec = self.spec()
        done = self.applied_batches()
        sizes = {r[0]: r[1] for r in df.groupBy(batch_col).count().collect() if r[0] not in done}
        if None in sizes:
            raise WriteRejectedError(f"rows without {batch_col}")
        df, checks = self._laid_out(df, spec, besides=[batch_col])
        batches = sorted(sizes)
        if not batches:
            return []
        # The versions to come: each appends a batch, or merges partitions after it.
        steps: list[tuple] = []
        for b in batches:
            steps.append((b, []))
            if merged_after and merged_after.get(b):
                steps.append((b, merged_after[b]))
        first = self._next_version()
        tag = uuid.uuid4().hex[:8]
        ids = [f"{first + i:012d}-{tag}" for i in range(len(steps))]
        batch_type = df.schema[batch_col].dataType
        mapping = self.spark.createDataFrame(
            [(b, cid, sizes[b] // ROWS_PER_TASK + 1) for cid, (b, parts) in zip(ids, steps, strict=True) if not parts],
            T.StructType([T.StructField(batch_col, batch_type), T.StructField("_commit", T.StringType()),
                          T.StructField("_tasks", T.LongType())]),
        )
        names = [f.name for f in spec.schema.fields]
        share = F.pmod(F.xxhash64(*names), F.col("_tasks"))
        # Each task writes whole batches, but a large batch is shared out over several.
        # An explicit task count keeps adaptive execution from merging the tasks.
        rows = df.join(mapping, batch_col).select(*names, "_commit", share.alias("_share"))
        merges = [(*p, b, cid) for cid, (b, parts) in zip(ids, steps, strict=True) for p in parts]
        if merges:
            due = self.spark.createDataFrame(merges, T.StructType(
                [T.StructField(f"_due_{c}", spec.schema[c].dataType) for c in spec.partition_by]
                + [T.StructField("_upto", batch_type), T.StructField("_commit", T.StringType())]))
            # What a partition holds after a batch: the rows it had, and those of the batches so far.
            new = df.where(~F.col(batch_col).isin(list(done))) if done else df
            held = new.select(*names, F.col(batch_col).alias("_batch")).unionByName(
                self.read().withColumn("_batch", F.lit(None).cast(batch_type)))
            here = [F.col(c).eqNullSafe(F.col(f"_due_{c}")) for c in spec.partition_by]
            held = held.join(F.broadcast(due), [*here, F.col("_batch").isNull() | (F.col("_batch") <= F.col("_upto"))])
            rows = rows.unionByName(held.select(*names, "_commit", F.xxhash64(*spec.partition_by).alias("_share")))
        tasks = max(self.spark.sparkContext.defaultParallelism, sum(sizes.values()) // ROWS_PER_TASK)
        rows = rules.guarded(rows.repartition(tasks, "_commit", "_share").drop("_share"), checks)
        with rules.refusals():
            rows.write.mode("append").partitionBy("_commit", *spec.partition_by).parquet(self.data)
        for i, (b, parts) in enumerate(steps):
            self._log_entry({
                "kind": "commit", "version": first + i, "commit_id": ids[i],
                "committed_at": (committed_at or {}).get(b, _now_ms()),
                "operation": "OPTIMIZE" if parts else operation,
                "parameters": {"partitions": str(len(parts))} if parts else {"mode": "Append", "batch": str(b)},
                "metrics": {}, "replaced": "partitions" if parts else "none",
                "replaced_partitions": [[_jsonable(v) for v in p] for p in parts],
                "batch_id": None if parts else b, "data_change": not parts, "spec": spec.to_json(),
            })
        return list(range(first, first + len(steps)))

    def overwrite(self, df: DataFrame, operation: str = "WRITE", **kw) -> int:
        """Replace every row as a new version; older versions stay readable."""
        spec = kw.pop("spec", None) or self.spec()
        return self.commit(df, operation=operation, replaced="all", spec=spec,
                           parameters={"mode": "Overwrite", **kw.pop("parameters", {})}, **kw)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[Sequence], operation: str, **kw
    ) -> int:
        """Replace exactly the listed partitions with the rows of ``df``."""
        return self.commit(df, operation=operation, replaced="partitions",
                           replaced_partitions=partitions, **kw)

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Distinct partition values of ``df`` (one small row per partition)."""
        spec = self.spec()
        if not spec.partition_by:
            return []
        return [tuple(r) for r in df.select(*spec.partition_by).distinct().collect()]
