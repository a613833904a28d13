"""Where jobs keep the tables they write, and small file-system helpers.

Jobs that store tables (versioned datasets, stream checkpoints, layout
rewrites) write below the folder the cluster names in
``spark.checkpoint.dir``, a location every executor can reach.  A fresh
sub-folder is taken for every run, so a run never overwrites or removes
anything it did not create itself.

File-system calls go through Hadoop's ``FileSystem`` so that the same code
works for local paths, HDFS and object stores.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a private temporary folder is created and registered as the checkpoint
    folder. On a cluster an absent setting is an error, because a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def _local(spark: SparkSession, path: str) -> str | None:
    """The OS path of a local-file location, else None (use Hadoop's FileSystem).

    A path without a scheme lies on the cluster's default file system.
    """
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if path.startswith("/") and spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:").startswith("file:"):
        return path
    return None


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    local = _local(spark, path)
    if local:
        return os.path.exists(local)
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    local = _local(spark, path)
    if local:
        os.makedirs(local, exist_ok=True)
        return
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """Entries of a folder as (name, is_dir, size); empty when it is absent."""
    local = _local(spark, path)
    if local:
        if not os.path.isdir(local):
            return []
        out = []
        with os.scandir(local) as it:
            for e in it:
                d = e.is_dir()
                out.append((e.name, d, 0 if d else e.stat().st_size))
        return out
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        (s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()))
        for s in fs.listStatus(p)
    ]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Every data file below ``path`` as (path, size), skipping hidden files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        name = s.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((s.getPath().toString(), int(s.getLen())))
    return out


def delete_inside(spark: SparkSession, root: str, paths: list[str]) -> int:
    """Delete files that lie inside ``root``; any path outside it is refused."""
    fs, r = _fs(spark, root)
    base = fs.makeQualified(r).toString().rstrip("/") + "/"
    deleted = 0
    for path in paths:
        _, p = _fs(spark, path)
        q = fs.makeQualified(p).toString()
        if not q.startswith(base):
            raise ValueError(f"refusing to delete {path}: outside {root}")
        if fs.exists(p) and fs.delete(p, False):
            deleted += 1
    return deleted


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    local = _local(spark, path)
    if local:
        with open(local, encoding="utf-8") as f:
            return f.read()
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False when it already exists (never overwrites)."""
    local = _local(spark, path)
    if local:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x", encoding="utf-8") as f:
                f.write(text)
        except FileExistsError:
            return False
        return True
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Exception:
        return False
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True
