"""Helpers shared by the text operators: stored intermediates, bounded chunks, label samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.storage import run_folder

#: A word: a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def crc32_of_id(id_col: str = "doc_id") -> Column:
    """The CRC-32 of an id written as decimal text, the basis of train/held-out splits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))


def labelled_sample(
    rows: DataFrame, label: str, per_class: int, id_col: str = "doc_id", max_classes: int = 1000
) -> DataFrame:
    """About ``per_class`` rows of each of the (``max_classes`` most frequent) labels.

    The choice depends on the id's hash alone, so it is the same on every run
    and needs no shuffle of the rows. Rows with a null label or id are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_class / r[1]))])
    unit = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(unit < shares[F.col(label)])


def chunks(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges [lo, hi) whose sizes add up to ``limit`` at most, but for single larger items."""
    lo = total = 0
    for i, n in enumerate(sizes):
        if i > lo and total + n > limit:
            yield lo, i
            lo, total = i, 0
        total += n
    if lo < len(sizes):
        yield lo, len(sizes)


def shorten_batches(rows: int = 1000) -> None:
    """Send whole texts to Python in batches of ``rows``, unless the session names a number.

    Spark's default of 10,000 rows can take gigabytes if texts are long.
    """
    spark, setting = SparkSession.active(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def text_scorer(
    score: Callable[[list[bytes]], dict[str, np.ndarray]], schema: str, limit: int = 1 << 20
) -> Callable[[Column], Column]:
    """A column function that applies ``score`` to whole texts, about ``limit`` bytes at a time.

    ``score`` takes UTF-8 texts (null: empty) and returns one array per field
    of ``schema``; the result is a struct of these fields.
    """

    shorten_batches()

    @F.pandas_udf(schema)
    def scorer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or b"" for t in batch]
            parts = [pd.DataFrame(score(texts[lo:hi])) for lo, hi in chunks([len(t) for t in texts], limit)]
            yield pd.concat(parts, ignore_index=True)

    return lambda text: scorer(text.cast("binary"))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int = 20_000
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of about ``per_class`` documents of either class.

    Labels are sampled before their texts are looked up, so the side that is
    broadcast, and what reaches the driver, are bounded. Texts of more than
    ``most_chars`` characters are not used for training.
    """
    own = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sample = labelled_sample(own, "label", per_class)
    texts = docs.select("doc_id", "text").where(F.length("text") <= most_chars)
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text.encode() for r in rows], np.array([r.label for r in rows], dtype=np.int64)
