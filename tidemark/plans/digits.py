"""Jobs over the digit images: tensors, grids, shuffled batches, shards and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.ml import digits as D
from tidemark.ml.loans import save_json
from tidemark.sources.tables import read_table

SEED, EPOCH = 42, 0


def _digits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digits")


def decode_digit_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Image bytes as 784 float pixels with shape [28, 28]; bad images give nulls."""
    return D.decode_tensors(_digits(spark, folder))


def digits_nested_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Images as 28 rows of 28 integer pixels."""
    return D.nested_rows(_digits(spark, folder))


def digit_training_batches(
    spark: SparkSession, folder: str, seed: int = SEED, epoch: int = EPOCH, batch_size: int = 32
) -> DataFrame:
    """A seeded per-epoch permutation of the rows dealt into fixed-size batches."""
    return D.shuffled_batches(_digits(spark, folder), seed, epoch, batch_size)


def _export(spark: SparkSession, folder: str, shard_rows: int) -> tuple[str, DataFrame]:
    path = storage.run_folder(spark, "digit_shards")
    numbered = D.numbered_rows(_digits(spark, folder), SEED, EPOCH)
    return path, D.write_shards(numbered, path, shard_rows)


def export_digit_shards(spark: SparkSession, folder: str, shard_rows: int = 4096) -> DataFrame:
    """Write the numbered rows as fixed-size shards; return the shard index."""
    return _export(spark, folder, shard_rows)[1]


def take_digits_by_ordinal(
    spark: SparkSession, folder: str, wanted: list[int] | None = None, shard_rows: int = 4096
) -> DataFrame:
    """Rows fetched by position from the shards, as one batch lookup."""
    path, index = _export(spark, folder, shard_rows)
    if wanted is None:
        n = index.agg(F.sum("rows")).first()[0] or 0
        wanted = [0, 1, 100, 4095, 4096, n - 1]
    return D.take_by_ordinal(spark, path, wanted, shard_rows)


def train_digit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 10-class model on ids not divisible by 5 and predict the rest.

    The model and the row-weighted held-out accuracy are saved below the
    session's work folder.
    """
    rows = D.training_rows(_digits(spark, folder))
    held = (F.col("id") % 5) == 0
    train, test = rows.where(~held), rows.where(held)
    model = D.fit_classifier(train)
    out = storage.run_folder(spark, "digit_classifier")
    model.write().save(f"{out}/model")
    scored = model.transform(test).select(
        "id", "label", F.col("prediction").cast("float").alias("prediction"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    save_json(spark, f"{out}/metrics", {"accuracy": acc})
    return scored
