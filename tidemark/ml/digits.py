"""Digit images: decoding, nested grids, shuffled batches, shards and a classifier.

Image bytes become arrays of numbers by built-in functions, without Python
workers.  Numbering and sharding use the distributed ``number_rows``; training uses MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordinal import number_rows

SIDE = 28
PIXELS = SIDE * SIDE


def _byte_values(data: Column, kind: str) -> Column:
    """The bytes of ``data`` as an array of numbers 0 to 255."""
    # Latin-1 has one character for each byte, whose code is the byte's value.
    return F.transform(F.split(F.decode(data, "ISO-8859-1"), ""), lambda c: F.ascii(c).cast(kind))


def is_image(images: Column) -> Column:
    """Whether there is an image of the right size; never null."""
    return F.coalesce(F.length(images) == PIXELS, F.lit(False))


def decode_pixels(images: Column) -> Column:
    """784 float pixel values in stored order, or null for a missing or wrong-sized image."""
    return F.when(is_image(images), _byte_values(images, "float"))


def decode_tensors(digits: DataFrame) -> DataFrame:
    return digits.select(
        "id", "label", decode_pixels(F.col("features")).alias("pixels"),
        F.when(is_image(F.col("features")), F.array(F.lit(SIDE), F.lit(SIDE))).alias("shape"),
    )


def nested_rows(digits: DataFrame) -> DataFrame:
    """Images as 28 arrays of 28 integer pixels; the type holds even when all are null."""
    grid = F.transform(F.sequence(F.lit(0), F.lit(SIDE - 1)),
                       lambda r: _byte_values(F.substring(F.col("features"), r * SIDE + 1, F.lit(SIDE)), "int"))
    grid = F.when(is_image(F.col("features")), grid)
    return digits.select("id", grid.cast("array<array<int>>").alias("grid"))


def shuffled_batches(digits: DataFrame, seed: int, epoch: int, batch_size: int = 32) -> DataFrame:
    """id, ordinal (a seeded permutation per epoch) and batch = ordinal div batch_size."""
    key = F.xxhash64(F.lit(seed), F.lit(epoch), F.col("id"))
    numbered = number_rows(digits.select("id", key.alias("_h")), [F.col("_h"), F.col("id")])
    return numbered.select(
        "id", "ordinal", F.floor(F.col("ordinal") / batch_size).cast("bigint").alias("batch")
    )


def numbered_rows(digits: DataFrame, seed: int, epoch: int) -> DataFrame:
    """All digit columns with the ordinal of the seeded permutation."""
    key = F.xxhash64(F.lit(seed), F.lit(epoch), F.col("id"))
    return number_rows(digits.withColumn("_h", key), [F.col("_h"), F.col("id")]).drop("_h")


def write_shards(numbered: DataFrame, path: str, shard_rows: int = 4096) -> DataFrame:
    """Write rows to one folder per shard (shard = ordinal div shard_rows); return the index."""
    sharded = numbered.withColumn("shard", F.floor(F.col("ordinal") / shard_rows).cast("bigint"))
    sharded.repartition("shard").write.mode("errorifexists").partitionBy("shard").parquet(
        f"{path}/rows")
    index = sharded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ordinal").alias("first_ordinal"),
        F.max("ordinal").alias("last_ordinal"),
    )
    index.coalesce(1).write.mode("errorifexists").parquet(f"{path}/index")
    return numbered.sparkSession.read.parquet(f"{path}/index").select(
        "shard", "rows", "first_ordinal", "last_ordinal")


def take_by_ordinal(spark, path: str, wanted: list[int], shard_rows: int = 4096) -> DataFrame:
    """Rows at the wanted ordinals; only the shards holding them are read."""
    shards = sorted({w // shard_rows for w in wanted if w >= 0})
    rows = spark.read.parquet(f"{path}/rows").where(F.col("shard").isin(shards))
    want = spark.createDataFrame([(w,) for w in sorted(set(wanted))], "ordinal bigint")
    return rows.join(want, "ordinal", "inner").select("ordinal", "id", "label", "features")


def training_rows(digits: DataFrame) -> DataFrame:
    images = digits.where(F.col("label").isNotNull() & is_image(F.col("features")))
    scaled = F.transform(decode_pixels(F.col("features")), lambda v: v / 255.0)
    return images.select("id", "label", array_to_vector(scaled).alias("features"))


def fit_classifier(train: DataFrame):
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.01, elasticNetParam=0.0, family="multinomial")
    return lr.fit(train)
