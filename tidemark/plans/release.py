"""Checking people and purchases before they are released to others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark import storage
from tidemark.sources.tables import read_table

ROW_COUNT = "row_count"


def failing_rows(rows: DataFrame, checks: Mapping[str, Column], columns: list[str], samples: int = 5) -> DataFrame:
    """(check, value, samples): how many rows fail each check, and some of them as text.

    ``row_count`` counts all rows. Only ``samples`` rows per check and task are kept.
    """
    every = {ROW_COUNT: F.lit(True)} | dict(checks)
    failed = F.array_compact(F.array(*[F.when(condition, name) for name, condition in every.items()]))
    as_text = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
    found = rows.select(F.explode(failed).alias("check"), as_text.alias("row"), F.xxhash64(*columns).alias("_order"))
    place = F.row_number().over(Window.partitionBy("check").orderBy("_order"))
    taken = found.withColumn("_place", place).where(F.col("_place") <= samples).groupBy("check").agg(F.collect_list("row").alias("samples"))
    names = rows.sparkSession.createDataFrame([(name,) for name in every], "check string")
    return names.join(found.groupBy("check").agg(F.count("*").alias("value")), "check", "left").join(taken, "check", "left").select(
        "check", F.coalesce("value", F.lit(0).cast("bigint")).alias("value"),
        F.coalesce("samples", F.array().cast("array<map<string,string>>")).alias("samples"))


def people_checks(people: DataFrame, countries: DataFrame) -> DataFrame:
    repeated = people.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("_repeated"))
    known = countries.select("country", F.lit(True).alias("_known"))
    return failing_rows(people.join(repeated, "id", "left").join(known, "country", "left"), {
        "repeated_id": F.col("_repeated"), "unknown_country": F.col("country").isNotNull() & F.col("_known").isNull(),
        "age_range": ~F.col("age").between(0, 120),
    }, people.columns)


def purchase_checks(purchases: DataFrame, people: DataFrame) -> DataFrame:
    same = ["customer_id", "transaction_date", "price"]
    first = purchases.groupBy(*[F.col(c).alias(f"_{c}") for c in same]).agg(F.min("batch_id").alias("_first"))
    joined = (F.col("customer_id") == F.col("_customer_id")) & (F.col("transaction_date") == F.col("_transaction_date"))
    persons = people.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known")).distinct()
    rows = purchases.join(first, joined & F.col("price").eqNullSafe(F.col("_price"))).join(persons, "customer_id", "left")
    return failing_rows(rows, {
        "unknown_customer": F.col("_known").isNull(), "missing_price": F.col("price").isNull(),
        "resent": F.col("_first") < F.col("batch_id"),
    }, purchases.columns)


def release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The result of every check, stored; the tables are released beside it only if all pass."""
    people, purchases = (read_table(spark, folder, name) for name in ("people", "purchases"))
    root = storage.run_folder(spark, "release")
    found = people_checks(people, read_table(spark, folder, "countries")).withColumn("table_name", F.lit("people")).unionByName(
        purchase_checks(purchases, people).withColumn("table_name", F.lit("purchases")))
    passed = F.when(F.col("check") == ROW_COUNT, F.col("value") > 0).otherwise(F.col("value") == 0)
    found.select("table_name", "check", "value", passed.alias("passed"), "samples").write.parquet(f"{root}/checks")
    result = spark.read.parquet(f"{root}/checks")
    if not result.where("NOT passed").count():
        people.write.parquet(f"{root}/people")
        purchases.write.parquet(f"{root}/purchases")
    return result


# The checks without their samples.
FAILING_ROWS_SQL = """
WITH p AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM people),
b AS (SELECT *, min(batch_id) OVER (PARTITION BY customer_id, transaction_date, price) AS first FROM purchases),
c AS (
  SELECT 'people' AS table_name, 'row_count' AS "check", count(*) AS value FROM people
  UNION ALL SELECT 'people', 'repeated_id', count(*) FILTER (n > 1) FROM p
  UNION ALL SELECT 'people', 'unknown_country', count(*) FILTER (country NOT IN (SELECT country FROM countries)) FROM p
  UNION ALL SELECT 'people', 'age_range', count(*) FILTER (age < 0 OR age > 120) FROM p
  UNION ALL SELECT 'purchases', 'row_count', count(*) FROM b
  UNION ALL SELECT 'purchases', 'unknown_customer', count(*) FILTER (customer_id NOT IN (SELECT id FROM people)) FROM b
  UNION ALL SELECT 'purchases', 'missing_price', count(*) FILTER (price IS NULL) FROM b
  UNION ALL SELECT 'purchases', 'resent', count(*) FILTER (first < batch_id) FROM b)
SELECT table_name, "check", value, CASE WHEN "check" = 'row_count' THEN value > 0 ELSE value = 0 END AS passed FROM c
"""
