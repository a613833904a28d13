"""Jobs over purchase batches: repeats, running totals, time travel and write modes.

Purchases arrive in weekly batches.  The running-totals job folds each batch
into per-customer totals exactly once: accepted purchases are appended to
their own table with the batch id, and the totals record which batches they
have folded, so reruns and restarts never count a purchase twice.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark import storage
from tidemark.operators.dedup import drop_exact_repeats as distinct_rows
from tidemark.plans.people import people
from tidemark.sources.tables import PURCHASE_COLUMNS, read_table
from tidemark.versioned import TableExistsError, VersionedTable

IDENTITY = ["customer_id", "transaction_date", "price"]
TOTALS_SCHEMA = "customer_id bigint, last_transaction date, purchases double, n_purchases bigint"


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def drop_exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase rows over all columns; resent purchases stay."""
    return distinct_rows(_purchases(spark, folder))


DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"


class PurchaseTotals:
    """Accepted purchases, and what each batch adds to the totals of its customers.

    Both are Parquet folders partitioned by batch. Totals are the sums over
    batches, so a new batch never touches what earlier ones wrote, and writing a
    batch again replaces it by the same.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.accepted, self.added = spark, f"{root}/accepted", f"{root}/added"

    def recorded(self) -> list[int]:
        """Batches that are in the totals."""
        names = [name for name, _, _ in storage.list_dir(self.spark, self.added) if name.startswith("batch_id=")]
        return [int(name.split("=")[1]) for name in names]

    def apply(self, rows: DataFrame) -> None:
        """Accept the purchases of all batches in ``rows`` that aren't recorded yet.

        A purchase counts in the first batch that holds it, and never again.
        Rows without a price are not accepted.
        """
        done = self.recorded()
        new = rows.where(F.col("price").isNotNull() & ~F.col("batch_id").isin(done))
        new = new.groupBy(*IDENTITY).agg(F.min("batch_id").alias("batch_id"))
        if done:
            known = self.spark.read.parquet(self.accepted).where(F.col("batch_id").isin(done))
            new = new.join(known.select(*IDENTITY), IDENTITY, "left_anti")
        batches = self._write(new, self.accepted)
        if batches:
            self.add(self.spark.read.schema(new.schema).parquet(self.accepted).where(F.col("batch_id").isin(batches)))

    def add(self, accepted: DataFrame) -> None:
        """Add accepted purchases to the totals, batch by batch."""
        self._write(accepted.groupBy("batch_id", "customer_id").agg(
            F.max("transaction_date").alias("last_transaction"), F.sum("price").alias("purchases"),
            F.count("*").alias("n_purchases"),
        ), self.added)

    def _write(self, rows: DataFrame, path: str) -> list[int]:
        """Replace the batches that ``rows`` holds; returns those stored since the last record."""
        rows.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id").parquet(path)
        done = set(self.recorded())
        found = [name for name, _, _ in storage.list_dir(self.spark, path) if name.startswith("batch_id=")]
        return [b for b in (int(name.split("=")[1]) for name in found) if b not in done]

    def read(self) -> DataFrame:
        if not self.recorded():
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.parquet(self.added).groupBy("customer_id").agg(
            F.max("last_transaction").alias("last_transaction"), F.sum("purchases").alias("purchases"),
            F.sum("n_purchases").alias("n_purchases"),
        )


def incremental_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-customer totals after folding every purchase batch once."""
    totals = PurchaseTotals(spark, storage.run_folder(spark, "purchase_totals"))
    totals.apply(_purchases(spark, folder))
    return totals.read()


PURCHASE_TOTALS_SQL = """
SELECT customer_id, MAX(transaction_date) AS last_transaction, SUM(price) AS purchases,
       COUNT(*) AS n_purchases
FROM (SELECT DISTINCT customer_id, transaction_date, price FROM purchases WHERE price IS NOT NULL)
GROUP BY customer_id
"""


def appended_purchases(spark: SparkSession, folder: str) -> VersionedTable:
    """Purchases appended batch by batch, each version committed when all rows so far had arrived."""
    rows = _purchases(spark, folder)
    table = VersionedTable(spark, storage.run_folder(spark, "purchases_appended"))
    arrivals = dict(sorted(rows.groupBy("batch_id").agg(F.unix_millis(F.max("loaded_at"))).collect()))
    committed = dict(zip(arrivals, accumulate(arrivals.values(), max), strict=True))
    # The empty version 0 shares the first batch's time, so no earlier time can be read.
    table.create(rows.limit(0), operation="CREATE", committed_at_ms=next(iter(committed.values()), 0))
    table.append_batches(rows, "batch_id", committed_at=committed)
    return table


def purchases_as_of_time(
    spark: SparkSession, folder: str,
    ts: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The appended purchases table as it was at ``ts``."""
    table = appended_purchases(spark, folder)
    return table.read_at_time(ts).select(*PURCHASE_COLUMNS)


PURCHASES_AS_OF_TIME_SQL = """
SELECT p.* FROM purchases p JOIN (
  SELECT batch_id, MAX(MAX(loaded_at)) OVER (ORDER BY batch_id) AS committed FROM purchases GROUP BY batch_id
) b USING (batch_id) WHERE committed <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def write_modes(table: VersionedTable, batches: dict[int, DataFrame]) -> VersionedTable:
    """Create from batch 1, append 2, ignore-write 3, overwrite with 4."""
    table.create(batches[1], operation="CREATE")
    try:
        table.create(batches[1], operation="CREATE")
        raise AssertionError("creating an existing table must fail")
    except TableExistsError:
        pass
    table.append(batches[2])
    if not table.exists():
        table.create(batches[3])
    table.overwrite(batches[4])
    return table


def purchase_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Create, append, ignore and overwrite writes; the current rows are batch 4."""
    rows = _purchases(spark, folder)
    table = VersionedTable(spark, storage.run_folder(spark, "purchase_write_modes"))
    write_modes(table, {b: rows.where(F.col("batch_id") == b) for b in (1, 2, 3, 4)})
    return table.read()


PURCHASE_WRITE_MODES_SQL = "SELECT * FROM purchases WHERE batch_id = 4"


def spend_after_batches(totals: PurchaseTotals, customers: DataFrame) -> DataFrame:
    """Per batch and country, the spend of active customers after that batch, and how many have bought.

    A customer counts from the first batch on that holds a purchase. Countries
    that a batch doesn't touch have no row for it.
    """
    active = customers.where(F.col("status") == "active").select(F.col("id").alias("customer_id"), "country").distinct()
    added = totals.spark.read.parquet(totals.added).join(active, "customer_id")
    first = added.groupBy("country", "customer_id").agg(F.min("batch_id").alias("batch_id"), F.lit(1).alias("customers"))
    changes = added.select("country", "batch_id", F.lit(0).alias("customers"), F.col("purchases").alias("spend")).unionByName(
        first.select("country", "batch_id", "customers", F.lit(0.0).alias("spend")))
    so_far = Window.partitionBy("country").orderBy("batch_id")
    return changes.groupBy("country", "batch_id").agg(F.sum("customers").alias("customers"), F.sum("spend").alias("spend")).select(
        "batch_id", "country", F.sum("customers").over(so_far).alias("customers"), F.sum("spend").over(so_far).alias("spend"))


def customer_spend_view(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Spend per country of active customers, stored as a named table.

    The table keeps the figures as refreshed after each batch; the latest of every
    country are returned. By default it gets a new name; an existing table is an error.
    """
    root = storage.run_folder(spark, "customer_spend")
    totals = PurchaseTotals(spark, f"{root}/totals")
    totals.apply(_purchases(spark, folder))
    name = table_name or f"customer_spend_{root.rsplit('/', 1)[-1]}"
    if totals.recorded():
        refreshed = spend_after_batches(totals, people(spark, folder))
    else:
        refreshed = spark.createDataFrame([], "batch_id int, country string, customers bigint, spend double")
    refreshed.write.mode("errorifexists").option("path", f"{root}/view").saveAsTable(name)
    return spark.table(name).groupBy("country").agg(
        F.max_by("customers", "batch_id").alias("customers"), F.max_by("spend", "batch_id").alias("spend"))


CUSTOMER_SPEND_SQL = """
WITH c AS (SELECT DISTINCT id, country FROM people WHERE status = 'active'),
p AS (SELECT DISTINCT customer_id, transaction_date, price FROM purchases WHERE price IS NOT NULL)
SELECT c.country, COUNT(DISTINCT p.customer_id) AS customers, SUM(p.price) AS spend
FROM p JOIN c ON p.customer_id = c.id GROUP BY c.country
"""


def restated_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's sales as known after every batch that added purchases to it.

    Late purchases restate past months. The report as of a batch is, per month,
    the last row up to that batch; later batches never change it.
    """
    known = _purchases(spark, folder).where("price IS NOT NULL").groupBy(*IDENTITY).agg(F.min("batch_id").alias("batch_id"))
    added = known.groupBy(F.trunc("transaction_date", "month").alias("month"), "batch_id").agg(
        F.count("*").alias("new_purchases"), F.sum("price").alias("added"))
    so_far = Window.partitionBy("month").orderBy("batch_id")
    return added.select("month", "batch_id", "new_purchases", F.sum("new_purchases").over(so_far).alias("purchases"),
                        F.sum("added").over(so_far).alias("spend"))


MONTHLY_SALES_SQL = """
WITH k AS (SELECT customer_id, transaction_date, price, min(batch_id) AS b FROM purchases WHERE price IS NOT NULL GROUP BY 1, 2, 3),
rows_ AS (SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS month, b FROM k)
SELECT r.month, r.b AS batch_id, count(*) FILTER (k.b = r.b) AS new_purchases, count(*) AS purchases, sum(price) AS spend
FROM rows_ r JOIN k ON date_trunc('month', k.transaction_date) = r.month AND k.b <= r.b GROUP BY 1, 2
"""
