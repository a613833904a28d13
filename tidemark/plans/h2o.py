"""Group-by benchmark queries over the ``h2o_groupby`` table.

These are the recurring benchmark questions: sums by one or two keys, a
filter on the hot key, selective point sums (queries a, b and c), whole-table
totals, top-k reports and point lookups.  Each is one Catalyst plan whose
filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates as agg
from tidemark.sources.tables import H2O_COLUMNS, read_table


def _h2o(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "h2o_groupby")


def agg_group_sum_id1(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of v1 per id1 (benchmark group-by query 1)."""
    return agg.sum_by(_h2o(spark, folder), ["id1"], "v1")


SUM_V1_BY_ID1_SQL = """
SELECT id1, CAST(SUM(v1) AS BIGINT) AS v1 FROM h2o_groupby GROUP BY id1
"""


def agg_filter_group(spark: SparkSession, folder: str, id1: str = "id016") -> DataFrame:
    """Rows of the hot id1 value, summed per id2 (null id2 is a group)."""
    return agg.filtered_sum_by(_h2o(spark, folder), F.col("id1") == id1, ["id2"], "v1")


SUM_V1_BY_ID2_FOR_HOT_ID1_SQL = """
SELECT id2, CAST(SUM(v1) AS BIGINT) AS v1 FROM h2o_groupby WHERE id1 = 'id016' GROUP BY id2
"""


def agg_selective_id1(spark: SparkSession, folder: str, id1: str = "id016") -> DataFrame:
    """Benchmark query a: sum of v1 for one id1 value."""
    return agg.filtered_sum_by(_h2o(spark, folder), F.col("id1") == id1, ["id1"], "v1")


SUM_V1_FOR_ONE_ID1_SQL = """
SELECT id1, CAST(SUM(v1) AS BIGINT) AS v1 FROM h2o_groupby WHERE id1 = 'id016' GROUP BY id1
"""


def agg_selective_id2(spark: SparkSession, folder: str, id2: str = "id045") -> DataFrame:
    """Benchmark query b: sum of v1 for one id2 value; null id2 never matches."""
    return agg.filtered_sum_by(_h2o(spark, folder), F.col("id2") == id2, ["id2"], "v1")


SUM_V1_FOR_ONE_ID2_SQL = """
SELECT id2, CAST(SUM(v1) AS BIGINT) AS v1 FROM h2o_groupby WHERE id2 = 'id045' GROUP BY id2
"""


def agg_selective_both(
    spark: SparkSession, folder: str, id1: str = "id016", id2: str = "id045"
) -> DataFrame:
    """Benchmark query c: sum of v1 for one id1 and one id2 value together."""
    pred = (F.col("id1") == id1) & (F.col("id2") == id2)
    return agg.filtered_sum_by(_h2o(spark, folder), pred, ["id1", "id2"], "v1")


SUM_V1_FOR_ID1_AND_ID2_SQL = """
SELECT id1, id2, CAST(SUM(v1) AS BIGINT) AS v1 FROM h2o_groupby
WHERE id1 = 'id016' AND id2 = 'id045' GROUP BY id1, id2
"""


def agg_range_two_keys(spark: SparkSession, folder: str, below: str = "id020") -> DataFrame:
    """id1 below a bound (string order), summed per (id1, id2)."""
    return agg.filtered_sum_by(
        _h2o(spark, folder), F.col("id1") < below, ["id1", "id2"], "v1"
    )


SUM_V1_BY_ID1_ID2_IN_RANGE_SQL = """
SELECT id1, id2, CAST(SUM(v1) AS BIGINT) AS v1 FROM h2o_groupby
WHERE id1 < 'id020' GROUP BY id1, id2
"""


def top_groups_by_mean(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k id1 groups with the largest mean v3, with their sum of v1."""
    grouped = _h2o(spark, folder).groupBy("id1").agg(
        F.sum("v1").alias("v1_sum"), F.avg("v3").alias("v3_mean")
    )
    order = [F.col("v3_mean").desc_nulls_last(), F.col("id1").asc_nulls_first()]
    return agg.top_groups(grouped, k, order)


TOP_ID1_BY_MEAN_V3_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY v3_mean DESC NULLS LAST, id1) AS INTEGER) AS rank,
       id1, v1_sum, v3_mean
FROM (SELECT id1, CAST(SUM(v1) AS BIGINT) AS v1_sum, AVG(v3) AS v3_mean
      FROM h2o_groupby GROUP BY id1)
ORDER BY v3_mean DESC NULLS LAST, id1 LIMIT 5
"""


def table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, non-null count and sums over the whole table, in one pass."""
    return _h2o(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("v3").alias("v3_count"),
        F.sum("v1").alias("v1_sum"),
        F.sum("v2").alias("v2_sum"),
        F.sum("v3").alias("v3_sum"),
        F.count_distinct("id3").alias("distinct_id3"),
    )


WHOLE_TABLE_TOTALS_SQL = """
SELECT COUNT(*) AS rows, COUNT(v3) AS v3_count, CAST(SUM(v1) AS BIGINT) AS v1_sum,
       CAST(SUM(v2) AS BIGINT) AS v2_sum, SUM(v3) AS v3_sum,
       COUNT(DISTINCT id3) AS distinct_id3
FROM h2o_groupby
"""


def count_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and non-null v3 values per id4."""
    return agg.count_rows_and_values(_h2o(spark, folder), "id4", "v3")


COUNT_PER_ID4_SQL = """
SELECT id4, COUNT(*) AS rows, COUNT(v3) AS v3_count FROM h2o_groupby GROUP BY id4
"""


def unique_v3_values(spark: SparkSession, folder: str) -> DataFrame:
    """v3 values held by exactly one row: good point-lookup targets."""
    return agg.values_seen_once(_h2o(spark, folder), "v3")


V3_SEEN_ONCE_SQL = """
SELECT v3 FROM h2o_groupby WHERE v3 IS NOT NULL GROUP BY v3 HAVING COUNT(*) = 1
"""


def point_lookup_v3(spark: SparkSession, folder: str, value: float | None = None) -> DataFrame:
    """All rows whose v3 equals ``value``.

    Without a value, the smallest v3 seen exactly once is looked up; it is
    computed by one aggregate and then used as a literal, so the equality is
    pushed into the Parquet scan and row groups outside it are skipped.
    """
    if value is None:
        row = unique_v3_values(spark, folder).agg(F.min("v3").alias("v")).first()
        value = row["v"] if row else None
    h2o = _h2o(spark, folder)
    if value is None:
        return h2o.where(F.lit(False))
    return h2o.where(F.col("v3") == F.lit(float(value)))


POINT_LOOKUP_V3_SQL = """
SELECT * FROM h2o_groupby WHERE v3 = (
  SELECT MIN(v3) FROM (SELECT v3 FROM h2o_groupby WHERE v3 IS NOT NULL
                       GROUP BY v3 HAVING COUNT(*) = 1))
"""


def top_rows_v3(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k rows with the largest v3 with a total, repeatable tie order."""
    rest = [c for c in H2O_COLUMNS if c not in ("v3", "id3", "id6")]
    order = [F.col("v3").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ["id3", "id6", *rest]
    ]
    return agg.top_k(_h2o(spark, folder), k, order)


TOP_ROWS_BY_V3_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY v3 DESC NULLS LAST, id3 NULLS FIRST, id6 NULLS FIRST,
         id1 NULLS FIRST, id2 NULLS FIRST, id4 NULLS FIRST, id5 NULLS FIRST, v1 NULLS FIRST,
         v2 NULLS FIRST) AS INTEGER) AS rank, *
FROM h2o_groupby
ORDER BY v3 DESC NULLS LAST, id3 NULLS FIRST, id6 NULLS FIRST, id1 NULLS FIRST,
         id2 NULLS FIRST, id4 NULLS FIRST, id5 NULLS FIRST, v1 NULLS FIRST, v2 NULLS FIRST
LIMIT 3
"""


def distinct_id2(spark: SparkSession, folder: str, min_v2: int = 10) -> DataFrame:
    """Distinct id2 among rows with v2 >= min_v2; the scan reads only id2 and v2."""
    return agg.distinct_values(_h2o(spark, folder), "id2", F.col("v2") >= min_v2)


DISTINCT_ID2_SQL = """
SELECT DISTINCT id2 FROM h2o_groupby WHERE v2 >= 10
"""
