"""Jobs over the people dimension and its change batches.

Enrichment, duplicate handling, hash keys, the merge family (upsert, partial
update, insert-only, by-name upsert, mark-inactive, full-outer reconcile),
row rewrites and text masking.  Jobs that store their result write a
versioned dataset below the session's work folder and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.operators import dedup
from tidemark.operators import merge as mg
from tidemark.operators.changes import latest_change_per_id
from tidemark.operators.merge import s, t
from tidemark.sources.tables import CHANGE_VALUE_COLUMNS, PEOPLE_COLUMNS, read_table
from tidemark.versioned import VersionedTable

NAME_COLUMNS = ["first_name", "last_name"]
# Columns an inserted person takes from a change row; the rest start null.
INSERT_COLUMNS = ["id", *CHANGE_VALUE_COLUMNS]


def people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def people_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct people rows: repeats of an id are exact copies, so one row per id."""
    return people(spark, folder).distinct()


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people_changes")


def person_from_change(change: DataFrame) -> DataFrame:
    """A change row as a new person: values from the change, the rest null."""
    return change.select(
        *[
            F.col(c) if c in INSERT_COLUMNS else F.lit(None).alias(c)
            for c in PEOPLE_COLUMNS
        ]
    ).select(*[F.col(c).cast(t_) for c, t_ in PEOPLE_TYPES.items()])


PEOPLE_TYPES = {
    "id": "bigint", "first_name": "string", "last_name": "string", "age": "bigint",
    "country": "string", "continent": "string", "signup_ts": "timestamp",
    "last_seen": "date", "status": "string",
}


def _insert_from_source() -> dict:
    return {c: s(c) for c in INSERT_COLUMNS}


# Latest INSERT/UPDATE change per id, as SQL shared by the merge checks below.
LATEST_UPSERT_CHANGE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM people_changes WHERE op IN ('INSERT', 'UPDATE'))
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) = 1
"""


# ---------------------------------------------------------------- enrichment
def people_with_continent(spark: SparkSession, folder: str) -> DataFrame:
    """People joined to the country table on exact country text.

    The country table is a small fixed dimension, so Spark's size check
    broadcasts it and the people side is never shuffled.
    """
    countries = read_table(spark, folder, "countries").select("country", "continent")
    return (
        people(spark, folder)
        .select("id", "first_name", "last_name", "country")
        .join(countries, "country", "inner")
        .select("id", "first_name", "last_name", "country", "continent")
    )


PEOPLE_WITH_CONTINENT_SQL = """
SELECT p.id, p.first_name, p.last_name, p.country, c.continent
FROM people p JOIN countries c ON p.country = c.country
"""


# ---------------------------------------------------------------- duplicates
def kill_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose (first, last) name pair occurs in exactly one row."""
    return dedup.kill_duplicates(people(spark, folder), NAME_COLUMNS)


NAMES_SEEN_ONCE_SQL = """
SELECT p.* FROM people p JOIN (
  SELECT first_name, last_name FROM people GROUP BY first_name, last_name HAVING COUNT(*) = 1
) u ON p.first_name IS NOT DISTINCT FROM u.first_name
   AND p.last_name IS NOT DISTINCT FROM u.last_name
"""


def remove_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (first, last) name pair, the same row on every run."""
    return dedup.remove_duplicates(people(spark, folder), NAME_COLUMNS)


def remove_duplicates_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per (first, last) name pair, the row with the smallest id."""
    return dedup.remove_duplicates_by_key(people(spark, folder), NAME_COLUMNS, "id")


SMALLEST_ID_PER_NAME_SQL = """
SELECT DISTINCT * FROM people
QUALIFY id = MIN(id) OVER (PARTITION BY first_name, last_name)
"""


def md5_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row with a hash key of first name, last name and country."""
    return dedup.md5_key(people(spark, folder), ["first_name", "last_name", "country"], "name_key")


def mask_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """First names with lower-case vowels replaced by digits, character by character."""
    return people(spark, folder).select(
        "id", F.translate("first_name", "aeiou", "12345").alias("first_name")
    )


MASKED_FIRST_NAMES_SQL = """
SELECT id, translate(first_name, 'aeiou', '12345') AS first_name FROM people
"""


# -------------------------------------------------------------------- merges
def upsert_names(target: DataFrame, source: DataFrame) -> DataFrame:
    """Matched ids take names and age from the source; other ids are inserted."""
    return mg.merge(
        target, source, ["id"],
        matched=[mg.update({c: s(c) for c in ["first_name", "last_name", "age"]})],
        not_matched=[mg.insert(_insert_from_source())],
        check_unique_source=False,
    )


def people_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest INSERT/UPDATE per person into the people dimension.

    The dimension is stored as version 0 of a dataset; the merge is written as
    version 1 with its inserted and updated row counts in the log.
    """
    table = VersionedTable(spark, storage.run_folder(spark, "people_upsert"))
    table.create(people_dimension(spark, folder))
    source = latest_change_per_id(changes(spark, folder), ["INSERT", "UPDATE"])
    merged = upsert_names(table.read(), source).persist()
    counts = mg.metrics(merged)
    table.overwrite(mg.apply(merged), operation="MERGE",
                    parameters={"on": "id"}, metrics=counts)
    merged.unpersist()
    return table.read()


PEOPLE_UPSERT_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM people), s AS ({LATEST_UPSERT_CHANGE_SQL})
SELECT t.id, s.first_name, s.last_name, s.age, t.country, t.continent, t.signup_ts,
       t.last_seen, t.status FROM t JOIN s ON t.id = s.id
UNION ALL SELECT * FROM t WHERE id NOT IN (SELECT id FROM s)
UNION ALL SELECT s.id, s.first_name, s.last_name, s.age, s.country, NULL, NULL, s.last_seen, NULL
FROM s WHERE id NOT IN (SELECT id FROM t)
"""


def partial_update_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest UPDATE per person; a null in the change keeps the old value."""
    source = latest_change_per_id(changes(spark, folder), ["UPDATE"])
    merged = mg.merge(
        people_dimension(spark, folder), source, ["id"],
        matched=[mg.update({c: F.coalesce(s(c), t(c)) for c in CHANGE_VALUE_COLUMNS})],
        check_unique_source=False,
    )
    return mg.apply(merged)


PARTIAL_UPDATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM people),
s AS (SELECT * FROM (SELECT DISTINCT * FROM people_changes WHERE op = 'UPDATE')
      QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) = 1)
SELECT t.id, COALESCE(s.first_name, t.first_name) AS first_name,
       COALESCE(s.last_name, t.last_name) AS last_name, COALESCE(s.age, t.age) AS age,
       COALESCE(s.country, t.country) AS country, t.continent, t.signup_ts,
       COALESCE(s.last_seen, t.last_seen) AS last_seen, t.status
FROM t LEFT JOIN s ON t.id = s.id
"""


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Insert persons from INSERT changes whose id is not in the dimension yet."""
    source = latest_change_per_id(changes(spark, folder), ["INSERT"])
    merged = mg.merge(
        people_dimension(spark, folder), source, ["id"],
        not_matched=[mg.insert(_insert_from_source())],
    )
    return mg.apply(merged)


MERGE_INSERT_ONLY_SQL = """
WITH t AS (SELECT DISTINCT * FROM people),
s AS (SELECT * FROM (SELECT DISTINCT * FROM people_changes WHERE op = 'INSERT')
      QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) = 1)
SELECT * FROM t
UNION ALL SELECT s.id, s.first_name, s.last_name, s.age, s.country, NULL, NULL, s.last_seen, NULL
FROM s WHERE id NOT IN (SELECT id FROM t)
"""


def merge_star(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every column shared by name (any case); source nulls overwrite."""
    source = latest_change_per_id(changes(spark, folder), ["INSERT", "UPDATE"])
    return mg.apply(mg.upsert_all(people_dimension(spark, folder), source, ["id"]))


MERGE_STAR_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM people), s AS ({LATEST_UPSERT_CHANGE_SQL})
SELECT t.id, s.first_name, s.last_name, s.age, s.country, t.continent, t.signup_ts,
       s.last_seen, t.status FROM t JOIN s ON t.id = s.id
UNION ALL SELECT * FROM t WHERE id NOT IN (SELECT id FROM s)
UNION ALL SELECT s.id, s.first_name, s.last_name, s.age, s.country, NULL, NULL, s.last_seen, NULL
FROM s WHERE id NOT IN (SELECT id FROM t)
"""


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def mark_inactive_people(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 1), batch_id: int = 24
) -> DataFrame:
    """Merge one change batch: seen persons become active, long-unseen ones inactive.

    The cut-off is ``as_of`` minus 30 days, a parameter, never today's date.
    """
    source = latest_change_per_id(changes(spark, folder), ["INSERT", "UPDATE"], batch_id)
    cutoff = F.date_sub(F.lit(as_of), 30)
    seen = utc_date(s("change_ts"))
    merged = mg.merge(
        people_dimension(spark, folder), source, ["id"],
        matched=[mg.update({"status": F.lit("active"), "last_seen": seen})],
        not_matched=[mg.insert({
            "id": s("id"), "first_name": s("first_name"), "last_name": s("last_name"),
            "age": s("age"), "country": s("country"), "last_seen": seen,
            "status": F.lit("active"),
        })],
        not_matched_by_source=[
            mg.update({"status": F.lit("inactive")}, t("last_seen") < cutoff)
        ],
        check_unique_source=False,
    )
    return mg.apply(merged)


MARK_INACTIVE_SQL = """
WITH t AS (SELECT DISTINCT * FROM people),
s AS (SELECT * FROM (SELECT DISTINCT * FROM people_changes
                     WHERE op IN ('INSERT', 'UPDATE') AND batch_id = 24)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) = 1)
SELECT t.id, t.first_name, t.last_name, t.age, t.country, t.continent, t.signup_ts,
       CAST(timezone('UTC', s.change_ts) AS DATE) AS last_seen, 'active' AS status
FROM t JOIN s ON t.id = s.id
UNION ALL
SELECT t.id, t.first_name, t.last_name, t.age, t.country, t.continent, t.signup_ts, t.last_seen,
       CASE WHEN t.last_seen < DATE '2025-01-01' - INTERVAL 30 DAY THEN 'inactive'
            ELSE t.status END
FROM t WHERE id NOT IN (SELECT id FROM s)
UNION ALL
SELECT s.id, s.first_name, s.last_name, s.age, s.country, NULL, NULL,
       CAST(timezone('UTC', s.change_ts) AS DATE), 'active'
FROM s WHERE id NOT IN (SELECT id FROM t)
"""


def reconcile_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """People combined with the latest change per id; a non-null existing value wins."""
    target = people_dimension(spark, folder)
    source = latest_change_per_id(changes(spark, folder), ["INSERT", "UPDATE"])
    tt = target.alias("t")
    ss = source.select(*INSERT_COLUMNS).alias("s")
    joined = tt.join(ss, F.col("t.id") == F.col("s.id"), "full_outer")
    cols = []
    for c in PEOPLE_COLUMNS:
        if c == "id":
            cols.append(F.coalesce(F.col("t.id"), F.col("s.id")).alias("id"))
        elif c in CHANGE_VALUE_COLUMNS:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


RECONCILE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM people), s AS ({LATEST_UPSERT_CHANGE_SQL})
SELECT COALESCE(t.id, s.id) AS id, COALESCE(t.first_name, s.first_name) AS first_name,
       COALESCE(t.last_name, s.last_name) AS last_name, COALESCE(t.age, s.age) AS age,
       COALESCE(t.country, s.country) AS country, t.continent, t.signup_ts,
       COALESCE(t.last_seen, s.last_seen) AS last_seen, t.status
FROM t FULL OUTER JOIN s ON t.id = s.id
"""


# ------------------------------------------------------------------ rewrites
def delete_and_update(df: DataFrame) -> DataFrame:
    """Drop negative ages, then add 100 to ages under 18, in one projection."""
    kept = df.where(~F.coalesce(F.col("age") < 0, F.lit(False)))
    return kept.withColumn(
        "age", F.when(F.col("age") < 18, F.col("age") + 100).otherwise(F.col("age"))
    )


def delete_and_update_people(spark: SparkSession, folder: str) -> DataFrame:
    """Delete persons with a negative age and age up the under-18s, as one new version."""
    table = VersionedTable(spark, storage.run_folder(spark, "delete_and_update_people"))
    table.create(people(spark, folder))
    current = table.read()
    counts = current.agg(
        F.count_if(F.col("age") < 0).alias("deleted"),
        F.count_if((F.col("age") >= 0) & (F.col("age") < 18)).alias("updated"),
    ).first()
    table.overwrite(delete_and_update(current), operation="UPDATE",
                    parameters={"delete": "age < 0", "update": "age < 18: age + 100"},
                    metrics={"num_deleted": counts["deleted"], "num_updated": counts["updated"]})
    return table.read()


DELETE_AND_UPDATE_SQL = """
SELECT id, first_name, last_name, CASE WHEN age < 18 THEN age + 100 ELSE age END AS age,
       country, continent, signup_ts, last_seen, status
FROM people WHERE NOT COALESCE(age < 0, FALSE)
"""
