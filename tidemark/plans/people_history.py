"""The history of people: change batches as versions, time travel, change feed, branches.

People are kept as a history (``tidemark.history``) partitioned by country: the
distinct rows of the export are version 0, change batch ``b`` is version ``b``.
Each batch stores only the rows that it changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark import storage
from tidemark.history import History
from tidemark.operators.changes import CHANGE_OPS, folded, latest_per_key, split_valid_ops
from tidemark.operators.point_in_time import as_of
from tidemark.plans.people import changes, people
from tidemark.sources.tables import CHANGE_VALUE_COLUMNS, read_table
from tidemark.versioned import VersionedTable, VersionNotFoundError

PARTITION_BY = ["country"]
PROPERTIES = {"primary_key": "id", "source": "people export and its change batches"}


class DifferenceError(RuntimeError):
    """Two ways to the same rows gave different rows."""


def valid_changes(change_rows: DataFrame) -> DataFrame:
    """Per person and batch, the last change with a known operation; exact repeats count once."""
    rows = split_valid_ops(change_rows, CHANGE_OPS)[0].withColumn("_key", F.struct("id", "batch_id"))
    return latest_per_key(rows, "_key").drop("_key")


def apply_change_batches_to(table: History, start: DataFrame, change_rows: DataFrame, stop_after: int | None = None,
                            keep_old: bool = False) -> History:
    """Create the table from ``start`` if needed, then apply every batch not yet applied.

    Change rows with a null or unknown op are written once to a quarantine
    folder next to the table. A number without change rows is a batch without effect.
    """
    if not table.exists():
        table.create(start.distinct(), PARTITION_BY, PROPERTIES)
    quarantine = f"{table.root}/quarantine"
    if not storage.exists(table.spark, quarantine):
        split_valid_ops(change_rows.distinct(), CHANGE_OPS)[1].write.parquet(quarantine)
    last = change_rows.agg(F.max("batch_id")).first()[0] or 0
    last = last if stop_after is None else min(last, stop_after)
    table.apply_batches(valid_changes(change_rows), CHANGE_VALUE_COLUMNS, last, keep_old)
    return table


def build_people_versions(spark: SparkSession, folder: str, stop_after: int | None = None) -> History:
    """A new people table with change batches applied (version b = batch b)."""
    table = History(spark, storage.run_folder(spark, "people_versions"))
    return apply_change_batches_to(table, people(spark, folder), changes(spark, folder), stop_after)


def require_same_rows(one: DataFrame, two: DataFrame, report: str) -> None:
    """Store the rows that only one side has in the folder ``report``; fail if there are any."""
    sides = [a.exceptAll(b).withColumn("only_in", F.lit(name)) for a, b, name in ((one, two, "first"), (two, one, "second"))]
    sides[0].unionByName(sides[1]).write.parquet(report)
    different = one.sparkSession.read.parquet(report).count()
    if different:
        raise DifferenceError(f"{different} differing rows, see {report}")


# ---------------------------------------------------------------- queries
def apply_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    """People after change batches 1 to 24, applied in order, one version each."""
    return build_people_versions(spark, folder).read()


def people_as_of_version(spark: SparkSession, folder: str, version: int = 12) -> DataFrame:
    """People as they were after change batch ``version``; unknown versions fail."""
    return build_people_versions(spark, folder).read(version)


def merge_on_read_people(spark: SparkSession, folder: str) -> DataFrame:
    """People merged on read from the export and the appended changes.

    The same rows are worked out a second way, by following every person's
    changes from first to last, and written as a whole table; the job fails if
    the two differ.
    """
    table = build_people_versions(spark, folder)
    rewritten = f"{table.root}-rewritten"
    folded(people(spark, folder).distinct(), valid_changes(changes(spark, folder)), CHANGE_VALUE_COLUMNS).write.parquet(rewritten)
    require_same_rows(table.read(), spark.read.parquet(rewritten), f"{table.root}-differences")
    return table.read()


def people_change_feed(spark: SparkSession, folder: str, start: int = 10, end: int = 12) -> DataFrame:
    """Row changes of the people table between two versions, inclusive."""
    return build_people_versions(spark, folder).change_feed(start, end)


def replayed(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """``rows`` after taking out and putting in what ``feed`` says, version by version.

    Fails if a row to be taken out isn't there with exactly these values, or
    one to be put in already is.
    """
    values = F.struct(*rows.columns)
    taken = F.col("_change_type").isin("delete", "update_preimage")
    steps = feed.groupBy("id", "_commit_version").agg(
        F.max(F.when(taken, values)).alias("taken"), F.max(F.when(~taken, values)).alias("put")
    )
    first = rows.select("id", F.lit(0).cast("bigint").alias("_commit_version"), F.lit(None).alias("taken"), values.alias("put"))
    order = Window.partitionBy("id").orderBy("_commit_version")
    checked = first.unionByName(steps).withColumns({
        "there": F.lag("put").over(order), "next": F.lead("_commit_version").over(order),
    }).withColumn("put", F.when(F.col("taken").eqNullSafe(F.col("there")), F.col("put")).otherwise(
        F.raise_error(F.concat(F.lit("the feed doesn't fit person "), F.col("id").cast("string")))))
    return checked.where("next IS NULL AND put IS NOT NULL").select("put.*")


def people_change_feed_full(spark: SparkSession, folder: str) -> DataFrame:
    """All row changes over the change batches; replaying them must rebuild the latest state."""
    table = build_people_versions(spark, folder)
    feed = table.change_feed(1, table.latest_version())
    require_same_rows(replayed(table.read(0), feed), table.read(), f"{table.root}-differences")
    return feed


class CountryTotals:
    """Persons and ages per country, kept current from a change feed.

    Stored is what each version adds to a country's totals, negative where persons leave;
    the totals are the sums. A version writes rows for the countries that it changes,
    and writing it again replaces them by the same.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/by_version"

    def applied(self) -> set[int]:
        return {int(name.split("=")[1]) for name, _, _ in storage.list_dir(self.spark, self.path) if name.startswith("version=")}

    def add(self, rows: DataFrame, sign: Column, version: Column) -> None:
        """Count ``rows`` into (sign 1) or out of (-1) their countries."""
        aged = F.when(F.col("age").isNotNull(), sign).otherwise(0)
        rows.select("country", version.alias("version"), sign.alias("people"), aged.alias("known_ages"),
                    (sign * F.coalesce("age", F.lit(0))).alias("ages")).groupBy("version", "country").agg(
            *[F.sum(c).alias(c) for c in ("people", "known_ages", "ages")]
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.path)

    def refresh(self, table: History) -> None:
        """Bring the totals up to the latest version of ``table``."""
        if not self.applied():
            self.add(table.read(0), F.lit(1), F.lit(0))
        new = [v.version for v in table.versions() if v.version not in self.applied()]
        if new:
            feed = table.change_feed(min(new), max(new))
            sign = F.when(F.col("_change_type").isin("insert", "update_postimage"), 1).otherwise(-1)
            self.add(feed, sign, F.col("_commit_version"))

    def read(self) -> DataFrame:
        sums = self.spark.read.parquet(self.path).groupBy("country").agg(*[F.sum(c).alias(c) for c in ("people", "known_ages", "ages")])
        return sums.where("people > 0").select(
            "country", "people", "known_ages", F.when(F.col("known_ages") > 0, F.col("ages") / F.col("known_ages")).alias("mean_age")
        )


def country_totals_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and mean age per country after all batches, from version 0 and the changes since."""
    table = build_people_versions(spark, folder)
    totals = CountryTotals(spark, f"{table.root}-totals")
    totals.refresh(table)
    return totals.read()


def people_restore(spark: SparkSession, folder: str, version: int = 5) -> DataFrame:
    """Restore people to an old version as a new one and read the new current rows."""
    table = build_people_versions(spark, folder)
    table.restore(version)
    return table.read()


def people_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions newest first with the rows each change batch inserted, updated and deleted."""
    table = build_people_versions(spark, folder)
    columns = ["version", "batch_id", "num_inserted", "num_updated", "num_deleted", "committed_at"]
    rows = [tuple(v[c] for c in columns) for v in table.versions()]
    return spark.createDataFrame(
        rows, "version bigint, batch_id int, num_inserted bigint, num_updated bigint, num_deleted bigint, committed_at timestamp"
    ).withColumn("latest_version", F.lit(table.latest_version()).cast("bigint")).orderBy(F.desc("version"))


def expire_people_versions(spark: SparkSession, folder: str, first_kept: int = 20) -> DataFrame:
    """Expire the versions before ``first_kept``, then read every version again.

    One row per version: whether it can still be read, and if so its number of
    rows and the sum of their ages.
    """
    table = build_people_versions(spark, folder)
    table.expire(first_kept)
    reports = []
    for version in range(table.latest_version() + 1):
        try:
            rows, readable = table.read(version), True
        except VersionNotFoundError:
            rows, readable = spark.range(1).select(F.lit(None).cast("bigint").alias("age")), False
        reports.append(rows.agg(
            F.lit(version).cast("bigint").alias("version"), F.lit(readable).alias("readable"),
            F.when(F.lit(readable), F.count("*")).alias("num_rows"), F.sum("age").cast("bigint").alias("age_sum"),
        ))
    return reduce(DataFrame.union, reports)


def branch_people(spark: SparkSession, folder: str, version: int = 12) -> DataFrame:
    """Branch people at a version, delete inactive persons on the branch, read the branch."""
    main = build_people_versions(spark, folder)
    branch = main.branch(version, f"{main.root}-branch")
    branch.delete_where(F.col("status") == "inactive")
    return branch.read()


def trial_batches_on_branch(spark: SparkSession, folder: str, version: int = 12) -> DataFrame:
    """Persons who would differ if, after ``version``, a null in an update kept the old value.

    The later batches are applied once more on a branch, by that rule.
    """
    main = build_people_versions(spark, folder)
    branch = main.branch(version, f"{main.root}-branch")
    rest = changes(spark, folder).where(F.col("batch_id") > version).withColumn("batch_id", F.col("batch_id") - version)
    apply_change_batches_to(branch, people(spark, folder), rest, keep_old=True)
    now = main.read().select("id", F.struct("*").alias("main"))
    both = branch.read().join(now, "id")
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("main")[c]), c) for c in CHANGE_VALUE_COLUMNS]))
    return both.select("id", *CHANGE_VALUE_COLUMNS, differs.alias("differs")).where(F.size("differs") > 0)


def copy_people_table(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the current people table without its history."""
    return build_people_versions(spark, folder).copy(storage.run_folder(spark, "people_copy")).read()


def _state_sql(last_batch: int) -> str:
    return f"""
WITH base AS (SELECT DISTINCT * FROM people),
ch AS (SELECT * FROM (SELECT DISTINCT * FROM people_changes
                      WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND batch_id <= {last_batch})
       QUALIFY ROW_NUMBER() OVER (PARTITION BY id, batch_id
                                  ORDER BY change_ts DESC, change_id DESC) = 1),
st AS (SELECT ch.*, b.id IS NOT NULL AS init_present,
              LAST_VALUE(CASE WHEN op IN ('INSERT', 'DELETE') THEN op END IGNORE NULLS)
                OVER (PARTITION BY ch.id ORDER BY batch_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pd
       FROM ch LEFT JOIN base b ON ch.id = b.id),
eff AS (SELECT * FROM st
        WHERE (op = 'INSERT' AND NOT COALESCE(prev_pd = 'INSERT', init_present))
           OR (op = 'UPDATE' AND COALESCE(prev_pd = 'INSERT', init_present))),
last_pd AS (SELECT id, arg_max(op, batch_id) AS op FROM ch
            WHERE op IN ('INSERT', 'DELETE') GROUP BY id),
last_val AS (SELECT * FROM eff QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY batch_id DESC) = 1),
ins AS (SELECT DISTINCT id FROM eff WHERE op = 'INSERT'),
ids AS (SELECT id FROM base UNION SELECT id FROM ch)
SELECT i.id,
  CASE WHEN v.id IS NOT NULL THEN v.first_name ELSE b.first_name END AS first_name,
  CASE WHEN v.id IS NOT NULL THEN v.last_name ELSE b.last_name END AS last_name,
  CASE WHEN v.id IS NOT NULL THEN v.age ELSE b.age END AS age,
  CASE WHEN v.id IS NOT NULL THEN v.country ELSE b.country END AS country,
  CASE WHEN n.id IS NOT NULL THEN NULL ELSE b.continent END AS continent,
  CASE WHEN n.id IS NOT NULL THEN NULL ELSE b.signup_ts END AS signup_ts,
  CASE WHEN v.id IS NOT NULL THEN v.last_seen ELSE b.last_seen END AS last_seen,
  CASE WHEN n.id IS NOT NULL THEN NULL ELSE b.status END AS status
FROM ids i LEFT JOIN base b ON i.id = b.id LEFT JOIN last_pd p ON i.id = p.id
     LEFT JOIN last_val v ON i.id = v.id LEFT JOIN ins n ON i.id = n.id
WHERE COALESCE(p.op = 'INSERT', b.id IS NOT NULL)
"""


# The people state after change batches 1..N, written as one declarative query:
# presence follows the last INSERT or DELETE; values follow the last effective
# INSERT or UPDATE; an effective INSERT starts continent, signup_ts and status null.
PEOPLE_AFTER_ALL_BATCHES_SQL = _state_sql(24)
PEOPLE_AFTER_BATCH_12_SQL = _state_sql(12)
PEOPLE_AFTER_BATCH_5_SQL = _state_sql(5)
PEOPLE_AFTER_EXPIRY_SQL = " UNION ALL ".join(
    ["SELECT range AS version, false AS readable, NULL::BIGINT AS num_rows, NULL::BIGINT AS age_sum FROM range(20)"]
    + [f"SELECT {v}, true, count(*), sum(age)::BIGINT FROM ({_state_sql(v)})" for v in range(20, 25)]
)
COUNTRY_TOTALS_SQL = f"""
SELECT country, count(*) AS people, count(age) AS known_ages, avg(age) AS mean_age FROM ({_state_sql(24)}) GROUP BY country
"""
PEOPLE_BRANCH_SQL = f"""
SELECT * FROM ({_state_sql(12)}) WHERE status IS DISTINCT FROM 'inactive'
"""


SCD2_ATTRIBUTES = ["first_name", "last_name", "country"]


def scd2_people(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of names and country; the ignored changes are stored beside it."""
    from tidemark.operators import scd2

    initial = people(spark, folder).distinct().select("id", *SCD2_ATTRIBUTES, "signup_ts")
    rows = changes(spark, folder).where(F.col("op").isin("INSERT", "UPDATE"))
    latest = rows.groupBy("id", "change_ts").agg(
        F.max(F.struct("change_id", *SCD2_ATTRIBUTES)).alias("_r")
    ).select("id", "change_ts", *[F.col(f"_r.{a}").alias(a) for a in SCD2_ATTRIBUTES])
    versions, ignored = scd2.history(initial, latest, "id", SCD2_ATTRIBUTES, "signup_ts", "change_ts")
    root = storage.run_folder(spark, "people_scd2")
    table = VersionedTable(spark, f"{root}/history")
    table.create(versions, operation="SCD2")
    ignored.write.mode("errorifexists").parquet(f"{root}/ignored_changes")
    return table.read()


def purchases_by_past_country(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend by the country that each customer lived in on the day.

    Purchases without a person's version at that time form one row with ``known`` false.
    """
    persons = scd2_people(spark, folder).select("id", "country", "effective_time", "end_time")
    bought = read_table(spark, folder, "purchases").where("price IS NOT NULL").select(
        F.col("customer_id").alias("id"), "transaction_date", "price"
    ).distinct().withColumn("at", F.timestamp_seconds(F.unix_date("transaction_date") * 86400))
    found = as_of(bought, persons, "id", "at", "effective_time", ["country", "end_time"])
    known = F.coalesce(F.col("state").isNotNull() & (F.col("state.end_time").isNull() | (F.col("state.end_time") > F.col("at"))), F.lit(False))
    return found.select(known.alias("known"), F.when(known, F.col("state.country")).alias("country"), "price").groupBy(
        "known", "country"
    ).agg(F.count("*").alias("purchases"), F.sum("price").alias("spend"))


SCD2_SQL = """
WITH init AS (SELECT DISTINCT id, first_name, last_name, country, signup_ts AS t, 0 AS src FROM people),
ch AS (SELECT id, change_ts AS t, first_name, last_name, country FROM people_changes
       WHERE op IN ('INSERT', 'UPDATE')
       QUALIFY ROW_NUMBER() OVER (PARTITION BY id, change_ts ORDER BY change_id DESC) = 1),
seq AS (SELECT id, first_name, last_name, country, t, 0 AS src FROM init
        UNION ALL
        SELECT c.id, c.first_name, c.last_name, c.country, c.t, 1 FROM ch c
        LEFT JOIN init i ON c.id = i.id WHERE i.id IS NULL OR c.t > i.t),
marked AS (SELECT *, LAG(t) OVER w IS NULL
                     OR NOT (first_name IS NOT DISTINCT FROM LAG(first_name) OVER w
                             AND last_name IS NOT DISTINCT FROM LAG(last_name) OVER w
                             AND country IS NOT DISTINCT FROM LAG(country) OVER w) AS keep
           FROM seq WINDOW w AS (PARTITION BY id ORDER BY t, src)),
kept AS (SELECT * FROM marked WHERE keep)
SELECT id, first_name, last_name, country,
       LEAD(t) OVER (PARTITION BY id ORDER BY t) IS NULL AS is_current,
       t AS effective_time, LEAD(t) OVER (PARTITION BY id ORDER BY t) AS end_time
FROM kept
"""

PURCHASES_BY_PAST_COUNTRY_SQL = f"""
WITH v AS ({SCD2_SQL}),
p AS (SELECT DISTINCT customer_id, transaction_date, price FROM purchases WHERE price IS NOT NULL)
SELECT v.id IS NOT NULL AS known, v.country, count(*) AS purchases, sum(p.price) AS spend
FROM p LEFT JOIN v ON p.customer_id = v.id AND v.effective_time <= p.transaction_date
                  AND (v.end_time IS NULL OR v.end_time > p.transaction_date)
GROUP BY ALL
"""

# On the branch, a value is the last known one since the person was inserted last.
TRIAL_BATCHES_SQL = f"""
WITH main AS ({_state_sql(24)}), start AS ({_state_sql(12)}),
ch AS (SELECT * FROM (SELECT DISTINCT * FROM people_changes
                      WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND batch_id > 12)
       QUALIFY ROW_NUMBER() OVER (PARTITION BY id, batch_id ORDER BY change_ts DESC, change_id DESC) = 1),
ev AS (SELECT id, 12 AS batch_id, 'INSERT' AS op, first_name, last_name, age, country, last_seen FROM start
       UNION ALL SELECT id, batch_id, op, first_name, last_name, age, country, last_seen FROM ch),
st AS (SELECT *, LAST_VALUE(CASE WHEN op IN ('INSERT', 'DELETE') THEN op END IGNORE NULLS) OVER (
         PARTITION BY id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM ev),
eff AS (SELECT * FROM st WHERE op = 'INSERT' AND before IS DISTINCT FROM 'INSERT' OR op <> 'INSERT' AND before = 'INSERT'),
life AS (SELECT *, COUNT(*) FILTER (op = 'INSERT') OVER (PARTITION BY id ORDER BY batch_id) AS life FROM eff),
trial AS (SELECT id, {", ".join(f"arg_max({c}, batch_id) FILTER ({c} IS NOT NULL) AS {c}" for c in CHANGE_VALUE_COLUMNS)}
          FROM life QUALIFY_LIFE GROUP BY id, life),
both_ AS (SELECT t.*, [c FOR c IN [{", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM m.{c} THEN '{c}' END" for c in CHANGE_VALUE_COLUMNS)}]
                 IF c IS NOT NULL] AS differs FROM trial t JOIN main m ON t.id = m.id)
SELECT * FROM both_ WHERE len(differs) > 0
""".replace("QUALIFY_LIFE", "JOIN (SELECT id, max(life) AS life FROM life GROUP BY id) USING (id, life)")
