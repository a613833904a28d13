import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark import storage
from tidemark.plans import purchases as P
from tidemark.plans import release


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (P.drop_exact_repeats, P.DISTINCT_PURCHASES_SQL),
    (P.incremental_purchase_totals, P.PURCHASE_TOTALS_SQL),
    (P.purchases_as_of_time, P.PURCHASES_AS_OF_TIME_SQL),
    (P.purchase_write_modes, P.PURCHASE_WRITE_MODES_SQL),
    (P.customer_spend_view, P.CUSTOMER_SPEND_SQL),
    (P.restated_monthly_sales, P.MONTHLY_SALES_SQL),
], ids=["drop_exact_repeats", "incremental_purchase_totals", "purchases_as_of_time",
        "purchase_write_modes", "customer_spend_view", "restated_monthly_sales"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_totals_rerun_and_restart(spark, odd, monkeypatch):
    rows = spark.read.parquet(f"{odd}/purchases.parquet")
    root = storage.run_folder(spark, "totals-restart")
    first = P.PurchaseTotals(spark, root)
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    first.apply(rows.where(F.col("batch_id").isin(batches[:3])))
    # A stop after accepting the next batch, before adding it to the totals.
    with monkeypatch.context() as m:
        m.setattr(first, "add", lambda accepted: None)
        first.apply(rows.where(F.col("batch_id") == batches[3]))
    resumed = P.PurchaseTotals(spark, root)
    for again in (rows, rows.where(F.col("batch_id") == batches[0])):
        resumed.apply(again)
        assert_same_rows(resumed.read(), odd, P.PURCHASE_TOTALS_SQL)


def test_streamed_totals_keep_one_part_of_state_per_core(spark):
    from tidemark.streaming import loads

    root = storage.run_folder(spark, "streamed-totals")
    schema = "customer_id bigint, transaction_date date, price double"
    day = dt.date(2024, 1, 1)
    for rows in ([(1, day, 5.0), (1, day, 5.0), (2, day, None)], [(1, day, 5.0), (1, day, 6.0)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    totals, cores = P.PurchaseTotals(spark, f"{root}/totals"), spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        loads.run_purchase_totals(spark, f"{root}/landing", totals, f"{root}/checkpoint", schema)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name, is_dir, _ in storage.list_dir(spark, f"{root}/checkpoint/state/0") if is_dir and name.isdigit()]
    assert len(parts) == cores
    assert [tuple(r) for r in totals.read().collect()] == [(1, day, 11.0, 2)]


def test_commit_times_never_decrease(spark, tmp_path):
    def day(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    rows = [(1, day(1).date(), 5.0, 1, day(1)), (2, day(2).date(), 6.0, 2, day(10)), (3, day(3).date(), 7.0, 3, day(8))]
    spark.createDataFrame(rows, "customer_id long, transaction_date date, price double, batch_id int, loaded_at timestamp"
                          ).write.parquet(f"{tmp_path}/purchases.parquet")
    for asked, batches in ((9, [1]), (10, [1, 2, 3])):
        assert sorted(r.batch_id for r in P.purchases_as_of_time(spark, str(tmp_path), day(asked)).collect()) == batches


def test_spend_view_leaves_existing_tables_alone(spark, odd):
    spark.range(3).write.saveAsTable("spend_of_someone_else")
    with pytest.raises(AnalysisException):
        P.customer_spend_view(spark, odd, "spend_of_someone_else")
    assert spark.table("spend_of_someone_else").count() == 3


def test_write_mode_versions(spark, odd):
    from tidemark.versioned import VersionedTable

    rows = spark.read.parquet(f"{odd}/purchases.parquet")
    t = P.write_modes(VersionedTable(spark, storage.run_folder(spark, "modes")),
                      {b: rows.where(F.col("batch_id") == b) for b in (1, 2, 3, 4)})
    assert t.latest_version() == 2
    assert t.read(0).exceptAll(rows.where("batch_id = 1")).count() == 0
    assert t.read(1).count() == rows.where("batch_id in (1, 2)").count()


def test_as_of_time_before_first_commit_fails(spark, odd):
    from tidemark.versioned import VersionNotFoundError

    with pytest.raises(VersionNotFoundError):
        P.purchases_as_of_time(spark, odd, dt.datetime(1960, 1, 1, tzinfo=dt.timezone.utc))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_release_gate(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = release.release_gate(spark, folder)
    assert_same_rows(found.drop("samples"), folder, release.FAILING_ROWS_SQL)
    for r in found.collect():
        assert len(r.samples) == min(5, r.value)
        if r["check"] == "age_range":
            assert all(not 0 <= int(row["age"]) <= 120 for row in r.samples)
