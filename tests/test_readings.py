import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark import storage
from tidemark.operators import layout, rules
from tidemark.plans import readings as R
from tidemark.versioned import VersionedTable, WriteRejectedError


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (R.keep_valid_readings, R.VALID_READINGS_SQL),
    (R.hourly_partitioned_append, R.ALL_READINGS_SQL),
    (R.compact_readings, R.ALL_READINGS_SQL),
    (R.auto_compact_load, R.ALL_READINGS_SQL),
    (R.overwrite_date_partitions, R.DECEMBER_OVERWRITE_SQL),
    (R.overwrite_dynamic_partitions, R.DYNAMIC_OVERWRITE_SQL),
    (R.delete_date_partition, R.DELETE_LEAP_DAY_SQL),
    (R.ingest_reading_lines, R.READING_LINES_SQL),
    (R.daily_sensor_summary, R.DAILY_SUMMARY_SQL),
], ids=["keep_valid_readings", "hourly_partitioned_append", "compact_readings",
        "auto_compact_load", "overwrite_date_partitions", "overwrite_dynamic_partitions",
        "delete_date_partition", "ingest_reading_lines", "daily_sensor_summary"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def _table(spark, rows):
    schema = "date date, value double, batch long"
    df = spark.createDataFrame(rows, schema)
    t = VersionedTable(spark, storage.run_folder(spark, "readings-fixture"))
    t.create(df.limit(0), partition_by=["date"])
    return t, df


def test_hourly_appends_then_compaction(spark):
    d = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [(d[h % 5], float(h), h) for h in range(100)]
    t, df = _table(spark, rows)
    t.append_batches(df, "batch")
    assert t.latest_version() == 100
    before = {r[0]: r[1] for r in layout.files_per_partition(t).collect()}
    assert sum(before.values()) == 100
    report = layout.compact(t).collect()
    assert sorted((r.files_removed, r.files_added) for r in report) == [(20, 1)] * 5
    assert t.read().exceptAll(df).count() == 0 and df.exceptAll(t.read()).count() == 0
    assert t.commits()[-1]["data_change"] is False
    assert t.read(50).count() == 50


def test_auto_compaction_keeps_limit(spark):
    d = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(d[h % 2], float(h), h) for h in range(130)]
    t, df = _table(spark, rows)
    R.PARTITION_BY[:] = ["date"]
    try:
        R.auto_compact(t, df, "batch", max_files=10)
    finally:
        R.PARTITION_BY[:] = ["obs_date"]
    assert max(r[1] for r in layout.files_per_partition(t).collect()) <= 10
    assert t.read().exceptAll(df).count() == 0 and t.read().count() == 130


def test_all_compactions_of_a_load_take_one_job(spark, monkeypatch):
    monkeypatch.setattr(R, "PARTITION_BY", ["date"])
    d = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    jobs = {}
    for hours in (18, 90):
        t, df = _table(spark, [(d[h % 3], float(h), h) for h in range(hours)])
        spark.sparkContext.setJobGroup(f"load-{hours}", "")
        R.auto_compact(t, df, "batch", max_files=5)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs[hours] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load-{hours}"))
    assert jobs[90] <= jobs[18] + 3  # 15 compactions instead of 3
    merges = [e["version"] for e in t.commits() if e["operation"] == "OPTIMIZE"]
    assert len(merges) == 15
    report = spark.read.parquet(f"{t.root}/compactions").collect()
    assert sorted(r.version for r in report) == merges and {(r.files_removed, r.files_added) for r in report} == {(6, 1)}
    for version in (merges[0], merges[7] - 1, merges[7], t.latest_version()):
        appended = sum(e["batch_id"] is not None for e in t.commits() if e["version"] <= version)
        assert sorted(r.value for r in t.read(version).collect()) == [float(h) for h in range(appended)]


def test_a_stopped_load_goes_on_within_the_file_limit(spark, monkeypatch):
    monkeypatch.setattr(R, "PARTITION_BY", ["date"])
    t, df = _table(spark, [(dt.date(2024, 1, 1 + h % 2), float(h), h) for h in range(40)])
    t.append_batches(df.where("batch < 13"), "batch")  # stopped before its compaction
    R.auto_compact(t, df, "batch", max_files=5)
    assert sorted(r.value for r in t.read().collect()) == [float(h) for h in range(40)]
    after = {e["version"]: e["operation"] for e in t.commits()}
    for version in [v for v in after if v > 14 and after.get(v + 1) != "OPTIMIZE"][::5]:
        assert max(r.files for r in layout.files_per_partition(t, version).collect()) <= 5


def test_overwrite_rejects_rows_outside_filter(spark):
    d = [dt.date(2024, 1, i) for i in (1, 2, 3)]
    rows = [(x, float(i), 0) for x in d for i in range(3)]
    t, df = _table(spark, rows)
    t.append(df)
    pred = F.col("date") == F.lit(d[2])
    with pytest.raises(WriteRejectedError):
        R.overwrite_partitions(t, df.where(F.col("date") == F.lit(d[0])), pred)
    assert t.latest_version() == 1
    R.overwrite_partitions(t, df.where(pred), pred)
    assert t.read().count() == 9
    R.overwrite_partitions(t, df.where(pred).limit(1), pred)
    assert t.read().count() == 7


def test_a_line_ends_with_its_object(spark):
    good = '{"sensor": "s", "obs_ts": "2024-01-01T00:00:00", "value": 1}'
    lines = [good, good + "]", good + "] text", good + ', "x"', good + " " + good, f"[{good}]", "", good + "  "]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id for r in rules.parse_reading_lines(rows).where("reason IS NULL").collect()}
    assert got == {0, 7}
