import pytest

from tidemark.sources import files
from tidemark.streaming import loads


def test_students_are_loaded_exactly_as_stored(spark, tmp_path):
    texts = ["\\N", "\\", "\\\\N", "", None, " a ", 'say "x"', "two\nlines", "N\\N", "a,b"]
    rows = [("f", i, t, t, t) for i, t in enumerate(texts)]
    landed = files.escape_texts(spark.createDataFrame(rows, loads.STUDENT_FILE_SCHEMA))
    landed.write.options(**files.EXACT_CSV_OPTIONS).csv(f"{tmp_path}/landing")
    loads.load_students_once(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    found = spark.read.parquet(f"{tmp_path}/table").orderBy("line_no").collect()
    assert [(r.first_name, r.graduation_year, r.major) for r in found] == [(t, t, t) for t in texts]


def test_one_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "concat('name ', id) AS name")
    files.write_csv(rows.coalesce(1), f"{tmp_path}/csv")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100000")
    try:
        found = files.read_csv(spark, f"{tmp_path}/csv", "id bigint, name string", line_breaks=False)
        assert found.rdd.getNumPartitions() > 2
        assert found.exceptAll(rows).count() == 0 and found.count() == 20_000
    finally:
        spark.conf.set(setting, before)


def test_unannounced_line_breaks_are_an_error(spark, tmp_path):
    rows = spark.createDataFrame([(1, "one\nline more"), (2, "b")], "id bigint, name string")
    files.write_csv(rows, f"{tmp_path}/csv")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        files.csv_to_parquet(spark, f"{tmp_path}/csv", "id bigint, name string", f"{tmp_path}/parquet")
    whole = files.csv_to_parquet(spark, f"{tmp_path}/csv", "id bigint, name string", f"{tmp_path}/whole", line_breaks=True)
    assert whole.exceptAll(rows).count() == 0
