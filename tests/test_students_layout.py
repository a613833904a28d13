import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark.operators import layout
from tidemark.plans import h2o_layout as H
from tidemark.plans import students as S


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (S.student_name_struct, S.NAME_STRUCT_SQL),
    (S.export_students_csv, S.STUDENTS_FROM_CSV_SQL),
    (H.delete_then_total, H.DELETE_THEN_TOTAL_SQL),
    (H.zorder_h2o, H.ALL_H2O_SQL),
], ids=["student_name_struct", "export_students_csv", "delete_then_total", "zorder_h2o"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_soft_and_rewrite_deletes_agree(spark, sf001):
    a = H.delete_then_total(spark, sf001, soft=True).collect()
    b = H.delete_then_total(spark, sf001, soft=False).collect()
    assert a[0]["rows"] == b[0]["rows"] and a[0]["v1_sum"] == b[0]["v1_sum"]


def test_name_split_fixture(spark):
    from tidemark.functions.text import name_parts, split_student_name

    # Made-up names covering the split rule's edge cases.
    rows = [("AnnaXXBell",), ("NoMarker",), ("aXXbXXc",), ("lowxxcase",), (None,), ("",), (" AXXB ",)]
    df = spark.createDataFrame(rows, "n string")
    built = [r[0] for r in df.select(split_student_name(F.col("n"))).collect()]
    udf = [r[0] for r in df.select(F.when(F.col("n").isNull(), None).otherwise(name_parts("n"))).collect()]
    want = [("Anna", "Bell"), ("NoMarker", None), ("a", "b"), ("lowxxcase", None), None, ("", None),
            (" A", "B ")]
    assert [tuple(x) if x else None for x in built] == want
    assert [tuple(x) if x else None for x in udf] == want


def test_zorder_narrows_file_ranges(spark, sf001):
    import os

    out = H.zorder_h2o(spark, sf001, rows_per_file=700)
    path = out.inputFiles()[0].rsplit("/", 1)[0]
    ranges = layout.file_ranges(path, spark, ["id1", "id2"]).collect()
    hit1 = sum(1 for r in ranges if r.min_id1 <= "id016" <= r.max_id1)
    hit2 = sum(1 for r in ranges if r.min_id2 is not None and r.min_id2 <= "id045" <= r.max_id2)
    either = sum(1 for r in ranges if r.min_id1 <= "id016" <= r.max_id1
                 or (r.min_id2 is not None and r.min_id2 <= "id045" <= r.max_id2))
    assert len(ranges) >= 16 and hit1 <= len(ranges) / 4 and hit2 <= len(ranges) / 4
    assert either <= len(ranges) / 2


def test_layouts_give_the_same_sums_from_fewer_files(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/h2o_groupby.parquet")
    want = {q: rows.where(w).agg(F.sum("v1")).first()[0]
            for q, w in (("a", "id1 = 'id016'"), ("b", "id2 = 'id047'"), ("c", "id1 = 'id016' AND id2 = 'id047'"))}
    got = {(r.version, r["query"]): r for r in H.compare_table_layouts(spark, sf001).collect()}
    assert len(got) == 12 and all(r.v1 == want[q] for (_, q), r in got.items())
    assert got[1, "a"].files < got[0, "a"].files
    assert got[2, "a"].files_read < got[2, "a"].files / 4 < got[2, "b"].files_read
    assert all(got[3, q].files_read < got[3, q].files / 2 for q in "abc")


def test_student_stream_keeps_text_as_it_is(spark):
    from tidemark import storage
    from tidemark.sources import files
    from tidemark.streaming import loads

    # made-up names with what CSV files tend to garble
    names = ['Io"naXXVale', "Re\\nXX\\", "Two\nlinesXX\"Quoted\"", " OdaXX ", "", None, "Kim,XXLee"]
    rows = [("f.csv", i, name, "" if i % 2 else None, name) for i, name in enumerate(names)]
    root = storage.run_folder(spark, "exact_csv")
    spark.createDataFrame(rows, loads.STUDENT_FILE_SCHEMA).write.options(**files.EXACT_CSV_OPTIONS).csv(f"{root}/in")
    loads.load_students_once(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint")
    got = {r.line_no: r for r in spark.read.parquet(f"{root}/out").collect()}
    assert [(got[i].graduation_year, got[i].major) for i in range(len(names))] == [r[3:] for r in rows]
    assert [got[i].first_name for i in range(len(names))] == [n and n.split("XX")[0] for n in names]


def test_periodic_load_takes_all_landed_files_at_once(spark):
    from tidemark import storage
    from tidemark.sources import files
    from tidemark.streaming import loads

    root = storage.run_folder(spark, "periodic")
    rows = spark.range(12).selectExpr("'f' AS file_name", "int(id) AS line_no", "'AdaXXVale' AS student_name",
                                      "'2024' AS graduation_year", "'Art' AS major")  # made-up names
    rows.repartition(6).write.options(**files.EXACT_CSV_OPTIONS).csv(f"{root}/in")
    query = loads.start_periodic_student_load(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint", "1 second")
    query.processAllAvailable()
    query.stop()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [12]
    assert spark.read.parquet(f"{root}/out").count() == 12


def _many_files(spark, tmp_path, monkeypatch):
    """A table of 20 files, each read by a task of its own, and the folder that a job will write to."""
    from tidemark import storage

    rows = spark.range(4000).selectExpr(
        "format_string('id%03d', id % 50) id1", "format_string('id%03d', id % 70) id2", "'x' id3", "int(id) id4", "1 id5", "1 id6",
        "int(id % 5) v1", "int(id % 15) v2", "double(id) v3")
    rows.repartition(20).write.parquet(f"{tmp_path}/h2o_groupby.parquet")
    monkeypatch.setattr(storage, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")


def test_deletes_share_large_tables_out_over_more_files(spark, tmp_path, monkeypatch):
    from tidemark import storage

    _many_files(spark, tmp_path, monkeypatch)
    try:
        found = H.delete_then_total(spark, str(tmp_path)).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found.rows == sum(i % 15 >= 3 for i in range(4000))
    assert len(storage.list_files(spark, f"{tmp_path}/delete_then_total/data")) == 20


def test_merging_small_files_shuffles_nothing(spark, tmp_path, monkeypatch):
    def refused(self, *args):
        raise AssertionError("the rows are dealt out anew")

    with monkeypatch.context() as m:
        m.setattr(type(spark.range(1)), "hint", refused)
        spark.range(4000).selectExpr(
            "format_string('id%03d', id % 50) id1", "format_string('id%03d', id % 70) id2", "int(id % 5) v1",
        ).write.parquet(f"{tmp_path}/h2o_groupby.parquet")
        found = {(r.version, r["query"]): r for r in H.compare_table_layouts(spark, str(tmp_path)).collect()}
    assert found[1, "a"].files < found[0, "a"].files / 2
