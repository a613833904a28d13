import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tidemark.plans import digits as D
from tidemark.plans import loans as L


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (L.loan_features, L.LOAN_FEATURES_SQL),
    (L.loan_quality_scan, L.LOAN_QUALITY_SQL),
    (L.replace_missing_marker, L.REPLACE_MISSING_MARKER_SQL),
    (L.loan_state_table, L.LOAN_STATES_SQL),
], ids=["loan_features", "loan_quality_scan", "replace_missing_marker", "loan_state_table"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_category_codes_are_alphabetical(spark, request, scale):
    folder = request.getfixturevalue(scale)
    feats = L.loan_features(spark, folder)
    codes = L.encode_loan_categories(spark, folder)
    joined = feats.select("loan_id", F.col("purpose").alias("text"), F.col("bad_loan").alias("label")).join(
        codes.select("loan_id", "purpose", "bad_loan"), "loan_id")
    values = sorted({r.text for r in joined.collect() if r.text is not None})
    for r in joined.collect():
        assert r.purpose == (-1 if r.text is None else values.index(r.text))
        assert r.bad_loan == (0 if r.label == "false" else 1)


def test_split_is_repeatable_and_balanced(spark, sf001):
    a = L.split_loans(spark, sf001, seed=5)
    b = L.split_loans(spark.createDataFrame([], "x int").sparkSession, sf001, seed=5)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.8) <= 3 / n ** 0.5
    assert a.select("loan_id").distinct().count() == n


def test_composite_key_identifies_rows(spark, sf001):
    cols = L.find_composite_key(spark, sf001).first()["columns"]
    loans = spark.read.parquet(f"{sf001}/loans.parquet")
    assert loans.select(*cols).distinct().count() == loans.count()


def test_composite_key_fixture(spark):
    from tidemark.operators.dedup import find_composite_key

    # Neither name alone is unique; the pair is.
    rows = [(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "b", "y")]
    df = spark.createDataFrame(rows, "id int, firstname string, lastname string")
    assert find_composite_key(df, exclude=["id"]) == ["firstname", "lastname"]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_digit_decoding(spark, request, scale):
    folder = request.getfixturevalue(scale)
    raw = {r.id: r.features for r in spark.read.parquet(f"{folder}/digits.parquet").collect()}
    for r in D.decode_digit_tensors(spark, folder).collect():
        b = raw[r.id]
        if b is None or len(b) != 784:
            assert r.pixels is None and r.shape is None
        else:
            assert r.pixels == [float(x) for x in b] and r.shape == [28, 28]
    for r in D.digits_nested_rows(spark, folder).collect():
        b = raw[r.id]
        if r.grid is not None:
            assert r.grid[3][7] == b[28 * 3 + 7] and len(r.grid) == 28


def _digits(spark):
    images = [bytes(i % 256 for i in range(784)), bytes(783), bytes(785), b"", None, bytes([255]) * 784]
    return spark.createDataFrame([(i, float(i), b) for i, b in enumerate(images)], "id long, label float, features binary")


def _without_python(df):
    return "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_training_rows_need_no_python_workers(spark):
    from tidemark.ml import digits

    rows = digits.training_rows(_digits(spark).where("id >= 0").localCheckpoint())
    assert _without_python(rows)
    found = {r.id: r.features.toArray() for r in rows.collect()}
    assert set(found) == {0, 5} and abs(found[0][200] - 200 / 255) < 1e-6 and set(found[5]) == {1.0}


def test_tensors_need_no_python_workers(spark):
    from tidemark.ml import digits

    rows = digits.decode_tensors(_digits(spark).localCheckpoint())
    assert _without_python(rows)
    found = {r.id: r for r in rows.collect()}
    assert found[0].pixels == [float(i % 256) for i in range(784)] and found[0].shape == [28, 28]
    assert all(found[i].pixels is None and found[i].shape is None for i in (1, 2, 3, 4))


def test_grids_need_no_python_workers(spark):
    from tidemark.ml import digits

    rows = digits.nested_rows(_digits(spark).localCheckpoint())
    assert _without_python(rows)
    found = {r.id: r.grid for r in rows.collect()}
    assert found[0] == [[(28 * r + c) % 256 for c in range(28)] for r in range(28)]
    assert all(found[i] is None for i in (1, 2, 3, 4))


def test_trees_are_fitted_with_one_task_per_core(spark, monkeypatch):
    from tidemark.ml import loans as ML

    seen = []
    monkeypatch.setattr(ML.GBTClassifier, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()))
    ML.fit_gbt(spark.range(0, 1000, 1, 100))
    assert seen == [spark.sparkContext.defaultParallelism]


def test_batches_and_shards(spark, sf001):
    b = D.digit_training_batches(spark, sf001)
    n = b.count()
    assert sorted(r.ordinal for r in b.collect()) == list(range(n))
    sizes = [r["count"] for r in b.groupBy("batch").count().orderBy("batch").collect()]
    assert all(s == 32 for s in sizes[:-1])
    other = D.digit_training_batches(spark, sf001, epoch=1)
    assert b.join(other, ["id", "ordinal"]).count() < n
    index = D.export_digit_shards(spark, sf001, shard_rows=100).orderBy("shard").collect()
    assert sum(r.rows for r in index) == n and index[0].first_ordinal == 0
    taken = D.take_digits_by_ordinal(spark, sf001, [0, 5, 5, n - 1, n + 3], shard_rows=100)
    assert sorted(r.ordinal for r in taken.collect()) == [0, 5, n - 1]


def test_digit_classifier_quality(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = D.train_digit_classifier(spark, folder)
    n = scored.count()
    acc = scored.where(F.col("prediction") == F.col("label")).count() / n
    assert n >= 200 and acc >= 0.8


def test_loan_classifier_quality(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = L.train_loan_classifier(spark, folder)
    labels = L.encode_loan_categories(spark, folder).select("loan_id", F.col("bad_loan").cast("double").alias("label"))
    from tidemark.ml.loans import area_under_roc

    n = scored.count()
    assert n >= 1000
    assert area_under_roc(scored, labels) >= 0.6
    joined = scored.join(labels, "loan_id")
    acc = joined.where(F.col("prediction") == F.col("label")).count() / n
    majority = max(joined.where("label = 1").count(), joined.where("label = 0").count()) / n
    assert acc >= majority


def test_open_loans_are_scored_by_their_features_alone(spark, sf001):
    from tidemark.ml import loans as ML

    loans = spark.read.parquet(f"{sf001}/loans.parquet")
    found = {r.loan_id: r for r in L.score_open_loans(spark, sf001).collect()}
    running = loans.where(~F.col("loan_status").isin(ML.FINISHED_STATUSES)).collect()
    assert {r.loan_id: r.loan_status for r in running} == {i: r.loan_status for i, r in found.items()}
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in found.values())
    assert len({r.probability for r in found.values()}) > 10


def test_tuning_chooses_the_setting_with_the_lowest_error(spark, sf0001):
    found = L.tune_loan_classifier(spark, sf0001).collect()
    assert [r.setting_id for r in found] == list(range(1, 9))
    assert len({tuple(sorted(r.parameters.items())) for r in found}) == 8
    chosen = [r for r in found if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_error == min(r.validation_error for r in found)
    assert all(0 <= r.validation_error <= 1 for r in found)
