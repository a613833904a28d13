"""Jobs over the consumer loan extract: features, codes, splits, models, checks."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.ml import loans as L
from tidemark.operators import definition
from tidemark.operators import merge as mg
from tidemark.operators.dedup import find_composite_key as search_key
from tidemark.operators.schema import SchemaMismatch
from tidemark.sources.tables import read_table
from tidemark.versioned import VersionedTable


def _loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loans")


def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Finished loans with a label and numeric features parsed from their text."""
    return L.prepare_features(_loans(spark, folder)).select(*L.FEATURE_COLUMNS)


LOAN_FEATURES_SQL = """
SELECT loan_id, term, home_ownership, purpose, addr_state,
  CASE WHEN verification_status = 'Source Verified' THEN 'Verified'
       ELSE verification_status END AS verification_status,
  application_type, loan_amnt,
  CAST(CASE WHEN emp_length = '< 1 year' THEN 0
            ELSE TRY_CAST(regexp_extract(emp_length, '^(\\d+)\\+? years?$', 1) AS FLOAT) END
       AS FLOAT) AS emp_length,
  annual_inc, dti, delinq_2yrs,
  TRY_CAST(trim(replace(revol_util, '%', '')) AS FLOAT) AS revol_util,
  total_acc,
  TRY_CAST(substr(issue_d, 5, 4) AS DOUBLE) - TRY_CAST(substr(earliest_cr_line, 5, 4) AS DOUBLE)
    AS credit_length_in_years,
  CASE WHEN loan_status = 'Fully Paid' THEN 'false' ELSE 'true' END AS bad_loan,
  TRY_CAST(trim(replace(int_rate, '%', '')) AS FLOAT) AS int_rate,
  round(total_pymnt - loan_amnt, 2) AS net,
  TRY_CAST(substr(issue_d, 5, 4) AS DOUBLE) AS issue_year
FROM loans WHERE loan_status IN ('Default', 'Charged Off', 'Fully Paid')
"""


def encode_loan_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared loans with the label and six categories as alphabetical integer codes."""
    return L.encode_categories(L.prepare_features(_loans(spark, folder)))


def split_loans(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A repeatable 80/20 train/validation assignment of the prepared loans."""
    return L.split(L.prepare_features(_loans(spark, folder)), seed)


def train_loan_classifier(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Fit boosted trees on the training split and score the validation split.

    The fitted model and the validation area under the ROC curve are saved
    below the session's work folder.
    """
    train, validation = L.training_frames(_loans(spark, folder), seed)
    model = L.fit_gbt(train, maxIter=50, maxDepth=3, stepSize=0.05, minInstancesPerNode=30,
                      subsamplingRate=0.8)
    out = storage.run_folder(spark, "loan_classifier")
    model.write().save(f"{out}/model")
    scored = L.score(model, validation)
    L.save_json(spark, f"{out}/metrics", {"area_under_roc": L.area_under_roc(scored, validation)})
    return scored


def score_open_loans(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """How likely each running loan is to turn bad, by a model of the finished ones.

    The model is saved with the codes of its categories and the area under the
    ROC curve on held-out loans; the running loans are scored with what was saved.
    """
    loans, out = _loans(spark, folder), storage.run_folder(spark, "open_loans")
    L.column_dictionaries(L.prepare_features(loans), ["bad_loan", *L.CATEGORICAL]).write.parquet(f"{out}/codes")
    codes = spark.read.parquet(f"{out}/codes")
    train, validation = L.training_frames(loans, seed, codes)
    L.fit_gbt(train, maxIter=50, maxDepth=3, stepSize=0.05, minInstancesPerNode=30, subsamplingRate=0.8).write().save(f"{out}/model")
    model = GBTClassificationModel.load(f"{out}/model")
    L.save_json(spark, f"{out}/metrics", {"area_under_roc": L.area_under_roc(L.score(model, validation), validation)})
    status = loans.select("loan_id", "loan_status")
    return L.score(model, L.open_frame(loans, codes)).join(status, "loan_id").select(
        "loan_id", "loan_status", "probability", "prediction")


def tune_loan_classifier(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Eight seeded boosted-tree settings; the lowest validation error is chosen and saved."""
    train, validation = L.training_frames(_loans(spark, folder), seed)
    train, validation = train.persist(), validation.persist()
    results = []
    best = None
    for i, params in enumerate(L.random_settings(8, seed), start=1):
        model = L.fit_gbt(train, **params)
        err = L.validation_error(model, validation)
        results.append((i, {k: str(v) for k, v in params.items()}, err))
        if best is None or err < best[1]:
            best = (i, err, model)
    out = storage.run_folder(spark, "loan_tuning")
    best[2].write().save(f"{out}/model")
    train.unpersist()
    validation.unpersist()
    rows = [(i, p, e, i == best[0]) for i, p, e in results]
    return spark.createDataFrame(
        rows, "setting_id int, parameters map<string,string>, validation_error double, chosen boolean"
    )


def loan_quality_scan(spark: SparkSession, folder: str, stop_on_failure: bool = False) -> DataFrame:
    """Named quality checks of the loan extract; optionally stop when one fails."""
    result = L.quality_checks(_loans(spark, folder))
    if stop_on_failure:
        failed = [r["check"] for r in result.where(~F.col("passed")).collect()]
        if failed:
            raise ValueError(f"quality checks failed: {', '.join(failed)}")
    return result


LOAN_QUALITY_SQL = """
WITH t AS (SELECT
  CAST(COUNT(*) AS DOUBLE) AS row_count,
  CAST(COUNT(*) - COUNT(DISTINCT loan_id) AS DOUBLE) AS duplicate_loan_id,
  CAST(COUNT(*) FILTER (WHERE revol_util IS NULL) AS DOUBLE) AS missing_revol_util,
  CAST(COUNT(*) FILTER (WHERE emp_length IS NULL) AS DOUBLE) AS missing_emp_length,
  CAST(COUNT(*) FILTER (WHERE NOT COALESCE(regexp_matches(int_rate, '^[0-9]+\\.[0-9]{2}%$'), FALSE))
       AS DOUBLE) AS bad_int_rate,
  CAST(COUNT(*) FILTER (WHERE loan_amnt < 0) AS DOUBLE) AS negative_amount
FROM loans)
SELECT 'row_count' AS "check", row_count AS value, row_count > 0 AS passed FROM t
UNION ALL SELECT 'duplicate_loan_id', duplicate_loan_id, duplicate_loan_id = 0 FROM t
UNION ALL SELECT 'missing_revol_util', missing_revol_util, missing_revol_util = 0 FROM t
UNION ALL SELECT 'missing_emp_length', missing_emp_length, missing_emp_length = 0 FROM t
UNION ALL SELECT 'bad_int_rate', bad_int_rate, bad_int_rate = 0 FROM t
UNION ALL SELECT 'negative_amount', negative_amount, negative_amount = 0 FROM t
"""


def replace_missing_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with every string value exactly 'n/a' replaced by null."""
    return L.replace_marker(_loans(spark, folder), "n/a")


REPLACE_MISSING_MARKER_SQL = """
SELECT loan_id, NULLIF(loan_status, 'n/a') AS loan_status, NULLIF(addr_state, 'n/a') AS addr_state,
  NULLIF(term, 'n/a') AS term, NULLIF(home_ownership, 'n/a') AS home_ownership,
  NULLIF(purpose, 'n/a') AS purpose, NULLIF(verification_status, 'n/a') AS verification_status,
  NULLIF(application_type, 'n/a') AS application_type, NULLIF(int_rate, 'n/a') AS int_rate,
  NULLIF(revol_util, 'n/a') AS revol_util, NULLIF(issue_d, 'n/a') AS issue_d,
  NULLIF(earliest_cr_line, 'n/a') AS earliest_cr_line, NULLIF(emp_length, 'n/a') AS emp_length,
  loan_amnt, total_pymnt, annual_inc, dti, delinq_2yrs, total_acc
FROM loans
"""


def find_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first set of one to three loan columns, other than loan_id, that identifies every row."""
    cols = search_key(_loans(spark, folder), exclude=["loan_id"], max_width=3)
    rows = [(cols,)] if cols else []
    return spark.createDataFrame(rows, "columns array<string>")


def loan_state_table(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per state: counted, corrected, merged into, then widened by their amounts.

    The rows of the newest issue year bring a column that the table lacks. They
    are refused until the table's own option accepts new columns.
    """
    loans = _loans(spark, folder)
    new = F.col("issue_d").endswith("-2018")
    table = VersionedTable(spark, storage.run_folder(spark, "loan_state_table"))
    table.create(loans.where(~new).groupBy("addr_state").count())
    table.overwrite(table.read().where("addr_state != 'IA'"), operation="DELETE")
    corrected = F.when(F.col("addr_state") == "WA", 2700).otherwise(F.col("count")).cast("bigint")
    table.overwrite(table.read().withColumn("count", corrected), operation="UPDATE")
    counts = spark.createDataFrame([("IA", 10), ("CA", 2500), ("OR", None)], "addr_state string, count bigint")
    table.overwrite(mg.apply(mg.merge(
        table.read(), counts, ["addr_state"], matched=[mg.update({"count": mg.s("count")})],
        not_matched=[mg.insert({c: mg.s(c) for c in counts.columns})],
    )), operation="MERGE")
    wider = loans.where(new).groupBy("addr_state").agg(F.count("*").alias("count"), F.sum("loan_amnt").alias("amount"))
    try:
        definition.append(table, wider)
        raise AssertionError("the table took a column that it must refuse")
    except SchemaMismatch:
        definition.set_properties(table, {definition.ACCEPT_NEW_COLUMNS: "true"})
    definition.append(table, wider)
    return table.read().groupBy("addr_state").agg(F.sum("count").alias("loans"), F.sum("amount").alias("amount"))


LOAN_STATES_SQL = """
WITH old AS (SELECT addr_state, count(*) AS n FROM loans WHERE issue_d NOT LIKE '%-2018' GROUP BY 1),
kept AS (SELECT addr_state, CASE WHEN addr_state = 'WA' THEN 2700 ELSE n END AS n, NULL::DOUBLE AS amount
         FROM old WHERE addr_state NOT IN ('IA', 'CA', 'OR')
         UNION ALL VALUES ('IA', 10, NULL), ('CA', 2500, NULL), ('OR', NULL, NULL)
         UNION ALL SELECT addr_state, count(*), sum(loan_amnt) FROM loans WHERE issue_d LIKE '%-2018' GROUP BY 1)
SELECT addr_state, sum(n)::BIGINT AS loans, sum(amount) AS amount FROM kept GROUP BY 1
"""
