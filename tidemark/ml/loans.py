"""Loan features, category codes, a repeatable split and boosted-tree models.

Feature preparation is one projection of built-in expressions.  Category
codes come from distributed dictionaries joined back to the rows.  The split
hashes each loan id with the seed, so it is the same on any cluster size.
Models are MLlib gradient-boosted trees.
"""

from __future__ import annotations

import json
import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordinal import hash_unit, number_rows

# Loan statuses of finished loans; only 'Fully Paid' is a good outcome.
FINISHED_STATUSES = ["Default", "Charged Off", "Fully Paid"]
CATEGORICAL = ["term", "home_ownership", "purpose", "addr_state", "verification_status",
               "application_type"]
NUMERIC = ["loan_amnt", "emp_length", "annual_inc", "dti", "delinq_2yrs", "revol_util",
           "total_acc", "credit_length_in_years"]
FEATURE_COLUMNS = [
    "loan_id", "term", "home_ownership", "purpose", "addr_state", "verification_status",
    "application_type", "loan_amnt", "emp_length", "annual_inc", "dti", "delinq_2yrs",
    "revol_util", "total_acc", "credit_length_in_years", "bad_loan", "int_rate", "net",
    "issue_year",
]


def _percent(c: str) -> F.Column:
    return F.trim(F.regexp_replace(F.col(c), "%", "")).try_cast("float")


def _year(c: str) -> F.Column:
    return F.substring(F.col(c), 5, 4).try_cast("double")


def prepare_features(loans: DataFrame) -> DataFrame:
    """Finished loans with a bad-loan label and numeric features parsed from text."""
    return parse_features(loans.where(F.col("loan_status").isin(FINISHED_STATUSES)))


def parse_features(loans: DataFrame) -> DataFrame:
    """Loans with numeric features parsed from text, and the label that their status gives."""
    emp = F.col("emp_length")
    years = F.when(emp == "< 1 year", F.lit(0.0)).otherwise(
        F.regexp_extract(emp, r"^(\d+)\+? years?$", 1).try_cast("float")
    )
    issue_year = _year("issue_d")
    return loans.select(
        "loan_id", "term", "home_ownership", "purpose", "addr_state",
        F.when(F.col("verification_status") == "Source Verified", F.lit("Verified"))
        .otherwise(F.col("verification_status")).alias("verification_status"),
        "application_type", "loan_amnt",
        years.cast("float").alias("emp_length"),
        "annual_inc", "dti", "delinq_2yrs",
        _percent("revol_util").alias("revol_util"),
        "total_acc",
        (issue_year - _year("earliest_cr_line")).alias("credit_length_in_years"),
        F.when(F.col("loan_status") == "Fully Paid", F.lit("false")).otherwise(F.lit("true"))
        .alias("bad_loan"),
        _percent("int_rate").alias("int_rate"),
        F.round(F.col("total_pymnt") - F.col("loan_amnt"), 2).alias("net"),
        issue_year.alias("issue_year"),
    )


def encode_categories(features: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Label and categorical features replaced by their alphabetical codes; null is -1.

    All dictionaries come from one numbering job over the distinct
    (column, value) pairs; each column's codes start where its values start.
    With ``codes`` of other loans, a value that these lack is -1 too.
    """
    cols = ["bad_loan", *CATEGORICAL]
    codes = column_dictionaries(features, cols).persist() if codes is None else codes
    out = features
    for c in cols:
        d = codes.where(F.col("_column") == c).select(
            F.col("_value").alias(c), F.col("_code").alias(f"_code_{c}"))
        out = out.join(d, c, "left").withColumn(
            c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("int")).drop(f"_code_{c}")
    return out.select("loan_id", "bad_loan", *CATEGORICAL, *NUMERIC)


def column_dictionaries(df: DataFrame, cols: list[str]) -> DataFrame:
    """(_column, _value, _code): per column, each distinct non-null value's ascending rank from 0."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_value")) for c in cols
    ])).alias("_p")).select("_p.*").where(F.col("_value").isNotNull()).distinct()
    numbered = number_rows(pairs, [F.col("_column"), F.col("_value")], name="_ord")
    first = numbered.groupBy("_column").agg(F.min("_ord").alias("_first"))
    return numbered.join(first, "_column").select(
        "_column", "_value", (F.col("_ord") - F.col("_first")).cast("int").alias("_code"))


def split(df: DataFrame, seed: int = 7, train_share: float = 0.8, key: str = "loan_id") -> DataFrame:
    """(key, 'train' | 'validation'), repeatable for a seed on any cluster size."""
    u = hash_unit([F.lit(seed), F.col(key)])
    return df.select(
        key, F.when(u < train_share, F.lit("train")).otherwise(F.lit("validation")).alias("split")
    )


def _assembled(df: DataFrame) -> DataFrame:
    # Trees split on thresholds, so an out-of-range marker keeps "missing" separate.
    filled = df.fillna(-1e9, subset=NUMERIC)
    return VectorAssembler(inputCols=CATEGORICAL + NUMERIC, outputCol="features").transform(filled)


def open_frame(loans: DataFrame, codes: DataFrame) -> DataFrame:
    """The loans that are still running, ready for a model trained with ``codes``."""
    return _assembled(encode_categories(parse_features(loans.where(~F.col("loan_status").isin(FINISHED_STATUSES))), codes))


def training_frames(loans: DataFrame, seed: int = 7, codes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    encoded = encode_categories(prepare_features(loans), codes)
    parts = split(encoded, seed)
    data = _assembled(encoded.join(parts, "loan_id")).withColumn(
        "label", F.col("bad_loan").cast("double")
    )
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "validation")


def fit_gbt(train: DataFrame, **params):
    """Boosted trees, fitted with one task per core.

    Every level of every tree is a job over all partitions, and each task reports
    to the driver; more partitions than cores would only add reports.
    """
    train = train.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=11, maxBins=64, **params)
    return gbt.fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    """loan_id, probability of a bad loan, and 0/1 prediction at 0.5."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(
        "loan_id", p.alias("probability"),
        F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def area_under_roc(scored: DataFrame, labels: DataFrame) -> float:
    joined = scored.join(labels.select("loan_id", "label"), "loan_id")
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(joined)


def random_settings(n: int = 8, seed: int = 3) -> list[dict]:
    """``n`` boosted-tree settings drawn repeatably from a seeded generator."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        out.append({
            "stepSize": round(rng.uniform(0.05, 0.3), 3),
            "maxDepth": rng.choice([3, 4, 5, 6]),
            "subsamplingRate": round(rng.uniform(0.6, 1.0), 3),
            "maxIter": rng.choice([10, 20, 30]),
            "minInfoGain": round(rng.uniform(0.0, 0.01), 4),
            "minInstancesPerNode": rng.choice([1, 5, 10, 20]),
        })
    return out


def validation_error(model, validation: DataFrame) -> float:
    scored = model.transform(validation)
    row = scored.agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 1.0


def save_json(spark, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(path)


def quality_checks(loans: DataFrame) -> DataFrame:
    """Named checks of the loan extract as (check, value, passed), from one aggregate."""
    rate_ok = F.col("int_rate").rlike(r"^[0-9]+\.[0-9]{2}%\z")
    totals = loans.agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        (F.count(F.lit(1)) - F.count_distinct("loan_id")).cast("double").alias("duplicate_loan_id"),
        F.count_if(F.col("revol_util").isNull()).cast("double").alias("missing_revol_util"),
        F.count_if(F.col("emp_length").isNull()).cast("double").alias("missing_emp_length"),
        F.count_if(~F.coalesce(rate_ok, F.lit(False))).cast("double").alias("bad_int_rate"),
        F.count_if(F.col("loan_amnt") < 0).cast("double").alias("negative_amount"),
    )
    names = ["row_count", "duplicate_loan_id", "missing_revol_util", "missing_emp_length",
             "bad_int_rate", "negative_amount"]
    long = totals.unpivot([], names, "check", "value")
    passed = F.when(F.col("check") == "row_count", F.col("value") > 0).otherwise(F.col("value") == 0)
    return long.select("check", "value", passed.alias("passed"))


def replace_marker(df: DataFrame, marker: str = "n/a") -> DataFrame:
    """Every string value exactly equal to ``marker`` becomes null."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            cols.append(F.when(F.col(f.name) == marker, F.lit(None)).otherwise(F.col(f.name))
                        .alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
