"""Dormancy propensity: which active members look like dormant ones.

Features come from the member profile (never the status label) and the
member's current receipt lines before the reference date; a logistic
regression from ``pyspark.ml`` is fitted on the training members and scores
every active or dormant member.  Members whose ID ends in 0 or 1 are held out
of training so the score can be checked on them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.dedup import current_lines
from memberlens.session import checkpoint_dir

REFERENCE_DATE = _dt.date(2026, 3, 15)

NUMERIC_FEATURES = ("age", "total_points", "tenure_days", "days_since_last_purchase", "dm_consent_flag",
                    "app_usage_flag", "lines", "receipts", "sales", "days_since_last_line", "lines_last_year",
                    "sales_last_year")
CATEGORICAL_FEATURES = ("membership_rank", "gender", "enrollment_channel", "income_range")


def is_holdout(col) -> F.Column:
    """Members whose ID ends in 0 or 1 never train."""
    return F.substring(col, -1, 1).isin("0", "1")


def member_features(members: DataFrame, lines: DataFrame, as_of=REFERENCE_DATE) -> DataFrame:
    """Label and features of every active or dormant member."""
    ref = F.lit(as_of)
    history = (current_lines(lines, ["customer_id", "receipt_id", "total_amount", "transaction_date"]).filter(F.col("transaction_date") < ref)
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("receipt_id").alias("receipts"),
                    F.sum("total_amount").alias("sales"), F.max("transaction_date").alias("_last_line"),
                    F.count_if(F.col("transaction_date") >= F.date_sub(ref, 365)).alias("lines_last_year"),
                    F.sum(F.when(F.col("transaction_date") >= F.date_sub(ref, 365), F.col("total_amount")))
                    .alias("sales_last_year")))
    base = members.filter(F.col("membership_status").isin("active", "dormant")).select(
        "customer_id", (F.col("membership_status") == "dormant").cast("double").alias("label"),
        "age", "total_points", "dm_consent_flag", "app_usage_flag", *CATEGORICAL_FEATURES,
        F.datediff(ref, F.col("enrollment_date")).alias("tenure_days"),
        F.datediff(ref, F.col("last_purchase_date")).alias("days_since_last_purchase"))
    feats = base.join(history, "customer_id", "left").withColumn(
        "days_since_last_line", F.datediff(ref, F.col("_last_line"))).drop("_last_line")
    out = feats
    for c in NUMERIC_FEATURES:
        out = (out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
               .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
    for c in CATEGORICAL_FEATURES:
        out = out.withColumn(c, F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")))
    return out


def dormancy_scores(members: DataFrame, lines: DataFrame, as_of=REFERENCE_DATE) -> DataFrame:
    """``customer_id, dormant_score`` for every active or dormant member (score in [0, 1])."""
    # One row per member, read by every fitting pass and by the scoring pass: materialize it once.
    checkpoint_dir(members.sparkSession)
    data = member_features(members, lines, as_of).checkpoint(eager=True)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    inputs = list(NUMERIC_FEATURES) + [f"{c}_missing" for c in NUMERIC_FEATURES] + [
        f"{c}_vec" for c in CATEGORICAL_FEATURES]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, model])
    fitted = pipeline.fit(data.filter(~is_holdout(F.col("customer_id"))))
    scored = fitted.transform(data)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("dormant_score"))


def holdout_auc(scores: DataFrame, members: DataFrame) -> float:
    """Area under the ROC curve of the scores on held-out members."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = (scores.filter(is_holdout(F.col("customer_id")))
                .join(members.select("customer_id", (F.col("membership_status") == "dormant").cast("double")
                                     .alias("label")), "customer_id"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="dormant_score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(labelled)
