"""Loan approval model: learn approval from past applications with Spark ML.

Features are the applicant answers; a missing answer is a category of its
own (categorical answers) or an indicator plus a neutral fill (amounts).
Categorical answers are indexed and one-hot encoded, amounts are
log-scaled, and a regularised logistic regression is fitted on the
labelled applications (status ``Y`` or ``N``) outside a held-out 20%; each
optimiser step is one distributed pass over the training rows.  The
held-out split is a hash of the application id and a seed, so it is
reproducible and does not depend on partitioning.  All fitting and scoring
runs in Spark ML on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.loans import distinct_applications

CATEGORICAL = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area"]
NUMERIC = ["Income", "Loan_Amount", "Loan_Term"]
MISSING = "__missing__"


def prepare_features(apps: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Applicant answers as model inputs: categories as text (NULL a category), amounts with indicators.

    ``keep`` names extra columns passed through unchanged.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(f"{c}_cat") for c in CATEGORICAL]
    for c in NUMERIC:
        cols.append(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"{c}_log"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    label = (F.when(F.col("Application_Status") == "Y", 1.0)
              .when(F.col("Application_Status") == "N", 0.0))
    return apps.select("Application_ID", *keep, "Application_Status", *cols, label.alias("label"))


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    inputs = [f"{c}_vec" for c in CATEGORICAL] + [f"{c}_log" for c in NUMERIC] + [f"{c}_missing" for c in NUMERIC]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, learner])


def holdout_flag(seed: int, fraction: float = 0.2):
    """True for the held-out share of applications, by a hash of the id and the seed."""
    u = F.pmod(F.xxhash64(F.col("Application_ID"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return u < F.lit(fraction)


def fit_approval_model(loans: DataFrame, seed: int = 7) -> tuple[PipelineModel, DataFrame, float]:
    """Fit on labelled applications outside the held-out share.

    Returns the fitted model, the prepared applications with a ``held_out``
    flag, and the area under the ROC curve on the held-out labelled ones.
    """
    prepared = prepare_features(distinct_applications(loans)).withColumn("held_out", holdout_flag(seed))
    labelled = prepared.where(F.col("label").isNotNull())
    model = build_pipeline().fit(labelled.where(~F.col("held_out")))
    scored = model.transform(labelled.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                        metricName="areaUnderROC").evaluate(scored)
    return model, prepared, auc


def score_applications(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Approval probability and decision for every prepared application."""
    scored = model.transform(prepared)
    p = vector_to_array("probability")[1]
    return scored.select("Application_ID", p.alias("probability_y"),
                         F.when(p >= 0.5, F.lit("Y")).otherwise(F.lit("N")).alias("predicted_status"))
