"""How likely a provider is to accept a care gap, learned from the decisions on earlier gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import normalize_code, path_segment
from carelake.operators.gaps import BUCKETS_V2, RULES_V2, latest_feedback

_GAP = ["patient_key", "hcc_key"]
#: What the model knows of a gap. All are text with few values, so decisions can be counted per combination.
FEATURES = ["gap_type", "condition", "model_version", "codes", *(f"from_{b.lower()}" for b in BUCKETS_V2)]
FOLDS = 3
#: Strengths of regularisation to choose from. The strongest gives every gap nearly the same score.
PENALTIES = (0.003, 0.03, 0.3)


def gap_features(gaps: DataFrame, dx: DataFrame) -> DataFrame:
    """``path``, its keys and ``FEATURES`` of each gap: its type and condition, how many codes support it, and from which sources.

    The gap's status is not among them, since it tells the outcome of a review.
    """
    bucket = RULES_V2.bucket(F.col("source"))
    sources = [F.max(F.coalesce(bucket == b, F.lit(False))).alias(f"from_{b.lower()}") for b in BUCKETS_V2]
    per_code = dx.groupBy(path_segment("path", 1).alias(_GAP[0]), path_segment("path", 3).alias(_GAP[1]), normalize_code("icdCode").alias("code")).agg(*sources)
    codes = F.least(F.count("code"), F.lit(5)).alias("codes")
    support = per_code.groupBy(*_GAP).agg(codes, *[F.max(f"from_{b.lower()}").alias(f"from_{b.lower()}") for b in BUCKETS_V2])
    rows = gaps.select(
        "path", path_segment("path", 1).alias(_GAP[0]), path_segment("path", 3).alias(_GAP[1]),
        normalize_code("gapType").alias("gap_type"), normalize_code("hccCode").alias("condition"), normalize_code("hccModelVersion").alias("model_version"),
    ).join(support, _GAP, "left")
    # A blank stands for what is not known: models take neither NULL nor the empty text.
    return rows.select("path", *_GAP, *[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(" ")).alias(c) for c in FEATURES])


def decisions(features: DataFrame, feedback: DataFrame) -> DataFrame:
    """``features`` of gaps whose latest feedback holds a decision, with whether it accepts the gap."""
    category = F.col("decision_category_v1")
    decided = latest_feedback(feedback).where(category != "UNCATEGORIZED").select(*_GAP, (category == "ACCEPTED").alias("accepted"))
    return features.join(decided, _GAP)


def train_acceptance(past: DataFrame) -> PipelineModel:
    """A logistic regression on ``decisions``; cross-validation by log loss picks how closely it follows them.

    Decisions are counted per combination of features first, so the training table stays small however many
    there are. Each fold also gets one acceptance and one refusal of an unknown gap: without any decision
    to learn from, a gap scores one half.
    """
    spark = past.sparkSession
    fold = F.pmod(F.xxhash64("path"), F.lit(FOLDS)).cast("int").alias("fold")
    counts = past.groupBy(*FEATURES, F.col("accepted").cast("double").alias("accepted"), fold).agg(F.count("*").cast("double").alias("weight"))
    unknown = spark.range(0, 2 * FOLDS, numPartitions=1).select(*[F.lit(" ").alias(c) for c in FEATURES], (F.col("id") % 2).cast("double").alias("accepted"), F.expr("int(id div 2)").alias("fold"), F.lit(1.0).alias("weight"))
    rows = counts.unionByName(unknown).persist()
    try:
        encode = RFormula(formula=f"accepted ~ {' + '.join(FEATURES)}", handleInvalid="keep").fit(rows)
        regression = LogisticRegression(weightCol="weight", maxIter=25, tol=1e-4)
        grid = ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build()
        loss = MulticlassClassificationEvaluator(metricName="logLoss", weightCol="weight")
        search = CrossValidator(estimator=regression, estimatorParamMaps=grid, evaluator=loss, numFolds=FOLDS, foldCol="fold", parallelism=4)
        return PipelineModel([encode, search.fit(encode.transform(rows)).bestModel])
    finally:
        rows.unpersist()


def score_acceptance(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``path`` and ``acceptance``, the estimated probability that the gap will be accepted."""
    return model.transform(features).select("path", vector_to_array("probability")[1].alias("acceptance"))


def before(feedback: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Feedback entered before ``cutoff``; without a timestamp it counts as later."""
    return feedback.where(F.col("updateTimestamp") < F.lit(cutoff))


def unreviewed(features: DataFrame, feedback: DataFrame) -> DataFrame:
    reviewed = feedback.select(path_segment("path", 1).alias(_GAP[0]), path_segment("path", 3).alias(_GAP[1])).distinct()
    return features.join(reviewed, _GAP, "left_anti")
