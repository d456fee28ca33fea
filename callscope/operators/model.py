"""A model of the positive outcome, trained on earlier calls and scored on later ones.

Features are campaign, area code, hour, weekday and agent, hashed into a
fixed-size one-hot space, with a logistic regression from Spark ML; training,
evaluation and scoring all run as distributed Spark jobs. Categories seen
only in the test period get weights learnt for nothing, so they score at the
base rate of the other features. Calls from files that never record a
disposition are left out of training, since their outcome is unknown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import iso_weekday
from callscope.functions.joins import join_small

SPLIT_DATE = dt.date(2026, 2, 1)

# Bump when features or training change, so stored models are not reused.
MODEL_VERSION = "lr-hashed-v1"

# Size of the hashed feature space.
NUM_FEATURES = 1 << 18
CATEGORICAL = ("campanha", "ddd", "hora", "dia_semana", "operador")


def model_features(labelled: DataFrame) -> DataFrame:
    """Categorical features as non-empty strings; nulls become their own category."""
    def cat(c, name: str):
        return F.concat(F.lit(name + "="), F.coalesce(c.cast("string"), F.lit("?"))).alias(f"f_{name}")

    return labelled.select(
        "*",
        cat(F.col("campanha"), "campanha"),
        cat(F.col("ddd"), "ddd"),
        cat(F.col("hora_ligacao"), "hora"),
        cat(iso_weekday("data_ligacao_data"), "dia_semana"),
        cat(F.col("operador"), "operador"),
    )


def split(labelled: DataFrame, split_date=SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    d = F.col("data_ligacao_data")
    return labelled.where(d < F.lit(split_date)), labelled.where(d >= F.lit(split_date))


def build_pipeline(reg_param: float = 0.01, num_features: int = NUM_FEATURES) -> Pipeline:
    """Hashed one-hot features and a logistic regression.

    Feature hashing keeps the model's size fixed however many agents and area
    codes the data holds, and needs no pass that gathers category labels on
    the driver.
    """
    hasher = FeatureHasher(inputCols=[f"f_{c}" for c in CATEGORICAL], outputCol="features",
                           numFeatures=num_features, categoricalCols=[f"f_{c}" for c in CATEGORICAL])
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=30)
    return Pipeline(stages=[hasher, lr])


def files_with_outcomes(labelled: DataFrame) -> DataFrame:
    """Files that record a disposition for at least one call.

    A file exported without the disposition column gives every call a blank
    disposition and so y = 0: its outcomes were not recorded, not negative.
    One row per file, from a partial aggregation.
    """
    return (
        labelled.groupBy("file_id")
        .agg(F.count("subclassificacao").alias("_n"))
        .where(F.col("_n") > 0)
        .select("file_id")
    )


def train(labelled: DataFrame, split_date=SPLIT_DATE) -> PipelineModel:
    """Fit on calls before ``split_date`` with a defined label, from files that
    record outcomes."""
    train_df, _ = split(labelled, split_date)
    train_df = join_small(train_df.where(F.col("y").isNotNull()), files_with_outcomes(train_df),
                          "file_id", "left_semi", salt=F.col("line_no"))
    data = model_features(train_df).withColumn("label", F.col("y").cast("double"))
    return build_pipeline().fit(data)


def score(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add ``p_positiva``, the predicted probability of a positive outcome."""
    scored = model.transform(model_features(calls))
    return scored.withColumn("p_positiva", vector_to_array("probability").getItem(1))


def evaluate(model: PipelineModel, labelled: DataFrame, split_date=SPLIT_DATE) -> DataFrame:
    """One row: training and test sizes, test base rate and test ROC AUC."""
    train_df, test_df = split(labelled, split_date)
    scored = score(model, test_df.where(F.col("y").isNotNull())).withColumn("label", F.col("y").cast("double"))
    # numBins=0 keeps every distinct score, so the curve is exact and tied
    # scores count as half.
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positiva", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    sizes = labelled.agg(
        F.count_if(F.col("data_ligacao_data") < F.lit(split_date)).alias("n_treino"),
        F.count_if(F.col("data_ligacao_data") >= F.lit(split_date)).alias("n_teste"),
        (F.avg(F.when(F.col("data_ligacao_data") >= F.lit(split_date), F.col("y"))) * 100).alias("taxa_base_teste"),
    )
    return sizes.select("n_treino", "n_teste", "taxa_base_teste", F.lit(float(auc)).alias("auc"))
