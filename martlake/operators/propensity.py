"""Who is likely to buy soon: a logistic model over customer features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts and amounts are spread over orders of magnitude, so the model sees their logarithms.
INPUTS = """SELECT *, ln(1 + orders) AS log_orders, ln(1 + orders_90d) AS log_recent_orders,
    ln(1 + greatest(coalesce(value, 0), 0)) AS log_value, ln(1 + recency_days) AS log_recency,
    returned_orders / orders AS returned_share FROM __THIS__"""
INPUT_COLUMNS = ["log_orders", "log_recent_orders", "log_value", "log_recency", "returned_share"]


def fit_purchases(features: DataFrame) -> PipelineModel:
    """Learn the chance of a purchase from labelled customer features.

    The model takes a table of customer features as it is, so it can be saved and
    applied to later snapshots.  Raises ValueError without any labelled row.
    """
    known = features.where("buys_next_90d is not null").withColumn("label", F.col("buys_next_90d").cast("double"))
    if known.isEmpty():
        raise ValueError("no snapshot is old enough to learn from")
    return Pipeline(stages=[
        SQLTransformer(statement=INPUTS), VectorAssembler(inputCols=INPUT_COLUMNS, outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", probabilityCol="chances", regParam=1e-4,
                           maxIter=50)]).fit(known)


def rate_purchases(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Chance that each customer buys in the 90 days from the snapshot, beside what they did where it is known."""
    return model.transform(features).select(
        "snapshot", "customer_id", vector_to_array("chances")[1].alias("probability"),
        F.col("buys_next_90d").alias("bought"))


def rating_report(rated: DataFrame) -> DataFrame:
    """One row on how well probabilities fit what customers did.

    ranking is the chance that a random buyer is rated above a random
    non-buyer; mean_probability should be near the share who bought.
    """
    known = rated.where("bought is not null").withColumn("label", F.col("bought").cast("double"))
    ranking = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(known)
    return known.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("label").alias("bought_share"),
        F.avg("probability").alias("mean_probability"), F.lit(ranking).alias("ranking"))
