"""Train, save, apply and evaluate a binary classifier on rows with a `features` array.

The model is a logistic regression. It uses no sampling, so it does not depend on partitioning, and
the same training data always produces the same scores.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sinks.tables import save_table

logger = logging.getLogger(__name__)


def train(
    examples: DataFrame, label_col: str, num_features: int, path: str, reg_param: float
) -> None:
    """Fit a model on `num_features` features and save it to `path`, which must not exist."""
    labelled = examples.select(
        F.col(label_col).cast("double").alias("label"), "features"
    )
    # Laplace smoothing: add one all-zero example per class so a model can be fitted to any input.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), F.array_repeat(F.lit(0.0), num_features)
    )
    vectors = labelled.union(prior).withColumn("features", array_to_vector("features"))
    # With few features this solver needs about a fifth as many passes as LogisticRegression's.
    GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
        vectors
    ).save(path)


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Replace `features` with `output_col`, the positive-class probability from the saved model."""
    model = GeneralizedLinearRegressionModel.load(path).setPredictionCol(output_col)
    vectors = df.withColumn("features", array_to_vector("features"))
    return model.transform(vectors).drop("features")


def report_auc(
    scored: DataFrame, label_col: str, probability_col: str, path: str
) -> None:
    """Log the area under the ROC curve for the labelled rows, and save it as a table."""
    labelled = scored.select(
        F.col(label_col).cast("double").alias("label"), probability_col
    ).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled
    )
    logger.info("area under the ROC curve for %s: %.3f", label_col, auc)
    positives, negatives = (F.count_if(F.col("label") == label) for label in (1, 0))
    metrics = labelled.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.when((positives > 0) & (negatives > 0), auc).alias("area_under_roc"),
    )
    save_table(metrics, path)
