"""Model steps on per-area tables, with Spark MLlib.

The train/test split hashes the key with a seed instead of drawing random numbers, so the
assignment is the same under any partitioning, retry or row order. Fitting sums gradients
on the executors; only the coefficients live on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash-split: keys whose MD5 digest of "<seed>:<key>" starts below this go to training
# (0xb333 / 0x10000 is about 0.70).
TRAIN_BELOW = "b333"
SPLIT_SEED = 42
# Classifier settings of the study: elastic-net multinomial logistic regression.
CLASSIFIER_PARAMS = {"maxIter": 10, "regParam": 0.01, "elasticNetParam": 0.5, "family": "multinomial"}


def features_array(cols: Sequence[str]) -> Column:
    """Features as ``array<double>``, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """``label: double`` and ``features: vector`` (plus ``keep`` columns) for MLlib."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    cast = df.select(*keep, F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in features])
    return assembler.transform(cast).select(*keep, "label", "features")


def is_train(key, seed: int = SPLIT_SEED, below: str = TRAIN_BELOW) -> Column:
    """Deterministic split flag from the MD5 of ``"<seed>:<key>"``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.substring(digest, 1, len(below)) < F.lit(below)


def train_test_split(df: DataFrame, key: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    flag = is_train(key, seed)
    return df.filter(flag), df.filter(~flag)


def fit_classifier(train: DataFrame, **params) -> LogisticRegressionModel:
    """Fit the study's multinomial logistic regression (overridable settings)."""
    return LogisticRegression(**{**CLASSIFIER_PARAMS, **params}).fit(train)


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    return model.transform(df)


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label (null when there are none)."""
    return predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def feature_values(df: DataFrame, col: str = "features") -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col))
