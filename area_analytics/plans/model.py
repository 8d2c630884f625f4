"""The study's model: predict a ZIP's inspection grade from its complaint count.

The default features are the complaint count and the mean score. The label is a
threshold of the mean score, so that model is expected to look very accurate: the label
leaks through a feature. The no-leak variant uses the complaint count and the percent of
critical violations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.operators import ml
from area_analytics.plans.analysis import zip_correlations
from area_analytics.workspace import checkpointed

LEAKY_FEATURES = ["row_count", "average_score"]
NO_LEAK_FEATURES = ["row_count", "critical_percentage"]
LABEL = "zip_grade"
# Report rows: accuracy first, then Pearson r with each measure.
REPORT_METRICS = ["accuracy", "pearson_critical_percentage", "pearson_average_score", "pearson_zip_grade"]


def zip_model_features(analysis: DataFrame, features=tuple(LEAKY_FEATURES)) -> DataFrame:
    """``zip, label, features`` with features as ``array<double>``."""
    return analysis.select("zip", F.col(LABEL).cast("double").alias("label"), ml.features_array(features).alias("features"))


def zip_train_test_split(analysis: DataFrame) -> DataFrame:
    """``zip, is_train`` from the seeded hash of the ZIP."""
    return analysis.select("zip", ml.is_train("zip").alias("is_train"))


def fit_zip_classifier(analysis: DataFrame, features=tuple(LEAKY_FEATURES)):
    """Fit on the training ZIPs; returns (model, test rows as ``zip, label, features``).

    The model is None if there is no ZIP to train on.
    """
    data = ml.assemble(analysis, list(features), LABEL, keep=["zip"]).withColumn("is_train", ml.is_train("zip"))
    train = data.filter("is_train").select("label", "features").persist()
    try:
        model = None if train.isEmpty() else ml.fit_classifier(train)
    finally:
        train.unpersist()
    return model, data.filter(~F.col("is_train")).select("zip", "label", "features")


def classify(model, test: DataFrame) -> DataFrame:
    """``zip, label, prediction`` for the held-out ZIPs; without a model, predictions are null."""
    if model is None:
        return test.select("zip", "label", F.lit(None).cast("double").alias("prediction"))
    return ml.predict(model, test).select("zip", "label", F.col("prediction").cast("double").alias("prediction"))


def zip_grade_classifier(analysis: DataFrame, model_path: str | None = None, features=tuple(LEAKY_FEATURES)) -> DataFrame:
    """Fit, optionally save the model, and predict the test ZIPs."""
    model, test = fit_zip_classifier(analysis, features)
    if model_path and model is not None:
        model.write().overwrite().save(model_path)
    return classify(model, test)


def study_report(analysis: DataFrame, fitted=None) -> DataFrame:
    """The four-line result: accuracy of the classifier, then three Pearson coefficients.

    ``analysis`` should already be materialised (see :func:`materialise`), since the
    report reads it three times: correlations, training and testing. ``fitted`` is a
    ``(model, test rows)`` pair from :func:`fit_zip_classifier`, fitted here if absent.
    """
    predictions = classify(*(fitted or fit_zip_classifier(analysis)))
    acc = ml.accuracy(predictions).select(F.lit(1).alias("position"), F.lit(REPORT_METRICS[0]).alias("metric"), F.col("accuracy").alias("value"))
    positions = F.create_map(*[x for i, m in enumerate(REPORT_METRICS[1:], start=2) for x in (F.lit(m.removeprefix("pearson_")), F.lit(i))])
    corr = zip_correlations(analysis).select(
        positions[F.col("y")].alias("position"), F.concat(F.lit("pearson_"), F.col("y")).alias("metric"), F.col("r").alias("value")
    )
    return acc.unionByName(corr).select(F.col("position").cast("int"), "metric", F.col("value").cast("double"))


def materialise(analysis: DataFrame) -> DataFrame:
    """Compute the per-ZIP analysis once and cut its lineage (reliable checkpoint).

    The table has one row per ZIP, so the checkpoint is small; it keeps the report's
    three readers from re-running the cleaning of both exports, and it survives the loss
    of the executors that computed it.
    """
    return checkpointed(analysis)
