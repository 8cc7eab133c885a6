"""Evaluation of predicted column labels against hand labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["dataset_name", "column_name"]


def read_label_sets(column_labels: DataFrame) -> DataFrame:
    """One true label per (dataset_name, column_name).

    Only rows with a non-empty label list count; the first label is the one.
    The latest ``labelled_at`` wins and ties go to the smaller label.  Both
    steps are plain aggregates, so a column labelled many times stays cheap.
    """
    labelled = column_labels.where(F.size("manual_labels") > 0).select(*PAIR, "labelled_at", F.get("manual_labels", 0).alias("label"))
    latest = labelled.groupBy(*PAIR).agg(F.max("labelled_at").alias("labelled_at"))
    return (
        labelled.join(latest, PAIR + ["labelled_at"])
        .groupBy(*PAIR)
        .agg(F.min("label").alias("label"))
    )


def first_column_predictions(predictions: DataFrame) -> DataFrame:
    """Per (dataset_name, column_name), the label of the first column with that name."""
    return predictions.groupBy(*PAIR).agg(F.min_by("label", "column_index").alias("predicted"))


def label_distribution(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Columns per true label and per predicted label."""
    actual = truth.groupBy("label").agg(F.count(F.lit(1)).alias("actual_columns"))
    predicted = predictions.groupBy("label").agg(F.count(F.lit(1)).alias("predicted_columns"))
    return actual.join(predicted, "label", "full").select(
        "label",
        F.coalesce("actual_columns", F.lit(0)).cast("bigint").alias("actual_columns"),
        F.coalesce("predicted_columns", F.lit(0)).cast("bigint").alias("predicted_columns"),
    )


def columns_by_label(predictions: DataFrame) -> DataFrame:
    """Per predicted label, the sorted ``file/column`` names holding it."""
    return predictions.groupBy("label").agg(
        F.sort_array(F.collect_list(F.concat("dataset_name", F.lit("/"), "column_name"))).alias("columns")
    )


def label_precision_recall(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per label: correct, predicted and actual pairs, precision and recall."""
    pairs = truth.join(first_column_predictions(predictions), PAIR)
    sides = pairs.select(F.explode(F.array_distinct(F.array("label", "predicted"))).alias("l"), "label", "predicted")
    return sides.groupBy(F.col("l").alias("label")).agg(
        F.count_if((F.col("label") == F.col("l")) & (F.col("predicted") == F.col("l"))).cast("bigint").alias("correct"),
        F.count_if(F.col("predicted") == F.col("l")).cast("bigint").alias("predicted"),
        F.count_if(F.col("label") == F.col("l")).cast("bigint").alias("actual"),
    ).select(
        "label",
        "correct",
        "predicted",
        "actual",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("actual") > 0, F.col("correct") / F.col("actual")).alias("recall"),
    )


def label_confusion(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Columns per (true label, predicted label) pair, over pairs present on both sides."""
    pairs = truth.join(first_column_predictions(predictions), PAIR)
    return pairs.groupBy(F.col("label").alias("true_label"), F.col("predicted").alias("predicted_label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("columns")
    )
