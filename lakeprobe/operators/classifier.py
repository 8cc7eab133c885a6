"""Learn a column's semantic label from its values and name (MLlib).

Every lake column is paired with each of the 24 candidate labels (the 23
voting types and 'other').  A pair is described by features aligned to its
candidate, all computed by the distributed profiling and labelling frames:

* the share of the column's non-empty cells the candidate's detector accepts
  (for 'other': the share no detector accepts) and its gap to the best share,
* the similarity of the column's header to the candidate's name and its gap
  to the best header match,
* whether the candidate is the rule-based label or the best header match,
* the column's empty share and cell-type mix, and a per-candidate prior.

One logistic regression, trained on the pairs of hand-labelled columns only
(target: the candidate is the hand label), scores every pair; a column's label
is its best-scoring candidate and its confidence that candidate's share of the
column's scores.  Because the weights are shared across candidates, a label
never seen in training can still be predicted.  A stable hash of
(dataset_name, column_name) holds out a fifth of the labelled columns, and the
held-out agreement is reported beside that of the rule-based labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import REPORT_TYPE_ORDER
from lakeprobe.functions.similarity import partial_ratio
from lakeprobe.operators import detectors as D
from lakeprobe.operators import labelling as L
from lakeprobe.operators import profiling as P
from lakeprobe.operators.evaluation import read_label_sets
from lakeprobe.sources.lake import COLUMN_KEY, lake_catalogue, lake_values
from lakeprobe.session import materialize
from lakeprobe.sources.lexicons import Lexicons

HOLD_OUT_BUCKETS = 5
PAIR_FEATURES = ["share", "share_gap", "header", "header_gap", "is_rule", "is_header_best", "empty_share"] + [
    f"c_{i}" for i in range(len(REPORT_TYPE_ORDER))
]


def column_features(datasets: DataFrame, rows: DataFrame, lex: Lexicons) -> DataFrame:
    """One row per lake column: detector shares, cell-type shares, header scores and the rule label."""
    values = materialize(lake_values(datasets, rows))
    catalogue = lake_catalogue(datasets, rows)
    wide = L.with_label(L.type_count_columns(L.tagged_values(values, lex), catalogue)).withColumnRenamed("label", "rule_label")
    type_counts = (
        P.cell_type_counts_from(P.typed_values(values)).groupBy(*COLUMN_KEY).pivot("cell_type", list(REPORT_TYPE_ORDER)).sum("cells")
    )
    non_empty = values.groupBy(*COLUMN_KEY).agg(F.sum("n").alias("non_empty"))
    feats = wide.join(type_counts, COLUMN_KEY, "left").join(non_empty, COLUMN_KEY, "left")
    denom = F.greatest(F.coalesce("non_empty", F.lit(0)), F.lit(1))
    key = L.header_key(F.col("column_name"))
    cols = [(F.col(t) / denom).alias(f"f_{t}") for t in D.VOTING_TYPES]
    cols += [((F.coalesce("non_empty", F.lit(0)) - F.col("matched_any")) / denom).alias(f"f_{L.OTHER}")]
    cols += [(F.coalesce(F.col(t), F.lit(0)) / denom).alias(f"c_{i}") for i, t in enumerate(REPORT_TYPE_ORDER)]
    cols += [(F.lit(1.0) - F.coalesce("non_empty", F.lit(0)) / F.greatest(F.col("row_count"), F.lit(1))).alias("empty_share")]
    cols += [(F.coalesce(partial_ratio(key, F.lit(lab)), F.lit(0.0)) / 100.0).alias(f"h_{lab}") for lab in L.HEADER_LABELS]
    return feats.select(*COLUMN_KEY, "column_name", "rule_label", *cols)


def candidate_pairs(features: DataFrame) -> DataFrame:
    """One row per (column, candidate label) with candidate-aligned features."""
    labels = L.HEADER_LABELS
    cands = F.array(*[F.struct(F.lit(lab).alias("candidate"), F.col(f"f_{lab}").alias("share"), F.col(f"h_{lab}").alias("header")) for lab in labels])
    best_share = F.greatest(*[F.col(f"f_{lab}") for lab in labels])
    best_header = F.array_max(F.array(*[F.struct(F.col(f"h_{lab}").alias("s"), F.lit(lab).alias("l")) for lab in labels]))
    keep = [c for c in features.columns if c.startswith("c_")] + ["empty_share"]
    return features.select(
        *COLUMN_KEY, "column_name", "rule_label", *keep,
        best_share.alias("best_share"), best_header["s"].alias("best_header"), best_header["l"].alias("header_label"),
        F.explode(cands).alias("p"),
    ).select(
        *COLUMN_KEY, "column_name", "rule_label", *keep,
        F.col("p.candidate").alias("candidate"),
        F.col("p.share").alias("share"),
        (F.col("p.share") - F.col("best_share")).alias("share_gap"),
        F.col("p.header").alias("header"),
        (F.col("p.header") - F.col("best_header")).alias("header_gap"),
        (F.col("p.candidate") == F.col("rule_label")).cast("double").alias("is_rule"),
        (F.col("p.candidate") == F.col("header_label")).cast("double").alias("is_header_best"),
    )


def _pipeline() -> Pipeline:
    prior = StringIndexer(inputCol="candidate", outputCol="cand_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
    prior_hot = OneHotEncoder(inputCol="cand_idx", outputCol="cand_vec", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=PAIR_FEATURES + ["cand_vec"], outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="target", regParam=0.01, maxIter=200)
    return Pipeline(stages=[prior, prior_hot, assemble, model])


def labelled_columns(features: DataFrame, column_labels: DataFrame) -> DataFrame:
    """Hand-labelled lake columns (first column of a repeated name) with the hold-out mark."""
    truth = read_label_sets(column_labels)
    first = features.groupBy("dataset_name", "column_name").agg(F.min("column_index").alias("column_index"))
    return (
        features.join(first, ["dataset_name", "column_name", "column_index"])
        .join(truth, ["dataset_name", "column_name"])
        .withColumn("held_out", F.pmod(F.xxhash64("dataset_name", "column_name"), F.lit(HOLD_OUT_BUCKETS)) == 0)
    )


def train_column_classifier(features: DataFrame, column_labels: DataFrame):
    """Fit the pair model on labelled columns outside the hold-out fifth; returns (model, labelled)."""
    labelled = labelled_columns(features, column_labels)
    train = candidate_pairs(labelled.where(~F.col("held_out")).drop("label", "held_out")).join(
        labelled.select(*COLUMN_KEY, "label"), COLUMN_KEY
    ).withColumn("target", (F.col("candidate") == F.col("label")).cast("double"))
    return _pipeline().fit(train), labelled


def classify_columns(model, features: DataFrame) -> DataFrame:
    """Best-scoring candidate per column, with its share of the column's scores as confidence."""
    scored = model.transform(candidate_pairs(features)).withColumn("score", vector_to_array("probability")[1])
    return scored.groupBy(*COLUMN_KEY).agg(
        F.max_by("candidate", F.struct("score", F.col("is_rule"), F.col("candidate"))).alias("label"),
        (F.max("score") / F.sum("score")).alias("confidence"),
    )


def held_out_agreement(model, labelled: DataFrame) -> DataFrame:
    """Held-out agreement of the model and of the rule-based labels with the hand labels."""
    held = labelled.where("held_out")
    predicted = classify_columns(model, held.drop("label", "held_out")).withColumnRenamed("label", "model_label")
    joined = held.join(predicted, COLUMN_KEY)
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("held_out_columns"),
        F.avg((F.col("model_label") == F.col("label")).cast("double")).alias("model_agreement"),
        F.avg((F.col("rule_label") == F.col("label")).cast("double")).alias("rule_agreement"),
    )
