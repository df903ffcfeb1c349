"""Evaluation of stored models on their held-out predictions.

Held-out scores may be re-scored later, repeated exactly, or fail (NULL
prediction). Each (sample, model) keeps its latest row; among rows tied on
time the alphabetically first prediction wins. The pick is one
aggregation with map-side partial results, so a sample scored a million
times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.labels import canonical_label
from sylva.operators import metrics as Mt
from sylva.sources.tables import read_table

POSITIVE_CLASS = "CRANBERRY"
POSITIVE_INDEX = 1


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (sample_id, model_name): the latest scored_at, ties to the first prediction.

    A NULL prediction sorts after every label, so a failed re-score tied
    with a real one does not hide it.
    """
    order = F.struct(
        (-F.unix_micros(F.col("scored_at").cast("timestamp"))).alias("t"),
        F.col("predicted_label").isNull().alias("failed"),
        F.col("predicted_label").alias("p"),
        F.col("true_label").alias("true_label"),
        F.col("probability").alias("probability"),
        F.col("scored_at").alias("scored_at"),
    )
    best = scores.groupBy("sample_id", "model_name").agg(F.min(order).alias("b"))
    return best.select(
        "sample_id",
        "model_name",
        F.col("b.scored_at").alias("scored_at"),
        F.col("b.true_label").alias("true_label"),
        F.col("b.p").alias("predicted_label"),
        F.col("b.probability").alias("probability"),
    )


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_scores(read_table(spark, data_dir, "holdout_scores"))
    return latest.filter(F.col("predicted_label").isNotNull()).withColumn("true_label", canonical_label("true_label"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions per (model, true class, predicted class)."""
    return Mt.confusion(_kept(spark, data_dir), ["model_name"], "true_label", "predicted_label")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each class for each model."""
    cm = confusion_matrix(spark, data_dir)
    return Mt.per_class(cm, ["model_name"])


def holdout_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of each model on its held-out predictions."""
    return Mt.weighted(per_class_metrics(spark, data_dir), ["model_name"])


def roc_auc(spark: SparkSession, data_dir: str, positive: str = POSITIVE_CLASS, index: int = POSITIVE_INDEX) -> DataFrame:
    """One-against-rest ROC AUC of each model for ``positive``, scored by its class probability."""
    latest = latest_scores(read_table(spark, data_dir, "holdout_scores")).filter(F.col("probability").isNotNull())
    rows = latest.select(
        "model_name",
        F.try_element_at(F.col("probability"), F.lit(index + 1)).alias("score"),
        (canonical_label("true_label") == F.lit(positive)).alias("positive"),
    )
    models = latest.select("model_name").distinct()
    auc = Mt.roc_auc(rows, ["model_name"], "score", "positive")
    out = models.join(auc, "model_name", "left")
    return out.select(
        "model_name",
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"),
        "auc",
    )


# Reference SQL (DuckDB).
_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, model_name
                                 ORDER BY scored_at DESC, predicted_label ASC NULLS LAST) AS rn
    FROM holdout_scores
  ) WHERE rn = 1
),
kept AS (
  SELECT model_name, upper(trim(true_label, ' ' || chr(160))) AS t, predicted_label AS p
  FROM latest WHERE predicted_label IS NOT NULL
)
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_LATEST}
SELECT model_name, t AS true_label, p AS predicted_label, count(*) AS rows FROM kept GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = f"""
WITH {_LATEST},
classes AS (SELECT model_name, t AS label FROM kept UNION SELECT model_name, p FROM kept),
c AS (
  SELECT c.model_name, c.label,
    (SELECT count(*) FROM kept k WHERE k.model_name = c.model_name AND k.t = c.label) AS support,
    (SELECT count(*) FROM kept k WHERE k.model_name = c.model_name AND k.p = c.label) AS predicted,
    (SELECT count(*) FROM kept k WHERE k.model_name = c.model_name AND k.t = c.label AND k.p = c.label) AS tp
  FROM classes c
)
SELECT model_name, label, support, predicted, tp,
  CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
  CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
  2 * tp / (support + predicted) AS f1
FROM c
"""

HOLDOUT_EVALUATION_REPORT_SQL = f"""
WITH p AS ({PER_CLASS_METRICS_SQL})
SELECT model_name, sum(support)::BIGINT AS n, sum(tp) / sum(support) AS accuracy,
  sum(support * precision) / sum(support) AS weighted_precision,
  sum(support * recall) / sum(support) AS weighted_recall,
  sum(support * f1) / sum(support) AS weighted_f1
FROM p GROUP BY model_name
"""

ROC_AUC_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, model_name
                                 ORDER BY scored_at DESC, predicted_label ASC NULLS LAST) AS rn
    FROM holdout_scores
  ) WHERE rn = 1 AND probability IS NOT NULL
),
s AS (
  SELECT model_name, probability[2] AS score,
         upper(trim(true_label, ' ' || chr(160))) = 'CRANBERRY' AS pos
  FROM latest
),
m AS (SELECT model_name, count(*) FILTER (WHERE pos) AS positives, count(*) FILTER (WHERE NOT pos) AS negatives FROM s GROUP BY ALL),
w AS (
  SELECT a.model_name,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM s a JOIN s b ON a.model_name = b.model_name AND a.pos AND NOT b.pos
  GROUP BY ALL
)
SELECT m.model_name, m.positives, m.negatives,
       CASE WHEN m.positives > 0 AND m.negatives > 0 THEN w.wins / (m.positives * m.negatives) END AS auc
FROM m LEFT JOIN w USING (model_name)
"""
