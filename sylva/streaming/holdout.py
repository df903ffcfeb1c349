"""Daily accuracy of stored models, maintained as held-out scores arrive as a stream.

Exact repeated rows count once, across the whole stream: each row's SHA-256
over all its columns is kept per batch, and a batch only counts rows whose
hash no earlier batch has. Counts per (model, day) are folded into
versioned snapshots, so a replayed batch after a restart produces the same
totals. Rows with no prediction are ignored; nothing is dropped for
lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.functions.labels import canonical_label
from sylva.session import output_root
from sylva.sources.tables import HOLDOUT_SCORES_SCHEMA, table_path
from sylva.streaming import sinks

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("correct", T.LongType()),
    ]
)


def row_hash(columns: list[str]) -> F.Column:
    """Hash of a whole row; the time is written out, because JSON would cut it to milliseconds."""
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) if c == "scored_at" else F.col(c) for c in columns])), 256)


def run(spark: SparkSession, scores_path: str, state_dir: str, files_per_trigger: int | None = None) -> str:
    """Process every available held-out score file and stop; returns ``state_dir``."""
    seen_root = os.path.join(state_dir, "seen")
    counts_root = os.path.join(state_dir, "daily_counts")
    cols = HOLDOUT_SCORES_SCHEMA.fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("predicted_label").isNotNull()).withColumn("h", row_hash(cols))
        fresh = rows.dropDuplicates(["h"])
        seen = sinks.earlier_batches(spark, seen_root, batch_id, ["h"])
        if seen is not None:
            fresh = fresh.join(seen, "h", "left_anti")
        correct = F.col("predicted_label") == canonical_label("true_label")
        sinks.write_batch(
            fresh.select("h", "model_name", F.to_date("scored_at").alias("day"), correct.alias("is_correct")), seen_root, batch_id
        )
        written = spark.read.parquet(os.path.join(seen_root, f"batch_id={batch_id}"))
        delta = written.groupBy("model_name", "day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_correct")).alias("correct")
        )
        sinks.fold_counts(spark, counts_root, batch_id, delta, ["model_name", "day"], ["rows", "correct"])

    stream = sinks.read_stream(spark, scores_path, HOLDOUT_SCORES_SCHEMA, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state_dir


def daily_accuracy(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = sinks.latest_counts(spark, os.path.join(state_dir, "daily_counts"), DAILY_SCHEMA)
    return counts.select(
        "model_name", "day", "rows", "correct", (F.col("correct") / F.col("rows").cast("double")).alias("accuracy")
    )


def stream_holdout_metrics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows, correct predictions and accuracy per model and day, over the held-out score stream."""
    source = table_path(data_dir, "holdout_scores")
    state = sinks.state_folder(spark, output_root(spark, output_dir), "holdout_stream", source)
    run(spark, source, state)
    return daily_accuracy(spark, state)


# Reference SQL (DuckDB).
STREAM_HOLDOUT_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM holdout_scores WHERE predicted_label IS NOT NULL)
SELECT model_name, scored_at::DATE AS day, count(*) AS rows,
       count(*) FILTER (WHERE predicted_label = upper(trim(true_label, ' ' || chr(160)))) AS correct,
       count(*) FILTER (WHERE predicted_label = upper(trim(true_label, ' ' || chr(160))))::DOUBLE / count(*) AS accuracy
FROM d GROUP BY ALL
"""
