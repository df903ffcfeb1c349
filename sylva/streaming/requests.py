"""Scoring the request stream with stored models, exactly once per request.

Requests arrive as Parquet files in arrival order; a request may be
redelivered later with the same content. Each micro-batch:

1. keeps each request's earliest delivery within the batch (one
   aggregation, reduced map-side);
2. drops requests already scored by an earlier batch (an anti-join on the
   request ids of earlier batch partitions);
3. scores the rest with the model each request names (models are compiled
   to one broadcast row each; unknown models are flagged, not dropped);
4. writes its rows under its own batch id and folds its counts into the
   hourly prediction counts.

With the stream's checkpoint, a stop anywhere and a restart give the same
final tables: a replayed batch rewrites its own partition and snapshot.
No request is dropped for lateness; there is no watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.operators import models as M
from sylva.session import output_root
from sylva.sources.tables import REQUEST_FEATURES_SCHEMA, SCORE_REQUESTS_SCHEMA, read_table, table_path
from sylva.streaming import sinks

REQUEST_FEATURES = tuple(REQUEST_FEATURES_SCHEMA.fieldNames())

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("prediction", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("prediction", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("late_requests", T.LongType()),
    ]
)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Each request's earliest delivery in the batch."""
    first = batch.groupBy("request_id").agg(F.min(F.struct("received_at", "model_name", "sent_at", "features")).alias("r"))
    return first.select("request_id", "r.model_name", "r.sent_at", "r.received_at", "r.features")


def score_batch(batch: DataFrame, nodes: DataFrame) -> DataFrame:
    """Requests scored by the model they name; ``status`` is ok or unknown_model."""
    names = nodes.select("model_name").distinct()
    flagged = batch.join(F.broadcast(names.withColumn("known", F.lit(True))), "model_name", "left")
    scored = M.score(flagged, nodes, REQUEST_FEATURES, source="features", how="left")
    return scored.select(
        "request_id",
        "model_name",
        "sent_at",
        "received_at",
        F.when(F.col("known"), F.col("prediction")).alias("prediction"),
        F.when(F.col("known"), F.lit("ok")).otherwise(F.lit("unknown_model")).alias("status"),
    )


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Requests and late requests (received more than an hour after sending) per model, hour and prediction."""
    late = F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")
    return scored.groupBy("model_name", F.date_trunc("hour", F.col("sent_at")).cast("timestamp_ntz").alias("hour_start"), "prediction").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late_requests")
    )


def run(spark: SparkSession, requests_path: str, models: DataFrame, state_dir: str, files_per_trigger: int | None = None) -> str:
    """Process every available request file and stop; returns ``state_dir``.

    ``state_dir`` holds the stream checkpoint, the scored requests and the
    hourly counts; running again with the same folder resumes where the
    previous run stopped.
    """
    nodes = M.model_nodes(models).persist()
    scored_root = os.path.join(state_dir, "scored")
    counts_root = os.path.join(state_dir, "hourly_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch)
        seen = sinks.earlier_batches(spark, scored_root, batch_id, ["request_id"])
        if seen is not None:
            fresh = fresh.join(seen, "request_id", "left_anti")
        scored = score_batch(fresh, nodes)
        sinks.write_batch(scored, scored_root, batch_id)
        written = spark.read.parquet(os.path.join(scored_root, f"batch_id={batch_id}"))
        sinks.fold_counts(spark, counts_root, batch_id, hourly_counts(written), ["model_name", "hour_start", "prediction"],
                          ["requests", "late_requests"])

    stream = sinks.read_stream(spark, requests_path, SCORE_REQUESTS_SCHEMA, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    nodes.unpersist()
    return state_dir


def _processed(spark: SparkSession, data_dir: str, job: str, output_dir: str | None) -> str:
    """Run the stream to its end with state of ``job``'s own, so that jobs can run side by side."""
    source = table_path(data_dir, "score_requests")
    state = sinks.state_folder(spark, output_root(spark, output_dir), job, source)
    return run(spark, source, read_table(spark, data_dir, "tree_models"), state)


def score_request_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One scored row per distinct request, from its earliest delivery, after the stream is processed."""
    state = _processed(spark, data_dir, "request_scores", output_dir)
    return sinks.read_batches(spark, os.path.join(state, "scored"), SCORED_SCHEMA).select(
        "request_id", "model_name", "received_at", "prediction", "status"
    )


def stream_prediction_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running counts of predicted classes per model and hour of sending, late requests included."""
    state = _processed(spark, data_dir, "request_counts", output_dir)
    return sinks.latest_counts(spark, os.path.join(state, "hourly_counts"), COUNTS_SCHEMA)
