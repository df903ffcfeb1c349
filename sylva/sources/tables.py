"""Readers for the project's tables, with declared schemas.

Every job reads through ``read_table`` so that a missing or mistyped column
fails at the start of the job instead of producing wrong results later.
Column pruning and filter pushdown are left to Catalyst: callers select
what they need and the Parquet scan reads only those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sylva.functions.labels import BEAN_FEATURES, CREDIT_FEATURES

_LONG_BEAN = {"area", "convex_area"}


def _bean_feature_fields(nullable: bool = True) -> list[T.StructField]:
    return [
        T.StructField(f, T.LongType() if f in _LONG_BEAN else T.DoubleType(), nullable) for f in BEAN_FEATURES
    ]


BEAN_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lot_id", T.LongType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("camera", T.StringType()),
        *_bean_feature_fields(),
        T.StructField("origin_region", T.StringType()),
        T.StructField("size_grade", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("class", T.StringType()),
    ]
)

CREDIT_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("opened_at", T.TimestampNTZType()),
        *[
            T.StructField(f, T.LongType() if f.startswith(("limit", "bill", "pay_amt")) else T.IntegerType())
            for f in CREDIT_FEATURES
        ],
    ]
)

CREDIT_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("default_next_month", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

REQUEST_FEATURES_SCHEMA = T.StructType(
    [
        *_bean_feature_fields(),
        T.StructField("origin_region", T.StringType()),
        T.StructField("size_grade", T.StringType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("features", REQUEST_FEATURES_SCHEMA),
    ]
)

HOLDOUT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("true_label", T.StringType()),
        T.StructField("predicted_label", T.StringType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
    ]
)

TREE_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("n", T.LongType()),
        T.StructField("class_counts", T.ArrayType(T.LongType())),
        T.StructField("impurity", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("prediction", T.StringType()),
    ]
)

FEATURE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value_order", T.ArrayType(T.StringType())),
        T.StructField("num_bins", T.IntegerType()),
    ]
)

SCHEMAS = {
    "bean_samples": BEAN_SAMPLES_SCHEMA,
    "credit_profiles": CREDIT_PROFILES_SCHEMA,
    "credit_outcomes": CREDIT_OUTCOMES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "tree_models": TREE_MODELS_SCHEMA,
    "feature_catalog": FEATURE_CATALOG_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(actual, T.StructType):
        found = {f.name: f.dataType for f in actual.fields}
        return all(f.name in found and _same_type(found[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _same_type(actual.elementType, declared.elementType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    return actual == declared


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if not _same_type(found[field.name], field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; project tables are checked against their schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = SCHEMAS.get(name)
    if declared is not None:
        check_schema(df, declared, name)
    return df
