"""Ingesting raw bean measurements into a clean training table and a quarantine.

The raw table is read under its declared schema (a missing or mistyped
column fails the job), re-delivered copies are dropped by sample id,
labels and camera names are normalised, and every distinct sample lands in
exactly one of two Parquet tables: the clean training table, or the
quarantine with the first reason that applies. Both are overwritten on a
re-run, so running twice never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_CLASSES, BEAN_FEATURES, canonical_label, canonical_text
from sylva.operators.prepare import distinct_samples
from sylva.session import new_version
from sylva.sources.tables import read_table

CLEAN_COLUMNS = ("sample_id", "lot_id", "captured_at", "camera", *BEAN_FEATURES, "origin_region", "size_grade", "label")


def validate(bean: DataFrame) -> DataFrame:
    """Distinct samples with ``label``, normalised ``camera`` and ``reason`` (NULL when valid)."""
    rows = distinct_samples(bean)
    label = canonical_label("class")
    any_nan = F.exists(F.array(*[F.col(f).cast("double") for f in BEAN_FEATURES]), lambda v: F.isnan(v))
    reason = (
        F.when(F.col("class").isNull(), F.lit("unlabelled"))
        .when(~label.isin(*BEAN_CLASSES), F.lit("unknown_label"))
        .when(F.col("area").isNotNull() & (F.col("area") <= 0), F.lit("bad_area"))
        .when(F.coalesce(any_nan, F.lit(False)), F.lit("nan_feature"))
    )
    return rows.select(
        *[c for c in rows.columns if c not in ("camera", "note", "class")],
        F.lower(canonical_text("camera")).alias("camera"),
        label.alias("label"),
        reason.alias("reason"),
    )


def bean_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean bean training table and its quarantine; return the clean table."""
    checked = validate(read_table(spark, data_dir, "bean_samples")).persist()
    root = new_version(spark, "bean_ingest", output_dir)
    clean_path = os.path.join(root, "clean")
    checked.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.parquet(clean_path)
    checked.filter(F.col("reason").isNotNull()).select("sample_id", "reason").write.parquet(
        os.path.join(root, "quarantine")
    )
    checked.unpersist()
    return spark.read.parquet(clean_path)


# Reference SQL (DuckDB).
BEAN_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM bean_samples),
v AS (
  SELECT *, upper(trim(class, ' ' || chr(160))) AS label FROM d
)
SELECT sample_id, lot_id, captured_at, lower(trim(camera, ' ' || chr(160))) AS camera,
       {", ".join(BEAN_FEATURES)}, origin_region, size_grade, label
FROM v
WHERE class IS NOT NULL
  AND label IN ({", ".join(repr(c) for c in BEAN_CLASSES)})
  AND (area IS NULL OR area > 0)
  AND NOT coalesce({" OR ".join(f"isnan({f}::DOUBLE)" for f in BEAN_FEATURES)}, false)
"""
