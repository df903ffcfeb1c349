"""Credit-default data: training table, label coverage, CSV staging, centroids and the outcome merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.functions.labels import CREDIT_FEATURES
from sylva.operators import impurity as I
from sylva.operators.outcomes import current_labels
from sylva.session import new_version, output_root
from sylva.sources.tables import CREDIT_PROFILES_SCHEMA, read_table

STATUSES = ("matched", "unlabelled", "orphan_label")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_profiles")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_outcomes")


def credit_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with its 23 features and current default label (NULL when none), label last."""
    profiles = _profiles(spark, data_dir).select("account_id", *CREDIT_FEATURES)
    labels = current_labels(_outcomes(spark, data_dir))
    return profiles.join(labels, "account_id", "left").select("account_id", *CREDIT_FEATURES, "label")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and outcome rows that are matched, unlabelled (profile only) or orphaned (outcome only)."""
    profiles = _profiles(spark, data_dir).select("account_id").distinct().withColumn("has_profile", F.lit(True))
    outcomes = _outcomes(spark, data_dir).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("outcome_rows"), F.count("default_next_month").alias("labels")
    )
    both = profiles.join(outcomes, "account_id", "full")
    status = (
        F.when(F.col("has_profile").isNull(), F.lit("orphan_label"))
        .when(F.coalesce(F.col("labels"), F.lit(0)) > 0, F.lit("matched"))
        .otherwise(F.lit("unlabelled"))
    )
    counts = both.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(F.coalesce("outcome_rows", F.lit(0).cast("long"))).alias("outcome_rows")
    )
    names = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    out = names.join(F.broadcast(counts), "status", "left")
    return out.select(
        "status",
        F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"),
        F.coalesce("outcome_rows", F.lit(0).cast("long")).alias("outcome_rows"),
    )


CSV_SCHEMA = T.StructType(
    [f for f in CREDIT_PROFILES_SCHEMA.fields if f.name in ("account_id", *CREDIT_FEATURES)]
    + [T.StructField("label", T.IntegerType())]
)


def credit_csv_stage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage the training table as a CSV folder (header line, label last, NULL as empty) and read it back typed.

    Each run writes a folder of its own.
    """
    table = credit_training_table(spark, data_dir)
    path = new_version(spark, "credit_csv", output_dir)
    table.write.option("header", True).option("nullValue", "").csv(path)
    return spark.read.schema(CSV_SCHEMA).option("header", True).option("nullValue", "").csv(path)


def _labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = _profiles(spark, data_dir).select("account_id", "education")
    return profiles.join(current_labels(_outcomes(spark, data_dir)), "account_id")


def centroid_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted accounts per education code (a count, the binary-class centroid)."""
    out = I.centroids(_labelled_accounts(spark, data_dir), "education", kind="count")
    return out.select("education", "n", F.col("centroid").cast("long").alias("centroid"))


def centroid_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean default label per education code (the regression centroid, here the default rate)."""
    return I.centroids(_labelled_accounts(spark, data_dir), "education", kind="rate").select("education", "n", "centroid")


def order_by_centroid(spark: SparkSession, data_dir: str, kind: str = "rate") -> DataFrame:
    """Education codes ranked by ascending centroid (rate, count or entropy), ties by code.

    The ranking runs over one row per code, never over the accounts.
    """
    accounts = _labelled_accounts(spark, data_dir)
    cents = I.centroids(accounts, "education", kind=kind)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("centroid").asc(), F.col("education").asc())
    return cents.select("education", F.col("centroid").cast("double").alias("centroid"), F.row_number().over(w).alias("position"))


# Outcome merge ------------------------------------------------------------

OUTCOME_COLUMNS = ("account_id", "observed_at", "default_next_month", "source")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Versions of the outcome state whose write finished (a ``_SUCCESS`` marker is present)."""
    fs, root = _fs(spark, state_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def merge_outcomes(spark: SparkSession, state_dir: str, batch: DataFrame) -> str:
    """Merge one batch of outcomes into the state and return the new committed version's path.

    The state is the set of distinct non-NULL outcome rows; a merge is a
    union followed by de-duplication, so it is idempotent (a batch applied
    twice changes nothing) and order-free (batches commute). Each merge
    writes a new version folder; a stop mid-write leaves no marker, and the
    next run resumes from the last committed version.
    """
    versions = committed_versions(spark, state_dir)
    rows = batch.filter(F.col("default_next_month").isNotNull()).select(*OUTCOME_COLUMNS)
    if versions:
        rows = spark.read.parquet(os.path.join(state_dir, f"v={versions[-1]}")).select(*OUTCOME_COLUMNS).unionByName(rows)
    merged = rows.distinct()
    target = os.path.join(state_dir, f"v={(versions[-1] + 1) if versions else 0}")
    merged.write.mode("overwrite").parquet(target)
    return target


def current_outcomes(state: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per account: its current outcome, revision count and whether a profile exists.

    The current row has the latest observed_at; ties go to label 1, then to
    the alphabetically first source.
    """
    order = F.struct(
        (-F.unix_micros(F.col("observed_at").cast("timestamp"))).alias("t"),
        (-F.col("default_next_month")).alias("d"),
        F.col("source").alias("source"),
        F.col("observed_at").alias("observed_at"),
        F.col("default_next_month").alias("default_next_month"),
    )
    per = state.groupBy("account_id").agg(F.min(order).alias("c"), (F.count(F.lit(1)) - 1).alias("revisions"))
    ids = profiles.select("account_id").distinct().withColumn("has_profile", F.lit(True))
    out = per.join(ids, "account_id", "left")
    return out.select(
        "account_id",
        F.col("c.default_next_month").cast("int").alias("default_next_month"),
        F.col("c.observed_at").alias("observed_at"),
        F.col("c.source").alias("source"),
        F.col("revisions").cast("long").alias("revisions"),
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
    )


def credit_outcome_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3) -> DataFrame:
    """Merge the outcome table into the persistent current-label state in ``batches`` key-hashed batches.

    Each run starts a fresh state folder and applies every batch; because
    merges are idempotent and commute, the final table equals a single
    merge of the whole table.
    """
    outcomes = _outcomes(spark, data_dir)
    run = os.path.join(output_root(spark, output_dir), "credit_outcomes_state")
    fs, root = _fs(spark, run)
    if fs.exists(root):
        run = os.path.join(run, f"run={len(fs.listStatus(root))}")
    else:
        run = os.path.join(run, "run=0")
    path = None
    for b in range(batches):
        part = outcomes.filter(F.pmod(F.xxhash64("account_id"), F.lit(batches)) == b)
        path = merge_outcomes(spark, run, part)
    state = spark.read.parquet(path)
    return current_outcomes(state, _profiles(spark, data_dir))


# Reference SQL (DuckDB).
_CURRENT_LABEL = """
cur AS (
  SELECT account_id, arg_max(default_next_month, (observed_at, default_next_month)) AS label
  FROM credit_outcomes WHERE default_next_month IS NOT NULL GROUP BY account_id
)
"""

CREDIT_TRAINING_TABLE_SQL = f"""
WITH {_CURRENT_LABEL}
SELECT p.account_id, {", ".join("p." + f for f in CREDIT_FEATURES)}, cur.label
FROM credit_profiles p LEFT JOIN cur USING (account_id)
"""

CREDIT_CSV_STAGE_SQL = CREDIT_TRAINING_TABLE_SQL

LABEL_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT account_id FROM credit_profiles),
o AS (SELECT account_id, count(*) AS outcome_rows, count(default_next_month) AS labels FROM credit_outcomes GROUP BY account_id),
a AS (
  SELECT CASE WHEN p.account_id IS NULL THEN 'orphan_label'
              WHEN coalesce(o.labels, 0) > 0 THEN 'matched' ELSE 'unlabelled' END AS status,
         coalesce(o.outcome_rows, 0) AS outcome_rows
  FROM p FULL OUTER JOIN o USING (account_id)
),
s(status) AS (VALUES ('matched'), ('unlabelled'), ('orphan_label'))
SELECT s.status, count(a.status) AS accounts, coalesce(sum(a.outcome_rows), 0)::BIGINT AS outcome_rows
FROM s LEFT JOIN a USING (status) GROUP BY s.status
"""

CENTROID_BINARY_SQL = f"""
WITH {_CURRENT_LABEL}
SELECT education, count(*) AS n, count(*) FILTER (WHERE label = 1) AS centroid
FROM credit_profiles JOIN cur USING (account_id) GROUP BY education
"""

CENTROID_REGRESSION_SQL = f"""
WITH {_CURRENT_LABEL}
SELECT education, count(*) AS n, avg(label::DOUBLE) AS centroid
FROM credit_profiles JOIN cur USING (account_id) GROUP BY education
"""

ORDER_BY_CENTROID_SQL = f"""
WITH {_CURRENT_LABEL},
c AS (SELECT education, avg(label::DOUBLE) AS centroid FROM credit_profiles JOIN cur USING (account_id) GROUP BY education)
SELECT education, centroid, row_number() OVER (ORDER BY centroid, education)::INTEGER AS position FROM c
"""

CREDIT_OUTCOME_UPSERT_SQL = """
WITH d AS (
  SELECT DISTINCT account_id, observed_at, default_next_month, source FROM credit_outcomes
  WHERE default_next_month IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY observed_at DESC, default_next_month DESC, source) AS rn,
         count(*) OVER (PARTITION BY account_id) - 1 AS revisions
  FROM d
)
SELECT account_id, default_next_month, observed_at, source, revisions::BIGINT AS revisions,
       account_id IN (SELECT account_id FROM credit_profiles) AS has_profile
FROM r WHERE rn = 1
"""
