"""Binning jobs over the bean table: equal-frequency bins, ordered codes, category codes and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_FEATURES
from sylva.operators import binning as B
from sylva.operators import splits as S
from sylva.operators.prepare import labelled
from sylva.sources.tables import read_table

BIN_FEATURE = "perimeter"
NUM_BINS = 10


def _bean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bean_samples")


def _catalog(spark: SparkSession, data_dir: str, dataset: str = "bean") -> DataFrame:
    cat = read_table(spark, data_dir, "feature_catalog").dropDuplicates(["dataset", "feature"])
    return cat.filter(F.col("dataset") == dataset)


def equal_frequency_bins(spark: SparkSession, data_dir: str, feature: str = BIN_FEATURE, num_bins: int = NUM_BINS) -> DataFrame:
    """Exact equal-frequency bins of one feature; equal values share a bin, NaN ranks last, NULL stays NULL."""
    bean = _bean(spark, data_dir)
    edges = B.fit_equal_frequency(bean.select(feature), [feature], num_bins)[feature]
    return bean.select("sample_id", feature, B.apply_edges(feature, edges).alias(f"{feature}_bin"))


def equal_frequency_bins_literal(spark: SparkSession, data_dir: str, feature: str = BIN_FEATURE, num_bins: int = NUM_BINS) -> DataFrame:
    """The percent-rank formula as first written: NULLs rank first, a unique maximum gets bin ``num_bins``."""
    bean = _bean(spark, data_dir)
    edges = B.fit_equal_frequency(bean.select(feature), [feature], num_bins, literal=True)[feature]
    return bean.select("sample_id", feature, B.apply_edges(feature, edges, null_bin=0).alias("bin"))


def _value_order(spark: SparkSession, data_dir: str, feature: str, dataset: str = "bean") -> list[str]:
    row = _catalog(spark, data_dir, dataset).filter(F.col("feature") == feature).select("value_order").first()
    if row is None or row["value_order"] is None:
        raise ValueError(f"no declared order for {feature}")
    return list(row["value_order"])


def ordered_discrete_bins(spark: SparkSession, data_dir: str, feature: str = "size_grade") -> DataFrame:
    """Codes of an ordered category in the catalog's order (XS < S < ... ), not alphabetical order."""
    order = _value_order(spark, data_dir, feature)
    return _bean(spark, data_dir).select("sample_id", feature, B.ordered_codes(feature, order).alias(f"{feature}_bin"))


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's binning applied to every bean feature at once.

    All continuous features are fitted in one pass of value counts; the
    ordered feature uses its declared order and the unordered feature its
    sorted dictionary. Every input row is kept, with its columns unchanged.
    """
    bean = _bean(spark, data_dir)
    cat = _catalog(spark, data_dir).collect()
    continuous = sorted((r for r in cat if r["kind"] == "continuous"), key=lambda r: r["position"])
    cont_names = [r["feature"] for r in continuous]
    edges = B.fit_equal_frequency(bean.select(*cont_names), cont_names, [r["num_bins"] or NUM_BINS for r in continuous])
    ordered = [r for r in cat if r["kind"] == "ordered"]
    unordered = [r for r in cat if r["kind"] == "unordered"]
    cols = [B.apply_edges(f, edges[f]).alias(f"{f}_bin") for f in cont_names]
    cols += [B.ordered_codes(r["feature"], list(r["value_order"] or [])).alias(f"{r['feature']}_bin") for r in ordered]
    cols += [B.category_codes(bean, r["feature"]).alias(f"{r['feature']}_code") for r in unordered]
    return bean.select("sample_id", *cols)


def approx_quantile_bins(spark: SparkSession, data_dir: str, num_bins: int = NUM_BINS) -> DataFrame:
    """Approximate equal-frequency edges of every bean feature, one pass, rank error at most 0.1% of n."""
    return B.approx_edges(_bean(spark, data_dir), list(BEAN_FEATURES), num_bins, accuracy=10_000)


def approx_candidate_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of each feature within each lot (HyperLogLog++), to size the split search."""
    bean = _bean(spark, data_dir).select("lot_id", *BEAN_FEATURES, "class").filter(F.col("class").isNotNull())
    long_rows = S.unpivot_features(bean, ["lot_id"], BEAN_FEATURES)
    counts = long_rows.groupBy("lot_id", "fpos").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return S.feature_names(counts, BEAN_FEATURES).select("lot_id", "feature", "approx_distinct")


def approx_best_split(spark: SparkSession, data_dir: str, num_bins: int = 32, min_info_gain: float = 0.01) -> DataFrame:
    """Root split search over approximate quantile candidates, in two passes over the table.

    The first pass sketches each feature's quantiles; the second counts
    classes per (feature, bin between candidates). Cumulative counts over
    at most ``num_bins`` bins per feature then score every candidate, so
    no per-value histogram or window over the rows is needed.
    """
    bean = _bean(spark, data_dir).select(*BEAN_FEATURES, "class")
    rows = labelled(bean).drop("class")
    edges = B.approx_edges(rows, list(BEAN_FEATURES), num_bins, accuracy=10_000).collect()
    cands: dict[int, list[float]] = {i: [] for i in range(len(BEAN_FEATURES))}
    for r in edges:
        cands[BEAN_FEATURES.index(r["feature"])].append(float(r["edge"]))
    cands = {i: sorted(set(v)) for i, v in cands.items()}
    classes, _ = S.search_metadata(rows, "label", BEAN_FEATURES, 1)
    k = len(classes)
    from sylva.operators.prepare import indexed

    rows = indexed(rows, classes)
    long_rows = S.unpivot_features(rows, [], BEAN_FEATURES, carry=["label_idx"], keep_missing=True)
    # Bin b holds values in (cand[b-1], cand[b]]: the number of candidates strictly below the value.
    binned = long_rows.withColumn(
        "value", F.when(F.col("value").isNotNull(), S.bucket_of({i: [c for c in v] for i, v in cands.items()}))
    )
    hist = binned.groupBy("fpos", "value").agg(*S.class_sums("label_idx", k))
    running = S.running_counts(hist, [], k, None)
    # Bin b's running counts are the rows with value <= cand[b]; the last bin has no candidate.
    thresholds = F.element_at(
        F.array(*[F.array(*[F.lit(c) for c in cands[i]]) if cands[i] else F.array().cast("array<double>") for i in range(len(BEAN_FEATURES))]),
        F.col("fpos") + 1,
    )
    with_threshold = running.withColumn("bin", F.col("value").cast("int")).withColumn(
        "value", F.try_element_at(thresholds, F.col("bin") + 1)
    ).filter(F.col("value").isNotNull())
    scored = S.score_candidates(with_threshold, [], k)
    best = S.best_per_node(scored, [], min_info_gain, payload=["left_rows", "right_rows", "parent_impurity", "gain"])
    n_cand = F.size(thresholds)
    best = S.feature_names(best.withColumn("candidates", n_cand.cast("long")), BEAN_FEATURES)
    return best.select("feature", "threshold", "left_rows", "right_rows", F.col("parent_impurity").alias("parent_gini"), "gain", "candidates")


# Reference SQL (DuckDB).
EQUAL_FREQUENCY_BINS_SQL = """
WITH v AS (SELECT perimeter AS value, count(*) AS c FROM bean_samples WHERE perimeter IS NOT NULL GROUP BY 1),
r AS (
  SELECT value, sum(c) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS smaller,
         sum(c) OVER () AS n
  FROM v
),
b AS (
  SELECT value, CASE WHEN n = 1 THEN 0 ELSE least(9, floor(coalesce(smaller, 0) * 10 / (n - 1))) END::INTEGER AS bin FROM r
)
SELECT s.sample_id, s.perimeter, b.bin AS perimeter_bin
FROM bean_samples s LEFT JOIN b ON s.perimeter = b.value OR (isnan(s.perimeter) AND isnan(b.value))
"""

EQUAL_FREQUENCY_BINS_LITERAL_SQL = """
WITH n AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE perimeter IS NULL) AS nulls FROM bean_samples),
v AS (SELECT perimeter AS value, count(*) AS c FROM bean_samples WHERE perimeter IS NOT NULL GROUP BY 1),
r AS (SELECT value, coalesce(sum(c) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS smaller FROM v),
b AS (
  SELECT value,
         CASE WHEN n_all = 1 THEN 0
              ELSE trunc(((smaller + nulls)::DOUBLE / (n_all - 1)) / (1.0 / 10)) END::INTEGER AS bin
  FROM r, n
)
SELECT s.sample_id, s.perimeter, CASE WHEN s.perimeter IS NULL THEN 0 ELSE b.bin END AS bin
FROM bean_samples s LEFT JOIN b ON s.perimeter = b.value OR (isnan(s.perimeter) AND isnan(b.value))
"""

ORDERED_DISCRETE_BINS_SQL = """
SELECT sample_id, size_grade,
       (list_position(['XS', 'S', 'M', 'L', 'XL', 'XXL'], size_grade) - 1)::INTEGER AS size_grade_bin
FROM bean_samples
"""
