"""Label and feature statistics of the bean table, with lots treated as tree nodes.

Unless a job says otherwise every row counts, repeated rows included, and
the label is the class trimmed of spaces and no-break spaces and
upper-cased, with NULL labels left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_FEATURES, canonical_label
from sylva.operators import categories as C
from sylva.operators import impurity as I
from sylva.operators.prepare import distinct_samples, labelled, with_label
from sylva.sources.tables import read_table

PROFILED_STRINGS = ("origin_region", "size_grade", "class")


def _bean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bean_samples")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct samples and labelled rows per lot: the size of each lot as a node.

    Distinct samples are counted by first reducing to (lot, sample) pairs,
    so a hot lot is collapsed map-side rather than counted in one task.
    """
    bean = _bean(spark, data_dir).select("lot_id", "sample_id", "class")
    per_sample = bean.groupBy("lot_id", "sample_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("class").alias("labelled_rows")
    )
    return per_sample.groupBy("lot_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_samples"),
        F.sum("labelled_rows").alias("labelled_rows"),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical label within each lot."""
    rows = labelled(_bean(spark, data_dir).select("lot_id", "class"))
    return rows.groupBy("lot_id", "label").agg(F.count(F.lit(1)).alias("rows"))


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini impurity of the labels of each lot; 0 for a lot without labelled rows."""
    rows = with_label(_bean(spark, data_dir).select("lot_id", "class"))
    return I.impurity_by(rows, ["lot_id"]).select("lot_id", "n", "gini")


def entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy in bits of the labels of each lot; 0 for a lot without labelled rows."""
    rows = with_label(_bean(spark, data_dir).select("lot_id", "class"))
    return I.impurity_by(rows, ["lot_id"]).select("lot_id", "n", "entropy")


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent label per lot (ties to the lowest label), its rows and the lot's labelled rows."""
    rows = labelled(_bean(spark, data_dir).select("lot_id", "class"))
    imp = I.impurity_by(rows, ["lot_id"])
    return imp.select("lot_id", F.col("majority").alias("label"), F.col("majority_rows").alias("rows"), "n")


def centroid_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label entropy per origin region: the multi-class centroid that orders categories."""
    rows = labelled(_bean(spark, data_dir).select("origin_region", "class")).filter(F.col("origin_region").isNotNull())
    return I.centroids(rows, "origin_region", kind="entropy")


def _perimeter_split(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    rows = labelled(_bean(spark, data_dir).select("lot_id", "perimeter", "class"))
    return I.fixed_split_gain(rows, ["lot_id"], F.col("perimeter") <= F.lit(threshold))


def information_gain(spark: SparkSession, data_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Information gain of ``perimeter <= threshold`` within each lot, without limits."""
    return _perimeter_split(spark, data_dir, threshold).select("lot_id", "left_rows", "right_rows", "info_gain")


def gain_ratio(spark: SparkSession, data_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Gain ratio of ``perimeter <= threshold`` within each lot."""
    return _perimeter_split(spark, data_dir, threshold).select("lot_id", "split_info", "gain_ratio")


def lot_impurity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples, Gini, entropy and majority per lot and calendar month of capture."""
    bean = distinct_samples(_bean(spark, data_dir).select("sample_id", "lot_id", "captured_at", "class"))
    rows = labelled(bean).withColumn("month", F.trunc(F.col("captured_at").cast("date"), "month"))
    imp = I.impurity_by(rows, ["lot_id", "month"])
    return imp.select("lot_id", "month", "n", "gini", "entropy", "majority")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, NaNs, distinct values and numeric range of each feature column.

    One aggregation gives the counts and ranges of all columns; distinct
    values are counted from an unpivoted (column, value) table, so no
    column's values are gathered in one task.
    """
    bean = _bean(spark, data_dir)
    cols = [*BEAN_FEATURES, *PROFILED_STRINGS]
    numeric = set(BEAN_FEATURES)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in numeric:
            d = F.col(c).cast("double")
            aggs.append(F.count_if(F.isnan(d)).alias(f"{c}__nans"))
            aggs.append(F.min(F.when(~F.isnan(d), d)).alias(f"{c}__min"))
            aggs.append(F.max(F.when(~F.isnan(d), d)).alias(f"{c}__max"))
    summary = bean.agg(*aggs)
    entries = []
    for c in cols:
        is_num = c in numeric
        entries.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.col("rows"),
                F.col(f"{c}__nulls").alias("nulls"),
                (F.col(f"{c}__nans") if is_num else F.lit(0).cast("long")).alias("nans"),
                (F.col(f"{c}__min") if is_num else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"{c}__max") if is_num else F.lit(None).cast("double")).alias("max_value"),
            )
        )
    per_col = summary.select(F.inline(F.array(*entries)))
    values = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("d"),
                (F.lit(None).cast("string") if c in numeric else F.col(c)).alias("s"),
            )
            for c in cols
        ]
    )
    long_values = bean.select(F.inline(values)).filter(F.col("d").isNotNull() | F.col("s").isNotNull())
    distinct = long_values.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = per_col.join(F.broadcast(distinct), "feature", "left")
    return out.select(
        "feature",
        "rows",
        "nulls",
        "nans",
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
        "min_value",
        "max_value",
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label indices 0..K-1 by descending frequency, ties by label: a fitted label indexer.

    The ranking window runs over the label vocabulary (one row per label),
    never over the input rows.
    """
    rows = labelled(_bean(spark, data_dir).select("class"))
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select("label", "rows", (F.row_number().over(w) - 1).cast("double").alias("indexed"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL features become 0 (typed) and NULL categories the string '0'; NaN and the label are kept."""
    bean = _bean(spark, data_dir)
    filled = [F.coalesce(F.col(f), F.lit(0).cast(bean.schema[f].dataType)).alias(f) for f in BEAN_FEATURES]
    cats = [F.coalesce(F.col(c), F.lit("0")).alias(c) for c in ("origin_region", "size_grade")]
    return bean.select("sample_id", *filled, *cats, "class")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the baseline: the 16 features as one array of doubles and the canonical label."""
    bean = _bean(spark, data_dir).filter(F.col("class").isNotNull())
    vec = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in BEAN_FEATURES])
    return bean.select("sample_id", vec.alias("features"), canonical_label("class").alias("label"))


def split_threshold(spark: SparkSession, data_dir: str, feature: str = "perimeter", threshold: float = 1000.0) -> DataFrame:
    """Side of each row for ``feature <= threshold``; NaN is right, NULL is on neither side."""
    bean = _bean(spark, data_dir).select("sample_id", feature)
    v = F.col(feature)
    side = F.when(v <= F.lit(threshold), F.lit("left")).when(v > F.lit(threshold), F.lit("right"))
    return bean.select("sample_id", feature, side.alias("side"))


def split_categorical(spark: SparkSession, data_dir: str, feature: str = "origin_region", members: tuple[str, ...] = ("delta", "coast")) -> DataFrame:
    """Side of each row for ``feature IN members``; NULL is on neither side."""
    bean = _bean(spark, data_dir).select("sample_id", feature)
    v = F.col(feature)
    side = F.when(v.isin(*members), F.lit("left")).when(v.isNotNull(), F.lit("right"))
    return bean.select("sample_id", feature, side.alias("side"))


def category_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty subset of origin regions as a bitmask, with labelled rows per subset and label."""
    rows = labelled(_bean(spark, data_dir).select("origin_region", "class"))
    return C.subset_counts(rows, "origin_region")


def categorical_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subset of origin regions that best separates the classes by Gini."""
    rows = labelled(_bean(spark, data_dir).select("origin_region", "class"))
    return C.best_subset_split(rows, "origin_region")


# Reference SQL (DuckDB) for the jobs above.
_LABEL = "upper(trim(class, ' ' || chr(160)))"

ROW_COUNTS_SQL = """
SELECT lot_id, count(*) AS rows, count(DISTINCT sample_id) AS distinct_samples, count(class) AS labelled_rows
FROM bean_samples GROUP BY lot_id
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT lot_id, {_LABEL} AS label, count(*) AS rows
FROM bean_samples WHERE class IS NOT NULL GROUP BY ALL
"""

_LOT_LABEL_COUNTS = f"""
lc AS (SELECT lot_id, {_LABEL} AS label, count(*) AS c FROM bean_samples WHERE class IS NOT NULL GROUP BY ALL),
lots AS (SELECT DISTINCT lot_id FROM bean_samples),
ln AS (SELECT lot_id, sum(c) AS n FROM lc GROUP BY lot_id)
"""

GINI_SQL = f"""
WITH {_LOT_LABEL_COUNTS}
SELECT lots.lot_id, coalesce(ln.n, 0) AS n,
       coalesce((SELECT 1 - sum((c::DOUBLE / ln.n) ^ 2) FROM lc WHERE lc.lot_id = lots.lot_id), 0) AS gini
FROM lots LEFT JOIN ln USING (lot_id)
"""

ENTROPY_SQL = f"""
WITH {_LOT_LABEL_COUNTS}
SELECT lots.lot_id, coalesce(ln.n, 0) AS n,
       coalesce((SELECT -sum((c::DOUBLE / ln.n) * log2(c::DOUBLE / ln.n)) FROM lc WHERE lc.lot_id = lots.lot_id), 0) AS entropy
FROM lots LEFT JOIN ln USING (lot_id)
"""

MAJORITY_CLASS_SQL = f"""
WITH {_LOT_LABEL_COUNTS}
SELECT lot_id, label, c AS rows, n FROM (
  SELECT lc.*, ln.n, row_number() OVER (PARTITION BY lc.lot_id ORDER BY c DESC, label) AS rn
  FROM lc JOIN ln USING (lot_id)
) WHERE rn = 1
"""

CENTROID_MULTICLASS_SQL = f"""
WITH rc AS (
  SELECT origin_region, {_LABEL} AS label, count(*) AS c FROM bean_samples
  WHERE class IS NOT NULL AND origin_region IS NOT NULL GROUP BY ALL
), rn AS (SELECT origin_region, sum(c) AS n FROM rc GROUP BY ALL)
SELECT origin_region, n, -sum((c::DOUBLE / n) * log2(c::DOUBLE / n)) AS centroid
FROM rc JOIN rn USING (origin_region) GROUP BY origin_region, n
"""

_FIXED_SPLIT = f"""
WITH r AS (
  SELECT lot_id, {_LABEL} AS label, coalesce(perimeter <= 1000.0, false) AS is_left
  FROM bean_samples WHERE class IS NOT NULL
),
c AS (SELECT lot_id, label, count(*) FILTER (WHERE is_left) AS cl, count(*) FILTER (WHERE NOT is_left) AS cr FROM r GROUP BY ALL),
s AS (SELECT lot_id, sum(cl + cr) AS n, sum(cl) AS nl, sum(cr) AS nr FROM c GROUP BY lot_id),
h AS (
  SELECT c.lot_id,
    -sum(CASE WHEN cl + cr > 0 THEN (cl + cr)::DOUBLE / n * log2((cl + cr)::DOUBLE / n) ELSE 0 END) AS h_all,
    coalesce(-sum(CASE WHEN cl > 0 THEN cl::DOUBLE / nl * log2(cl::DOUBLE / nl) ELSE 0 END), 0) AS h_left,
    coalesce(-sum(CASE WHEN cr > 0 THEN cr::DOUBLE / nr * log2(cr::DOUBLE / nr) ELSE 0 END), 0) AS h_right
  FROM c JOIN s USING (lot_id) GROUP BY c.lot_id
),
g AS (
  SELECT s.lot_id, s.nl AS left_rows, s.nr AS right_rows,
    h_all - (s.nl * h_left + s.nr * h_right) / s.n AS info_gain,
    -(CASE WHEN s.nl > 0 THEN s.nl::DOUBLE / s.n * log2(s.nl::DOUBLE / s.n) ELSE 0 END
      + CASE WHEN s.nr > 0 THEN s.nr::DOUBLE / s.n * log2(s.nr::DOUBLE / s.n) ELSE 0 END) AS split_info
  FROM s JOIN h USING (lot_id)
)
"""

INFORMATION_GAIN_SQL = _FIXED_SPLIT + "SELECT lot_id, left_rows, right_rows, info_gain FROM g"

GAIN_RATIO_SQL = _FIXED_SPLIT + """
SELECT lot_id, split_info, CASE WHEN split_info = 0 THEN 0 ELSE info_gain / split_info END AS gain_ratio FROM g
"""

INDEX_LABELS_SQL = f"""
SELECT label, rows, (row_number() OVER (ORDER BY rows DESC, label) - 1)::DOUBLE AS indexed
FROM (SELECT {_LABEL} AS label, count(*) AS rows FROM bean_samples WHERE class IS NOT NULL GROUP BY ALL)
"""

SPLIT_THRESHOLD_SQL = """
SELECT sample_id, perimeter,
       CASE WHEN perimeter <= 1000.0 THEN 'left' WHEN perimeter > 1000.0 THEN 'right' END AS side
FROM bean_samples
"""

SPLIT_CATEGORICAL_SQL = """
SELECT sample_id, origin_region,
       CASE WHEN origin_region IN ('delta', 'coast') THEN 'left' WHEN origin_region IS NOT NULL THEN 'right' END AS side
FROM bean_samples
"""
