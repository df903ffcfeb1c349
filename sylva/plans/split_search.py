"""Split-search reports over the bean table.

Every job here reads ``bean_samples`` with every row counted (repeated rows
included), uses the canonical class label and drops unlabelled rows. A
candidate is a feature with one of its observed non-NULL, non-NaN values
``v``; the left side holds rows with ``feature <= v`` and the right side
everything else, NULL and NaN included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_FEATURES
from sylva.operators import intervals as I
from sylva.operators import splits as S
from sylva.operators.prepare import indexed, labelled
from sylva.session import cut_lineage
from sylva.sources.tables import read_table

MIN_INFO_GAIN = 0.01
MIN_INSTANCES = 10


def _search(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = (), criterion: str = "gini") -> I.SplitSearch:
    """Search over all labelled bean rows, with the labels as they are."""
    bean = read_table(spark, data_dir, "bean_samples").select(*keys, *BEAN_FEATURES, "class")
    return I.split_search(labelled(bean), keys, BEAN_FEATURES, "label", criterion)


def root_split_search(spark: SparkSession, data_dir: str, min_info_gain: float = MIN_INFO_GAIN) -> DataFrame:
    """The single threshold rule on one bean feature that best separates the classes.

    One row (feature, threshold, left_rows, right_rows, parent_gini, gain)
    when the best rounded Gini gain exceeds ``min_info_gain``, else none.
    """
    search = _search(spark, data_dir)
    best = S.best_per_node(search.contenders(min_gain=min_info_gain), [], min_info_gain, payload=["left_rows", "right_rows", "parent_impurity", "gain"])
    best = cut_lineage(best)
    search.close()
    return S.feature_names(best, BEAN_FEATURES).select("feature", "threshold", "left_rows", "right_rows", F.col("parent_impurity").alias("parent_gini"), "gain")


def split_stats_gini(spark: SparkSession, data_dir: str, min_instances: int = MIN_INSTANCES, min_info_gain: float = MIN_INFO_GAIN) -> DataFrame:
    """Every threshold split of every feature scored by Gini, with the size and gain limits as ``valid``."""
    scored = S.feature_names(_search(spark, data_dir).all_splits(), BEAN_FEATURES)
    sides = ["left_rows", "right_rows", "parent_impurity", "left_impurity", "right_impurity"]
    return scored.select("feature", "threshold", *sides, "gain", _valid(min_instances, min_info_gain))


def split_stats_entropy(spark: SparkSession, data_dir: str, min_instances: int = MIN_INSTANCES, min_info_gain: float = MIN_INFO_GAIN) -> DataFrame:
    """Every threshold split scored by entropy; ``gain`` is the C4.5 gain ratio."""
    scored = S.feature_names(_search(spark, data_dir, criterion="entropy").all_splits(), BEAN_FEATURES)
    sides = ["left_rows", "right_rows", "parent_impurity", "left_impurity", "right_impurity"]
    return scored.select("feature", "threshold", *sides, "info_gain", "gain", _valid(min_instances, min_info_gain))


def _valid(min_instances: int, min_info_gain: float):
    return (
        (F.col("left_rows") >= min_instances)
        & (F.col("right_rows") >= min_instances)
        & (S.rounded_gain() >= F.lit(float(min_info_gain)))
    ).alias("valid")


def best_split_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the threshold with the lowest weighted child Gini; ties to the lower threshold."""
    search = _search(spark, data_dir)
    weighted = F.expr("(left_rows * left_impurity + right_rows * right_impurity) / n")
    best = (
        search.contenders(per_feature=True).withColumn("weighted_gini", weighted)
        .groupBy("fpos")
        .agg(F.min(F.struct(F.round("weighted_gini", 10).alias("r"), "threshold", "weighted_gini")).alias("b"))
        .select("fpos", "b.threshold", "b.weighted_gini")
    )
    best = cut_lineage(best)
    search.close()
    return S.feature_names(best, BEAN_FEATURES).select("feature", "threshold", "weighted_gini")


def best_split_node(spark: SparkSession, data_dir: str, min_info_gain: float = MIN_INFO_GAIN) -> DataFrame:
    """Each lot as a tree node: its row count and best split, or NULLs when none clears the limit."""
    search = _search(spark, data_dir, ("lot_id",))
    best = S.best_per_node(search.contenders(min_gain=min_info_gain), ["lot_id"], min_info_gain, payload=["gain"])
    sizes = search.labels().groupBy("lot_id").agg(F.sum("total").alias("n"))
    found = cut_lineage(sizes.join(S.feature_names(best, BEAN_FEATURES), "lot_id", "left").select("lot_id", "n", "feature", "threshold", "gain"))
    search.close()
    return found


def node_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts per lot, feature and observed value over the seven known classes."""
    from sylva.functions.labels import BEAN_CLASSES

    bean = read_table(spark, data_dir, "bean_samples").select("lot_id", *BEAN_FEATURES, "class")
    rows = indexed(labelled(bean), BEAN_CLASSES).filter(F.col("label_idx").isNotNull())
    k = len(BEAN_CLASSES)
    tasks = I.tasks_for(bean, bean.count() * len(BEAN_FEATURES))
    hist = S.feature_names(S.class_histogram(rows, ["lot_id"], BEAN_FEATURES, "label_idx", k, tasks=tasks), BEAN_FEATURES)
    counts = F.array(*[F.col(f"c{i}") for i in range(k)])
    return hist.select(
        "lot_id",
        "feature",
        "value",
        sum((F.col(f"c{i}") for i in range(k)), F.lit(0).cast("long")).alias("n"),
        counts.alias("class_counts"),
    )


def candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct observed value of each feature within each lot, with its row count."""
    bean = read_table(spark, data_dir, "bean_samples").select("lot_id", *BEAN_FEATURES, "class").filter(F.col("class").isNotNull())
    tasks = I.tasks_for(bean, bean.count() * len(BEAN_FEATURES))
    long_rows = S.unpivot_features(bean, ["lot_id"], BEAN_FEATURES).repartition(tasks, "lot_id", "fpos", "value")
    out = long_rows.groupBy("lot_id", "fpos", "value").agg(F.count(F.lit(1)).alias("rows"))
    return S.feature_names(out, BEAN_FEATURES).select("lot_id", "feature", "value", "rows")


def binned_best_split(spark: SparkSession, data_dir: str, num_bins: int = 32, min_info_gain: float = MIN_INFO_GAIN) -> DataFrame:
    """Best root split when candidates are the upper edges of equal-frequency bins.

    A value is the edge of its bin when the next value's rank falls into a later bin. So only
    intervals between whose ends the bin changes are searched for edges.
    """
    search = _search(spark, data_dir)
    best = cut_lineage(S.best_per_node(search.bin_edges(num_bins), [], min_info_gain, payload=["left_rows", "right_rows", "gain", "candidates"]))
    search.close()
    return S.feature_names(best, BEAN_FEATURES).select("feature", "threshold", "left_rows", "right_rows", "gain", "candidates")


# Reference SQL (DuckDB) for the threshold search: every candidate of every
# feature with its child sizes and Gini gain, over the whole table.
_FEATURE_POSITIONS = ", ".join(f"('{f}', {i})" for i, f in enumerate(BEAN_FEATURES))
_AS_DOUBLE = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in BEAN_FEATURES)
THRESHOLD_CANDIDATES_SQL = f"""
WITH base AS (
  SELECT upper(trim(class, ' ' || chr(160))) AS label, {_AS_DOUBLE}
  FROM bean_samples WHERE class IS NOT NULL
),
pos(feature, fpos) AS (VALUES {_FEATURE_POSITIONS}),
lab AS (SELECT label, count(*) AS t FROM base GROUP BY label),
tot AS (SELECT sum(t) AS n, 1 - sum(t * t)::DOUBLE / (sum(t) * sum(t)) AS parent_gini FROM lab),
long AS (
  SELECT feature, value, label
  FROM (UNPIVOT base ON {", ".join(BEAN_FEATURES)} INTO NAME feature VALUE value)
  WHERE NOT isnan(value)
),
hist AS (SELECT feature, value, label, count(*) AS c FROM long GROUP BY ALL),
cand AS (SELECT DISTINCT feature, value FROM hist),
grid AS (
  SELECT cand.feature, cand.value, lab.label, lab.t, coalesce(hist.c, 0) AS c
  FROM cand CROSS JOIN lab
  LEFT JOIN hist ON hist.feature = cand.feature AND hist.value = cand.value AND hist.label = lab.label
),
run AS (
  SELECT feature, value, t,
         sum(c) OVER (PARTITION BY feature, label ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l
  FROM grid
),
sides AS (
  SELECT feature, value, sum(l) AS nl, sum(t - l) AS nr, sum(l * l) AS l2, sum((t - l) * (t - l)) AS r2
  FROM run GROUP BY feature, value
),
scored AS (
  SELECT s.feature, p.fpos, s.value AS threshold, s.nl::BIGINT AS left_rows, s.nr::BIGINT AS right_rows,
         tot.parent_gini,
         CASE WHEN s.nl > 0 THEN 1 - s.l2::DOUBLE / (s.nl * s.nl) ELSE 0 END AS left_gini,
         CASE WHEN s.nr > 0 THEN 1 - s.r2::DOUBLE / (s.nr * s.nr) ELSE 0 END AS right_gini,
         tot.n
  FROM sides s JOIN pos p USING (feature) CROSS JOIN tot
)
SELECT *, parent_gini - (left_rows * left_gini + right_rows * right_gini) / n AS gain FROM scored
"""

ROOT_SPLIT_SEARCH_SQL = f"""
WITH c AS ({THRESHOLD_CANDIDATES_SQL})
SELECT feature, threshold, left_rows, right_rows, parent_gini, gain
FROM c WHERE round(gain, 10) > 0.01
ORDER BY round(gain, 10) DESC, fpos, threshold
LIMIT 1
"""

SPLIT_STATS_GINI_SQL = f"""
WITH c AS ({THRESHOLD_CANDIDATES_SQL})
SELECT feature, threshold, left_rows, right_rows, parent_gini AS parent_impurity,
       left_gini AS left_impurity, right_gini AS right_impurity, gain,
       left_rows >= 10 AND right_rows >= 10 AND round(gain, 10) >= 0.01 AS valid
FROM c
"""

BEST_SPLIT_FEATURE_SQL = f"""
WITH c AS ({THRESHOLD_CANDIDATES_SQL}),
w AS (SELECT feature, threshold, (left_rows * left_gini + right_rows * right_gini) / n AS weighted_gini FROM c)
SELECT feature, threshold, weighted_gini FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY round(weighted_gini, 10), threshold) AS rn FROM w
) WHERE rn = 1
"""
