"""Stored tree models: compiling node tables and walking rows through them.

A model is an ordinary node table (one row per tree node, root 1, children
2k and 2k+1). For scoring, each model is compiled to one row holding, per
tree, a map from node id to (feature position, threshold, categories,
prediction). That row is broadcast behind a size check, and each scored
row walks its trees with higher-order functions inside the JVM: no Python
worker, no shuffle of the scored rows.

Routing rule: at a threshold node go left (2k) when value <= threshold; at
a category node go left when the value, as text, is one of the
categories; anything else (NULL, NaN, unseen categories) goes right
(2k+1). A node without a feature is a leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_NODES = 2_000_000


class ModelError(ValueError):
    """A model is missing, too large to broadcast, or needs a column the table lacks."""


def model_nodes(models: DataFrame, names: Sequence[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Rows of the named models (or of models whose name starts with ``prefix``)."""
    out = models
    if names is not None:
        out = out.filter(F.col("model_name").isin(*names))
    if prefix is not None:
        out = out.filter(F.col("model_name").startswith(prefix))
    return out.dropDuplicates(["model_name", "tree_id", "node_id"])


def check_model(nodes: DataFrame, columns: Sequence[str], max_nodes: int = MAX_BROADCAST_NODES) -> list[str]:
    """Validate a model table before scoring and return the features it uses.

    Fails when there are no nodes, when a node's feature is not among
    ``columns``, or when the model is too large to broadcast. Only the
    distinct feature names and the node count reach the driver.
    """
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("feature")).alias("features")).first()
    if not stats or stats["n"] == 0:
        raise ModelError("model not found")
    if stats["n"] > max_nodes:
        raise ModelError(f"model has {stats['n']} nodes; more than {max_nodes} cannot be broadcast")
    missing = [f for f in stats["features"] if f not in columns]
    if missing:
        raise ModelError(f"model uses columns the table lacks: {missing}")
    return list(stats["features"])


def compile_models(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per model: ``(model_name, trees array<struct<tree_id, nodes map>>, max_depth)``.

    A split on a feature that is not in ``features`` gets the position after
    the last, where every row reads NULL and goes right.
    """
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i + 1))])
    node = F.struct(
        F.when(F.col("feature").isNotNull(), F.coalesce(F.try_element_at(pos, F.col("feature")), F.lit(len(features) + 1))).alias("fidx"),
        F.col("threshold"),
        F.col("categories"),
        F.col("prediction"),
    )
    per_tree = nodes.groupBy("model_name", "tree_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("node_id"), node))).alias("nodes"),
        F.max("depth").alias("depth"),
    )
    per_model = per_tree.groupBy("model_name").agg(
        F.array_sort(
            F.collect_list(F.struct("tree_id", "nodes")),
            lambda a, b: F.when(a["tree_id"] < b["tree_id"], -1).when(a["tree_id"] > b["tree_id"], 1).otherwise(0),
        ).alias("trees"),
        F.max("depth").alias("max_depth"),
    )
    return per_model


def feature_arrays(features: Sequence[str], source: str | None = None) -> tuple[Column, Column]:
    """Numeric and text views of the features, aligned with ``features`` (1-based positions)."""
    def col(f: str) -> Column:
        return F.col(f"{source}.{f}") if source else F.col(f)

    def num(f: str) -> Column:
        v = col(f).try_cast("double")
        return F.when(~F.isnan(v), v)

    nums = F.array(*[num(f) for f in features]) if features else F.array()
    strs = F.array(*[col(f).cast("string") for f in features]) if features else F.array()
    return nums, strs


def _goes_left(node: Column, nums: Column, strs: Column) -> Column:
    idx = node["fidx"]
    by_threshold = F.try_element_at(nums, idx) <= node["threshold"]
    by_category = F.array_contains(node["categories"], F.try_element_at(strs, idx))
    return F.coalesce(F.when(node["threshold"].isNotNull(), by_threshold).otherwise(by_category), F.lit(False))


def _step(tree_nodes: Column, current: Column, nums: Column, strs: Column) -> Column:
    node = F.try_element_at(tree_nodes, current)
    is_leaf = node.isNull() | node["fidx"].isNull()
    child = current * 2 + F.when(_goes_left(node, nums, strs), F.lit(0).cast("long")).otherwise(F.lit(1).cast("long"))
    return F.when(is_leaf, current).otherwise(child)


def leaf_of(tree_nodes: Column, max_depth: Column, nums: Column, strs: Column) -> Column:
    """Leaf node id reached from the root of one tree."""
    steps = F.sequence(F.lit(1), F.greatest(max_depth, F.lit(1)))
    return F.aggregate(steps, F.lit(1).cast("long"), lambda cur, _: _step(tree_nodes, cur, nums, strs))


def path_of(tree_nodes: Column, max_depth: Column, nums: Column, strs: Column) -> Column:
    """Node ids visited from the root to the leaf, root first."""
    steps = F.sequence(F.lit(1), F.greatest(max_depth, F.lit(1)))
    start = F.array(F.lit(1).cast("long"))

    def step(path, _):
        cur = F.element_at(path, -1)
        nxt = _step(tree_nodes, cur, nums, strs)
        return F.when(nxt == cur, path).otherwise(F.concat(path, F.array(nxt)))

    return F.aggregate(steps, start, step)


def tree_leaves(trees: Column, max_depth: Column, nums: Column, strs: Column) -> Column:
    """Array of ``(tree_id, leaf, prediction)`` in tree order."""
    def one(t):
        leaf = leaf_of(t["nodes"], max_depth, nums, strs)
        return F.struct(
            t["tree_id"].alias("tree_id"), leaf.alias("leaf"), F.try_element_at(t["nodes"], leaf)["prediction"].alias("prediction")
        )

    return F.transform(trees, one)


def vote(predictions: Column) -> Column:
    """Unweighted majority of the non-NULL votes; a tie goes to the class voted first (lowest tree)."""
    votes = F.filter(predictions, lambda v: v.isNotNull())
    counts = F.transform(votes, lambda v: F.size(F.filter(votes, lambda w: w == v)))
    top = F.array_max(counts)
    winner = F.element_at(votes, F.array_position(counts, top).cast("int"))
    return F.struct(F.when(F.size(votes) > 0, winner).alias("prediction"), F.when(F.size(votes) > 0, top).alias("votes"))


def attach_models(rows: DataFrame, compiled: DataFrame, model_col: str = "model_name", how: str = "inner") -> DataFrame:
    """Pair rows with their compiled model. The compiled table is one row per model and is broadcast."""
    return rows.join(F.broadcast(compiled), model_col, how)


def score(
    rows: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    model_col: str = "model_name",
    source: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add ``leaves`` (per tree), ``prediction`` and ``votes`` to each row, by the model it names."""
    compiled = compile_models(nodes, features)
    nums, strs = feature_arrays(features, source)
    # The feature views are computed once per row as columns; built inside the
    # walk they would be re-evaluated at every step of every tree.
    viewed = rows.select("*", nums.alias("_nums"), strs.alias("_strs"))
    joined = attach_models(viewed, compiled, model_col, how)
    leaves = tree_leaves(F.col("trees"), F.col("max_depth"), F.col("_nums"), F.col("_strs"))
    out = joined.withColumn("leaves", leaves)
    voted = vote(F.transform(F.col("leaves"), lambda x: x["prediction"]))
    return out.withColumn("_vote", voted).select(
        *[c for c in rows.columns], "leaves", F.col("_vote.prediction").alias("prediction"), F.col("_vote.votes").alias("votes")
    )


def pruned_nodes(nodes: DataFrame, limit: float) -> DataFrame:
    """Prune node tables: a non-root split whose decrease (n / root n) * gain is below ``limit`` becomes a leaf.

    Going down from the root, the first weak split on a path is collapsed
    (feature, threshold, categories and gain set to NULL, prediction kept)
    and everything below it is removed. Ancestors are found by shifting the
    node id, so no recursion or driver-side walk is needed.
    """
    keys = ["model_name", "tree_id"]
    roots = nodes.filter(F.col("node_id") == 1).select(*keys, F.col("n").alias("root_n"))
    with_root = nodes.join(F.broadcast(roots), keys, "left")
    decrease = F.col("n").cast("double") / F.col("root_n").cast("double") * F.col("gain")
    weak_flag = (F.col("node_id") > 1) & F.col("feature").isNotNull() & (F.coalesce(decrease, F.lit(0.0)) < F.lit(limit))
    marked = with_root.withColumn("weak", weak_flag)
    weak = marked.filter("weak").select(*keys, F.col("node_id").alias("anc"))
    ancestors = F.expr("transform(sequence(1, greatest(depth, 1)), j -> shiftright(node_id, j))")
    anc_rows = marked.select(*keys, "node_id", F.explode(F.filter(ancestors, lambda a: a > 1)).alias("anc"))
    removed = anc_rows.join(weak, [*keys, "anc"], "left_semi").select(*keys, "node_id").distinct()
    kept = marked.join(removed, [*keys, "node_id"], "left_anti")
    collapse = F.col("weak")
    return kept.select(
        *[
            (F.when(collapse, F.lit(None).cast(nodes.schema[c].dataType)).otherwise(F.col(c)).alias(c)
             if c in ("feature", "threshold", "categories", "gain") else F.col(c))
            for c in nodes.columns
        ]
    )


def feature_importances(nodes: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Impurity-decrease importances: per tree n * gain summed by feature and normalised, then summed and normalised.

    Returns ``(by, feature, importance, rank)`` for importances > 0; rank is
    1-based by descending importance, ties by feature name.
    """
    by = list(by)
    splits = nodes.filter(F.col("feature").isNotNull())
    raw = splits.groupBy(*by, "tree_id", "feature").agg(F.sum(F.col("n").cast("double") * F.col("gain")).alias("raw"))
    tree_tot = raw.groupBy(*by, "tree_id").agg(F.sum("raw").alias("tree_total"))
    share = raw.join(tree_tot, [*by, "tree_id"]).filter(F.col("tree_total") > 0)
    share = share.withColumn("share", F.col("raw") / F.col("tree_total"))
    summed = share.groupBy(*by, "feature").agg(F.sum("share").alias("s"))
    total = summed.groupBy(*by).agg(F.sum("s").alias("total"))
    imp = summed.join(total, by).select(*by, "feature", (F.col("s") / F.col("total")).alias("importance"))
    imp = imp.filter(F.col("importance") > 0)
    w = Window.partitionBy(*by).orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w))


def model_shape(nodes: DataFrame) -> DataFrame:
    """Trees, nodes, leaves, maximum depth and distinct features of each model."""
    per_tree = nodes.groupBy("model_name", "tree_id").agg(F.count(F.lit(1)).alias("tree_nodes"))
    first = per_tree.groupBy("model_name").agg(F.min(F.struct("tree_id", "tree_nodes")).alias("first"))
    shape = nodes.groupBy("model_name").agg(
        F.countDistinct("tree_id").alias("trees"),
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("feature").isNull()).alias("leaves"),
        F.max("depth").alias("max_depth"),
        F.countDistinct("feature").alias("features_used"),
    )
    return shape.join(first, "model_name").select(
        "model_name", "trees", "nodes", "leaves", "max_depth", "features_used",
        F.col("first.tree_nodes").alias("num_nodes_first_tree"),
    )
