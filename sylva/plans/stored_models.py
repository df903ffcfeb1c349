"""Jobs over stored models: scoring, decision paths, node statistics, pruning and importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.impurity import gini_of
from sylva.functions.labels import BEAN_CLASSES, BEAN_FEATURES, CREDIT_FEATURES
from sylva.operators import given_splits as G
from sylva.operators import metrics as Mt
from sylva.operators import models as M
from sylva.operators.prepare import distinct_samples, known_classes
from sylva.session import new_version
from sylva.sources.tables import read_table

BEAN_MODEL_FEATURES = (*BEAN_FEATURES, "origin_region", "size_grade")
PRUNE_LIMITS = (0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05)


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_models")


def _bean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bean samples, repeats included: rows with one id are copies, so repeats are dropped after scoring, from narrower rows."""
    return read_table(spark, data_dir, "bean_samples")


def _score_bean(spark: SparkSession, data_dir: str, rows: DataFrame, names: list[str]) -> DataFrame:
    nodes = M.model_nodes(_models(spark, data_dir), names=names)
    M.check_model(nodes, BEAN_MODEL_FEATURES)
    paired = rows.withColumn("model_name", F.explode(F.array(*[F.lit(n) for n in names])))
    return M.score(paired, nodes, BEAN_MODEL_FEATURES)


def tree_predict(spark: SparkSession, data_dir: str, model: str = "bean_tree_a") -> DataFrame:
    """Leaf and prediction of the stored single tree for every distinct bean sample."""
    rows = _bean_samples(spark, data_dir).select("sample_id", *BEAN_MODEL_FEATURES)
    scored = _score_bean(spark, data_dir, rows, [model])
    return distinct_samples(scored.select("sample_id", F.col("leaves")[0]["leaf"].alias("leaf_id"), "prediction"))


def forest_predict(spark: SparkSession, data_dir: str, model: str = "bean_forest_b") -> DataFrame:
    """One unweighted vote per tree of the stored forest for every distinct bean sample."""
    rows = _bean_samples(spark, data_dir).select("sample_id", *BEAN_MODEL_FEATURES)
    scored = _score_bean(spark, data_dir, rows, [model])
    return distinct_samples(scored.select("sample_id", "prediction", F.col("votes").cast("int").alias("votes")))


def decision_paths(spark: SparkSession, data_dir: str, model: str = "bean_tree_a") -> DataFrame:
    """Node ids each distinct bean sample visits through the stored tree, root first."""
    rows = _bean_samples(spark, data_dir).select("sample_id", *BEAN_MODEL_FEATURES)
    nodes = M.model_nodes(_models(spark, data_dir), names=[model])
    M.check_model(nodes, BEAN_MODEL_FEATURES)
    compiled = M.compile_models(nodes, BEAN_MODEL_FEATURES)
    nums, strs = M.feature_arrays(BEAN_MODEL_FEATURES)
    viewed = rows.select("*", F.lit(model).alias("model_name"), nums.alias("_nums"), strs.alias("_strs"))
    joined = M.attach_models(viewed, compiled)
    path = M.path_of(F.col("trees")[0]["nodes"], F.col("max_depth"), F.col("_nums"), F.col("_strs"))
    paths = distinct_samples(joined.select("sample_id", path.alias("path")))
    return paths.select("sample_id", "path", F.size("path").alias("path_length"))


def apply_split(spark: SparkSession, data_dir: str, prefix: str = "bean_") -> DataFrame:
    """Each bean row moved from the root of every stored bean tree to the root's children.

    The root splits are a handful of rows (one per stored tree); they are
    attached to every bean row as a literal array and exploded, so no join
    is needed. Rows whose value is NULL reach neither child.
    """
    roots = (
        M.model_nodes(_models(spark, data_dir), prefix=prefix)
        .filter((F.col("node_id") == 1) & F.col("feature").isNotNull())
        .select("model_name", "tree_id", "feature", "threshold", "categories")
        .orderBy("model_name", "tree_id")
        .collect()
    )
    bean = read_table(spark, data_dir, "bean_samples")
    entries = []
    for r in roots:
        if r["feature"] not in bean.columns:
            raise M.ModelError(f"root split uses a column the table lacks: {r['feature']}")
        v = F.col(r["feature"])
        if r["threshold"] is not None:
            dv = v.cast("double")
            child = F.when(dv <= F.lit(r["threshold"]), F.lit(2)).when(dv > F.lit(r["threshold"]), F.lit(3))
        else:
            members = F.array(*[F.lit(c) for c in (r["categories"] or [])]).cast("array<string>")
            child = F.when(v.isNull(), F.lit(None)).when(F.array_contains(members, v.cast("string")), F.lit(2)).otherwise(F.lit(3))
        entries.append(
            F.struct(F.lit(r["model_name"]).alias("model_name"), F.lit(r["tree_id"]).cast("int").alias("tree_id"), child.cast("long").alias("node_id"))
        )
    if not entries:
        return bean.select(
            F.lit(None).cast("string").alias("model_name"), F.lit(None).cast("int").alias("tree_id"),
            "sample_id", F.lit(None).cast("long").alias("node_id"),
        ).limit(0)
    out = bean.select("sample_id", F.inline(F.array(*entries)))
    return out.filter(F.col("node_id").isNotNull()).select("model_name", "tree_id", "sample_id", "node_id")


def _class_counts_by_node(scored_leaf_label: DataFrame, classes=BEAN_CLASSES) -> DataFrame:
    """Counts per (node, class) from counts per (leaf, class): each leaf's count is added to all its ancestors."""
    anc = F.expr("transform(sequence(0, cast(floor(log2(leaf)) as int)), j -> shiftright(leaf, j))")
    expanded = scored_leaf_label.select(F.explode(anc).alias("node_id"), "label", "cnt")
    return expanded.groupBy("node_id").agg(
        *[F.sum(F.when(F.col("label") == c, F.col("cnt")).otherwise(0)).alias(f"c{i}") for i, c in enumerate(classes)]
    )


def model_node_stats(spark: SparkSession, data_dir: str, model: str = "bean_tree_a") -> DataFrame:
    """Every node of the stored tree re-measured on the labelled bean samples.

    Samples are reduced to counts per (leaf, class) before each leaf's count
    is added to its ancestors, so the expansion is bounded by the model size.
    """
    rows = known_classes(_bean_samples(spark, data_dir)).select("sample_id", "label", *BEAN_MODEL_FEATURES)
    scored = _score_bean(spark, data_dir, rows, [model])
    reached = distinct_samples(scored.select("sample_id", F.col("leaves")[0]["leaf"].alias("leaf"), "label"))
    leaf_label = reached.groupBy("leaf", "label").agg(F.count(F.lit(1)).alias("cnt"))
    per_node = _class_counts_by_node(leaf_label)
    nodes = M.model_nodes(_models(spark, data_dir), names=[model]).select("node_id")
    k = len(BEAN_CLASSES)
    joined = nodes.join(per_node, "node_id", "left")
    counts = [F.coalesce(F.col(f"c{i}"), F.lit(0).cast("long")) for i in range(k)]
    n = sum(counts[1:], counts[0])
    arr = F.array(*counts)
    classes = F.array(*[F.lit(c) for c in BEAN_CLASSES])
    majority = F.element_at(classes, F.array_position(arr, F.array_max(arr)).cast("int"))
    return joined.select(
        "node_id",
        n.alias("n"),
        arr.alias("class_counts"),
        gini_of(counts, n).alias("impurity"),
        F.when(n > 0, majority).alias("prediction"),
    )


def stored_split_health(spark: SparkSession, data_dir: str, names=("bean_tree_a", "bean_forest_b"), min_instances: int = 10, min_info_gain: float = 0.01) -> DataFrame:
    """Which stored splits still separate the classes: each one scored on the labelled samples that reach it.

    A sample's path tells its side at every node on it: left leads to 2k. Splits that
    no sample reaches have no rows, gain 0 and are not valid.
    """
    nodes = M.model_nodes(_models(spark, data_dir), names=list(names))
    M.check_model(nodes, BEAN_MODEL_FEATURES)
    rows = known_classes(_bean_samples(spark, data_dir)).select("sample_id", "label", *BEAN_MODEL_FEATURES)
    nums, strs = M.feature_arrays(BEAN_MODEL_FEATURES)
    viewed = rows.select("sample_id", "label", nums.alias("_nums"), strs.alias("_strs"), F.explode(F.array(*[F.lit(n) for n in names])).alias("model_name"))
    joined = M.attach_models(viewed, M.compile_models(nodes, BEAN_MODEL_FEATURES))
    paths = F.transform("trees", lambda t: F.struct(t["tree_id"].alias("tree_id"), M.path_of(t["nodes"], F.col("max_depth"), F.col("_nums"), F.col("_strs")).alias("path")))
    walked = joined.select("model_name", "sample_id", "label", paths.alias("paths")).dropDuplicates(["model_name", "sample_id"])
    steps = walked.select("model_name", "label", F.inline("paths")).select("model_name", "tree_id", "label", "path", F.posexplode("path").alias("at", "node_id"))
    sides = steps.where(F.col("at") < F.size("path") - 1).withColumn("goes_left", F.col("path")[F.col("at") + 1] == F.col("node_id") * 2)
    keys = ["model_name", "tree_id", "node_id"]
    scored = G.score_sides(sides, keys, "label", min_instances, min_info_gain)
    splits = nodes.where("feature is not null").select(*keys, "feature", F.col("gain").alias("stored_gain"))
    zero = F.lit(0).cast("long")
    return splits.join(scored, keys, "left").select(
        *keys, "feature", F.coalesce("left_rows", zero).alias("left_rows"), F.coalesce("right_rows", zero).alias("right_rows"),
        "stored_gain", F.coalesce("gain", F.lit(0.0)).alias("gain"), F.coalesce("valid", F.lit(False)).alias("valid"),
    )


def pruned_model_scores(spark: SparkSession, data_dir: str, names=("bean_tree_a", "bean_forest_b"), limit: float = 0.005) -> DataFrame:
    """Prediction and votes of stored models pruned at ``limit``, without storing a pruned model first.

    A split whose gain is unknown is kept.
    """
    nodes = M.model_nodes(_models(spark, data_dir), names=list(names))
    M.check_model(nodes, BEAN_MODEL_FEATURES)
    pruned = M.pruned_nodes(nodes.withColumn("gain", F.coalesce("gain", F.lit(float("inf")))), limit)
    rows = _bean_samples(spark, data_dir).select("sample_id", *BEAN_MODEL_FEATURES, F.explode(F.array(*[F.lit(n) for n in names])).alias("model_name"))
    scored = M.score(rows, pruned, BEAN_MODEL_FEATURES)
    return scored.select("model_name", "sample_id", "prediction", F.col("votes").cast("int").alias("votes")).dropDuplicates(["model_name", "sample_id"])


def model_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees, nodes, leaves, maximum depth and features used of each stored model."""
    return M.model_shape(M.model_nodes(_models(spark, data_dir)))


def model_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of each stored model from its node sizes and gains."""
    imp = M.feature_importances(M.model_nodes(_models(spark, data_dir)))
    return imp.select("model_name", "feature", "importance", F.col("rank").cast("int").alias("rank"))


def tree_prune(spark: SparkSession, data_dir: str, min_impurity_decrease: float = 0.005) -> DataFrame:
    """Stored models with every weak split collapsed into a majority-class leaf."""
    pruned = M.pruned_nodes(M.model_nodes(_models(spark, data_dir)), min_impurity_decrease)
    return pruned.select("model_name", "tree_id", "node_id", "depth", "feature", "threshold", "categories", "gain", "prediction")


def prune_accuracy_tradeoff(spark: SparkSession, data_dir: str, model: str = "bean_tree_a", limits=PRUNE_LIMITS) -> DataFrame:
    """Size and accuracy of the stored tree pruned at each limit.

    Samples are scored once against the unpruned tree and reduced to counts
    per (leaf, class). A pruned tree keeps a prefix of every path, so a
    sample's pruned leaf is the surviving leaf among its original leaf's
    ancestors; each limit then only touches model-sized tables.
    """
    rows = known_classes(_bean_samples(spark, data_dir)).select("sample_id", "label", *BEAN_MODEL_FEATURES)
    scored = _score_bean(spark, data_dir, rows, [model])
    reached = distinct_samples(scored.select("sample_id", F.col("leaves")[0]["leaf"].alias("leaf"), "label"))
    leaf_label = reached.groupBy("leaf", "label").agg(F.count(F.lit(1)).alias("cnt"))
    anc = F.expr("transform(sequence(0, cast(floor(log2(leaf)) as int)), j -> shiftright(leaf, j))")
    leaf_anc = leaf_label.select("leaf", "label", "cnt", F.explode(anc).alias("node_id"))
    nodes = M.model_nodes(_models(spark, data_dir), names=[model])
    parts = []
    for limit in limits:
        pruned = M.pruned_nodes(nodes, float(limit))
        leaves = pruned.filter(F.col("feature").isNull()).select("node_id", "prediction")
        hit = leaf_anc.join(F.broadcast(leaves), "node_id")
        acc = hit.agg(
            F.sum("cnt").alias("samples"),
            F.sum(F.when(F.col("prediction") == F.col("label"), F.col("cnt")).otherwise(0)).alias("correct"),
        )
        size = pruned.agg(F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("feature").isNull()).alias("leaves"))
        key = F.lit(float(limit)).alias("limit_value")
        parts.append(
            size.select(key, "nodes", "leaves").join(acc.select(key, "samples", "correct"), "limit_value").select(
                "limit_value", "nodes", "leaves",
                F.coalesce("samples", F.lit(0).cast("long")).alias("samples"),
                F.coalesce("correct", F.lit(0).cast("long")).alias("correct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "accuracy", F.when(F.col("samples") > 0, F.col("correct") / F.col("samples").cast("double"))
    )


def stored_model_accuracy(spark: SparkSession, data_dir: str, names=("bean_tree_a", "bean_forest_b")) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of stored models on every labelled bean sample."""
    rows = known_classes(_bean_samples(spark, data_dir)).select("sample_id", "label", *BEAN_MODEL_FEATURES)
    scored = _score_bean(spark, data_dir, rows, list(names))
    scored = scored.select("sample_id", "model_name", "label", "prediction").dropDuplicates(["sample_id", "model_name"])
    return Mt.evaluate(scored, ["model_name"])


def batch_score_table(spark: SparkSession, data_dir: str, model: str = "credit_tree_c", output_dir: str | None = None) -> DataFrame:
    """Score every credit account with the stored credit tree and write the predictions as a Parquet table.

    Fails when the model is missing or uses a column the table lacks. Each
    run writes a table of its own.
    """
    profiles = read_table(spark, data_dir, "credit_profiles")
    nodes = M.model_nodes(_models(spark, data_dir), names=[model])
    M.check_model(nodes, profiles.columns)
    features = list(CREDIT_FEATURES)
    rows = profiles.select("account_id", *features).withColumn("model_name", F.lit(model))
    scored = M.score(rows, nodes, features)
    out = scored.select("account_id", F.col("leaves")[0]["leaf"].alias("leaf_id"), "prediction")
    path = new_version(spark, f"batch_scores/{model}", output_dir)
    out.write.parquet(path)
    return spark.read.parquet(path)
