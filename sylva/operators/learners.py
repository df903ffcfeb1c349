"""Trees and forests for any table: give a DataFrame, its features and its label column.

A fitted model is a node table in the stored-model layout, so it can be
written as Parquet, pruned, described and scored like any stored model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators import binning as B
from sylva.operators import models as M
from sylva.operators import sampling as R
from sylva.operators import trees as T
from sylva.operators.prepare import indexed, label_vocabulary
from sylva.session import cut_lineage


def binned_values(rows: DataFrame, features: Sequence[str], max_bins: int) -> DataFrame:
    """``rows`` with each feature value replaced by the largest value of its equal-frequency bin.

    Values of a feature's highest bin become NULL. Missing values fall right
    of every threshold, as the highest bin does, so a tree grown on the result
    searches exactly the edges between bins and keeps original thresholds.
    """
    def present(f: str) -> str:
        return f"nullif(cast(`{f}` as double), cast('NaN' as double))"

    others = [F.col(f"`{c}`") for c in rows.columns if c not in features]
    clean = rows.select(*others, *[F.expr(present(f)).alias(f) for f in features])
    edges = B.fit_equal_frequency(clean.select(*[f"`{f}`" for f in features]), list(features), max_bins)
    return clean.select(*others, *[B.bin_top(f, edges[f]).alias(f) for f in features])


def _training_rows(df: DataFrame, features: Sequence[str], label: str, extra: Sequence[str], max_bins: int | None):
    """Labelled rows with a 0-based ``label_idx``, and the sorted class list."""
    rows = df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*extra, *features])], F.col(f"`{label}`").cast("string").alias("_label"))
    rows = cut_lineage(rows.where("_label is not null"))
    classes = label_vocabulary(rows, "_label")
    if not classes:
        raise ValueError("empty training table")
    rows = indexed(rows, classes, "_label").drop("_label")
    return (binned_values(rows, features, max_bins) if max_bins else rows), classes


def fit_tree(df: DataFrame, features: Sequence[str], label: str, *, name: str = "tree", max_bins: int | None = None, **limits) -> DataFrame:
    """Fit one tree on the rows of ``df`` that have a label, and return its node table.

    Every observed value may become a threshold; with ``max_bins``, only the
    edges of that many equal-frequency bins. ``limits`` are ``max_depth``,
    ``min_instances``, ``min_info_gain`` and ``criterion`` of the trainer.
    """
    rows, classes = _training_rows(df, features, label, [], max_bins)
    return T.as_model(T.grow(rows, features, classes, **limits), name)


def fit_forest(
    df: DataFrame, features: Sequence[str], label: str, key: str, *, name: str = "forest", num_trees: int = 10,
    fraction: float = 0.8, strategy: str | int = "auto", seed: int = 7, max_bins: int | None = None, **limits,
) -> DataFrame:
    """Fit a random forest and return its node table.

    ``key`` identifies a row: it fixes how often each tree draws the row,
    whatever the partitioning. Each tree sees its own subset of the features.
    """
    rows, classes = _training_rows(df, features, label, [key], max_bins)
    catalog = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    allowed = R.allowed_positions(R.feature_subsets(catalog, num_trees, strategy, seed), features)
    drawn = rows.withColumn("draws", R.bootstrap_draws(F.col(f"`{key}`"), num_trees, fraction, seed))
    nodes = T.grow(drawn, features, classes, groups=["tree_id"], draws="draws", allowed=allowed, **limits)
    return T.as_model(nodes, name)


def predict(df: DataFrame, model: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with the ``prediction`` of a fitted model; a forest gives each tree one vote."""
    M.check_model(model, features)
    name = model.select("model_name").first()[0]
    scored = M.score(df.withColumn("model_name", F.lit(name)), model, features)
    return scored.select(*[F.col(f"`{c}`") for c in df.columns], "prediction")
