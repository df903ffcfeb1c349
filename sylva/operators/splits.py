"""Split search: one class histogram scores every threshold of every feature.

The plan for a set of nodes (a node is any grouping: a lot, a tree node, a
(tree, node) pair) is:

1. unpivot rows to ``(keys, fpos, value, label, weight)``, dropping NULL and
   NaN values (they never become candidates, but they stay in the node
   totals and therefore fall on the right side of every threshold);
2. aggregate to the class histogram ``(keys, fpos, value) -> c0..c{k-1}``
   with map-side partial aggregation;
3. take running sums of the histogram in value order. The running sum is
   split into value buckets cut at approximate quantiles, so a root node
   with billions of distinct values is summed by many tasks at once; each
   bucket then adds the exact total of the buckets before it;
4. score every candidate against the node totals and keep the best per
   node with one aggregation.

Counts stay in one column per class so the arithmetic is code-generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.impurity import entropy_of, gini_of, split_info_of, sum_sql


CRITERIA = ("gini", "entropy")


def check_criterion(criterion: str) -> None:
    if criterion not in CRITERIA:
        raise ValueError(f"criterion {criterion!r} is not one of {', '.join(CRITERIA)}")


def _c(prefix: str, k: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(k)]


def _q(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def class_sums(label: str, k: int, weight: str | None = None, prefix: str = "c") -> list[Column]:
    """One summed column per class: rows (or weights) whose label index is i."""
    w = f"CAST({_q(weight)} AS BIGINT)" if weight else "CAST(1 AS BIGINT)"
    return [
        F.expr(f"sum(CASE WHEN {_q(label)} = {i} THEN {w} ELSE CAST(0 AS BIGINT) END)").alias(f"{prefix}{i}")
        for i in range(k)
    ]


def unpivot_features(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    carry: Sequence[str] = (),
    allowed: str | None = None,
    keep_missing: bool = False,
) -> DataFrame:
    """``(keys, carry, fpos, value)``: one row per input row and feature.

    NaN is read as missing. Missing values are dropped unless
    ``keep_missing``, in which case they stay as NULL. ``allowed`` names an
    array column of feature positions a row may use (a forest tree's
    feature subset); other features are skipped.
    """
    def as_value(f: str) -> str:
        v = f"CAST({_q(f)} AS DOUBLE)"
        return f"CASE WHEN NOT isnan({v}) THEN {v} END"

    # One SQL expression for the whole unpivot: a single call to build however many features.
    structs = ", ".join(f"named_struct('fpos', {i}, 'value', {as_value(f)})" for i, f in enumerate(features))
    cols = [*keys, *carry] + ([allowed] if allowed else [])
    out = df.select(*cols, F.expr(f"inline(array({structs}))"))
    cond = None if keep_missing else F.col("value").isNotNull()
    if allowed:
        inside = F.array_contains(F.col(allowed), F.col("fpos"))
        cond = inside if cond is None else cond & inside
    if cond is not None:
        out = out.filter(cond)
    return out.drop(allowed) if allowed else out


def node_totals(df: DataFrame, keys: Sequence[str], label: str, k: int, weight: str | None = None) -> DataFrame:
    """``(keys, t0..t{k-1}, n)``: class totals per node, NULL and NaN feature values included."""
    tot = df.groupBy(*keys).agg(*class_sums(label, k, weight, prefix="t"))
    return tot.withColumn("n", F.expr(sum_sql(["CAST(0 AS BIGINT)", *_c("t", k)])))


def class_histogram(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int,
    weight: str | None = None,
    allowed: str | None = None,
    keep_missing: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """``(keys, fpos, value, c0..c{k-1})``: class counts per node, feature and observed value.

    ``tasks`` is for mostly distinct values, where counting before the exchange saves nothing:
    the values are dealt out to so many tasks first, and each counts its own.

    With ``keep_missing`` the rows whose value is NULL or NaN are counted
    under a NULL value, so each (node, feature) group also carries the
    node's totals.
    """
    carry = [label] + ([weight] if weight else [])
    long_rows = unpivot_features(df, keys, features, carry=carry, allowed=allowed, keep_missing=keep_missing)
    long_rows = long_rows.repartition(tasks, *keys, "fpos", "value") if tasks else long_rows
    return long_rows.groupBy(*keys, "fpos", "value").agg(*class_sums(label, k, weight))


MAX_BUCKETS = 64
# Rows one task sums comfortably in a single window; above this the running
# sums of a (node, feature) are split into buckets.
ROWS_PER_WINDOW = 4_000_000


def default_buckets(spark, rows: int | None = None) -> int:
    """Running-sum buckets per feature: one per shuffle partition, at most ``MAX_BUCKETS``.

    At the root of a large table every feature is then summed by up to 64
    tasks instead of one. When the row count is known and small enough for
    one task per feature, no buckets are used, which saves three stages.
    """
    if rows is not None and rows <= ROWS_PER_WINDOW:
        return 1
    return max(1, min(MAX_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions", "8"))))


def feature_cuts(df: DataFrame, features: Sequence[str], buckets: int | None = None) -> dict[int, list[float]]:
    """Approximate quantile cut points of each feature, from one aggregation over the rows.

    They only balance the running-sum tasks, so their accuracy never
    changes a result. The collected list is bounded by features x buckets.
    Empty when one window per feature is enough for the measured size.
    """
    return count_and_cuts(df, features, buckets)[1]


def count_and_cuts(df: DataFrame, features: Sequence[str], buckets: int | None = None) -> tuple[int, dict[int, list[float]]]:
    """Row count and feature cut points from one aggregation (no cuts when the table is small)."""
    use = buckets if buckets is not None else default_buckets(df.sparkSession)
    probs = [i / use for i in range(1, use)] if use > 1 else []
    aggs = [F.count(F.lit(1)).alias("rows")]
    if probs:
        clean = [F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features]
        aggs += [F.percentile_approx(c, probs, 10 * use).alias(f"q{i}") for i, c in enumerate(clean)]
    row = df.agg(*aggs).first()
    rows = int(row["rows"])
    if buckets is None and default_buckets(df.sparkSession, rows) <= 1:
        return rows, {}
    cuts = {i: sorted(set(row[f"q{i}"] or [])) for i in range(len(features))} if probs else {}
    return rows, cuts


def search_metadata(
    df: DataFrame, label: str, features: Sequence[str], buckets: int | None = None, limit: int = 4096
) -> tuple[list[str], dict[int, list[float]]]:
    """Sorted label vocabulary and feature cut points, fitted in one pass over the rows.

    With ``buckets`` None the bucket count follows the measured row count
    (see ``default_buckets``); the approximate quantiles are then computed
    in the same pass and dropped when the table is small.
    """
    probs_buckets = buckets if buckets is not None else default_buckets(df.sparkSession)
    probs = [i / probs_buckets for i in range(1, probs_buckets)] if probs_buckets > 1 else []
    aggs = [F.array_sort(F.collect_set(F.col(label))).alias("classes"), F.count(F.lit(1)).alias("rows")]
    if probs:
        clean = [F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features]
        aggs += [F.percentile_approx(c, probs, 10 * probs_buckets).alias(f"q{i}") for i, c in enumerate(clean)]
    row = df.agg(*aggs).first()
    classes = list(row["classes"] or [])
    if len(classes) > limit:
        raise ValueError(f"more than {limit} distinct labels in {label}")
    if buckets is None and default_buckets(df.sparkSession, int(row["rows"])) <= 1:
        return classes, {}
    cuts = {i: sorted(set(row[f"q{i}"] or [])) for i in range(len(features))} if probs else {}
    return classes, cuts


def _search(points: list[float], lo: int, hi: int, value: str) -> str:
    """SQL for the number of ``points[lo:hi]`` below ``value`` plus ``lo``, by binary search."""
    if lo >= hi:
        return str(lo)
    mid = (lo + hi) // 2
    return (
        f"CASE WHEN {value} > CAST('{float(points[mid])!r}' AS DOUBLE) THEN {_search(points, mid + 1, hi, value)} "
        f"ELSE {_search(points, lo, mid, value)} END"
    )


def bucket_of(cuts: dict[int, list[float]], value: str = "value", pos: str = "fpos") -> Column:
    """Number of a feature's cut points below the value: a monotone bucket id.

    One SQL expression: a binary search over each feature's sorted cut
    points, so a row costs about log2(buckets) comparisons and the plan
    grows only linearly with features x buckets.
    """
    branches = [
        f"WHEN {pos} = {int(fpos)} THEN {_search(points, 0, len(points), value)}"
        for fpos, points in sorted(cuts.items())
        if points
    ]
    if not branches:
        return F.lit(0)
    return F.expr(f"CASE {' '.join(branches)} ELSE 0 END")


def _row_count(k: int) -> Column:
    return F.expr(sum_sql(_c("c", k))).alias("vrows")


def running_counts(
    hist: DataFrame,
    keys: Sequence[str],
    k: int,
    cuts: dict[int, list[float]] | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """``(keys, fpos, value, vrows, c0.., l0.., t0..)`` for every non-NULL value of a histogram built with missing values.

    ``l_i`` counts class-i rows with feature <= value and ``t_i`` all
    class-i rows of the node, missing values included. Without cuts the
    running sum is one window per (node, feature). With cuts each
    (node, feature, bucket) is summed by its own task and then adds the
    exact totals of the buckets before it, so one huge node does not
    serialise on one task.

    ``totals`` may give the node totals ``(keys, t0..)`` when the caller
    already has them (one row per node); they are then joined in instead
    of summed over the whole (node, feature) group, which would hold every
    value of the group in the window's buffer.
    """
    part = [*keys, "fpos"]
    if not cuts:
        w = Window.partitionBy(*part).orderBy(F.col("value").asc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        if totals is not None:
            # Missing values sort last, so dropping them first leaves every running sum unchanged.
            out = hist.filter(F.col("value").isNotNull()).select(
                *part,
                "value",
                _row_count(k),
                *[F.col(f"c{i}") for i in range(k)],
                *[F.sum(f"c{i}").over(w).alias(f"l{i}") for i in range(k)],
            )
            return out.join(totals.select(*keys, *_c("t", k)), list(keys))
        w_all = Window.partitionBy(*part)
        out = hist.select(
            *part,
            "value",
            _row_count(k),
            *[F.col(f"c{i}") for i in range(k)],
            *[F.sum(f"c{i}").over(w).alias(f"l{i}") for i in range(k)],
            *[F.sum(f"c{i}").over(w_all).alias(f"t{i}") for i in range(k)],
        )
        return out.filter(F.col("value").isNotNull())
    missing_bucket = max(len(v) for v in cuts.values()) + 1 if cuts else 1
    bucketed = hist.withColumn("bucket", F.when(F.col("value").isNull(), F.lit(missing_bucket)).otherwise(bucket_of(cuts)))
    w_in = Window.partitionBy(*part, "bucket").orderBy(F.col("value").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = bucketed.select(
        *part,
        "bucket",
        "value",
        _row_count(k),
        *[F.col(f"c{i}") for i in range(k)],
        *[F.sum(f"c{i}").over(w_in).alias(f"l{i}") for i in range(k)],
    )
    # The last running value of a bucket is its total; the rows are already clustered by bucket.
    bucket_tot = inner.groupBy(*part, "bucket").agg(*[F.max(f"l{i}").alias(f"b{i}") for i in range(k)])
    w_off = Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*part)
    offsets = bucket_tot.select(
        *part,
        "bucket",
        *[F.coalesce(F.sum(f"b{i}").over(w_off), F.lit(0).cast("long")).alias(f"o{i}") for i in range(k)],
        *[F.sum(f"b{i}").over(w_all).alias(f"t{i}") for i in range(k)],
    )
    joined = inner.filter(F.col("value").isNotNull()).join(offsets, [*part, "bucket"])
    return joined.select(
        *part,
        "value",
        "vrows",
        *[F.col(f"c{i}") for i in range(k)],
        *[(F.col(f"l{i}") + F.col(f"o{i}")).alias(f"l{i}") for i in range(k)],
        *[F.col(f"t{i}") for i in range(k)],
    )


def score_candidates(
    running: DataFrame,
    keys: Sequence[str],
    k: int,
    criterion: str = "gini",
) -> DataFrame:
    """Score every ``(node, feature, value)`` candidate.

    Returns ``keys, fpos, threshold, n, left_rows, right_rows,
    parent_impurity, left_impurity, right_impurity, gain`` and, for entropy,
    ``info_gain`` and ``split_info``; with entropy, ``gain`` is the gain
    ratio (0 when the split information is 0).
    """
    check_criterion(criterion)
    df = running
    # The formulas are SQL text so that each is built with one call however many classes there are.
    left = _c("l", k)
    tot = _c("t", k)
    right = [f"(t{i} - l{i})" for i in range(k)]
    n_left = sum_sql(left)
    n = sum_sql(tot)
    n_right = f"({n} - {n_left})"
    measure = gini_of if criterion == "gini" else entropy_of
    out = df.select(
        *keys,
        "fpos",
        F.col("value").alias("threshold"),
        F.expr(n).alias("n"),
        F.expr(n_left).alias("left_rows"),
        F.expr(n_right).alias("right_rows"),
        measure(tot, n).alias("parent_impurity"),
        measure(left, n_left).alias("left_impurity"),
        measure(right, n_right).alias("right_impurity"),
    )
    weighted = (
        F.col("left_rows").cast("double") * F.col("left_impurity") + F.col("right_rows").cast("double") * F.col("right_impurity")
    ) / F.col("n").cast("double")
    if criterion == "gini":
        return out.withColumn("gain", F.col("parent_impurity") - weighted)
    out = out.withColumn("info_gain", F.col("parent_impurity") - weighted).withColumn(
        "split_info", split_info_of("left_rows", "right_rows")
    )
    ratio = (
        F.when(F.col("split_info") == 0, F.lit(0.0))
        .when(F.col("info_gain") > 0, F.col("info_gain") / F.col("split_info"))
        .otherwise(F.col("info_gain"))
    )
    return out.withColumn("gain", ratio)


def rounded_gain(c: Column | str = "gain") -> Column:
    """Gains are compared after rounding to 10 places so float noise cannot break ties."""
    x = F.col(c) if isinstance(c, str) else c
    return F.floor(x * F.lit(1e10) + F.lit(0.5)) / F.lit(1e10)


def best_per_node(
    scored: DataFrame,
    keys: Sequence[str],
    min_info_gain: float | None = None,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Highest rounded gain per node; ties to the lower feature position, then the lower threshold.

    With ``min_info_gain``, only candidates with rounded gain > 0 and
    > ``min_info_gain`` compete (equality fails), so nodes without such a
    candidate have no row.
    """
    cand = scored.withColumn("gain_r", rounded_gain())
    fields = ["fpos", "threshold", "gain_r", *payload]
    entry = F.struct((-F.col("gain_r")).alias("neg_gain"), *[F.col(f) for f in fields])
    if min_info_gain is not None:
        # The limit is applied inside the aggregate: a Filter here would be
        # pushed into the join below and re-evaluate the whole gain formula.
        ok = (F.col("gain_r") > F.lit(0.0)) & (F.col("gain_r") > F.lit(float(min_info_gain)))
        entry = F.when(ok, entry)
    best = cand.groupBy(*keys).agg(F.min(entry).alias("best")).filter(F.col("best").isNotNull())
    return best.select(*keys, *[F.col(f"best.{f}").alias(f) for f in fields])


def split_search(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int,
    criterion: str = "gini",
    weight: str | None = None,
    cuts: dict[int, list[float]] | None = None,
) -> DataFrame:
    """All candidates of all nodes, scored. ``df`` holds ``keys``, the features and a 0-based ``label``."""
    hist = class_histogram(df, keys, features, label, k, weight, keep_missing=True)
    running = running_counts(hist, keys, k, cuts)
    return score_candidates(running, keys, k, criterion)


def feature_names(scored: DataFrame, features: Sequence[str], pos: str = "fpos", name: str = "feature") -> DataFrame:
    """Replace a feature position column by the feature's name."""
    names = F.array(*[F.lit(f) for f in features])
    return scored.withColumn(name, F.element_at(names, F.col(pos) + 1))
