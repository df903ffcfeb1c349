"""Exact split search that counts single values only where a split can still win.

The values of each feature are cut into intervals at approximate quantiles. One
pass counts the labels per node, feature and interval, which is a small table however
many rows there are. It gives the exact gain at the end of every interval, and a
limit for the gains inside it: no split there beats a tree that would sort the
interval's own rows perfectly. A second pass counts the single values of those intervals alone
whose limit reaches the best gain known. The cut points steer the work and never a result.

Labels stay rows, so their number is free. What a side's impurity needs is one sum over
its labels, of squared counts or of ``count * log2(count)``. It is carried from value to value
by what each (value, label) count changes, as decimals, so that nothing is lost when
a small side remains of a large one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.splits import check_criterion, rounded_gain
from sylva.session import cut_lineage

INTERVALS = 256
#: With many groups the intervals are wider, so that one holds about this many rows of an average group.
ROWS_PER_INTERVAL = 32
FEWEST_INTERVALS = 8
#: Interval of missing values, after all others.
MISSING = 1 << 30
#: Most values that one task should sort; larger tables get more tasks.
VALUES_PER_TASK = 1 << 19


def _number(feature: str) -> Column:
    value = F.col(f"`{feature}`").cast("double")
    return F.when(~F.isnan(value), value)


def tasks_for(df: DataFrame, values: int) -> int:
    """Number of tasks among which to divide so many values: what one task holds does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-values // VALUES_PER_TASK))


def _cut_points(quantiles: Sequence[float]) -> list[float]:
    """Increasing cut points; a value that fills several quantiles gets an interval of its own."""
    frequent = [math.nextafter(v, math.inf) for v, times in Counter(quantiles).items() if times > 1]
    return sorted({v for v in [*quantiles, *frequent] if math.isfinite(v)}) or [0.0]


def interval_cuts(df: DataFrame, features: Sequence[str], intervals: int = INTERVALS, groups: Sequence[str] = ()) -> tuple[int, list[list[float]]]:
    """The number of rows, and increasing cut points per feature, fewer than ``2 * intervals``, from one aggregation.

    Each value of ``groups`` is searched on its own. Narrow intervals would hold a row or two
    of a small group, and counting them would save nothing over the rows themselves.
    """
    columns = [f"_value{i}" for i in range(len(features))]
    shares = ", ".join(f"{i / intervals!r}D" for i in range(1, intervals))
    cuts = [F.expr(f"percentile_approx({c}, array({shares}), {4 * intervals})") for c in columns]
    number = F.approx_count_distinct(F.xxhash64(*groups)) if groups else F.lit(0)
    wide = df.select(*groups, *[_number(f).alias(c) for f, c in zip(features, columns)])
    rows, several, *points = wide.agg(F.count(F.lit(1)), number, *cuts).first()
    step = max(1, min(intervals // FEWEST_INTERVALS, intervals * ROWS_PER_INTERVAL * several // max(rows, 1)))
    return rows, [_cut_points((found or [])[step - 1 :: step]) for found in points]


def with_cells(df: DataFrame, features: Sequence[str], cuts: list[list[float]], keep: Sequence[str]) -> DataFrame:
    """``keep`` beside two arrays in feature order: the ``values`` (NaN as NULL) and the ``cells``, their interval numbers.

    Both have one more entry, with the value 0, that stands for the row itself. Its counts are the labels of a node.
    """
    edge = float("inf")
    columns = [f"_value{i}" for i in range(len(features))]
    wide = df.select(*keep, *[_number(f).alias(c) for f, c in zip(features, columns)])
    splits = [[-edge, *points, edge] for points in cuts]
    cells = [f"_cell{i}" for i in range(len(features))]
    wide = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=cells, handleInvalid="keep").transform(wide)
    # Made by a generator: as plain columns the arrays would give the optimizer a constraint for every mix of their parts.
    arrays = F.struct(F.array(*columns, F.lit(0.0)).alias("values"), F.array(*[F.col(c).cast("int") for c in cells], F.lit(0)).alias("cells"))
    return wide.select(*keep, F.inline(F.array(arrays)))


def _entries(rows: DataFrame, keep: Sequence[str], n_features: int, allowed: str | None, whole: bool) -> DataFrame:
    """``keep, fpos, cell, value``: one row per row and feature. With ``whole``, missing values and the entry for the row itself are kept."""
    if allowed:
        # Only what the row may use is made, not every feature to be dropped again.
        usable = F.concat(F.filter(F.array_distinct(allowed), lambda f: f < n_features), F.array(F.lit(n_features)))
        out = rows.select(*keep, "cells", "values", F.explode(usable).alias("fpos")).withColumn("value", F.col("values")[F.col("fpos")])
    else:
        out = rows.select(*keep, "cells", F.posexplode("values").alias("fpos", "value"))
    out = out if whole else out.where((F.col("fpos") < n_features) & F.col("value").isNotNull())
    cell = F.col("cells")[F.col("fpos")]
    return out.select(*keep, "fpos", F.when(F.col("value").isNull(), MISSING).otherwise(cell).alias("cell"), "value")


def _rise(criterion: str, count: str, more: str) -> str:
    """SQL for how much a side's sum rises when ``more`` rows of one label join ``count``."""
    if criterion == "gini":
        return f"(CAST({more} AS DECIMAL(18,0)) * CAST(2 * {count} + {more} AS DECIMAL(19,0)))"
    term = "CAST(CASE WHEN {0} > 0 THEN {0} * log2({0}) ELSE 0 END AS DECIMAL(38,16))"
    return f"({term.format(f'({count} + {more})')} - {term.format(f'({count})')})"


def _impurity(criterion: str, total: str, rows: str) -> str:
    """SQL for the impurity of ``rows`` rows whose labels have the sum ``total``; 0 without rows."""
    n, s = f"CAST({rows} AS DOUBLE)", f"CAST({total} AS DOUBLE)"
    value = f"1 - {s} / ({n} * {n})" if criterion == "gini" else f"greatest(0D, log2({n}) - {s} / {n})"
    return f"(CASE WHEN {rows} > 0 THEN {value} ELSE 0D END)"


def _split_info(left: str, n: str) -> str:
    share = f"(CAST({left} AS DOUBLE) / {n})"
    return f"(CASE WHEN {left} > 0 AND {left} < {n} THEN -{share} * log2({share}) - (1 - {share}) * log2(1 - {share}) ELSE 0D END)"


def _scored(df: DataFrame, keys: Sequence[str], criterion: str, threshold: str, keep: Sequence[str] = ()) -> DataFrame:
    """Split statistics from ``n, node_sum`` and the left and right sums at a threshold."""
    out = df.select(
        *keys, "fpos", F.col(threshold).alias("threshold"), "n", "left_rows", (F.col("n") - F.col("left_rows")).alias("right_rows"),
        F.expr(_impurity(criterion, "node_sum", "n")).alias("parent_impurity"),
        F.expr(_impurity(criterion, "left_sum", "left_rows")).alias("left_impurity"),
        F.expr(_impurity(criterion, "right_sum", "(n - left_rows)")).alias("right_impurity"),
        *keep,
    )
    gain = F.expr("parent_impurity - (left_rows * left_impurity + right_rows * right_impurity) / n")
    if criterion == "gini":
        return out.withColumn("gain", gain)
    out = out.withColumn("info_gain", gain).withColumn("split_info", F.expr(_split_info("left_rows", "n")))
    return out.withColumn("gain", F.expr("CASE WHEN split_info = 0 THEN 0D WHEN info_gain > 0 THEN info_gain / split_info ELSE info_gain END"))


class SplitSearch:
    """The splits of some nodes over ``rows`` (with ``keys``, a label, ``values`` and ``cells``).

    A node is one value of ``keys``. ``contenders`` caches small tables that are used several
    times, until ``close``; a lost block is computed again from the rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], n_features: int, label: str, *, weight: str | None = None, allowed: str | None = None, criterion: str = "gini"):
        check_criterion(criterion)
        self.rows, self.keys, self.n_features, self.label = rows, list(keys), n_features, label
        self.criterion, self.allowed = criterion, allowed
        self.carried = [*self.keys, label, *([weight] if weight else [])]
        self.count = F.sum(F.col(weight).cast("long") if weight else F.lit(1).cast("long")).alias("c")
        self._held: list[DataFrame] = []
        entries = _entries(rows, self.carried, n_features, allowed, whole=True)
        self.counts = entries.groupBy(*self.keys, "fpos", "cell", label).agg(self.count, F.min("value").alias("low"), F.max("value").alias("high"))

    def _cached(self, df: DataFrame) -> DataFrame:
        self._held.append(df.persist())
        return df

    def close(self) -> None:
        for df in self._held:
            df.unpersist()

    def labels(self) -> DataFrame:
        """``keys, label, total``: how often each label occurs in each node."""
        return self.counts.where(F.col("fpos") == self.n_features).select(*self.keys, self.label, F.col("c").alias("total"))

    def _intervals(self, size: int | None = None) -> DataFrame:
        """Per interval the sums of both sides at its end, what it changes, and for its labels the rows before it.

        The counts are placed by node and feature once; every step below keeps that placing.
        ``size`` is their number, if known: with many nodes they are as many as the values.
        """
        place = [*self.keys, "fpos"]
        counts = self.counts.where(F.col("fpos") < self.n_features)
        counts = counts.repartition(tasks_for(counts, size), *place) if size else counts.repartition(*place)
        one_label = Window.partitionBy(*place, self.label)
        earlier = one_label.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.select("*", F.sum("c").over(one_label).alias("total"), F.coalesce(F.sum("c").over(earlier), F.lit(0).cast("long")).alias("before"))
        cells = counts.groupBy(*place, "cell").agg(
            F.sum("c").alias("c"), F.min("low").alias("low"), F.max("high").alias("high"), *self._changes(),
            F.sum(F.expr(f"CASE WHEN before = 0 THEN {_rise(self.criterion, '0L', 'total')} END")).alias("first_seen"),
            F.map_from_entries(F.collect_list(F.struct(self.label, F.struct("before", "total")))).alias("labels"),
        )
        node = Window.partitionBy(*place)
        upto = node.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cells = cells.select("*", F.sum("c").over(node).alias("n"), F.sum("first_seen").over(node).alias("node_sum"))
        return cells.select(
            "*", F.sum("c").over(upto).alias("left_rows"), F.sum("gained").over(upto).alias("left_sum"), (F.col("node_sum") - F.sum("lost").over(upto)).alias("right_sum"),
        ).where(F.col("cell") != MISSING)

    def _changes(self) -> list[Column]:
        """What the left side's sum gains and the right side's loses with a value or interval."""
        return [F.sum(F.expr(_rise(self.criterion, "before", "c"))).alias("gained"), F.sum(F.expr(_rise(self.criterion, "(total - before - c)", "c"))).alias("lost")]

    def _limit(self) -> Column:
        """No split inside an interval has a higher gain: the interval's own rows count as sorted perfectly."""
        start = "(left_rows - c)"
        left, right = _impurity(self.criterion, "(left_sum - gained)", start), _impurity(self.criterion, "right_sum", "(n - left_rows)")
        gain = f"({_impurity(self.criterion, 'node_sum', 'n')} - ({start} * {left} + (n - left_rows) * {right}) / n)"
        if self.criterion == "gini":
            return F.expr(gain)
        least = f"least({_split_info(f'({start} + 1)', 'n')}, {_split_info('least(left_rows, n - 1)', 'n')})"
        return F.expr(f"CASE WHEN {least} > 0 THEN {gain} / {least} ELSE double('infinity') END")

    def _inside(self, cells: DataFrame, size: int, keep: Sequence[str] = ()) -> DataFrame:
        """Every value of the given intervals, which hold ``size`` rows, scored. ``keep`` names columns of the intervals to add."""
        place = [*self.keys, "fpos", "cell"]
        # Without keys there are only a few hundred intervals per feature.
        wanted = cells.select(*place) if self.keys else F.broadcast(cells.select(*place))
        values = _entries(self.rows, self.carried, self.n_features, self.allowed, whole=False).join(wanted, place, "left_semi")
        counts = values.repartition(tasks_for(cells, size), *place).groupBy(*place, self.label, "value").agg(self.count)
        earlier = Window.partitionBy(*place, self.label).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
        known = F.col("labels")[F.col(self.label)]
        # Only the row's own label goes on: the map of all labels would be sorted along with every value.
        counts = counts.join(cells.select(*place, "labels"), place).select(*place, self.label, "value", "c", known["total"].alias("total"), known["before"].alias("at_start"))
        counts = counts.withColumn("before", F.col("at_start") + F.coalesce(F.sum("c").over(earlier), F.lit(0).cast("long")))
        steps = counts.groupBy(*place, "value").agg(F.sum("c").alias("rows"), *self._changes())
        upto = Window.partitionBy(*place).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = steps.select(*place, "value", F.col("rows").alias("own_rows"), *[F.sum(c).over(upto).alias(f"{c}_upto") for c in ("rows", "gained", "lost")])
        # What holds for a whole interval is added last, so it is not sorted along with every value either.
        start = cells.select(
            *place, "n", "node_sum", (F.col("left_rows") - F.col("c")).alias("start_rows"),
            (F.col("left_sum") - F.col("gained")).alias("start_left"), (F.col("right_sum") + F.col("lost")).alias("start_right"), *keep,
        )
        running = running.join(start, place).select(
            *self.keys, "fpos", "value", "n", "node_sum", (F.col("start_rows") + F.col("rows_upto")).alias("left_rows"),
            (F.col("start_left") + F.col("gained_upto")).alias("left_sum"), (F.col("start_right") - F.col("lost_upto")).alias("right_sum"), "own_rows", *keep,
        )
        return _scored(running, self.keys, self.criterion, "value", keep=["own_rows", *keep] if keep else [])

    def all_splits(self) -> DataFrame:
        """Every observed value of every feature as a threshold, scored."""
        # The small table of intervals is stored, so the plan that follows stays short.
        cells = cut_lineage(self._intervals())
        several = cells.where("low < high")
        size = several.agg(F.sum("c")).first()[0] or 0
        return _scored(cells.where("low = high"), self.keys, self.criterion, "high").unionByName(self._inside(several, size))

    def bin_edges(self, bins: int) -> DataFrame:
        """The largest value of every equal-frequency bin but the highest, scored, and how many a feature has as ``candidates``.

        The bin of a value follows from the number of smaller ones: it is the last of its bin if
        the next value has a higher one. Only intervals in which the bin changes are looked into.
        """
        feature = Window.partitionBy(*self.keys, "fpos")
        number = f"CASE WHEN present > 1 THEN least({bins - 1}, {{0}} * {bins} div (present - 1)) ELSE 0 END"
        changes = f"{number.format('left_rows')} > {number.format('(left_rows - {0})')}"
        cells = self._intervals().withColumn("present", F.max("left_rows").over(feature)).withColumn("own_rows", F.col("c"))
        cells = self._cached(cells.where(changes.format("c")))
        several = cells.where("low < high").drop("own_rows")
        size = several.agg(F.sum("c")).first()[0] or 0
        single = _scored(cells.where("low = high"), self.keys, self.criterion, "high", keep=["own_rows", "present"])
        edges = single.unionByName(self._inside(several, size, keep=["present"])).where("left_rows < present").where(changes.format("own_rows"))
        return edges.withColumn("candidates", F.count(F.lit(1)).over(feature))

    def contenders(self, per_feature: bool = False, min_rows: int = 0, min_gain: float | None = None) -> DataFrame:
        """Scored splits among which is the best one of each node, all its ties included.

        With ``per_feature`` the best one of each feature is among them. Nodes of at most
        ``min_rows`` rows are left out, and so may be splits whose gain is not above ``min_gain``.
        """
        self.counts = self._cached(self.counts)
        group = [*self.keys, *(["fpos"] if per_feature else [])]
        keep = ["cell", "c", "low", "left_sum", "right_sum", "node_sum", "gained", "lost", "labels"]
        ends = _scored(self._intervals(self.counts.count()).where(F.col("n") > min_rows), self.keys, self.criterion, "high", keep=keep)
        best = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
        ends = self._cached(ends.withColumn("known", F.max(rounded_gain()).over(best)).withColumn("most", self._limit()))
        open_ = (F.col("most") >= F.col("known") - 1e-9) & (F.col("low") < F.col("threshold"))
        if min_gain is not None:
            open_ &= F.col("most") > min_gain - 1e-9
        inside = self._cached(ends.where(open_))
        # This also gives the planner the table's real size, by which it picks the joins that follow.
        size = inside.agg(F.sum("c")).first()[0]
        if not size:
            return ends
        scored = self._inside(inside, size)
        return ends.select(*scored.columns).unionByName(scored)


def split_search(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, criterion: str = "gini", intervals: int = INTERVALS) -> SplitSearch:
    """A search over a table with one column per feature. Rows without a label are left out."""
    labelled = df.where(F.col(label).isNotNull())
    rows = with_cells(labelled, features, interval_cuts(labelled, features, intervals)[1], [*keys, label])
    return SplitSearch(rows, keys, len(features), label, criterion=criterion)
