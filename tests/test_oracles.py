"""Every job with a reference SQL statement is compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_root, duck
from frames import assert_same_rows
from sylva.plans import bean_stats, binning, credit, holdout, ingest, split_search
from sylva.streaming import holdout as holdout_stream

CASES = [
    (split_search, "root_split_search"),
    (split_search, "split_stats_gini"),
    (split_search, "best_split_feature"),
    (bean_stats, "row_counts"),
    (bean_stats, "class_distribution"),
    (bean_stats, "gini"),
    (bean_stats, "entropy"),
    (bean_stats, "majority_class"),
    (bean_stats, "centroid_multiclass"),
    (bean_stats, "information_gain"),
    (bean_stats, "gain_ratio"),
    (bean_stats, "index_labels"),
    (bean_stats, "split_threshold"),
    (bean_stats, "split_categorical"),
    (binning, "equal_frequency_bins"),
    (binning, "equal_frequency_bins_literal"),
    (binning, "ordered_discrete_bins"),
    (holdout, "confusion_matrix"),
    (holdout, "per_class_metrics"),
    (holdout, "holdout_evaluation_report"),
    (holdout, "roc_auc"),
    (credit, "credit_training_table"),
    (credit, "label_coverage"),
    (credit, "credit_csv_stage"),
    (credit, "centroid_binary"),
    (credit, "centroid_regression"),
    (credit, "order_by_centroid"),
    (credit, "credit_outcome_upsert"),
    (holdout_stream, "stream_holdout_metrics"),
    (ingest, "bean_ingest"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    actual = getattr(module, name)(spark, data_dir)
    expected = duck(data_dir).sql(getattr(module, name.upper() + "_SQL"))
    assert_same_rows(actual, expected)
