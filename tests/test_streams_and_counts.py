"""Streams keep separate state per job and source, and impurities hold for very large counts."""

from __future__ import annotations

import datetime as dt

from sylva.operators.impurity import impurity_by
from sylva.sources.tables import HOLDOUT_SCORES_SCHEMA
from sylva.streaming import holdout, sinks


def test_rows_a_microsecond_apart_differ(spark):
    at = dt.datetime(2025, 3, 1, 12, 0, 0, 5)
    rows = [(1, "m", at + dt.timedelta(microseconds=k), "NAVY", "NAVY", [1.0]) for k in (0, 1, 1)]
    df = spark.createDataFrame(rows, HOLDOUT_SCORES_SCHEMA)
    assert df.select(holdout.row_hash(df.columns)).distinct().count() == 2


def test_state_folder_follows_the_source(spark, tmp_path):
    source = tmp_path / "t.parquet"
    source.write_bytes(b"one")
    first = sinks.state_folder(spark, "/out", "scores", str(source))
    assert first == sinks.state_folder(spark, "/out", "scores", str(source))
    assert first != sinks.state_folder(spark, "/out", "counts", str(source))
    source.write_bytes(b"other")
    assert first != sinks.state_folder(spark, "/out", "scores", str(source))
    before = sinks.state_folder(spark, "/out", "scores", str(tmp_path))
    (tmp_path / "u.parquet").write_bytes(b"more")
    assert before == sinks.state_folder(spark, "/out", "scores", str(tmp_path))


def test_gini_of_ten_billion_rows_per_label(spark):
    df = spark.createDataFrame([("a", "x", 10**10), ("a", "y", 10**10)], "g string, label string, w long")
    row = impurity_by(df, ["g"], "label", "w").first()
    assert (row["n"], row["gini"], row["entropy"]) == (2 * 10**10, 0.5, 1.0)
