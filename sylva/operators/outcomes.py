"""Credit outcomes: the current default label of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_labels(outcomes: DataFrame) -> DataFrame:
    """``(account_id, label)``: the non-NULL outcome with the latest observed_at, ties to 1.

    One aggregation with a struct maximum (time first, then the label), so
    an account with many revisions is reduced map-side.
    """
    known = outcomes.filter(F.col("default_next_month").isNotNull())
    latest = known.groupBy("account_id").agg(F.max(F.struct("observed_at", "default_next_month")).alias("m"))
    return latest.select("account_id", F.col("m.default_next_month").cast("int").alias("label"))
