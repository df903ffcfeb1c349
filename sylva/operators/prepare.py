"""Preparing training rows: canonical labels, distinct samples, label vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.labels import BEAN_CLASSES, canonical_label, label_index

MAX_CLASSES = 4096


def with_label(df: DataFrame, source: str = "class", name: str = "label") -> DataFrame:
    """Add the canonical label (trimmed of spaces and no-break spaces, upper-cased)."""
    return df.withColumn(name, canonical_label(source))


def labelled(df: DataFrame, source: str = "class", name: str = "label") -> DataFrame:
    """Rows with a non-NULL canonical label, repeats kept."""
    return with_label(df, source, name).filter(F.col(name).isNotNull())


def distinct_samples(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """One row per key. Rows sharing a key are copies, so any one of them stands for all.

    The de-duplication aggregates map-side first, so a key repeated a
    billion times is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def known_classes(df: DataFrame, classes: Sequence[str] = BEAN_CLASSES, source: str = "class", name: str = "label") -> DataFrame:
    """Rows whose canonical label is one of ``classes``."""
    return with_label(df, source, name).filter(F.col(name).isin(*classes))


def label_vocabulary(df: DataFrame, label: str = "label", limit: int = MAX_CLASSES) -> list[str]:
    """Distinct non-NULL labels in ascending order.

    This is the only thing collected from the training rows: the class
    list, like a fitted label indexer. It is bounded by ``limit``.
    """
    values = [r[0] for r in df.select(label).filter(F.col(label).isNotNull()).distinct().limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"more than {limit} distinct labels in {label}")
    return sorted(values)


def indexed(df: DataFrame, classes: Sequence[str], label: str = "label", name: str = "label_idx") -> DataFrame:
    """Add the 0-based index of the label in the sorted class list."""
    return df.withColumn(name, label_index(label, classes))
