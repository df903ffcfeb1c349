"""Column expressions shared by the operators."""

from sylva.functions.labels import (
    BEAN_CLASSES,
    BEAN_FEATURES,
    CREDIT_FEATURES,
    canonical_label,
    canonical_text,
    label_index,
)
from sylva.functions.impurity import entropy_of, gini_of, split_info_of

__all__ = [
    "BEAN_CLASSES",
    "BEAN_FEATURES",
    "CREDIT_FEATURES",
    "canonical_label",
    "canonical_text",
    "label_index",
    "gini_of",
    "entropy_of",
    "split_info_of",
]
