"""Label clean-up and the fixed vocabularies of the two data sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven bean classes, in ascending code-point order; class counts and
# label indices follow this order everywhere.
BEAN_CLASSES = ("ADZUKI", "CRANBERRY", "FAVA", "LIMA", "MUNG", "NAVY", "PINTO")

# The 16 continuous bean shape features, in table order.
BEAN_FEATURES = (
    "area",
    "perimeter",
    "major_axis_length",
    "minor_axis_length",
    "aspect_ratio",
    "eccentricity",
    "convex_area",
    "equiv_diameter",
    "extent",
    "solidity",
    "roundness",
    "compactness",
    "shape_factor_1",
    "shape_factor_2",
    "shape_factor_3",
    "shape_factor_4",
)

# The 23 credit profile features, in table order.
CREDIT_FEATURES = (
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    "pay_0",
    "pay_2",
    "pay_3",
    "pay_4",
    "pay_5",
    "pay_6",
    "bill_amt1",
    "bill_amt2",
    "bill_amt3",
    "bill_amt4",
    "bill_amt5",
    "bill_amt6",
    "pay_amt1",
    "pay_amt2",
    "pay_amt3",
    "pay_amt4",
    "pay_amt5",
    "pay_amt6",
)

# Leading and trailing spaces and no-break spaces.
_EDGE_SPACES = "^[ \u00a0]+|[ \u00a0]+$"


def canonical_text(c: Column | str) -> Column:
    """``c`` with surrounding spaces and no-break spaces removed."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACES, "")


def canonical_label(c: Column | str) -> Column:
    """Trimmed of spaces and no-break spaces, then upper-cased; NULL stays NULL."""
    return F.upper(canonical_text(c))


def label_index(label: Column | str, classes: Sequence[str]) -> Column:
    """0-based position of ``label`` in ``classes``; NULL when absent."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label) if isinstance(label, str) else label)
    return F.when(pos > 0, (pos - 1).cast("int"))
