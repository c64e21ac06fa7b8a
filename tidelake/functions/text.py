"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and non-breaking spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" "))
