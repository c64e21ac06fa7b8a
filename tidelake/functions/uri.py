"""URI helpers for the storage operation log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment_after(uri: Column | str, marker: str) -> Column:
    """Lower-cased path segment right after the first ``/marker/`` (case-insensitive).

    NULL when the marker does not occur. The segment ends at the next '/', '?' or '#'.
    """
    c = F.col(uri) if isinstance(uri, str) else uri
    pattern = f"(?i)/{marker}/([^/?#]*)"
    return F.when(
        F.lower(c).contains(f"/{marker.lower()}/"), F.lower(F.regexp_extract(c, pattern, 1))
    )
