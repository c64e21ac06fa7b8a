"""Normalization of raw records: trim identifying text, fold case where the source asks, parse times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.text import strip_spaces
from tidelake.functions.time import iso_timestamp


def normalize_columns(
    df: DataFrame,
    trim_cols: Sequence[str] = (),
    lower_cols: Sequence[str] = (),
    time_cols: Sequence[str] = (),
) -> DataFrame:
    """One projection: strip U+0020 spaces, lowercase, and parse ISO times; absent columns are skipped.

    Idempotent: trimming, lower-casing and parsing an already parsed timestamp change nothing.
    """
    present = set(df.columns)
    exprs: dict[str, Column] = {}
    for c in trim_cols:
        if c in present:
            exprs[c] = strip_spaces(c)
    for c in lower_cols:
        if c in present:
            exprs[c] = F.lower(exprs.get(c, F.col(c)))
    types = dict(df.dtypes)
    for c in time_cols:
        if c in present:
            exprs[c] = F.col(c).cast("timestamp") if types[c] == "timestamp" else iso_timestamp(c)
    return df.withColumns(exprs) if exprs else df


def map_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``; others, and NULL, pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)
