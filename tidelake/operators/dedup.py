"""Latest-version selection per business key.

Both forms reduce a key on every map partition before the shuffle, so a key holding a large
share of all rows never lands whole in one task:

* without a version count, ``row_number() == 1`` over the key, which Spark plans with a partial
  ``WindowGroupLimit`` that keeps one row per key and map partition ahead of the exchange;
* with a version count, ``max_by`` over a struct of ordering terms inside a ``groupBy`` with the
  count in the same aggregation (partial aggregation before the exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def desc_nulls_last(col: Column | str) -> list[Column]:
    """Ordering terms that rank larger values first and NULL after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNotNull(), c]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    versions_col: str | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    ``order`` lists ordering terms from most to least significant; build them with
    :func:`desc_nulls_last` so that NULL ranks last. Make the order total (end with a unique
    column) to get a deterministic winner. NULL keys form one group, as in ``GROUP BY``.
    ``versions_col`` optionally counts the rows of each key.
    """
    if not versions_col:
        return _top_row(df, keys, order)
    payload_cols = [c for c in df.columns if c not in keys]
    rank = F.struct(*[t.alias(f"_o{i}") for i, t in enumerate(order)])
    aggs = [F.max_by(F.struct(*payload_cols), rank).alias("_winner")]
    if versions_col:
        aggs.append(F.count(F.lit(1)).alias(versions_col))
    out = df.groupBy(*keys).agg(*aggs)
    tail = [versions_col] if versions_col else []
    return out.select(*keys, *[F.col("_winner")[c].alias(c) for c in payload_cols], *tail)


def _top_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order`` (descending), via a group-limited window."""
    terms = [t.desc() for t in order]
    w = Window.partitionBy(*keys).orderBy(*terms)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank").select(*keys, *[c for c in df.columns if c not in keys])
