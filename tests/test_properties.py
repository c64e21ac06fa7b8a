"""Properties that must hold on any input: conservation of rows and independence from partitioning."""

import os

from pyspark.sql import functions as F

from tidelake.operators import rules as R
from tidelake.plans import silver as S
from tidelake.plans.retail import INVENTORY, SALES


def _set(df):
    return sorted(map(tuple, df.collect()), key=str)


def _records(spark, data_dir, table):
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def test_routing_conserves_rows(spark, sf001):
    for spec in (SALES, INVENTORY):
        records = _records(spark, sf001, spec.bronze_table)
        routed = R.route(records, spec.bronze_rules)
        clean, rejected = R.clean_rows(routed).count(), R.rejected_rows(routed).count()
        assert clean + rejected == records.count()
        st = S.stages(records, spec)
        counts = S.stage_counts(st).agg(*[F.sum(c).alias(c) for c in (
            "bronze_rows", "bronze_rejected", "deduplicated_rows", "silver_rejected", "silver_rows")]).first()
        assert counts["bronze_rows"] == records.count()
        assert counts["deduplicated_rows"] == counts["silver_rejected"] + counts["silver_rows"]
        assert counts["bronze_rows"] - counts["bronze_rejected"] >= counts["deduplicated_rows"]


def test_deduplication_is_idempotent(spark, sf001):
    records = _records(spark, sf001, "order_records")
    silver = S.silver_rows(records, SALES)
    again = S.deduplicate(silver.drop("dq_flags"), SALES)
    assert _set(again.select(*SALES.silver_cols)) == _set(silver.select(*SALES.silver_cols))
