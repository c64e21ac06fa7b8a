"""Late data against the restatement windows: what daily runs leave behind, compared with a full rebuild.

A daily run rebuilds the trailing batch dates of its source's window from everything landed so far. A batch
date is therefore final after the last run whose window still holds it, and a record that lands later never
reaches Silver. Both results follow from one scan: the latest version of a key among all records, and the
latest among those that landed in time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators import rules as R
from tidelake.plans import gold as G
from tidelake.plans import jobs as J
from tidelake.plans import silver as S
from tidelake.plans.retail import INVENTORY, SALES, SourceSpec
from tidelake.session import use_utc
from tidelake.sources.tables import read_table

# Late records win over those of the batch when ingestion times do not decide.
RESTATED = {s.name: replace(s, ties=("is_late", "record_id")) for s in (SALES, INVENTORY)}


def arrivals(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """All records of a source with ``landed_on``, the day they landed: the batch date itself, or later for
    the records of the late table (``is_late``)."""
    use_utc(spark)
    batch = read_table(spark, data_dir, spec.bronze_table).withColumns(
        {"landed_on": F.col("batch_date"), "is_late": F.lit(False)})
    return batch.unionByName(read_table(spark, data_dir, f"late_{spec.bronze_table}").withColumn("is_late", F.lit(True)))


def restatement_windows(catalog: DataFrame) -> dict[str, int]:
    """Days that a run of each configured source rebuilds; 0 for a source without a window."""
    rows = catalog.where(F.col("source_name").isin(*RESTATED)).select("source_name", "restatement_days").collect()
    return dict.fromkeys(RESTATED, 0) | {r["source_name"]: r["restatement_days"] or 0 for r in rows}


def both_versions(records: DataFrame, spec: SourceSpec, days: int) -> DataFrame:
    """Silver rows of the daily runs and of a full rebuild, each flagged ``restated``, ``rebuilt`` or both."""
    in_time = F.datediff(F.to_date("landed_on"), F.to_date("batch_date")) < days
    rows = S.candidates(R.route(records.withColumn("in_time", in_time), spec.bronze_rules), spec, "in_time")
    newest_first = Window.partitionBy("batch_date", *spec.key).orderBy(*[t.desc() for t in S.dedup_order(spec)])
    ranked = rows.withColumns({
        "rebuilt": F.row_number().over(newest_first) == 1,
        "restated": F.col("in_time") & (F.count_if("in_time").over(newest_first.rowsBetween(Window.unboundedPreceding, 0)) == 1)})
    return R.clean_rows(S.judge_latest(ranked.where("rebuilt OR restated"), spec))


def differences(rows: DataFrame, date_col: str, keys: Sequence[str], tables: Mapping[str, Column]) -> DataFrame:
    """Rows of both results per table and date, and the keys whose rows differ or exist in one result only.

    ``tables`` gives each table's row as a struct, NULL where the row does not reach the table. NULL equals
    NULL and NaN equals NaN.
    """
    sides = {f"{i}_{side}": F.max(F.when(F.col(side), row)) for i, row in enumerate(tables.values()) for side in ("restated", "rebuilt")}
    per_key = rows.groupBy(date_col, *keys).agg(*[c.alias(n) for n, c in sides.items()])
    counts = per_key.groupBy(F.col(date_col).alias("batch_date")).agg(*[
        F.struct(F.count(f"{i}_restated").alias("restated_rows"), F.count(f"{i}_rebuilt").alias("rebuilt_rows"),
                 F.count_if(~F.col(f"{i}_restated").eqNullSafe(F.col(f"{i}_rebuilt"))).alias("differing_rows")).alias(str(i))
        for i in range(len(tables))])
    entries = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(str(i)).alias("counts"))
                        for i, name in enumerate(tables)])
    return counts.select("batch_date", F.inline(entries)) \
        .select("table_name", "batch_date", "counts.restated_rows", "counts.rebuilt_rows", "counts.differing_rows") \
        .where("restated_rows > 0 OR rebuilt_rows > 0")


def restatement_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and fact tables as the daily runs leave them against a full rebuild, per batch date."""
    windows = restatement_windows(read_table(spark, data_dir, "source_catalog"))

    def silver(name: str) -> DataFrame:
        spec = RESTATED[name]
        columns = [F.col(c) for c in spec.silver_cols if c != "record_id"]
        return both_versions(arrivals(spark, data_dir, spec), spec, windows[name]) \
            .withColumn("silver_row", F.struct(*columns, "_all_flags"))

    sales = G.facts_with_reject_reason(silver("sales"), "silver_row", "restated", "rebuilt")
    fact_row = F.when(F.col("_reject").isNull(), F.struct(*G.FACT_COLUMNS))
    return differences(sales, "_date", SALES.key, {"silver_sales": F.col("silver_row"), "fact_orders": fact_row}) \
        .unionByName(differences(silver("inventory"), "batch_date", INVENTORY.key, {"silver_inventory": F.col("silver_row")}))


def run_restatement(spark: SparkSession, lake: J.Lake, records: Mapping[str, DataFrame], windows: Mapping[str, int],
                    day: str) -> None:
    """The restatement of one day: rebuild Silver of each source and the order facts for the batch dates of the
    window that ends on ``day``, from the ``records`` landed by then (see :func:`arrivals`).

    Earlier dates stay as they are. A date of the window without rows ends empty. Run again, it changes nothing.
    """
    for name, spec in RESTATED.items():
        if not windows[name]:
            continue
        dates = J.window_dates(day, windows[name])
        landed = records[name].where(F.col("batch_date").isin(dates) & (F.col("landed_on") <= day))
        J.run_bronze_to_silver(spark, landed, spec, lake, expected_dates=dates)
        if name == SALES.name:
            J.restate_facts(spark, lake, day, windows[name], keep_if_empty=False)
