"""Bronze to Silver: validate raw records, normalize, keep the latest version, validate again.

``stages`` builds the whole funnel of one source as lazy frames, so that Silver rows,
quarantine, rule outcomes and run counts all derive from the same plan. The ordering of steps
is part of the semantics: Bronze rules see raw values, deduplication sees trimmed keys and
parsed times, and Silver rules see only the latest version of each key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators import rules as R
from tidelake.operators.dedup import desc_nulls_last, latest_per_key
from tidelake.operators.normalize import normalize_columns
from tidelake.plans.retail import SourceSpec


@dataclass(frozen=True)
class Stages:
    """The lazy funnel of one source: routed Bronze rows and routed deduplicated rows."""

    spec: SourceSpec
    bronze: DataFrame        # every input row, routed by the Bronze rules
    deduplicated: DataFrame  # latest normalized version per (batch_date, key), routed by Silver rules

    @property
    def silver(self) -> DataFrame:
        """Clean Silver rows with their accumulated warning flags."""
        cols = [*self.spec.silver_cols]
        return (R.clean_rows(self.deduplicated)
                .select(*cols, F.col("_all_flags").alias("dq_flags")))

    @property
    def bronze_rejects(self) -> DataFrame:
        return R.rejected_rows(self.bronze)

    @property
    def silver_rejects(self) -> DataFrame:
        return R.rejected_rows(self.deduplicated)


def normalize(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Trim, fold case and parse times as the source's spec asks."""
    return normalize_columns(df, spec.trim_cols, spec.lower_cols, spec.time_cols)


def dedup_order(spec: SourceSpec) -> list[Column]:
    """Latest ingestion first (NULL last), then the source's tie-breaking columns."""
    return [*desc_nulls_last("ingested_at"), *[F.col(c) for c in spec.ties]]


def deduplicate(df: DataFrame, spec: SourceSpec, versions_col: str | None = None) -> DataFrame:
    """Keep the latest version per (batch_date, business key); older versions are dropped."""
    return latest_per_key(df, ["batch_date", *spec.key], dedup_order(spec), versions_col)


def stages(bronze_records: DataFrame, spec: SourceSpec) -> Stages:
    """The lazy Bronze-to-Silver funnel of one source over every batch date of the input."""
    routed = R.route(bronze_records, spec.bronze_rules)
    return Stages(spec, routed, judge_latest(deduplicate(candidates(routed, spec), spec), spec))


def candidates(routed: DataFrame, spec: SourceSpec, *keep: str) -> DataFrame:
    """Normalized rows that passed the Bronze rules, from which the latest versions are picked.
    ``keep`` names extra columns carried along unchanged."""
    extra = [c for c in (*spec.ties, *keep) if c not in spec.silver_cols]
    passed = R.clean_rows(routed).select(*spec.silver_cols, *extra, F.col(R.FLAGS_COL).alias("_bronze_flags"))
    return normalize(passed, spec)


def judge_latest(latest: DataFrame, spec: SourceSpec) -> DataFrame:
    """Latest versions routed by the Silver rules, with the warnings of both tiers in ``_all_flags``."""
    routed = R.route(latest, spec.silver_rules, prior_flags="_bronze_flags")
    return routed.withColumnRenamed(R.FLAGS_COL, "_all_flags")


def silver_rows(bronze_records: DataFrame, spec: SourceSpec) -> DataFrame:
    """Clean Silver rows of the given raw records."""
    return stages(bronze_records, spec).silver


def _tier_rows(st: Stages) -> DataFrame:
    """Bronze rows and deduplicated rows in one frame with per-rule failure indicators, so that
    both tiers' counts come from a single aggregation per batch date."""
    spec = st.spec
    b_ind = R.failure_indicators(spec.bronze_rules, "_b")
    s_ind = R.failure_indicators(spec.silver_rules, "_s")
    bronze = st.bronze.select(
        "batch_date", F.lit(True).alias("_is_bronze"),
        F.col(R.POS_COL).isNotNull().alias("_rejected"), F.lit(None).cast("boolean").alias("_warned"),
        *[c.alias(n) for n, c in b_ind.items()])
    silver = st.deduplicated.select(
        "batch_date", F.lit(False).alias("_is_bronze"),
        F.col(R.POS_COL).isNotNull().alias("_rejected"),
        (F.col(R.POS_COL).isNull() & F.col("_all_flags").isNotNull()).alias("_warned"),
        *[c.alias(n) for n, c in s_ind.items()])
    return bronze.unionByName(silver, allowMissingColumns=True)


def _tier_counts(st: Stages) -> DataFrame:
    """Per batch date: stage counts and every rule's failing count, in one aggregation."""
    spec = st.spec
    rows = _tier_rows(st)
    is_b, is_s = F.col("_is_bronze"), ~F.col("_is_bronze")
    names = [*R.failure_indicators(spec.bronze_rules, "_b"), *R.failure_indicators(spec.silver_rules, "_s")]
    return rows.groupBy("batch_date").agg(
        F.count_if(is_b).alias("bronze_rows"),
        F.count_if(is_b & F.col("_rejected")).alias("bronze_rejected"),
        F.count_if(is_s).alias("deduplicated_rows"),
        F.count_if(is_s & F.col("_rejected")).alias("silver_rejected"),
        F.count_if(is_s & ~F.col("_rejected")).alias("silver_rows"),
        F.count_if(is_s & F.coalesce(F.col("_warned"), F.lit(False))).alias("warning_rows"),
        *[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in names])


def rule_outcomes(st: Stages, bronze_records: DataFrame | None = None) -> DataFrame:
    """Outcome of every rule of both tiers per batch date, passing rules and empty calls included.

    Every batch date of the input has Bronze rows, so each date gets a call of both tiers even
    when all its rows were rejected before Silver. Columns: table_name, batch_date, rule_order,
    rule_name, severity, passed, failing_count.
    """
    spec = st.spec
    counts = _tier_counts(st)
    tiers = F.array(
        F.struct(F.lit(f"bronze_{spec.name}").alias("table_name"),
                 R.outcome_rows(spec.bronze_rules, "_b").alias("rules")),
        F.struct(F.lit(f"silver_{spec.name}").alias("table_name"),
                 R.outcome_rows(spec.silver_rules, "_s").alias("rules")))
    per_tier = counts.select("batch_date", F.inline(tiers))
    out = per_tier.select("table_name", "batch_date", F.inline("rules"))
    return R.with_passed(out)


def quarantine_rows(st: Stages) -> DataFrame:
    """Rejected rows of both tiers: source, tier, batch_date, record_id, rule_name, payload.

    The payload is the row as its rule saw it, as a JSON object: raw values for Bronze rejects,
    normalized values for Silver rejects.
    """
    spec = st.spec
    raw_cols = ["record_id", *spec.record_cols, "corrupt_record", "batch_date", "file_path", "file_name", "line_id", "position"]
    bronze = st.bronze_rejects.select(
        F.lit(spec.name).alias("source"), F.lit("bronze").alias("tier"), "batch_date", "record_id",
        F.col(R.RULE_COL).alias("rule_name"),
        F.to_json(F.struct(*[c for c in raw_cols if c in st.bronze.columns])).alias("payload"))
    silver = st.silver_rejects.select(
        F.lit(spec.name).alias("source"), F.lit("silver").alias("tier"), "batch_date", "record_id",
        F.col(R.RULE_COL).alias("rule_name"),
        F.to_json(F.struct(*spec.silver_cols)).alias("payload"))
    return bronze.unionByName(silver)


def stage_counts(st: Stages) -> DataFrame:
    """Per batch date: bronze_rows, bronze_rejected, deduplicated_rows, silver_rejected,
    silver_rows, warning_rows, from the same single aggregation as the rule outcomes."""
    return _tier_counts(st).select("batch_date", "bronze_rows", "bronze_rejected", "deduplicated_rows",
                                   "silver_rejected", "silver_rows", "warning_rows")
