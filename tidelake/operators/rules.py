"""Ordered data quality rules evaluated in one pass.

A rule names a condition under which a row *fails*. Rules run in order: a row leaves at its
first failing ERROR rule (it is routed to quarantine with that rule's name); a failing WARNING
keeps the row and appends the rule's name to its flags. A condition that evaluates to NULL
passes, as SQL filters do.

Row rules are one projection plus, for outcome counts, one aggregation, whatever their number: no
per-rule actions, no set differences and no driver-side id lists, so the routing adds no shuffle to
the plan. Rules over the whole table may stand anywhere in the list; each adds one join with its
failing keys (see :func:`with_table_rules`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "ERROR"
WARNING = "WARNING"

RULE_COL = "_rule_name"
FLAGS_COL = "_dq_flags"
POS_COL = "_rule_pos"


@dataclass(frozen=True)
class Rule:
    """A row rule. ``fails`` is a SQL boolean expression over the row; TRUE means the row fails."""

    name: str
    severity: str
    fails: str
    description: str = ""
    tags: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING):
            raise ValueError(f"severity must be ERROR or WARNING, got {self.severity!r}")

    def condition(self) -> Column:
        """The failing condition as a Column."""
        return F.expr(self.fails)


@dataclass(frozen=True)
class FrameRule:
    """A rule over a whole frame, for checks a single row cannot express (joins, aggregates).

    ``failing_keys`` receives the rows that survived earlier ERROR rules and returns the key
    columns of the failing rows; they are joined back, so the check stays distributed.
    """

    name: str
    severity: str
    keys: tuple[str, ...]
    failing_keys: Callable[[DataFrame], DataFrame]
    description: str = ""


@dataclass(frozen=True)
class Constraint:
    """A table constraint: ``holds`` must be TRUE for every row; NULL counts as a violation."""

    name: str
    table: str
    holds: str


def _first_error_position(rules: Sequence[Rule]) -> Column:
    """1-based position of the first failing ERROR rule, NULL when none fails."""
    chain = None
    for pos, rule in enumerate(rules, start=1):
        if rule.severity != ERROR:
            continue
        chain = (F.when if chain is None else chain.when)(rule.condition(), F.lit(pos))
    return chain if chain is not None else F.lit(None).cast("int")


def _name_at(rules: Sequence[Rule], pos: Column) -> Column:
    names = F.array(*[F.lit(r.name) for r in rules]) if rules else F.array().cast("array<string>")
    return F.when(pos.isNotNull(), F.element_at(names, pos))


def warning_flags(rules: Sequence[Rule]) -> Column:
    """Array of failing WARNING names in rule order, NULL when none fails."""
    warnings = [r for r in rules if r.severity == WARNING]
    if not warnings:
        return F.lit(None).cast("array<string>")
    parts = [F.when(r.condition(), F.array(F.lit(r.name))) for r in warnings]
    if len(parts) == 1:
        return parts[0]
    empty = F.array().cast("array<string>")
    arr = F.concat(*[F.coalesce(p, empty) for p in parts])
    return F.when(F.size(arr) > 0, arr)


def append_flags(prior: Column, new: Column) -> Column:
    """Concatenate flag arrays across tiers; NULL when both are empty."""
    both = F.concat(F.coalesce(prior, F.array().cast("array<string>")),
                    F.coalesce(new, F.array().cast("array<string>")))
    return F.when(F.size(both) > 0, both)


def route(df: DataFrame, rules: Sequence[Rule], prior_flags: str | None = None) -> DataFrame:
    """Tag every row with its first failing ERROR rule and its WARNING flags.

    Adds ``_rule_pos`` (position of the rejecting rule), ``_rule_name`` (its name, NULL for clean
    rows) and ``_dq_flags`` (failing warnings of clean rows appended to ``prior_flags``; NULL when
    empty). Warnings are not evaluated for rejected rows, so they cannot raise errors there.
    """
    pos = _first_error_position(rules)
    tagged = df.withColumn(POS_COL, pos)
    rejected = F.col(POS_COL).isNotNull()
    new_flags = F.when(~rejected, warning_flags(rules))
    if prior_flags is not None:
        flags = F.when(~rejected, append_flags(F.col(prior_flags), new_flags))
    else:
        flags = new_flags
    return tagged.withColumns({
        RULE_COL: _name_at(rules, F.col(POS_COL)),
        FLAGS_COL: flags.cast("array<string>"),
    })


def clean_rows(routed: DataFrame) -> DataFrame:
    """Rows that passed every ERROR rule."""
    return routed.where(F.col(POS_COL).isNull())


def rejected_rows(routed: DataFrame) -> DataFrame:
    """Rows rejected by an ERROR rule."""
    return routed.where(F.col(POS_COL).isNotNull())


def outcome_counts(routed: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str]) -> DataFrame:
    """Failing count of each rule per group, on a frame produced by :func:`route`.

    A rule counts a row only when the row passed every earlier ERROR rule. One row per group and
    rule: ``*group_cols, rule_order, rule_name, severity, failing_count``. Groups come from the
    rows present; use :func:`outcomes_for_groups` to report groups with no rows.
    """
    if not rules:
        raise ValueError("no rules to count")
    indicators = failure_indicators(rules, "_n")
    counted = routed.groupBy(*group_cols).agg(*[F.count_if(c).alias(n) for n, c in indicators.items()])
    return counted.select(*group_cols, F.inline(outcome_rows(rules, "_n")))


def failure_indicators(rules: Sequence[Rule], prefix: str) -> dict[str, Column]:
    """Per-row booleans ``<prefix><pos>``: the row fails rule ``pos`` having passed every earlier
    ERROR rule (on a frame produced by :func:`route`). Summing them gives outcome counts."""
    out = {}
    for pos, rule in enumerate(rules, start=1):
        survived = F.col(POS_COL).isNull() | (F.col(POS_COL) >= F.lit(pos))
        out[f"{prefix}{pos}"] = survived & F.coalesce(rule.condition(), F.lit(False))
    return out


def outcome_rows(rules: Sequence[Rule], prefix: str) -> Column:
    """Array of (rule_order, rule_name, severity, failing_count) structs from counted indicators."""
    return F.array(*[
        F.struct(F.lit(pos).alias("rule_order"), F.lit(r.name).alias("rule_name"),
                 F.lit(r.severity).alias("severity"),
                 F.coalesce(F.col(f"{prefix}{pos}"), F.lit(0)).cast("long").alias("failing_count"))
        for pos, r in enumerate(rules, start=1)
    ])


def outcomes_for_groups(
    routed: DataFrame, rules: Sequence[Rule], groups: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`outcome_counts`, but one row per rule for every group in ``groups``.

    A validation call over an empty batch still reports each rule, passing with zero failures.
    ``groups`` holds one row per group (e.g. the distinct batch dates of the input).
    """
    counts = outcome_counts(routed, rules, group_cols)
    rule_rows = groups.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(pos).alias("rule_order"), F.lit(r.name).alias("rule_name"),
                 F.lit(r.severity).alias("severity"))
        for pos, r in enumerate(rules, start=1)
    ])))
    keys = [*group_cols, "rule_order", "rule_name", "severity"]
    return (rule_rows.join(counts, keys, "left")
            .withColumn("failing_count", F.coalesce(F.col("failing_count"), F.lit(0)).cast("long")))


def with_passed(outcomes: DataFrame) -> DataFrame:
    """Add ``passed``: the rule had no failing row in that call."""
    return outcomes.withColumn("passed", F.col("failing_count") == 0)


def with_table_rules(df: DataFrame, rules: Sequence[Rule | FrameRule]) -> tuple[DataFrame, list[Rule]]:
    """Turn an ordered list of row rules and whole-table rules into row rules alone.

    Each whole-table rule judges the rows that passed every earlier ERROR rule and leaves its verdict
    in a column of the frame; the returned rule reads that column. Row rules between two of them stay
    one condition, evaluated in one pass. The result suits :func:`route` and the outcome counts. The
    input is read once per whole-table rule and once more, so pass a stored table.
    """
    as_row_rules: list[Rule] = []
    for rule in rules:
        if isinstance(rule, FrameRule):
            df = apply_frame_rule(df, rule, df.where(_first_error_position(as_row_rules).isNull()))
            rule = Rule(rule.name, rule.severity, f"`_fails_{rule.name}`", rule.description)
        as_row_rules.append(rule)
    return df, as_row_rules


def apply_frame_rule(df: DataFrame, rule: FrameRule, judged: DataFrame | None = None) -> DataFrame:
    """Mark rows whose keys the frame rule reports, with a left join to the distinct failing keys.

    The rule sees the rows ``judged``, by default all. Adds boolean ``_fails_<name>``. Rows with a NULL key never match a key and so pass unless the
    rule itself reports NULL keys through ``null_safe`` comparisons.
    """
    flag = f"_fails_{rule.name}"
    failing = (rule.failing_keys(df if judged is None else judged)
               .select(*[F.col(k).alias(f"_fk_{k}") for k in rule.keys]).distinct()
               .withColumn(flag, F.lit(True)))
    cond = [F.col(k).eqNullSafe(F.col(f"_fk_{k}")) for k in rule.keys]
    joined = df.join(failing, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def constraint_report(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Violations per constraint in one aggregation: rows where ``holds`` is not TRUE.

    One row per constraint: constraint_name, table_name, violations, ok.
    """
    aggs = [F.count_if(~F.coalesce(F.expr(c.holds), F.lit(False))).alias(f"_v{i}")
            for i, c in enumerate(constraints)]
    counted = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c.name).alias("constraint_name"), F.lit(c.table).alias("table_name"),
                 F.col(f"_v{i}").cast("long").alias("violations"))
        for i, c in enumerate(constraints)
    ])
    return (counted.select(F.inline(entries))
            .withColumn("ok", F.col("violations") == 0))


def first_violated_constraint(constraints: Sequence[Constraint]) -> Column:
    """Name of the first constraint a row breaks (NULL counts as breaking), NULL when none."""
    chain = None
    for c in constraints:
        broken = ~F.coalesce(F.expr(c.holds), F.lit(False))
        chain = (F.when if chain is None else chain.when)(broken, F.lit(c.name))
    return chain if chain is not None else F.lit(None).cast("string")


class ConstraintViolation(Exception):
    """Raised when a write would store rows that break a table constraint."""


def enforce(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Check constraints before a write; raise with the report when any is violated.

    Runs one aggregation (an action). Returns the collected report as a small DataFrame.
    """
    report = constraint_report(df, constraints)
    rows = report.collect()
    broken = [r for r in rows if not r["ok"]]
    if broken:
        detail = ", ".join(f"{r['constraint_name']}={r['violations']}" for r in broken)
        raise ConstraintViolation(f"constraint violations: {detail}")
    return report
