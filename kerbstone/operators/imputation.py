"""Impute missing values with the global mode, a per-group mode or the mean."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, sql_string_literal
from kerbstone.operators.side_tables import (
    LookupSpec,
    SideTable,
    materialize_side_table,
    same_name_keys,
    with_lookups,
)
from kerbstone.workspace import checkpoint

GLOBAL_GROUP = "*"


@dataclass(frozen=True)
class ModeImputationRule:
    """A rule that fills nulls in ``target`` with its mode. Ties resolve to the smallest value.

    by: the grouping column for per-group modes. Rows with a null key form no group and are not
        imputed. If an ungrouped rule also imputes this column, its imputed values are the keys.
    where: a SQL predicate selecting the rows used to fit the mode. Imputation applies to all rows.
    default: the fallback for a group that was fitted but has no observed values.
    """

    target: str
    by: str | None = None
    where: str = "true"
    default: str | None = None

    @property
    def group(self) -> Column:
        return as_column(self.by).cast("string") if self.by else F.lit(GLOBAL_GROUP)

    @property
    def vote(self) -> list[Column]:
        """A row's candidate ``value`` and ``counts`` flag. The default is a candidate with zero count."""
        observed = F.when(F.expr(self.where), as_column(self.target))
        value = (
            observed
            if self.default is None
            else F.coalesce(observed, F.lit(self.default))
        )
        return [value.alias("value"), observed.isNotNull().alias("counts")]


def fit_modes(
    df: DataFrame, rules: Sequence[ModeImputationRule], scope: Sequence[str] = ()
) -> DataFrame:
    """Fit all rules in one scan, separately for each value of the ``scope`` columns.

    Returns ``(*scope, target_column, group_value, mode_value, mode_count, known_count, tied)``. The
    targets must share a type. Both counting values and selecting the mode use partial
    aggregation, so a group's values never have to fit in memory.
    """
    candidates = (
        F.struct(
            F.lit(rule_index).alias("rule_no"),
            rule.group.alias("group_value"),
            *rule.vote,
        )
        for rule_index, rule in enumerate(rules)
    )
    targets_sql = ", ".join(sql_string_literal(rule.target) for rule in rules)
    counts_df = (
        df.select(*scope, F.inline(F.array(*candidates)))
        .where("value IS NOT NULL")
        .groupBy(*scope, "rule_no", "group_value", "value")
        .agg(F.expr("count_if(counts) AS votes"))
        .withColumn("target_column", F.expr(f"array({targets_sql})[rule_no]"))
    )
    return _select_modes(_impute_group_keys(counts_df, rules, scope), scope)


def _impute_group_keys(
    counts_df: DataFrame, rules: Sequence[ModeImputationRule], scope: Sequence[str]
) -> DataFrame:
    """Reassign the counts of null group keys to the imputed key without rescanning the input."""
    ungrouped_targets = {rule.target for rule in rules if rule.by is None}
    dependent_rules = [rule for rule in rules if rule.by in ungrouped_targets]
    if not dependent_rules:
        return counts_df
    counts_df = checkpoint(counts_df)
    global_modes = materialize_side_table(
        _select_modes(
            counts_df.where(F.col("target_column").isin(*ungrouped_targets)), scope
        )
    )

    def build_key_lookup(rule: ModeImputationRule) -> LookupSpec:
        def impute_key(mode: Column) -> Column:
            fill_value = F.when(
                F.col("target_column") == rule.target, mode["mode_value"]
            )
            return F.coalesce("group_value", fill_value.cast("string"))

        return global_modes.part("target_column", rule.by).look_up(
            same_name_keys(scope), impute_key
        )

    for rule in dependent_rules:
        counts_df = with_lookups(counts_df, {"group_value": build_key_lookup(rule)})
    regrouped = counts_df.groupBy(*scope, "target_column", "group_value", "value")
    return regrouped.agg(F.expr("sum(votes) AS votes"))


def _select_modes(counts_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    smallest_mode_sql = "min(struct(-votes, value)).value"
    return (
        counts_df.where("group_value IS NOT NULL")
        .groupBy(*scope, "target_column", "group_value")
        .agg(
            F.expr(f"{smallest_mode_sql} AS mode_value"),
            F.expr("max(votes) AS mode_count"),
            F.expr("sum(votes) AS known_count"),
            F.expr(f"{smallest_mode_sql} <> max(struct(votes, value)).value AS tied"),
        )
    )


def fill_modes(
    df: DataFrame,
    rules: Sequence[ModeImputationRule],
    modes: SideTable | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with ``modes`` from ``fit_modes``, fitting them on ``df`` if not provided."""
    modes = modes or materialize_side_table(fit_modes(df, rules, scope))

    def build_mode_lookup(rule: ModeImputationRule) -> LookupSpec:
        join_keys = same_name_keys(scope) | (
            {"group_value": rule.group} if rule.by else {}
        )
        return modes.part("target_column", rule.target).look_up(
            join_keys,
            lambda mode: F.coalesce(as_column(rule.target), mode["mode_value"]),
        )

    df = with_lookups(
        df, {rule.target: build_mode_lookup(rule) for rule in rules if rule.by is None}
    )
    return with_lookups(
        df, {rule.target: build_mode_lookup(rule) for rule in rules if rule.by}
    )


def impute_mean(df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Fill nulls in an integer column with its mean, truncated to an integer.

    ``weight`` is a SQL expression for each row's frequency weight. The sum is an exact decimal.
    """
    value = as_column(column).cast("decimal(19)").alias("value")
    values_df = df.select(value, F.expr(weight).alias("weight")).dropna()
    mean_table = materialize_side_table(
        values_df.selectExpr("sum(value * weight) div sum(weight) AS mean")
    )
    mean_lookup = mean_table.look_up(
        {}, lambda stats: F.coalesce(as_column(column), stats["mean"])
    )
    return with_lookups(df, {column: mean_lookup})
