"""Named row-quality rules: the gate between bronze and silver.

A rule is a Spark SQL boolean expression over the sales columns with an
action: ``drop`` removes failing rows from the clean data, ``warn`` only counts
them. A row passes a rule when the predicate is true; false and null are both
failures, so the kept and rejected rows always partition the input.

Every function evaluates all rules in one projection and, for metrics, one
aggregation pass; predicates stay JVM-side expressions inside codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.schema import SALES_COLUMNS


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "drop"
    description: str = ""

    def passes(self) -> Column:
        """True when the predicate holds; null counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The clean-sales rule: a sale needs both a transaction and a product.
VALID_TRANSACTION = Rule(
    "valid_transaction",
    "transaction_id IS NOT NULL AND product_id IS NOT NULL",
    "drop",
    "A sale needs a transaction and a product.",
)


def load_rules(quality_rules: DataFrame) -> list[Rule]:
    """Read rules from a rule table (rule_name, predicate, violation_action, description).

    The rule table is configuration of a handful of rows, so it is read to the
    driver to build the expressions.
    """
    rows = quality_rules.select("rule_name", "predicate", "violation_action", "description").collect()
    rules = [Rule(r["rule_name"], r["predicate"], r["violation_action"], r["description"]) for r in rows]
    return sorted(rules, key=lambda r: r.name)


def enforced(rules: list[Rule], names: tuple[str, ...]) -> list[Rule]:
    """``rules`` with those in ``names`` turned into drop rules; unknown names have no effect."""
    return [replace(r, action="drop") if r.name in names else r for r in rules]


def flag(i: int) -> str:
    """Name of the pass column of the ``i``-th rule."""
    return f"_pass_{i}"


def with_rule_flags(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add one boolean pass column per rule, ``_pass_<i>`` in rule order."""
    return df.withColumns({flag(i): r.passes() for i, r in enumerate(rules)})


def failed_rule_names(rules: list[Rule], which: list[int]) -> Column:
    """Ascending names of the rules (among ``which``) a flagged row fails."""
    ordered = sorted(which, key=lambda i: rules[i].name)
    if not ordered:
        return F.array().cast("array<string>")
    return F.array_compact(
        F.array(*[F.when(~F.col(flag(i)), F.lit(rules[i].name)) for i in ordered])
    )


def drop_ok(rules: list[Rule]) -> Column:
    """True when a flagged row passes every drop rule."""
    drops = [i for i, r in enumerate(rules) if r.action == "drop"]
    ok = F.lit(True)
    for i in drops:
        ok = ok & F.col(flag(i))
    return ok


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows passing every drop rule, columns unchanged."""
    cond = F.lit(True)
    for r in rules:
        if r.action == "drop":
            cond = cond & r.passes()
    return df.where(cond)


def apply_quality_rules(df: DataFrame, rules: list[Rule], keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows passing every drop rule, with ``warnings``: the warn rules each fails, ascending."""
    warns = [i for i, r in enumerate(rules) if r.action != "drop"]
    flagged = with_rule_flags(df, rules)
    return flagged.where(drop_ok(rules)).select(
        *SALES_COLUMNS, *keep, failed_rule_names(rules, warns).alias("warnings")
    )


def rejected_rows(df: DataFrame, rules: list[Rule], keep: tuple[str, ...] = ()) -> DataFrame:
    """The exact complement of the gate: rows failing a drop rule, with ``failed_rules``.

    ``failed_rules`` names every rule the row fails, drop and warn, ascending.
    """
    flagged = with_rule_flags(df, rules)
    return flagged.where(~drop_ok(rules)).select(
        *SALES_COLUMNS, *keep, failed_rule_names(rules, list(range(len(rules)))).alias("failed_rules")
    )


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def rule_counts(df: DataFrame, rules: list[Rule], by: tuple[str, ...] = ()) -> DataFrame:
    """Per rule (and per ``by`` group): total_rows and failed_rows, in one pass.

    One aggregation computes every rule's failure count side by side; a
    ``stack`` then turns the wide row into one row per rule.
    """
    flagged = with_rule_flags(df, rules)
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(~F.col(flag(i))).alias(f"_failed_{i}") for i in range(len(rules))
    ]
    wide = flagged.groupBy(*by).agg(*aggs)
    stack = F.stack(
        F.lit(len(rules)),
        *[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(r.action), F.col(f"_failed_{i}"))],
    ).alias("rule_name", "violation_action", "failed_rows")
    stacked = wide.select(*by, "total_rows", stack)
    return stacked


def quality_metrics(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule: rows checked, passed, failed, and pass/fail percentages."""
    counts = rule_counts(df, rules)
    # An empty input still yields one row per rule with zero totals.
    return counts.select(
        "rule_name",
        "violation_action",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("total_rows") - F.col("failed_rows")).cast("bigint").alias("passed_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        _pct(F.col("total_rows") - F.col("failed_rows"), F.col("total_rows")).alias("pass_pct"),
        _pct(F.col("failed_rows"), F.col("total_rows")).alias("fail_pct"),
    )


def failures_by(df: DataFrame, rules: list[Rule], by: tuple[str, ...]) -> DataFrame:
    """Per group and rule: total_rows, failed_rows and fail_pct; zero failures included."""
    counts = rule_counts(df, rules, by)
    return counts.select(
        *by,
        "rule_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        _pct(F.col("failed_rows"), F.col("total_rows")).alias("fail_pct"),
    )


def lineage_by_file(ingested: DataFrame, rules: list[Rule] = (VALID_TRANSACTION,)) -> DataFrame:
    """Per file: rows it brought to bronze, rows kept in silver, rows rejected."""
    rules = list(rules)
    flagged = with_rule_flags(ingested, rules)
    return flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(drop_ok(rules)).alias("silver_rows"),
        F.count_if(~drop_ok(rules)).alias("rejected_rows"),
    )


def null_profile(layers: dict[str, DataFrame], columns: tuple[str, ...] = SALES_COLUMNS) -> DataFrame:
    """Per layer and column: null_count and row_count, one aggregation pass per layer."""
    out = None
    for layer, df in layers.items():
        wide = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(columns)],
        )
        stack = F.stack(
            F.lit(len(columns)),
            *[x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"_n_{i}"))],
        ).alias("column_name", "null_count")
        part = wide.select(F.lit(layer).alias("layer"), stack, "row_count")
        out = part if out is None else out.unionByName(part)
    return out.select(
        "layer",
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def rejection_reasons(rejected: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Quarantined rows per group and combination of failed rules: rows, files and
    the line total they carried, to route fixes to the producers that cause them."""
    return rejected.groupBy(*by, "failed_rules").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct("file_path").alias("files"),
        F.sum("total_amount").cast("decimal(22,2)").alias("rejected_amount"),
    )


def null_profile_gated(bronze: DataFrame, rules: list[Rule], columns: tuple[str, ...] = SALES_COLUMNS) -> DataFrame:
    """Nulls per column in bronze and in silver (bronze through the gate), in one pass.

    Silver's counts are bronze's counts restricted to rows passing the drop rules,
    so both layers come from a single aggregation over bronze.
    """
    flagged = with_rule_flags(bronze, rules)
    ok = drop_ok(rules)
    wide = flagged.agg(
        F.count(F.lit(1)).alias("_rows_b"),
        F.count_if(ok).alias("_rows_s"),
        *[F.count_if(F.col(c).isNull()).alias(f"_b_{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).isNull() & ok).alias(f"_s_{i}") for i, c in enumerate(columns)],
    )
    stack = F.stack(
        F.lit(2 * len(columns)),
        *[
            x
            for layer, tag in (("bronze", "b"), ("silver", "s"))
            for i, c in enumerate(columns)
            for x in (F.lit(layer), F.lit(c), F.col(f"_{tag}_{i}"), F.col(f"_rows_{tag}"))
        ],
    ).alias("layer", "column_name", "null_count", "row_count")
    return wide.select(stack).select(
        "layer",
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )
