"""Data-quality audits: offending rows per rule, and a one-pass audit report.

Row rules come from :mod:`gantry.functions.quality`.  Two rules need more than
one value: *unique* (a key shared by several rows) and *code_lookup* (a value
absent from a code list).  Both are planned as joins against small derived
tables, never by collecting keys to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions import quality as rules


def violating_rows(df: DataFrame, column: str, rule: int | str, **params) -> DataFrame:
    """Rows of ``df`` whose ``column`` breaks a row-level rule; all columns kept."""
    return df.where(rules.row_rule_violation(rule, F.col(column), **params))


def unique_violations(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows whose key is null or shared with another row (every copy is reported).

    Shared keys are found by a partial-then-final count per key and matched
    back with a left join, which keeps rows with null keys; adaptive execution
    splits a very frequent key across tasks on the large side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    shared = (
        df.where(~any_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.lit(True).alias("_shared"))
    )
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_key{i}") for i, k in enumerate(keys)])
    return df.join(shared, same, "left").where(any_null | F.col("_shared")).select(*df.columns)


def code_lookup_violations(df: DataFrame, column: str, codes: DataFrame,
                           code_col: str = "code") -> DataFrame:
    """Rows whose ``column`` is null or not exactly one of the valid codes."""
    valid = codes.select(F.col(code_col).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return df.join(valid, df[column] == valid["_code"], "left_anti")


def graded_records(df: DataFrame, row_rules: dict[str, Column], unique: str, lookup: str, codes: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with their number of ``copies`` and the names of all rules they have ``broken``.

    ``row_rules`` maps names to violations.  Besides, ``unique`` is broken by a
    null or by a value that several different rows share, and ``code_lookup`` by a
    value of column ``lookup`` that isn't in column ``code`` of ``codes``.
    """
    records = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    shared = records.groupBy(F.col(unique).alias("_ref")).agg(F.count(F.lit(1)).alias("_n")).where("_ref is not null and _n > 1")
    valid = codes.select(F.col("code").alias("_code")).distinct()
    matched = records.join(shared, F.col(unique) == F.col("_ref"), "left").join(valid, F.col(lookup) == F.col("_code"), "left")
    flags = row_rules | {
        "unique": F.col(unique).isNull() | F.col("_ref").isNotNull(),
        "code_lookup": F.col("_code").isNull(),
    }
    broken = F.array_compact(F.array(*(F.when(flags[name], name) for name in sorted(flags))))
    return matched.select(*df.columns, "copies", broken.alias("broken"))


def freshness_by_group(df: DataFrame, group_col: str, ts_col: str, as_of: str,
                       window: str = "24 hours") -> DataFrame:
    """Row count and stale count per group (e.g. per hotel)."""
    stale = rules.freshness_violation(F.col(ts_col), as_of, window)
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(stale).alias("stale"),
    )


@dataclass
class Check:
    """One audited (table, column, rule) with its rule parameters."""

    table_name: str
    column: str
    rule: int | str
    params: dict = field(default_factory=dict)

    @property
    def rule_name(self) -> str:
        return rules.rule_name(self.rule)


def _table_report(table_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """Violation counts of all checks on one table, from one scan of it."""
    base = df
    flags: dict[int, Column] = {}
    unique_checks = []
    for i, chk in enumerate(checks):
        name = chk.rule_name
        if name in rules.ROW_RULES:
            flags[i] = rules.row_rule_violation(name, F.col(chk.column), **chk.params)
        elif name == "code_lookup":
            codes = chk.params["codes"]
            code_col = chk.params.get("code_col", "code")
            valid = codes.select(F.col(code_col).alias(f"_code{i}"), F.lit(True).alias(f"_hit{i}"))
            valid = valid.where(F.col(f"_code{i}").isNotNull()).distinct()
            base = base.join(valid, base[chk.column] == valid[f"_code{i}"], "left")
            flags[i] = F.col(f"_hit{i}").isNull()
        elif name == "unique":
            unique_checks.append(i)
        else:
            raise ValueError(f"rule {name!r} is not supported in an audit report")
    if len(unique_checks) > 1:
        raise ValueError("one unique check per table and pass; audit other keys separately")

    if unique_checks:
        key = checks[unique_checks[0]].column
        per_key = base.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(c).alias(f"_v{i}") for i, c in flags.items()],
        )
        aggs = [F.sum("_n").alias("_total")]
        aggs.append(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0))
                    .alias(f"_v{unique_checks[0]}"))
        aggs += [F.sum(f"_v{i}").alias(f"_v{i}") for i in flags]
        totals = per_key.agg(*aggs)
    else:
        totals = base.agg(F.count(F.lit(1)).alias("_total"),
                          *[F.count_if(c).alias(f"_v{i}") for i, c in flags.items()])

    rows = []
    for i, chk in enumerate(checks):
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(chk.column).alias("column_name"),
            F.lit(chk.rule_name).alias("rule"),
            F.coalesce(F.col(f"_v{i}").cast("long"), F.lit(0).cast("long")).alias("violations"),
            F.coalesce(F.col("_total").cast("long"), F.lit(0).cast("long")).alias("total_rows"),
        ))
    return totals.select(F.inline(F.array(*rows)))


def quality_audit(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Violation counts per (table, column, rule) for every check, one pass per table.

    Unknown rule codes are rejected before any job runs.
    """
    for chk in checks:
        chk.rule_name  # raises on an unknown rule
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        by_table.setdefault(chk.table_name, []).append(chk)
    parts = [_table_report(t, tables[t], cs) for t, cs in by_table.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
