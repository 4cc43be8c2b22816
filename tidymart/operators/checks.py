"""Data-quality checks: declare checks, run them in one pass, grade the failure counts.

A check counts offending records. Its status is 'error' above ``error_above`` failures, else
'warn' above ``warn_above`` (when set), else 'pass'. ``run_checks`` evaluates every check of a
table with a single scan: the column checks are conditional counts, and when a unique-key check
is present they are summed from the same per-key aggregation that finds repeated keys. ``watch``
takes the column checks while a table is written instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    name: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    warn_above: int | None = None
    error_above: int = 0


def has_columns(columns: Sequence[str]) -> Check:
    """Fails once for each required column the table lacks."""
    return Check("has_columns", "has_columns", tuple(columns))


def unique_key(columns: Sequence[str]) -> Check:
    """Counts key values held by more than one row; rows whose key is wholly NULL are skipped."""
    return Check("unique_key", "unique_key", tuple(columns))


def not_null(column: str, warn_above: int | None = None, error_above: int = 0) -> Check:
    """Counts rows where the column is NULL."""
    return Check(f"not_null:{column}", "not_null", (column,), (), warn_above, error_above)


def in_set(column: str, values: Sequence[str]) -> Check:
    """Counts rows whose non-NULL value is not in ``values`` (exact, case-sensitive)."""
    return Check(f"in_set:{column}", "in_set", (column,), tuple(values))


def grade(failures: Column, warn_above: int | None, error_above: int) -> Column:
    """Status of a failure count; a count that could not be computed is an error."""
    status = F.when(failures.isNull() | (failures > F.lit(error_above)), F.lit("error"))
    if warn_above is not None:
        status = status.when(failures > F.lit(warn_above), F.lit("warn"))
    return status.otherwise(F.lit("pass"))


def _row_condition(check: Check) -> Column:
    col = F.col(check.columns[0])
    if check.kind == "not_null":
        return col.isNull()
    return col.isNotNull() & ~col.isin(list(check.values))


def _repeated(keys: Sequence[str]) -> Column:
    """Of rows grouped by key and counted as ``__n``: how many keys are held by several rows."""
    all_null = F.lit(True)
    for k in keys:
        all_null = all_null & F.col(k).isNull()
    return F.count_if((F.col("__n") > 1) & ~all_null).alias("__key")


def _split(df: DataFrame, checks: Sequence[Check]) -> tuple[list[Check], Check | None]:
    """The checks of single rows and the one of the key that ``df`` has the columns for."""
    runnable = [c for c in checks if c.kind != "has_columns" and set(c.columns) <= set(df.columns)]
    key_checks = [c for c in runnable if c.kind == "unique_key"]
    if len(key_checks) > 1:
        raise ValueError("at most one unique-key check per table")
    return [c for c in runnable if c.kind in ("not_null", "in_set")], key_checks[0] if key_checks else None


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return (check_name, failures, status), one row per check
    in the given order. A check whose columns are missing reports NULL failures and 'error'."""
    row_checks, key_check = _split(df, checks)
    counts: dict[str, Column] = {}
    if key_check:
        per_key = df.groupBy(*key_check.columns).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count_if(_row_condition(c)).alias(f"__c{i}") for i, c in enumerate(row_checks)])
        totals = per_key.agg(_repeated(key_check.columns),
                             *[F.coalesce(F.sum(f"__c{i}"), F.lit(0)).alias(f"__c{i}") for i in range(len(row_checks))])
        counts[key_check.name] = F.col("__key")
    else:
        totals = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(_row_condition(c)).alias(f"__c{i}") for i, c in enumerate(row_checks)])
    for i, c in enumerate(row_checks):
        counts[c.name] = F.col(f"__c{i}")
    return _report(totals, checks, df.columns, counts)


def watch(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` to be written, and a function that gives the report of ``run_checks`` once it is.

    The checks of single rows are counted while the rows are written, so they cost no pass of their own.
    Only the key check reads the stored copy, which the function takes, and of that just the key columns.
    Write the returned rows as they are: counts taken in the last stage of a query are exact also when
    tasks are repeated.
    """
    row_checks, key_check = _split(df, checks)
    seen = Observation()
    watched = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(_row_condition(c)).alias(f"c{i}") for i, c in enumerate(row_checks)])

    def report(stored: DataFrame) -> DataFrame:
        counts = {c.name: F.lit(seen.get[f"c{i}"]) for i, c in enumerate(row_checks)}
        if key_check:
            per_key = stored.groupBy(*key_check.columns).agg(F.count(F.lit(1)).alias("__n"))
            totals = per_key.agg(_repeated(key_check.columns))
            counts[key_check.name] = F.col("__key")
        else:
            totals = stored.sparkSession.range(1)
        return _report(totals, checks, df.columns, counts)

    return watched, report


def _report(totals: DataFrame, checks: Sequence[Check], present: Sequence[str], counts: dict[str, Column]) -> DataFrame:
    """The graded report from a row of ``totals`` that the ``counts`` refer to."""
    entries = []
    for position, check in enumerate(checks):
        if check.kind == "has_columns":
            failures = F.lit(sum(1 for col in check.columns if col not in present))
        else:
            failures = counts.get(check.name, F.lit(None))
        failures = failures.cast("bigint")
        entries.append(F.struct(
            F.lit(position).alias("position"),
            F.lit(check.name).alias("check_name"),
            failures.alias("failures"),
            grade(failures, check.warn_above, check.error_above).alias("status")))
    return (totals.select(F.explode(F.array(*entries)).alias("__check"))
            .select("__check.check_name", "__check.failures", "__check.status"))
