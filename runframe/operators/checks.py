"""Schema validation and declarative data quality checks."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from runframe.schemas import Schema


class ValidationError(ValueError):
    """Raised when a DataFrame fails schema validation or a data quality check."""


def validate_schema(df: DataFrame, schema: Schema, *, exact: bool = False) -> DataFrame:
    """Raise on missing, duplicate or wrongly typed columns, and on extra columns if `exact`."""
    actual_types = dict(df.dtypes)
    errors = [f"{name} is repeated" for name, n in Counter(df.columns).items() if n > 1]
    for name, dtype in schema.items():
        if name not in actual_types:
            errors.append(f"{name} is absent")
        elif actual_types[name] != dtype:
            errors.append(f"{name} is {actual_types[name]} instead of {dtype}")
    if exact:
        errors += [
            f"{name} is not declared" for name in actual_types if name not in schema
        ]
    if errors:
        raise ValidationError("; ".join(errors))
    return df


@dataclass(frozen=True)
class Check:
    """A check on one column. `holds` is a SQL predicate; rows where it is null are skipped."""

    quantity: str
    name: str
    holds: str


def present(column: str) -> Check:
    return Check(column, "present", f"{column} is not null")


def in_range(column: str, low: float, high: float) -> Check:
    return Check(
        column, "in_range", f"{column} between double('{low}') and double('{high}')"
    )


def below_limit(column: str, limit: float) -> Check:
    return Check(column, "below_limit", f"{column} < double('{limit}')")


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in one pass and raise if any row fails any of them."""
    failure_counts = df.selectExpr(
        *(f"count_if(not ({check.holds}))" for check in checks)
    ).first()
    errors = [
        f"{check.quantity} fails {check.name} in {count} rows"
        for check, count in zip(checks, failure_counts, strict=True)
        if count
    ]
    if errors:
        raise ValidationError("; ".join(errors))
    return df


def count_failures(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str]
) -> DataFrame:
    """Count the tested rows, failed rows and `keys` groups with a failure, one row per check."""
    group_aggs, summary_exprs = [], []
    for index, check in enumerate(checks):
        group_aggs.append(expr(f"count({check.holds}) as tested_{index}"))
        group_aggs.append(expr(f"count_if(not ({check.holds})) as failed_{index}"))
        summary_exprs.append(
            f"struct('{check.quantity}' as quantity, '{check.name}' as check_name,"
            f" coalesce(sum(tested_{index}), 0) as n_tested,"
            f" coalesce(sum(failed_{index}), 0) as n_failed,"
            f" count_if(failed_{index} > 0) as n_groups_failed)"
        )
    report = (
        df.groupBy(*keys)
        .agg(*group_aggs)
        .selectExpr(f"array({', '.join(summary_exprs)}) as checks")
    )
    return report.select(inline("checks"))
