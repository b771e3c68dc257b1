"""Conforming raw ticks: types, column order, validity and the quarantine.

A row is valid when no column is null and ``option_kind`` is exactly
``call`` or ``put``.  Case and spaces count, NaN is a value and the fund is
kept as stored.  Invalid rows are not dropped silently: they go to a
quarantine with the reason they failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.timecols import utc_date
from chainlake.schema import OPTION_KINDS, TABLE_COLUMNS, column_type

REASON = "reason"


def cast_to_table(df: DataFrame) -> DataFrame:
    """Columns matched by name, cast to the table's types, in table order.

    A value that does not cast becomes null and so fails validation.
    """
    return df.select(*[F.col(c).try_cast(column_type(c)).alias(c) for c in TABLE_COLUMNS])


def is_valid() -> Column:
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in TABLE_COLUMNS])
    return not_null & F.col("option_kind").isin(*OPTION_KINDS)


def reject_reason() -> Column:
    """'null:<first null column in table order>', else 'option_kind:<value>'; null when valid."""
    expr = F.when(~F.col("option_kind").isin(*OPTION_KINDS), F.concat(F.lit("option_kind:"), F.col("option_kind")))
    for c in reversed(TABLE_COLUMNS):
        expr = F.when(F.col(c).isNull(), F.lit(f"null:{c}")).otherwise(expr)
    return expr


def valid_rows(df: DataFrame) -> DataFrame:
    """The valid rows of a tick table in table order, repeats kept."""
    return df.select(*TABLE_COLUMNS).where(is_valid())


def rejected_rows(df: DataFrame) -> DataFrame:
    """The invalid rows with a ``reason`` column."""
    return df.select(*TABLE_COLUMNS).where(~is_valid()).withColumn(REASON, reject_reason())


def conform(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast and order raw ticks; return ``(valid, rejected)``.  Together they hold every input row."""
    typed = cast_to_table(df)
    return valid_rows(typed), rejected_rows(typed)


def quarantine_summary(ticks: DataFrame) -> DataFrame:
    """Rejected raw ticks counted per fund (as stored), UTC day and reason."""
    return (
        rejected_rows(ticks)
        .groupBy("fund", utc_date("time").alias("day"), REASON)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# DuckDB/ANSI SQL selecting the valid rows of the raw tick table, in table order.
VALID_PRICING_SQL = (
    "SELECT " + ", ".join(TABLE_COLUMNS) + " FROM pricing_ticks WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in TABLE_COLUMNS)
    + " AND option_kind IN ('call', 'put')"
)

# The same over the late deliveries.
VALID_LATE_SQL = VALID_PRICING_SQL.replace("FROM pricing_ticks", "FROM pricing_late")

# Rejected raw ticks per fund, UTC day and reason, as DuckDB SQL.
QUARANTINE_SUMMARY_SQL = (
    "SELECT fund, CAST(to_timestamp((epoch_us(time) // 86400000000) * 86400) AS DATE) AS day, reason, "
    "count(*) AS rows FROM (SELECT fund, time, CASE "
    + " ".join(f"WHEN {c} IS NULL THEN 'null:{c}'" for c in TABLE_COLUMNS)
    + " WHEN option_kind NOT IN ('call', 'put') THEN 'option_kind:' || option_kind END AS reason "
    "FROM pricing_ticks) WHERE reason IS NOT NULL GROUP BY 1, 2, 3"
)
