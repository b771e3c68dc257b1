"""Removing old ticks whose daily rollups are stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.timecols import utc_date
from chainlake.operators.conform import REASON, VALID_LATE_SQL, VALID_PRICING_SQL
from chainlake.plans.refresh import RollupStore, rollup_of
from chainlake.plans.table import TickTable
from chainlake.schema import CONTRACT_KEY

TOO_OLD = "older than the ticks kept"


def retire_days(table: TickTable, stores: list[RollupStore], before: dt.date) -> list[dt.date]:
    """Empty the tick days before a date that every store covers; returns them.

    A day without stored rollup rows keeps its ticks.
    """
    old = {r[0] for r in table.files().select("day").distinct().where(F.col("day") < F.lit(before)).collect()}
    for store in stores:
        old &= set(store.stored_days())
    table.empty_days(sorted(old))
    return sorted(old)


def accept_late(table: TickTable, stores: list[RollupStore], late: DataFrame, before: dt.date, quarantine: str) -> None:
    """Append late ticks from ``before`` on and recompute the rollups of their days; older ones go to the quarantine.

    The ticks of an older day are gone, so its rollups can't be computed again.
    """
    day = utc_date("time")
    late.where(day < F.lit(before)).withColumn(REASON, F.lit(TOO_OLD)).write.mode("append").parquet(quarantine)
    accepted = late.where(day >= F.lit(before))
    days = [r[0] for r in accepted.select(day).distinct().collect()]
    if not days:
        return
    table.append(accepted)
    ticks = table.read(with_layout_columns=True).where(F.col("day").isin(days))
    for store in stores:
        store.write_days(rollup_of(store.kind, ticks), days)


#: The report of removing ticks after 30 days and then taking in ``pricing_late``, as DuckDB SQL.
RETIRE_OLD_TICKS_SQL = f"""
WITH a AS (SELECT *, CAST(time AS DATE) AS day, 0 AS late FROM ({VALID_PRICING_SQL})
           UNION ALL SELECT *, CAST(time AS DATE), 1 FROM ({VALID_LATE_SQL})),
c AS (SELECT CAST(max(time) - INTERVAL 30 DAY AS DATE) AS first FROM a WHERE late = 0),
t AS (SELECT *, day < first AS old FROM a, c)
SELECT day, count(*) FILTER (NOT old) AS stored_rows, count(*) FILTER (old AND late = 0) AS removed_rows, count(*) FILTER (old AND late = 1) AS refused_rows,
       count(DISTINCT fund) FILTER (NOT old OR late = 0) AS bars, count(*) FILTER (NOT old OR late = 0) AS bar_observations,
       count(DISTINCT ({", ".join(CONTRACT_KEY)})) FILTER (NOT old OR late = 0) AS open_rows
FROM t GROUP BY day
"""
