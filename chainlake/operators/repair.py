"""Repair of rejected ticks whose faults the rest of their snapshot settles."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.conform import REASON, reject_reason, rejected_rows, valid_rows
from chainlake.schema import OPTION_KINDS, TABLE_COLUMNS

SNAPSHOT = ["fund", "time"]
#: Values that all valid rows of a group share, by the columns that make the group.
SHARED_VALUES = [
    (SNAPSHOT, ["base_price"]),
    ([*SNAPSHOT, "expiry_date"],
     ["forward", "base_volatility", "time_to_expiry", "vola_time_to_expiry", "additional_event_variance", "rho"]),
    ([*SNAPSHOT, "expiry_date", "strike"], ["strike_moneyness", "basevol_moneyness"]),
]


def repair_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rejected rows of ``ticks`` as ``(repaired, left)``; the latter with a reason.

    An option kind that differs in case or outer spaces only is corrected.  A
    null is filled where all valid rows of its group agree on one value.  A row
    is repaired if that mends all its faults, and else stays as it was.
    """
    rejected = rejected_rows(ticks).drop(REASON)
    kind = F.lower(F.trim("option_kind"))
    mended = {"option_kind": F.when(kind.isin(*OPTION_KINDS), kind)}
    # Only snapshots with a rejected row matter, and each group comes down to one row before the joins.
    snapshots = rejected.select(*SNAPSHOT).distinct()
    valid = valid_rows(ticks).join(snapshots, SNAPSHOT, "left_semi")
    for keys, columns in SHARED_VALUES:
        agreed = valid.groupBy(*keys).agg(*[F.when(F.min(c) == F.max(c), F.max(c)).alias(f"agreed_{c}") for c in columns])
        rejected = rejected.join(agreed, keys, "left")
        mended |= {c: F.coalesce(c, f"agreed_{c}") for c in columns}
    # A count instead of a long chain of conditions, which Spark's optimizer would try to rearrange.
    whole = reduce(add, [mended.get(c, F.col(c)).isNull().cast("int") for c in TABLE_COLUMNS]) == 0
    repaired = rejected.where(whole).select(*[mended[c].alias(c) if c in mended else c for c in TABLE_COLUMNS])
    return repaired, rejected.where(~whole).select(*TABLE_COLUMNS, reject_reason().alias(REASON))
