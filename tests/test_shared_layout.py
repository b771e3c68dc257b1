"""The copy of the ticks for all kinds of lookup: its row groups, and the cost of lookups against a plain count."""

import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlake.plans import batch, shared_layout
from chainlake.sources.workspace import new_run_folder
from tests.conftest import data_root


def plain_costs(rows):
    """Lookups, rows found and blocks read per kind, one lookup after the other."""
    blocks = rows.groupby("block").agg(
        f1=("fund", "min"), f2=("fund", "max"), e1=("expiry_date", "min"), e2=("expiry_date", "max"), t1=("time", "min"), t2=("time", "max"),
        m1=("basevol_moneyness", lambda v: v.min()), m2=("basevol_moneyness", lambda v: np.nan if v.isna().any() else v.max()))
    finite = rows[np.isfinite(rows.basevol_moneyness)]
    levels = set(zip(finite.fund, np.floor(finite.basevol_moneyness.astype(float))))
    of_fund = {f: blocks[(blocks.f1 <= f) & (blocks.f2 >= f)] for f in set(rows.fund)}
    out = {"moneyness": [len(levels), len(finite), sum(((b := of_fund[f]).m2.isna() | ((b.m1 < k + 1) & (b.m2 >= k))).sum() for f, k in levels)]}
    expiries = set(zip(rows.fund, rows.expiry_date))
    out["expiry"] = [len(expiries), len(rows), sum((((b := of_fund[f]).e1 <= e) & (b.e2 >= e)).sum() for f, e in expiries)]
    out["time"] = [rows.time.nunique(), len(rows), sum(((blocks.t1 <= t) & (blocks.t2 >= t)).sum() for t in set(rows.time))]
    return {kind: [*values, len(blocks)] for kind, values in out.items()}


@pytest.mark.parametrize("folder,group_rows", [("sf0.01", 100), ("odd", 400)])
def test_costs_equal_a_plain_count(spark, folder, group_rows):
    path = f"{new_run_folder(spark, 'curve')}/copy"
    ticks = batch.valid_ticks(spark, f"{data_root()}/{folder}")
    copy = shared_layout.write_shared(ticks, path, group_rows)
    assert copy.drop("block").exceptAll(ticks).count() == 0 and ticks.exceptAll(copy.drop("block")).count() == 0
    groups = [m.row_group(i).num_rows for m in (pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")) for i in range(m.num_row_groups)]
    assert max(groups) == group_rows and sum(groups) == ticks.count()

    other = shared_layout.in_sorted_blocks(ticks, group_rows)
    other.write.parquet(f"{path}-sorted")
    other = spark.read.parquet(f"{path}-sorted")
    frames = [df.select("fund", "expiry_date", "time", "basevol_moneyness", F.to_json("block").alias("block")).toPandas() for df in (copy, other)]
    own, plain = map(plain_costs, frames)
    found = {r.kind: r for r in shared_layout.lookup_costs(copy, other).collect()}
    assert {k: [r.lookups, r.matching_rows, r.blocks_read, r.blocks] for k, r in found.items()} == own
    assert {k: r.sorted_blocks_read for k, r in found.items()} == {k: v[2] for k, v in plain.items()}
    assert own["moneyness"][3] == len(groups)
    # Reads by time get far cheaper, and those by fund stay within a few blocks.
    assert found["time"].blocks_read < 0.75 * found["time"].sorted_blocks_read
    assert sum(r.blocks_read for r in found.values()) < sum(r.sorted_blocks_read for r in found.values())
