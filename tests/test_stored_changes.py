"""Jobs that change stored ticks and rollups: corrected deliveries, late ticks, retirement and daily summaries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.operators import conform
from chainlake.plans import bar_levels, batch, refresh, retention, slices, stored
from chainlake.plans.files import data_files
from chainlake.plans.table import TickTable
from chainlake.sources.tables import LATE_TICKS, read_ticks
from chainlake.sources.workspace import new_run_folder
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]
CASES = [
    (stored.rolled_up_bars, bar_levels.ROLLED_UP_BARS_SQL),
    (stored.reload_changed_slices, slices.RELOAD_CHANGED_SLICES_SQL),
    (stored.retire_old_ticks, retention.RETIRE_OLD_TICKS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir).execute(sql).df())


def files(spark, path):
    return {r.path for r in data_files(spark, path).select("path").collect()}


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_late_tick_rewrites_only_its_own_periods(spark, odd):
    run = new_run_folder(spark, "levels")
    table = TickTable(spark, f"{run}/ticks")
    ticks = conform.valid_rows(read_ticks(spark, odd))
    table.append(ticks)
    levels = bar_levels.BarLevels(spark, f"{run}/bars")
    levels.fill(table.read())
    before = {level: files(spark, f"{run}/bars/{level}") for level in bar_levels.LEVELS}
    late = ticks.orderBy("time", "fund", "strike").limit(1)
    late = spark.createDataFrame(late.collect(), ticks.schema)
    table.append(late)
    levels.revise(table, late)
    levels.revise(table, late)  # as after a failure: nothing is counted twice
    changed = [before[level] - files(spark, f"{run}/bars/{level}") for level in bar_levels.LEVELS]
    assert [len({p.rsplit("/", 2)[1] for p in paths}) for paths in changed] == [1, 1, 1]
    assert levels.read("month").agg(F.sum("observations")).first()[0] == ticks.count() + 1


def test_loading_equal_slices_writes_nothing(spark, odd):
    run = new_run_folder(spark, "slices")
    table = TickTable(spark, f"{run}/ticks")
    ticks = conform.valid_rows(read_ticks(spark, odd))
    table.append(ticks)
    stores = stored._filled_stores(spark, run, table)
    delivery = ticks.union(conform.valid_rows(read_ticks(spark, odd, LATE_TICKS))).distinct()
    delivery.write.parquet(f"{run}/delivery")
    delivery = spark.read.parquet(f"{run}/delivery")
    first = slices.load_changed_slices(table, delivery, stores, f"{run}/first")
    assert first.where("action = 'replaced'").count() > 0 and same(table.read(), delivery)
    keys = ["fund", "bucket", "open_time", "close_time", "observations", "high", "low"]
    assert same(stores[0].read().select(keys), refresh.rollup_of(refresh.DAILY_OHLC, delivery).select(keys))
    assert stores[1].read().count() == refresh.rollup_of(refresh.DAILY_OPEN_DATA, delivery).count()

    paths = [table.path, *[s.path for s in stores]]
    before = [files(spark, p) for p in paths]
    again = slices.load_changed_slices(table, delivery.orderBy("price"), stores, f"{run}/second")
    assert again.where("action <> 'unchanged'").count() == 0 and [files(spark, p) for p in paths] == before


def test_comparing_slices_shuffles_no_whole_ticks(spark, odd):
    ticks = conform.valid_rows(read_ticks(spark, odd))
    plan = slices.compare_slices(ticks, ticks)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("vanna" in line for line in shuffles)


def test_slices_count_repeats_and_ignore_signs_of_zero(spark, odd):
    row = conform.valid_rows(read_ticks(spark, odd)).limit(1)
    row = spark.createDataFrame(row.collect(), row.schema)
    zero, minus = row.withColumn("vanna", F.lit(0.0).cast("float")), row.withColumn("vanna", F.lit(-0.0).cast("float"))
    nan = row.withColumn("charm", F.lit(float("nan")).cast("float"))

    def action(old, new):
        return slices.compare_slices(old, new).select("action", "added_rows", "removed_rows").first()

    assert tuple(action(zero.union(nan), nan.union(minus))) == ("unchanged", 0, 0)
    assert tuple(action(zero.union(zero), minus)) == ("replaced", 0, 1)
    assert tuple(action(zero, zero.union(nan))) == ("replaced", 1, 0)


def test_days_without_stored_rollups_keep_their_ticks(spark, odd):
    run = new_run_folder(spark, "keep")
    table = TickTable(spark, f"{run}/ticks")
    table.append(conform.valid_rows(read_ticks(spark, odd)))
    days = sorted(r[0] for r in table.files().select("day").distinct().collect())
    bars = refresh.RollupStore(spark, f"{run}/bars", refresh.DAILY_OHLC)
    covered = table.read(with_layout_columns=True).where(F.col("day") <= F.lit(days[1]))
    bars.write_days(refresh.rollup_of(refresh.DAILY_OHLC, covered), [])
    assert retention.retire_days(table, [bars], days[4]) == days[:2]
    assert min(r[0] for r in table.read(with_layout_columns=True).select("day").distinct().collect()) == days[2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_lie_within_one_percent_of_their_rank(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    ticks = batch.valid_ticks(spark, data_dir).select("fund", "time", "volatility").toPandas()
    ticks = ticks[np.isfinite(ticks.volatility)]
    ticks["day"] = ticks.time.dt.floor("D")
    found = stored.trailing_volatility_quantiles(spark, data_dir).toPandas()
    assert set(zip(found.fund, found.bucket)) == set(zip(ticks.fund, ticks.day)) and len(found) == len(set(zip(found.fund, found.bucket)))
    for row in found.itertuples():
        mine = ticks[ticks.fund == row.fund]
        span = mine[(mine.day <= row.bucket) & (mine.day > row.bucket - np.timedelta64(30, "D"))].volatility.to_numpy()
        own = mine[mine.day == row.bucket].volatility.to_numpy()
        assert row.observations == len(span)
        for rows, q, value in ((span, 0.05, row.p05), (span, 0.5, row.p50), (span, 0.95, row.p95), (own, 0.5, row.day_p50)):
            assert (rows < value).mean() <= q + 0.01 and (rows <= value).mean() >= q - 0.01
