"""Load reconciliation, the stored expiry rollup and the lasting table, against plain recomputations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlake.functions.timecols import ceil_day, floor_day
from chainlake.operators import rollups
from chainlake.operators.conform import valid_rows
from chainlake.plans import batch, refresh, stored
from chainlake.sources.tables import LATE_TICKS, REQUESTS, read_table, read_ticks
from chainlake.sources.workspace import new_run_folder
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
DAY = dt.timedelta(days=1)


def test_repeated_requests_each_give_rows_and_an_empty_table_means_reload(spark, sf001):
    requests = read_table(spark, sf001, REQUESTS).limit(5)
    none = batch.valid_ticks(spark, sf001).where("false")
    once = batch.reconciliation.load_reconciliation(requests, none)
    assert batch.reconciliation.load_reconciliation(requests.union(requests), none).count() == 2 * once.count() > 0
    assert once.where("found_rows <> 0 OR reload <> (expected_rows > 0)").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stored_expiry_values_take_late_rows_inside_the_window_only(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    now = stored.default_now(spark, data_dir)
    start, end = ceil_day(now - 14 * DAY), floor_day(now - DAY)
    ticks, late = batch.valid_ticks(spark, data_dir), valid_rows(read_ticks(spark, data_dir, LATE_TICKS))
    expected = rollups.expiry_pricing(ticks.union(late.where(F.col("time") >= F.lit(start))).where(F.col("time") < F.lit(end)))
    got = stored.stored_expiry_pricing(spark, data_dir)
    assert got.columns == expected.columns and got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_cycle_keeps_one_table_and_its_rollups_current(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    home = new_run_folder(spark, "cycle")
    runs = stored.standing_table_cycle(spark, data_dir, home).orderBy("run").collect()
    ticks, late = batch.valid_ticks(spark, data_dir), valid_rows(read_ticks(spark, data_dir, LATE_TICKS))
    everything = ticks.union(late)
    assert runs[-1].stored_rows == sum(r.added_rows for r in runs) == everything.count()
    assert [r.stored_rows - r.added_rows for r in runs] == [0, *[r.stored_rows for r in runs[:-1]]]

    now = refresh.instant_of(read_ticks(spark, data_dir).union(read_ticks(spark, data_dir, LATE_TICKS)).agg(F.unix_micros(F.max("time"))).first()[0])
    start, end = ceil_day(now - 14 * DAY), floor_day(now - DAY)
    finished = everything.where(F.col("time") < F.lit(end))
    assert runs[-1].open_rows == rollups.opening_rows(finished).count()
    before = read_ticks(spark, data_dir).agg(F.unix_micros(F.max("time"))).first()[0]
    loaded_until = floor_day(refresh.instant_of(before) - DAY)
    in_bars = ticks.where(F.col("time") < F.lit(min(start, loaded_until))).union(
        everything.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))))
    assert (runs[-1].bars, runs[-1].bar_observations) == (rollups.daily_ohlc(in_bars).count(), in_bars.count())

    # Nothing changed since: compaction alone doesn't make a day count as changed.
    table, opens = stored.TickTable(spark, f"{home}/pricing"), stored._stores(spark, home)[1]
    refresh.refresh_changed(opens, table, now)
    assert opens.log().orderBy(F.desc("run_at")).first().days == 0
