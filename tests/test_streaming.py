"""Streaming jobs equal their batch counterparts, across a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F

from chainlake.operators import conform, rollups
from chainlake.schema import LOADER_COLUMNS, TABLE_COLUMNS
from chainlake.sources.tables import LATE_TICKS, QUOTES, TICKS, read_table, read_ticks, table_path
from chainlake.sources.workspace import new_run_folder
from chainlake.streaming import bars, ingest, quotes, rollups as srollups


def arrive(spark, data_dir, name, inbox, parts=1):
    """Copy a table into the inbox as ``parts`` new files."""
    spark.read.parquet(table_path(data_dir, name)).repartition(parts).write.mode("append").parquet(inbox)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_restart_neither_loses_nor_repeats(spark, odd):
    run = new_run_folder(spark, "si")
    inbox, landing, quarantine, cp = f"{run}/inbox", f"{run}/landing", f"{run}/q", f"{run}/cp"
    arrive(spark, odd, TICKS, inbox, parts=3)
    # One file per trigger, then stop: the next run resumes from the checkpoint.
    first = ingest.start_ingest(spark, inbox, landing, quarantine, cp, max_files_per_trigger=1)
    for q in first:
        q.awaitTermination()
    arrive(spark, odd, LATE_TICKS, inbox, parts=2)
    ingest.run_ingest(spark, inbox, landing, quarantine, cp, max_files_per_trigger=1)
    ingest.run_ingest(spark, inbox, landing, quarantine, cp)
    expected = conform.valid_rows(read_ticks(spark, odd)).unionByName(conform.valid_rows(read_ticks(spark, odd, LATE_TICKS)))
    assert same(ingest.read_landing(spark, landing), expected)
    rejected = spark.read.parquet(quarantine)
    raw = read_ticks(spark, odd).count() + read_ticks(spark, odd, LATE_TICKS).count()
    assert rejected.count() + expected.count() == raw


def _run_rollup(spark, data_dir, kind):
    run = new_run_folder(spark, "sr")
    inbox, cp = f"{run}/inbox", f"{run}/cp"
    store = srollups.StreamingRollup(spark, f"{run}/store", kind)
    arrive(spark, data_dir, TICKS, inbox)
    srollups.run_rollup(spark, inbox, store, cp)
    arrive(spark, data_dir, LATE_TICKS, inbox, parts=2)
    srollups.run_rollup(spark, inbox, store, cp, max_files_per_trigger=1)
    return store


def _both(spark, data_dir):
    return conform.valid_rows(read_ticks(spark, data_dir)).unionByName(
        conform.valid_rows(read_ticks(spark, data_dir, LATE_TICKS)))


def test_stream_open_data_equals_batch_over_both_tables(spark, odd):
    store = _run_rollup(spark, odd, srollups.DAILY_OPEN_DATA)
    keys = ["bucket", "fund", "expiry_date", "expiry_time", "expiry_cycle", "contract_type", "option_kind", "strike", "time"]
    assert same(store.read().select(keys), rollups.opening_rows(_both(spark, odd)).select(keys))


def test_stream_expiry_pricing_equals_batch(spark, odd):
    store = _run_rollup(spark, odd, srollups.EXPIRY_PRICING)
    assert same(store.read(), rollups.expiry_pricing(_both(spark, odd)))


BAR_COLUMNS = ["fund", "bucket", "open_time", "close_time", "observations", "high", "low"]


def _counted(spark, data_dir):
    """The ticks that count towards bars: late ones up to 14 days before the latest of the first arrival."""
    ticks = conform.valid_rows(read_ticks(spark, data_dir))
    latest = ticks.agg(F.max("time")).first()[0]
    late = conform.valid_rows(read_ticks(spark, data_dir, LATE_TICKS))
    return ticks.unionByName(late.where(F.col("time") >= F.lit(latest) - F.expr("INTERVAL 14 DAYS"))), late


def test_stream_bars_drop_rows_older_than_the_lateness_bound(spark, odd):
    run = new_run_folder(spark, "sb")
    inbox, cp, store = f"{run}/inbox", f"{run}/cp", bars.BarStore(spark, f"{run}/bars")
    arrive(spark, odd, TICKS, inbox, parts=3)
    assert store.read().count() == 0
    # Each run restarts the query from its checkpoint, right after the stream has ended.
    bars.run_bars(spark, inbox, store, cp)
    arrive(spark, odd, LATE_TICKS, inbox, parts=2)
    query = bars.start_bars(spark, inbox, store, cp)
    query.awaitTermination()
    counted, late = _counted(spark, odd)
    expected = rollups.daily_ohlc(counted)
    assert same(store.read().select(BAR_COLUMNS), expected.select(BAR_COLUMNS))
    assert counted.count() < conform.valid_rows(read_ticks(spark, odd)).count() + late.count()

    # Only instants that late rows can still reach are held in the state.
    latest = counted.agg(F.max("time")).first()[0]
    reachable = counted.where(F.col("time") >= F.lit(latest) - F.expr("INTERVAL 14 DAYS")).select("fund", "time").distinct().count()
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == reachable < counted.select("fund", "time").distinct().count()


def test_stream_bars_survive_a_failure_between_their_writes(spark, odd):
    """The job dies after the instants are written, before the bars are: the batch runs again from the checkpoint."""
    run = new_run_folder(spark, "sf")
    inbox, cp, store = f"{run}/inbox", f"{run}/cp", bars.BarStore(spark, f"{run}/bars")
    arrive(spark, odd, TICKS, inbox)
    bars.run_bars(spark, inbox, store, cp)
    arrive(spark, odd, LATE_TICKS, inbox)

    class Failing(bars.BarStore):
        def _write(self, name, rows, partition):
            if name == "bars":
                raise RuntimeError("made up for this test")
            super()._write(name, rows, partition)

    try:
        bars.run_bars(spark, inbox, Failing(spark, store.path), cp)
    except Exception as error:
        assert "made up for this test" in str(error)
    assert same(bars.run_bars(spark, inbox, store, cp).select(BAR_COLUMNS), rollups.daily_ohlc(_counted(spark, odd)[0]).select(BAR_COLUMNS))


def test_replayed_batch_leaves_the_same_store(spark, odd):
    """Running a micro-batch again under the same id, as after a failure, changes nothing."""
    raw = read_ticks(spark, odd)
    late = read_ticks(spark, odd, LATE_TICKS)
    for kind in (srollups.DAILY_OPEN_DATA, srollups.EXPIRY_PRICING):
        once = srollups.StreamingRollup(spark, new_run_folder(spark, "once"), kind)
        once.process(raw, 0)
        once.process(late, 1)
        twice = srollups.StreamingRollup(spark, new_run_folder(spark, "twice"), kind)
        twice.process(raw, 0)
        twice.process(late, 1)
        twice.process(late, 1)
        twice.process(raw, 0)
        a, b = once.read(), twice.read()
        if kind == srollups.DAILY_OPEN_DATA:
            cols = ["bucket", "fund", "expiry_date", "expiry_time", "expiry_cycle", "contract_type", "option_kind", "strike", "time"]
            a, b = a.select(cols), b.select(cols)
        assert same(a, b), kind


def test_quote_upsert_replay_is_idempotent(spark, odd):
    src = read_table(spark, odd, QUOTES)
    table = quotes.QuoteTable(spark, new_run_folder(spark, "qr"))
    table.upsert(src, 0)
    first = table.read()
    first_rows = first.collect()
    table.upsert(src, 0)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, first_rows))


def test_replayed_instants_leave_the_same_bars(spark, odd):
    ticks, late = (conform.valid_rows(read_ticks(spark, odd, name)) for name in (TICKS, LATE_TICKS))
    store = bars.BarStore(spark, new_run_folder(spark, "rb"))
    first, both = bars.instants(ticks), bars.instants(ticks.unionByName(late))
    for batch_id, changed in ((0, first), (0, first), (1, both), (1, both)):
        store.upsert(changed, batch_id)
    assert same(store.read().select(BAR_COLUMNS), rollups.daily_ohlc(ticks.unionByName(late)).select(BAR_COLUMNS))


def test_tables_are_empty_before_the_first_arrival(spark):
    run = new_run_folder(spark, "empty")
    assert quotes.QuoteTable(spark, f"{run}/quotes").read().count() == 0
    assert ingest.read_landing(spark, f"{run}/landing").columns == TABLE_COLUMNS
    assert srollups.StreamingRollup(spark, f"{run}/opens", srollups.DAILY_OPEN_DATA).read().count() == 0


def test_a_day_lands_in_few_files(spark, odd):
    run = new_run_folder(spark, "files")
    spark.read.parquet(table_path(odd, TICKS)).repartition(12).write.parquet(f"{run}/inbox")
    ingest.run_ingest(spark, f"{run}/inbox", f"{run}/landing", f"{run}/quarantine", f"{run}/checkpoint")
    files = spark.read.parquet(f"{run}/landing").select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count()
    assert files.agg(F.max("count")).first()[0] <= ingest.FILES_PER_DAY
