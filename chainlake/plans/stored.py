"""Jobs that keep stores: the tick table, rollup stores, layouts and their reports.

Each job works in a fresh folder under the shared checkpoint folder, loads
the valid rows of ``pricing_ticks`` into a stored tick table, and runs the
maintenance step it is named for.  ``now`` defaults to the latest valid tick
of ``pricing_ticks``, as if the job ran right after the last load, unless a
job says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timecols import floor_day, utc_date
from chainlake.operators import chain, conform, repair, requests
from chainlake.plans import maintenance, refresh, retention, shared_layout, slices, volatility_summaries
from chainlake.plans.bar_levels import LEVELS, BarLevels
from chainlake.plans.files import fingerprint
from chainlake.plans.refresh import DAILY_OHLC, DAILY_OPEN_DATA, EXPIRY_PRICING, OHLC_WINDOW, RollupStore
from chainlake.plans.table import TickTable, write_clustered, write_partitioned
from chainlake.schema import OHLC_COLUMNS
from chainlake.sources.tables import LATE_TICKS, REQUESTS, latest_valid_time, read_table, read_ticks
from chainlake.sources.workspace import new_run_folder


def default_now(spark: SparkSession, data_dir: str) -> dt.datetime:
    """The latest valid tick of ``pricing_ticks``: the moment the last load finished."""
    return latest_valid_time(read_ticks(spark, data_dir))


def _loaded_table(spark: SparkSession, data_dir: str, run: str, path: str | None = None) -> TickTable:
    """The valid rows of ``pricing_ticks`` in the stored table at ``path`` (default: a new one); rejects go to the quarantine."""
    ticks = read_ticks(spark, data_dir)
    valid, rejected = conform.conform(ticks)
    rejected.write.mode("append").parquet(f"{run}/quarantine")
    table = TickTable(spark, path or f"{run}/pricing")
    table.load_days(valid, delivered=ticks)
    return table


def _late(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    valid, rejected = conform.conform(read_ticks(spark, data_dir, LATE_TICKS))
    rejected.write.mode("append").parquet(f"{run}/quarantine_late")
    return valid


def load_pricing_days(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load ``pricing_ticks`` into a stored table by (UTC day, fund) slice; rejects are quarantined.

    ``table_path`` names a standing table to load into; by default a new one is made.
    """
    run = new_run_folder(spark, "load")
    return _loaded_table(spark, data_dir, run, table_path).read()


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid rows of ``pricing_late`` to the stored ticks; no deduplication."""
    run = new_run_folder(spark, "append")
    table = _loaded_table(spark, data_dir, run)
    table.append(_late(spark, data_dir, run))
    return table.read()


def repair_quarantined_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rejected rows of ``pricing_ticks`` that can be repaired to the stored ticks, and return them.

    The others stay in the quarantine.
    """
    run = new_run_folder(spark, "repair")
    ticks = read_ticks(spark, data_dir)
    table = TickTable(spark, f"{run}/pricing")
    table.append(conform.valid_rows(ticks))
    repaired, left = repair.repair_ticks(ticks)
    repaired.write.parquet(f"{run}/repaired")
    left.write.parquet(f"{run}/quarantine")
    repaired = spark.read.schema(repaired.schema).parquet(f"{run}/repaired")
    table.append(repaired)
    return repaired


def late_batch_ingest(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Append ``pricing_late`` and refresh both daily rollup stores at ``now`` (default: the run time)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    run = new_run_folder(spark, "late")
    table = _loaded_table(spark, data_dir, run)
    bars = RollupStore(spark, f"{run}/daily_ohlc", DAILY_OHLC)
    opens = RollupStore(spark, f"{run}/daily_open_data", DAILY_OPEN_DATA)
    refresh.backfill(bars, table, now)
    refresh.backfill(opens, table, now)
    table.append(_late(spark, data_dir, run))
    refresh.refresh_window(bars, table, now)
    refresh.refresh_open_data(opens, table, now)
    return table.read()


def partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks written by UTC day and 16 fund hash buckets, read back with both columns."""
    run = new_run_folder(spark, "partitioned")
    return write_partitioned(conform.valid_rows(read_ticks(spark, data_dir)), f"{run}/pricing")


def clustered_layout(spark: SparkSession, data_dir: str, order: str = "expiry") -> DataFrame:
    """Valid ticks written by UTC day with every file sorted in one access order."""
    run = new_run_folder(spark, "clustered")
    return write_clustered(conform.valid_rows(read_ticks(spark, data_dir)), f"{run}/pricing", order)


def table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "size")
    table = _loaded_table(spark, data_dir, run)
    return maintenance.table_size(spark, table.path)


def _stores(spark: SparkSession, run: str) -> tuple[RollupStore, RollupStore]:
    return (RollupStore(spark, f"{run}/daily_ohlc", DAILY_OHLC),
            RollupStore(spark, f"{run}/daily_open_data", DAILY_OPEN_DATA))


def backfill_daily_ohlc(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "backfill-ohlc")
    table = _loaded_table(spark, data_dir, run)
    return refresh.backfill(_stores(spark, run)[0], table, now)


def backfill_daily_open_data(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "backfill-open")
    table = _loaded_table(spark, data_dir, run)
    return refresh.backfill(_stores(spark, run)[1], table, now)


def refresh_daily_ohlc(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Bars backfilled from ``pricing_ticks``, then refreshed at ``now`` after ``pricing_late`` is appended."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "refresh-ohlc")
    table = _loaded_table(spark, data_dir, run)
    bars = _stores(spark, run)[0]
    refresh.backfill(bars, table, now)
    table.append(_late(spark, data_dir, run))
    return refresh.refresh_window(bars, table, now)


def refresh_daily_open_data(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Opening rows backfilled from ``pricing_ticks``, then refreshed at ``now`` after ``pricing_late`` is appended."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "refresh-open")
    table = _loaded_table(spark, data_dir, run)
    opens = _stores(spark, run)[1]
    refresh.backfill(opens, table, now)
    table.append(_late(spark, data_dir, run))
    return refresh.refresh_open_data(opens, table, now)


def stored_expiry_pricing(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Expiry values per snapshot, kept in a store: filled from ``pricing_ticks``, refreshed after ``pricing_late`` arrives."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "expiry-pricing")
    table = _loaded_table(spark, data_dir, run)
    store = RollupStore(spark, f"{run}/expiry_pricing", EXPIRY_PRICING)
    refresh.backfill(store, table, now)
    table.append(_late(spark, data_dir, run))
    return refresh.refresh_window(store, table, now)


def rolled_up_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, daily and monthly bars stored from ``pricing_ticks``, then revised where ``pricing_late`` falls into them."""
    run = new_run_folder(spark, "bar-levels")
    table = _loaded_table(spark, data_dir, run)
    levels = BarLevels(spark, f"{run}/bars")
    levels.fill(table.read())
    late = _late(spark, data_dir, run)
    table.append(late)
    levels.revise(table, late)
    found = []
    for level, (start, _) in LEVELS.items():
        touched = late.select("fund", start("time").alias("bucket")).distinct().withColumn("revised", F.lit(True))
        found.append(levels.read(level).join(touched, ["fund", "bucket"], "left").select(
            F.lit(level).alias("level"), *OHLC_COLUMNS, F.coalesce("revised", F.lit(False)).alias("revised")))
    return found[0].union(found[1]).union(found[2])


def _filled_stores(spark: SparkSession, run: str, table: TickTable) -> tuple[RollupStore, RollupStore]:
    """Both daily rollup stores, covering every day of the table."""
    stores = _stores(spark, run)
    for store in stores:
        store.write_days(refresh.rollup_of(store.kind, table.read()), [])
    return stores


def reload_changed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all distinct ticks of ``pricing_ticks`` and ``pricing_late`` over the stored ones, where a fund's day really changed."""
    run = new_run_folder(spark, "reload")
    table = _loaded_table(spark, data_dir, run)
    stores = _filled_stores(spark, run, table)
    delivery = conform.valid_rows(read_ticks(spark, data_dir)).union(_late(spark, data_dir, run)).distinct()
    delivery.write.parquet(f"{run}/delivery")
    return slices.load_changed_slices(table, spark.read.schema(delivery.schema).parquet(f"{run}/delivery"), stores, f"{run}/report")


def trailing_volatility_quantiles(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Where each fund's volatility stood in the last ``days`` days, from stored daily summaries."""
    run = new_run_folder(spark, "volatility-summaries")
    ticks = conform.valid_rows(read_ticks(spark, data_dir))
    return volatility_summaries.trailing_quantiles(volatility_summaries.store_summaries(spark, ticks, f"{run}/summaries"), days)


def shared_access_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid ticks in one copy for lookups by moneyness, expiry and time, and count the blocks each kind must read."""
    run = new_run_folder(spark, "shared-layout")
    copy = shared_layout.write_shared(conform.valid_rows(read_ticks(spark, data_dir)), f"{run}/pricing")
    other = shared_layout.in_sorted_blocks(copy.select(*shared_layout.COLUMNS))
    other.write.parquet(f"{run}/sorted_blocks")  # written, so that all counts see the same blocks
    return shared_layout.lookup_costs(copy, spark.read.schema(other.schema).parquet(f"{run}/sorted_blocks"))


def retire_old_ticks(spark: SparkSession, data_dir: str, now=None, keep: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Remove the ticks of days before ``now - keep`` once their rollups are stored, then take in ``pricing_late``.

    Returns, per UTC day, the ticks stored, removed and refused, and the rollup rows.
    """
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "retire")
    table = _loaded_table(spark, data_dir, run)
    bars, opens = stores = _filled_stores(spark, run, table)
    before = floor_day(now - keep).date()
    loaded = table.read().groupBy(utc_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    removed = spark.createDataFrame(loaded.where(F.col("day") < F.lit(before)).collect(), "day date, removed_rows long")
    retention.retire_days(table, list(stores), before)
    late = _late(spark, data_dir, run)
    retention.accept_late(table, list(stores), late, before, f"{run}/quarantine_refused")

    def per_day(rows: DataFrame, instant: str, **totals) -> DataFrame:
        return rows.groupBy(utc_date(instant).alias("day")).agg(*[total.alias(name) for name, total in totals.items()])

    number = F.count(F.lit(1))
    parts = [per_day(table.read(), "time", stored_rows=number), removed,
             per_day(late.where(utc_date("time") < F.lit(before)), "time", refused_rows=number),
             per_day(bars.read(), "bucket", bars=number, bar_observations=F.sum("observations")), per_day(opens.read(), "bucket", open_rows=number)]
    report = parts[0]
    for part in parts[1:]:
        report = report.join(part, "day", "full_outer")
    return report.na.fill(0)


CYCLE_COLUMNS = ("run int, now timestamp, added_rows long, rejected_rows long, stored_rows long, bars long, "
                 "bar_observations long, open_rows long")


def standing_table_cycle(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Load ``pricing_ticks`` month by month, then ``pricing_late``, into one lasting table with its daily rollups.

    Each delivery is appended, its rejected rows are quarantined, changed days
    are rolled up again and tick days older than seven days are compacted.
    Bars take late rows of the last 14 days only.  ``home`` is the folder of
    the table and its stores (default: a new one).  Returns a row per run.
    Rows of ``pricing_ticks`` without a time belong to no month.
    """
    home = home or new_run_folder(spark, "standing")
    table = TickTable(spark, f"{home}/pricing")
    bars, opens = _stores(spark, home)
    month = F.trunc(utc_date("time"), "month")
    counts = [F.unix_micros(F.max("time")).alias("latest"), F.count_if(conform.is_valid()).alias("valid"),
              F.count_if(F.coalesce(~conform.is_valid(), F.lit(True))).alias("rejected")]
    ticks, late = read_ticks(spark, data_dir), read_ticks(spark, data_dir, LATE_TICKS)
    months = ticks.where("time IS NOT NULL").groupBy(month.alias("month")).agg(*counts).orderBy("month").collect()
    deliveries = [(ticks.where(month == F.lit(r.month)), r, None) for r in months]
    deliveries.append((late, late.agg(*counts).first(), OHLC_WINDOW))

    runs, latest = [], None
    for number, (rows, count, window) in enumerate(deliveries, 1):
        valid, rejected = conform.conform(rows)
        rejected.write.mode("append").parquet(f"{home}/quarantine")
        table.append(valid)
        latest = max(t for t in (latest, count.latest) if t is not None)
        now = refresh.instant_of(latest)
        stored_bars = refresh.refresh_changed(bars, table, now, window)
        stored_opens = refresh.refresh_changed(opens, table, now)

        before = fingerprint(table.files(), "day").select("day", "fingerprint")
        before = spark.createDataFrame(before.collect(), before.schema)
        maintenance.compact_cold(table, now)
        for store in (bars, opens):
            refresh.carry_state(store, before, fingerprint(table.files(), "day"))

        kept = stored_bars.agg(F.count(F.lit(1)), F.coalesce(F.sum("observations"), F.lit(0))).first()
        runs.append((number, now, count.valid, count.rejected, table.read().count(), *kept, stored_opens.count()))
    return spark.createDataFrame(runs, CYCLE_COLUMNS)


def realtime_daily_ohlc(spark: SparkSession, data_dir: str, now=None, mode: str = "realtime") -> DataFrame:
    """Stored bars up to the last refresh plus live bars of newer ticks, after ``pricing_late`` arrived."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "realtime-ohlc")
    table = _loaded_table(spark, data_dir, run)
    bars = _stores(spark, run)[0]
    refresh.backfill(bars, table, now)
    table.append(_late(spark, data_dir, run))
    return refresh.realtime(bars, table, mode=mode)


def realtime_daily_open_data(spark: SparkSession, data_dir: str, now=None, mode: str = "realtime") -> DataFrame:
    """Stored opening rows up to the last refresh plus live ones from newer ticks, after ``pricing_late`` arrived."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "realtime-open")
    table = _loaded_table(spark, data_dir, run)
    opens = _stores(spark, run)[1]
    refresh.backfill(opens, table, now)
    table.append(_late(spark, data_dir, run))
    return refresh.realtime(opens, table, mode=mode)


def compact_cold(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Compact tick days (and stored bars) older than seven days; one log row per rewritten day."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "compact")
    table = _loaded_table(spark, data_dir, run)
    bars = _stores(spark, run)[0]
    refresh.backfill(bars, table, now)
    return maintenance.compact_cold(table, now, bars)


def compression_stats(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Per stored day after a compaction run at ``now``: compressed or not, rows and bytes."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "compression")
    table = _loaded_table(spark, data_dir, run)
    maintenance.compact_cold(table, now)
    return maintenance.compression_stats(table)


def view_sizes(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Bytes of the two kept rollup stores after a backfill at ``now``."""
    now = now or default_now(spark, data_dir)
    run = new_run_folder(spark, "views")
    table = _loaded_table(spark, data_dir, run)
    stores = _stores(spark, run)
    for store in stores:
        refresh.backfill(store, table, now)
    return maintenance.view_sizes(list(stores))


def late_row_impact(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """How the valid rows of ``pricing_late`` change the daily rollups of the valid ``pricing_ticks``."""
    now = now or default_now(spark, data_dir)
    stored = conform.valid_rows(read_ticks(spark, data_dir))
    late = conform.valid_rows(read_ticks(spark, data_dir, LATE_TICKS))
    return refresh.late_row_impact(stored, late, now)


def _write_by_date(layout: DataFrame, path: str, open_files: int = 8) -> None:
    """Write a layout whose tasks hold few trade dates, one file open for each, so that its rows need no sort by date.

    A task with more dates than ``open_files`` sorts the rest.
    """
    conf, name = layout.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, open_files)
    try:
        layout.write.mode("overwrite").partitionBy("trade_date").parquet(path)
    finally:
        conf.set(name, before)


def request_chain_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out every valid request's chain, partitioned by trade date; invalid requests are reported."""
    run = new_run_folder(spark, "layout")
    reqs = read_table(spark, data_dir, REQUESTS)
    requests.validate_requests(reqs).where(~F.col("valid")).write.mode("overwrite").parquet(f"{run}/rejected_requests")
    layout = chain.request_chain_layout(reqs)
    _write_by_date(layout, f"{run}/layout")
    return spark.read.schema(layout.schema).parquet(f"{run}/layout").drop("trade_date")
