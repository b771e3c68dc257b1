"""Stored rollups and the jobs that keep them current.

A store holds one rollup (daily OHLC bars, daily opening rows or expiry values
per snapshot) as Parquet partitioned by ``bucket_date``, the UTC date of the
bucket or snapshot.  Jobs rewrite only
the day partitions they recompute, with a dynamic partition overwrite, and
append one line per run to the store's ``_refresh_log``.

* :func:`backfill` fills an empty store with every bucket that ended by ``now - 1 day``.
* :func:`refresh_window` recomputes the buckets wholly inside ``[now - 14 days, now - 1 day)``;
  older late rows are not picked up.
* :func:`refresh_open_data` has no lower bound: it fingerprints the tick
  table's day partitions and recomputes only the days whose files changed
  since the last run, so late rows of any age count without a full recompute.
* :func:`realtime` reads stored buckets before a mark plus a live rollup of newer ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions.timecols import ceil_day, floor_day
from chainlake.operators import rollups
from chainlake.plans.files import data_files, exists, fingerprint
from chainlake.plans.table import TickTable, prepare_writes, stored_schema
from chainlake.schema import EXPIRY_KEY, EXPIRY_VALUES, OHLC_COLUMNS

DAILY_OHLC = "daily_ohlc"
DAILY_OPEN_DATA = "daily_open_data"
EXPIRY_PRICING = "expiry_pricing"
#: The rollup of each kind of store, its columns and the one with its instant.
ROLLUPS = {
    DAILY_OHLC: (rollups.daily_ohlc, OHLC_COLUMNS, "bucket"),
    DAILY_OPEN_DATA: (rollups.opening_rows, rollups.OPEN_COLUMNS, "bucket"),
    EXPIRY_PRICING: (rollups.expiry_pricing, [*EXPIRY_KEY, *EXPIRY_VALUES], "time"),
}
OHLC_WINDOW = dt.timedelta(days=14)
END_OFFSET = dt.timedelta(days=1)
PARTITION = "bucket_date"

_LOG_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("now", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("days", T.LongType()),
])
_STATE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("fingerprint", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def _utc(instant) -> dt.datetime:
    """An aware UTC instant; a naive argument is read as UTC."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    return instant.astimezone(dt.timezone.utc) if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)


def instant_of(micros) -> dt.datetime | None:
    """Aware UTC datetime of a microsecond count, as returned by ``unix_micros``."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def rollup_of(kind: str, ticks: DataFrame) -> DataFrame:
    return ROLLUPS[kind][0](ticks)


def rollup_columns(kind: str) -> list[str]:
    return ROLLUPS[kind][1]


def rollup_schema(kind: str) -> T.StructType:
    if kind == DAILY_OHLC:
        return T.StructType([
            T.StructField("fund", T.StringType()), T.StructField("bucket", T.TimestampType()),
            T.StructField("open_time", T.TimestampType()), T.StructField("open", T.FloatType()),
            T.StructField("close_time", T.TimestampType()), T.StructField("close", T.FloatType()),
            T.StructField("observations", T.LongType()), T.StructField("high", T.FloatType()),
            T.StructField("low", T.FloatType()),
        ])
    ticks = stored_schema()
    if kind == EXPIRY_PRICING:
        return T.StructType([ticks[c] for c in rollup_columns(kind)])
    return T.StructType([T.StructField("bucket", T.TimestampType())] + ticks.fields[:35])


class RollupStore:
    """A stored daily rollup at ``path``; ``kind`` is one of ``ROLLUPS``."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kind = kind
        self.instant = ROLLUPS[kind][2]

    @property
    def log_path(self) -> str:
        return f"{self.path}/_refresh_log"

    @property
    def state_path(self) -> str:
        return f"{self.path}/_refresh_state"

    def exists(self) -> bool:
        return exists(self.spark, self.path) and self.files().limit(1).count() > 0

    def files(self) -> DataFrame:
        return data_files(self.spark, self.path)

    def read(self, days: list[dt.date] | None = None) -> DataFrame:
        """Stored rows, of the given day partitions only when ``days`` is set."""
        cols = rollup_columns(self.kind)
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], rollup_schema(self.kind)).select(*cols)
        schema = T.StructType(rollup_schema(self.kind).fields + [T.StructField(PARTITION, T.DateType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        return (rows if days is None else rows.where(F.col(PARTITION).isin(days))).select(*cols)

    def stored_days(self) -> list[dt.date]:
        if not exists(self.spark, self.path):
            return []
        return [r[0] for r in self.files().select(PARTITION).distinct().collect()]

    def write_days(self, rows: DataFrame, days: list[dt.date], compression: str | None = None) -> None:
        """Overwrite the given day partitions with ``rows``; a listed day without rows is emptied."""
        prepare_writes(self.spark)
        out = rows.select(*rollup_columns(self.kind)).withColumn(PARTITION, rollups.bucket_date(self.instant))
        if days:
            out = out.persist(StorageLevel.MEMORY_AND_DISK)
        writer = (
            out.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, "fund", self.instant)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION)
        )
        if compression:
            writer = writer.option("compression", compression)
        writer.parquet(self.path)
        if not days:
            return
        written = set(r[0] for r in out.select(PARTITION).distinct().collect())
        out.unpersist()
        stale = sorted(set(days) & set(self.stored_days()) - written)
        empty = self.spark.createDataFrame([], rollup_schema(self.kind))
        for day in stale:
            empty.write.mode("overwrite").parquet(f"{self.path}/{PARTITION}={day.isoformat()}")

    def record(self, job: str, now, start, end, days: int) -> None:
        row = [(dt.datetime.now(dt.timezone.utc), job, now, start, end, int(days))]
        self.spark.createDataFrame(row, _LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def log(self) -> DataFrame:
        if not exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)

    def mark(self):
        """End of the last refreshed window: stored buckets before it are complete."""
        return instant_of(self.log().agg(F.max(F.unix_micros("window_end"))).first()[0])

    def day_state(self) -> DataFrame:
        """Latest recorded fingerprint of each tick-table day this store was computed from."""
        if not exists(self.spark, self.state_path):
            return self.spark.createDataFrame([], _STATE_SCHEMA)
        state = self.spark.read.schema(_STATE_SCHEMA).parquet(self.state_path)
        return state.groupBy("day").agg(F.max_by("fingerprint", "recorded_at").alias("fingerprint"))

    def record_state(self, fingerprints: DataFrame) -> None:
        fingerprints.select("day", "fingerprint", F.current_timestamp().alias("recorded_at")).write.mode(
            "append"
        ).parquet(self.state_path)


def _ticks(source) -> DataFrame:
    return source.read(with_layout_columns=True) if isinstance(source, TickTable) else source


def _window(df: DataFrame, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    cond = F.col("time") < F.lit(end)
    if "day" in df.columns:
        cond = cond & (F.col("day") < F.lit(end.date()))
        if start is not None:
            cond = cond & (F.col("day") >= F.lit(start.date()))
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start))
    return df.where(cond)


def _days(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    out, d = [], start.date()
    while d < end.date():
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def backfill(store: RollupStore, ticks, now) -> DataFrame:
    """Fill a store with every bucket ending at or before ``now - 1 day`` (rounded down to UTC midnight)."""
    end = floor_day(_utc(now) - END_OFFSET)
    tracked = store.kind == DAILY_OPEN_DATA and isinstance(ticks, TickTable)
    state = _finished_fingerprints(ticks, end) if tracked else None
    rows = rollup_of(store.kind, _window(_ticks(ticks), None, end))
    store.write_days(rows, [])
    if tracked:
        store.record_state(state)
    store.record("backfill", _utc(now), None, end, 0)
    return store.read()


def refresh_window(store: RollupStore, ticks, now) -> DataFrame:
    """Recompute the buckets wholly inside ``[now - 14 days, now - 1 day)``; keep all other rows.

    The window start is rounded up and the end down to UTC midnight.  A
    fund without ticks in a window bucket loses its stored rows there.
    """
    now = _utc(now)
    start, end = ceil_day(now - OHLC_WINDOW), floor_day(now - END_OFFSET)
    if start < end:
        rows = rollup_of(store.kind, _window(_ticks(ticks), start, end))
        store.write_days(rows, _days(start, end))
    store.record("refresh", now, start, end, max(0, (end - start).days))
    return store.read()


def _finished_fingerprints(table: TickTable, end: dt.datetime) -> DataFrame:
    """The state of every day before ``end`` as of this call, a row per day.

    It is taken before the ticks are read: rows that arrive meanwhile change
    their day again, so the next refresh counts them.
    """
    days = fingerprint(table.files(), "day").select("day", "fingerprint").where(F.col("day") < F.lit(end.date()))
    return table.spark.createDataFrame(days.collect(), "day date, fingerprint long")


def refresh_changed(store: RollupStore, table: TickTable, now, window: dt.timedelta | None = None) -> DataFrame:
    """Recompute every finished day whose ticks changed since the last run; keep all other rows.

    Finished means the bucket ends at or before ``now - 1 day`` rounded down.
    Changed days are found by comparing file fingerprints of the table's day
    partitions with those recorded at the last run.  With ``window``, only
    days wholly after ``now - window`` are recomputed.
    """
    now = _utc(now)
    start, end = None if window is None else ceil_day(now - window), floor_day(now - END_OFFSET)
    current = _finished_fingerprints(table, end)
    changed = current.join(store.day_state(), ["day", "fingerprint"], "left_anti").collect()
    known = {r.day for r in current.select("day").collect()}
    days = sorted({r.day for r in changed} | {d for d in store.stored_days() if d < end.date() and d not in known})
    days = [d for d in days if start is None or d >= start.date()]
    if days:
        source = table.read(with_layout_columns=True).where(F.col("day").isin(days))
        store.write_days(rollup_of(store.kind, _window(source, start, end)), days)
        store.record_state(table.spark.createDataFrame([r for r in changed if r.day in set(days)], current.schema))
    store.record("refresh", now, start, end, len(days))
    return store.read()


def carry_state(store: RollupStore, before: DataFrame, after: DataFrame) -> None:
    """Note that days were rewritten without a change of rows, so that they are not recomputed.

    ``before`` and ``after`` hold the table's fingerprints by day around the
    rewrite.  Days that had changed before it still count as changed.
    """
    current = store.day_state().join(before, ["day", "fingerprint"], "left_semi").select("day")
    moved = after.join(before, ["day", "fingerprint"], "left_anti").join(current, "day", "left_semi")
    store.record_state(store.spark.createDataFrame(moved.select("day", "fingerprint").collect(), "day date, fingerprint long"))


def refresh_open_data(store: RollupStore, ticks, now) -> DataFrame:
    """Recompute opening rows of every finished day whose ticks changed since the last run, however old.

    With a stored tick table only changed days are read (see
    :func:`refresh_changed`); any other input recomputes every finished day.
    """
    if isinstance(ticks, TickTable):
        return refresh_changed(store, ticks, now)
    now = _utc(now)
    end = floor_day(now - END_OFFSET)
    rows = rollup_of(DAILY_OPEN_DATA, _window(ticks, None, end))
    days = sorted({r[0] for r in rows.select(rollups.bucket_date()).distinct().collect()}
                  | {d for d in store.stored_days() if d < end.date()})
    store.write_days(rows, days)
    store.record("refresh", now, None, end, len(days))
    return store.read()


def realtime(store: RollupStore, ticks, mark=None, mode: str = "realtime") -> DataFrame:
    """Stored buckets before ``mark`` plus a live rollup of ticks at or after it.

    ``mark`` is a UTC midnight; by default the end of the store's last
    refreshed window.  ``mode='stored_only'`` returns the stored rows alone.
    """
    stored = store.read()
    if mode == "stored_only":
        return stored
    if mode != "realtime":
        raise ValueError(f"mode must be 'realtime' or 'stored_only', not {mode!r}")
    mark = store.mark() if mark is None else _utc(mark)
    if mark is None:
        return rollup_of(store.kind, _ticks(ticks))
    mark = _utc(mark)
    live_ticks = _ticks(ticks).where(F.col("time") >= F.lit(mark))
    if "day" in live_ticks.columns:
        live_ticks = live_ticks.where(F.col("day") >= F.lit(mark.date()))
    live = rollup_of(store.kind, live_ticks)
    return stored.where(F.col(store.instant) < F.lit(mark)).unionByName(live)


def late_row_impact(stored: DataFrame, late: DataFrame, now) -> DataFrame:
    """Per fund and UTC day with valid late rows: how the late batch changes the daily rollups.

    ``new_rows`` counts late rows with no identical stored row;
    ``in_ohlc_window`` and ``in_open_window`` say whether the bar refresh and
    the opening-row refresh at ``now`` will pick the day up;
    ``changed_open_rows`` counts contracts whose opening row the late rows
    make earlier, or that only the late rows quote.
    """
    from chainlake.functions.timecols import utc_day_start
    from chainlake.schema import CONTRACT_COLUMNS, TABLE_COLUMNS

    now = _utc(now)
    start, end = ceil_day(now - OHLC_WINDOW), floor_day(now - END_OFFSET)
    late = late.select(*TABLE_COLUMNS).withColumn("bucket", utc_day_start("time"))
    stored = stored.select(*TABLE_COLUMNS).withColumn("bucket", utc_day_start("time"))
    touched = late.select("fund", "bucket").distinct()
    stored_here = stored.join(touched, ["fund", "bucket"], "left_semi")
    counts = late.groupBy("fund", "bucket").agg(F.count(F.lit(1)).alias("late_rows"))
    new = late.join(stored_here.select(*TABLE_COLUMNS).distinct(), TABLE_COLUMNS, "left_anti").groupBy(
        "fund", "bucket"
    ).agg(F.count(F.lit(1)).alias("new_rows"))
    key = ["fund", "bucket", *CONTRACT_COLUMNS]
    late_open = late.groupBy(*key).agg(F.min("time").alias("late_first"))
    stored_open = stored_here.groupBy(*key).agg(F.min("time").alias("stored_first"))
    changed = (
        late_open.join(stored_open, key, "left")
        .where(F.col("stored_first").isNull() | (F.col("late_first") < F.col("stored_first")))
        .groupBy("fund", "bucket").agg(F.count(F.lit(1)).alias("changed_open_rows"))
    )
    bucket_end = F.col("bucket") + F.expr("INTERVAL 1 DAY")
    zero = F.lit(0).cast("long")
    return (
        counts.join(new, ["fund", "bucket"], "left").join(changed, ["fund", "bucket"], "left")
        .select(
            "fund", "bucket", "late_rows",
            F.coalesce("new_rows", zero).alias("new_rows"),
            ((F.col("bucket") >= F.lit(start)) & (bucket_end <= F.lit(end))).alias("in_ohlc_window"),
            (bucket_end <= F.lit(end)).alias("in_open_window"),
            F.coalesce("changed_open_rows", zero).alias("changed_open_rows"),
        )
    )
