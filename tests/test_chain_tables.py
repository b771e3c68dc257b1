"""Chain tables built from quotes and expiry marks, against plain Python over the same rows."""

import datetime as dt
import math
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from chainlake.plans import batch
from chainlake.sources.tables import MARKS, QUOTES, read_table
from tests.conftest import data_root

CHICAGO = ZoneInfo("America/Chicago")
FOLDERS = ["sf0.001", "odd"]


def clock(time: dt.datetime) -> dt.datetime:
    """The reading of a Chicago clock; collected instants are naive and in the machine's zone."""
    return time.astimezone(CHICAGO).replace(tzinfo=None)


def seconds_left(time: dt.datetime, expiry: dt.date) -> float:
    return (dt.datetime.combine(expiry, dt.time(15, 30)) - clock(time)).total_seconds()


def tables(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    return data_dir, read_table(spark, data_dir, QUOTES).collect(), read_table(spark, data_dir, MARKS).collect()


def ranks(marks):
    """The position of each expiry among those of its quote."""
    expiries = {}
    for m in marks:
        expiries.setdefault(m.quote_id, set()).add(m.expiry_date)
    return {(q, e): i for q, found in expiries.items() for i, e in enumerate(sorted(found))}


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.mark.parametrize("folder", FOLDERS)
def test_forward_prices_rise_with_the_rank_of_the_expiry(spark, folder):
    data_dir, quotes, marks = tables(spark, folder)
    priced = {q.quote_id: q for q in quotes if q.base_price is not None}
    expected = {(q, e): (priced[q].fund, priced[q].time, i, priced[q].base_price * (1 + 0.1 * i)) for (q, e), i in ranks(marks).items() if q in priced}
    found = batch.forward_price(spark, data_dir).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        fund, time, rank, forward = expected[r.quote_id, r.expiry_date]
        assert (r.fund, r.time, r.expiry_rank) == (fund, time, rank) and close(r.forward, forward)


@pytest.mark.parametrize("folder", FOLDERS)
def test_volatility_times_keep_only_the_seconds_of_a_day(spark, folder):
    data_dir, quotes, marks = tables(spark, folder)
    times = {q.quote_id: q.time for q in quotes}
    expected = []
    for m in set(marks):
        if m.quote_id in times:
            left = seconds_left(times[m.quote_id], m.expiry_date) % 86_400
            expected.append((m.quote_id, m.expiry_date, m.vola_factor, None if m.vola_factor is None else left / 21_772_800 * m.vola_factor))
    found = [tuple(r) for r in batch.vola_time_to_expiry(spark, data_dir).collect()]
    order = lambda r: (r[0], r[1], r[2] is None, r[2] or 0)
    assert len(found) == len(expected) > 0
    assert all(a[:3] == b[:3] and close(a[3], b[3]) for a, b in zip(sorted(found, key=order), sorted(expected, key=order)))


def test_few_quotes_are_expanded_by_many_tasks(spark):
    data_dir, _, _ = tables(spark, "sf0.001")
    for rows in (batch.chain_grid(spark, data_dir, 2, 21), batch.enrich_chain(spark, data_dir, 21)):
        sizes = [r[1] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


@pytest.mark.parametrize("folder", FOLDERS)
def test_recomputed_moneyness_of_every_tick(spark, folder):
    data_dir, _, _ = tables(spark, folder)

    def moneyness(r):
        ratio = r.forward / r.strike if r.strike else None
        if ratio is None or not (ratio > 0 or math.isnan(ratio)) or not r.base_volatility:
            return None
        return math.log(ratio) / math.sqrt(max(r.vola_time_to_expiry, 0.001)) / r.base_volatility

    key = lambda r: (r.time, r.fund, r.expiry_date, r.strike, r.option_kind)
    expected = sorted(((*key(r), moneyness(r)) for r in batch.valid_ticks(spark, data_dir).collect()), key=lambda r: (*r[:5], r[5] or 0))
    found = sorted(((*key(r), r.basevol_moneyness) for r in batch.basevol_moneyness(spark, data_dir).collect()), key=lambda r: (*r[:5], r[5] or 0))
    assert len(found) == len(expected) > 0
    assert all(a[:5] == b[:5] and close(a[5], b[5]) for a, b in zip(found, expected))
