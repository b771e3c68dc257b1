"""Trading-calendar expressions: weekends, observed US federal holidays, expiry Fridays.

All are plain Column expressions, so a calendar test is a projection inside
whole-stage codegen rather than a join against a holiday table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Juneteenth is a federal holiday from its first observed date on.
JUNETEENTH_FIRST_OBSERVED = dt.date(2021, 6, 18)
# Martin Luther King Jr. Day is observed from 1986 on.
MLK_FIRST_YEAR = 1986


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekend(d) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(d)) >= 5


def is_friday(d) -> Column:
    return F.weekday(_col(d)) == 4


def next_friday(d) -> Column:
    """First Friday strictly after ``d``: a Friday maps to the Friday a week later."""
    return F.next_day(_col(d), "Fri")


def _is_month_day(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def _observed_fixed(d: Column, month: int, day: int) -> Column:
    """A fixed-date holiday moved from Saturday to Friday and from Sunday to Monday."""
    wd = F.weekday(d)
    return (
        (_is_month_day(d, month, day) & (wd < 5))
        | ((wd == 4) & _is_month_day(F.date_add(d, 1), month, day))
        | ((wd == 0) & _is_month_day(F.date_sub(d, 1), month, day))
    )


def _nth_weekday(d: Column, month: int, weekday: int, first_day: int, last_day: int) -> Column:
    dom = F.dayofmonth(d)
    return (F.month(d) == month) & (F.weekday(d) == weekday) & (dom >= first_day) & (dom <= last_day)


def is_federal_holiday(d) -> Column:
    """Observed US federal holiday.

    New Year, Juneteenth (from 2021), Independence Day, Veterans Day and
    Christmas move off weekends to the nearest weekday; MLK Day, Washington's
    Birthday, Memorial Day, Labor Day, Columbus Day and Thanksgiving fall on
    their Monday or Thursday.  A New Year falling on Saturday is observed on
    December 31 of the year before.
    """
    d = _col(d)
    monday, thursday = 0, 3
    return (
        _observed_fixed(d, 1, 1)
        | (_nth_weekday(d, 1, monday, 15, 21) & (F.year(d) >= MLK_FIRST_YEAR))
        | _nth_weekday(d, 2, monday, 15, 21)
        | _nth_weekday(d, 5, monday, 25, 31)
        | (_observed_fixed(d, 6, 19) & (d >= F.lit(JUNETEENTH_FIRST_OBSERVED)))
        | _observed_fixed(d, 7, 4)
        | _nth_weekday(d, 9, monday, 1, 7)
        | _nth_weekday(d, 10, monday, 8, 14)
        | _observed_fixed(d, 11, 11)
        | _nth_weekday(d, 11, thursday, 22, 28)
        | _observed_fixed(d, 12, 25)
    )


def is_trading_day(d) -> Column:
    """Monday to Friday and not an observed federal holiday."""
    return ~is_weekend(d) & ~is_federal_holiday(d)


def expiry_fridays(trade_date, count) -> Column:
    """Array of the next ``count`` non-holiday Fridays strictly after ``trade_date``.

    A holiday Friday is skipped, not moved.  At most six Fridays a year can be
    holidays, so ``count + 6 * (1 + count div 52)`` candidate weeks always hold
    enough; the ladder is exact for any count.
    """
    n = F.lit(count) if isinstance(count, int) else _col(count)
    first = next_friday(trade_date)
    weeks = n + F.lit(6) * (F.lit(1) + F.floor(n / 52).cast("int"))
    last = F.date_add(first, ((weeks - 1) * 7).cast("int"))
    candidates = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    open_fridays = F.filter(candidates, lambda x: ~is_federal_holiday(x))
    return F.when(n >= 1, F.slice(open_fridays, 1, n))


def date_range(start, end) -> Column:
    """Array of dates in ``[start, end]``; empty when ``end`` is before ``start``."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
