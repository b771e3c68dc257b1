"""Level grids, smile fits and repaired ticks against plain pandas and numpy versions."""

import numpy as np
import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from chainlake.operators import repair
from chainlake.plans import batch, stored
from chainlake.schema import OPTION_KINDS, TABLE_COLUMNS
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def valid(ticks: pd.DataFrame) -> pd.Series:
    return ticks[TABLE_COLUMNS].notna().all(axis=1) & ticks.option_kind.isin(OPTION_KINDS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("minutes", [5, 45])
def test_level_grid_equals_pandas(spark, folder, minutes):
    data_dir = f"{data_root()}/{folder}"
    quotes = pd.read_parquet(f"{data_dir}/underlying_quotes.parquet").sort_values(["received_at", "quote_id"])
    quotes["time"] = quotes.time.dt.tz_localize(None) if quotes.time.dt.tz is None else quotes.time.dt.tz_convert("UTC").dt.tz_localize(None)
    quotes = quotes.drop_duplicates(["fund", "time"], keep="last")
    quotes = quotes[np.isfinite(quotes.base_price.astype(float)) & (quotes.base_price > 0)]
    days = pd.bdate_range("2025-12-01", "2026-04-30", freq="C", holidays=USFederalHolidayCalendar().holidays("2025", "2027").tolist())
    steps = pd.timedelta_range("8h30min", "15h", freq=f"{minutes}min")
    grid = pd.DatetimeIndex([d + s for d in days for s in steps]).tz_localize("America/Chicago").tz_convert("UTC").tz_localize(None)
    expected = {}
    for fund, known in quotes.groupby("fund"):
        levels = known.set_index("time").base_price.astype(float).sort_index()
        levels.index = levels.index.astype("datetime64[us]")
        at = grid[(grid >= levels.index[0]) & (grid <= levels.index[-1])].astype("datetime64[us]")
        before = levels.index.searchsorted(at, side="right") - 1
        line = np.interp(at.astype("int64").astype(float), levels.index.astype("int64").astype(float), levels.to_numpy())
        for t, i, y in zip(at, before, line):
            expected[fund, t] = (levels.index[i], levels.iloc[i], y)
    found = batch.regular_level_grid(spark, data_dir, f"{minutes} minutes").toPandas()
    assert len(found) == len(expected) > 0
    for row in found.itertuples():
        quoted_at, carried, line = expected[row.fund, row.time]
        assert (row.quoted_at, row.carried_price) == (quoted_at, carried) and row.interpolated_price == pytest.approx(line, rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_smiles_equal_numpy_fits(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    ticks = batch.valid_ticks(spark, data_dir).toPandas()
    ticks = ticks[np.isfinite(ticks.strike_moneyness) & np.isfinite(ticks.volatility)]
    key = ["fund", "time", "expiry_date", "expiry_time", "expiry_cycle"]
    points = ticks.groupby([*key, "contract_type", "option_kind", "strike"])[["strike_moneyness", "volatility"]].max().astype(float)
    expected = {}
    for name, group in points.groupby(level=list(range(5))):
        x, y = group.strike_moneyness.to_numpy(), group.volatility.to_numpy()
        if len(set(x)) >= 4:
            z = x - x.mean()
            fit = np.linalg.lstsq(np.stack([z**0, z, z**2], axis=1), y, rcond=None)[0]
            miss = y - fit[0] - fit[1] * z - fit[2] * z**2
            expected[name] = [len(x), x.mean(), *fit, np.sqrt((miss**2).mean())]
    found = batch.volatility_smile_fit(spark, data_dir)
    assert found.columns == [*key, "points", "center", "level", "skew", "curvature", "rmse"]
    found = {tuple(r[:5]): list(r[5:]) for r in found.toPandas().itertuples(index=False)}
    assert found.keys() == expected.keys() and found
    for name, values in found.items():
        assert values == pytest.approx(expected[name], rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_ticks_equal_a_plain_repair(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    ticks = batch.pricing_scan(spark, data_dir).toPandas()
    good = ticks[valid(ticks)]
    shared = [(tuple(keys), c, good.groupby(keys)[c].agg(lambda v: set(v.fillna(np.inf)))) for keys, columns in repair.SHARED_VALUES for c in columns]
    rows = batch.pricing_scan(spark, data_dir).collect()
    expected, rest = [], 0
    for row in (r.asDict() for r in rows):
        if all(row[c] is not None for c in TABLE_COLUMNS) and row["option_kind"] in OPTION_KINDS:
            continue
        kind = (row["option_kind"] or "").strip(" ").lower()
        row["option_kind"] = kind if kind in OPTION_KINDS else row["option_kind"]
        for keys, c, values in shared:
            if row[c] is None and all(row[k] is not None for k in keys):
                key = tuple(pd.Timestamp(row[k]) if k == "time" else row[k] for k in keys)
                found = values.get(key, set())
                row[c] = next(iter(found)) if len(found) == 1 else None
        if all(row[c] is not None for c in TABLE_COLUMNS) and row["option_kind"] in OPTION_KINDS:
            expected.append(tuple(str(row[c]) for c in TABLE_COLUMNS))
        else:
            rest += 1
    found = stored.repair_quarantined_ticks(spark, data_dir)
    assert found.columns == TABLE_COLUMNS and expected
    assert sorted(tuple(str(v) for v in r) for r in found.collect()) == sorted(expected)
    left = repair.repair_ticks(batch.pricing_scan(spark, data_dir))[1]
    assert left.count() == rest and left.where("reason IS NULL").count() == 0
