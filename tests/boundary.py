"""A small hand-sized tick table with known answers; every row expires on 2023-01-13.

The prices are made up for the tests; ``price`` identifies each row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.schema import TABLE_COLUMNS, pricing_schema

UTC = dt.timezone.utc

# fund, time (UTC), strike, option_kind, base_price, price
ROWS = [
    ("A", dt.datetime(2023, 1, 3, 14, 30, tzinfo=UTC), 100.0, "call", 3000.0, 10.0),
    ("A", dt.datetime(2023, 1, 3, 14, 30, tzinfo=UTC), 100.0, "put", 3000.0, 11.0),
    ("A", dt.datetime(2023, 1, 3, 14, 35, tzinfo=UTC), 100.0, "call", 3100.0, 12.0),
    ("A", dt.datetime(2023, 1, 3, 14, 35, tzinfo=UTC), 105.0, "call", 3100.0, 13.0),
    ("A", dt.datetime(2023, 1, 3, 21, 0, tzinfo=UTC), 100.0, "call", 2950.0, 14.0),
    ("A", dt.datetime(2023, 1, 4, 0, 0, tzinfo=UTC), 100.0, "call", 3050.0, 15.0),
    ("A", dt.datetime(2023, 1, 4, 14, 30, tzinfo=UTC), 100.0, "call", 3200.0, 16.0),
    ("B", dt.datetime(2023, 1, 3, 14, 40, tzinfo=UTC), 100.0, "call", 500.0, 17.0),
]


def tick(fund, time, strike, kind, base, price, expiry=dt.date(2023, 1, 13)) -> tuple:
    values = {c: 0.5 for c in TABLE_COLUMNS}
    values.update(time=time, fund=fund, expiry_date=expiry, expiry_time="15:30:00", expiry_cycle="WEEKLY",
                  contract_type="Option", option_kind=kind, strike=strike, base_price=base, price=price,
                  forward=base)
    return tuple(values[c] for c in TABLE_COLUMNS)


def frame(spark: SparkSession, rows=None) -> DataFrame:
    data = [tick(*r) for r in (rows if rows is not None else ROWS)]
    return spark.createDataFrame(data, pricing_schema())


def prices(df: DataFrame) -> list[float]:
    return sorted(r[0] for r in df.select(F.col("price").cast("double")).collect())
