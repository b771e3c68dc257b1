"""The tick table's fixed schema, column orders and grouping keys."""

from __future__ import annotations

from pyspark.sql import types as T

# Tick table columns in table order (contract_type and option_kind sixth and seventh).
TABLE_COLUMNS = [
    "time", "fund", "expiry_date", "expiry_time", "expiry_cycle", "contract_type",
    "option_kind", "strike", "price", "volatility", "delta", "skew_delta", "gamma",
    "skew_gamma", "theta", "additional_event_variance", "forward", "base_price", "rho",
    "moving_skew", "moving_smile", "underlying_delta", "underlying_skew_delta", "vega",
    "tw_vega", "time_to_expiry", "vola_time_to_expiry", "strike_moneyness",
    "base_volatility", "basevol_moneyness", "market_width", "vanna", "charm",
    "price_error", "vola_error",
]

# Loader order: the same columns with contract_type and option_kind last.
LOADER_COLUMNS = [c for c in TABLE_COLUMNS if c not in ("contract_type", "option_kind")] + [
    "contract_type", "option_kind",
]

STRING_COLUMNS = {"fund", "expiry_time", "expiry_cycle", "contract_type", "option_kind"}
FLOAT_COLUMNS = [c for c in TABLE_COLUMNS if c not in STRING_COLUMNS | {"time", "expiry_date"}]

# The two option kinds a valid row may carry, compared exactly.
OPTION_KINDS = ["call", "put"]

# A contract: the seven columns that identify one quoted option.
CONTRACT_KEY = [
    "fund", "expiry_date", "expiry_time", "expiry_cycle", "contract_type", "option_kind", "strike",
]
# The same without the fund, for per-fund contract counts.
CONTRACT_COLUMNS = CONTRACT_KEY[1:]

# One expiry of one snapshot.
EXPIRY_KEY = ["time", "fund", "expiry_date", "expiry_time", "expiry_cycle"]

# Values meant to be constant within one expiry of one snapshot.
EXPIRY_VALUES = [
    "additional_event_variance", "forward", "base_price", "rho", "time_to_expiry",
    "vola_time_to_expiry", "base_volatility",
]

OHLC_COLUMNS = [
    "fund", "bucket", "open_time", "open", "close_time", "close", "observations", "high", "low",
]


def _type(name: str) -> T.DataType:
    if name == "time":
        return T.TimestampType()
    if name == "expiry_date":
        return T.DateType()
    if name in STRING_COLUMNS:
        return T.StringType()
    return T.FloatType()


def pricing_schema(order: list[str] | None = None) -> T.StructType:
    """Schema of the tick table; nullable, since raw files are not trusted."""
    return T.StructType([T.StructField(c, _type(c), True) for c in (order or TABLE_COLUMNS)])


def column_type(name: str) -> T.DataType:
    return _type(name)
