"""chainlake: option-chain tick tables on Spark.

Loads option-chain snapshots into partitioned Parquet tables, rolls them up
into daily OHLC bars, opening rows and per-expiry summaries, keeps those
rollups current in batch or with Structured Streaming, and answers
point-in-time snapshot and history queries.  Every operator is a function
from DataFrame to DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
