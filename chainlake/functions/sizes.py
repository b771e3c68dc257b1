"""Human-readable byte counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units above bytes, each a power of 1024.
SIZE_UNITS = ["kB", "MB", "GB", "TB", "PB"]


def pretty_size(nbytes) -> Column:
    """Bytes as text: 'N bytes' below 10,240, else the first unit whose rounded value stays below 10,240.

    For unit u (1 = kB), q = floor(bytes / 2^(10u - 1)); the first u with
    q < 20,479 prints floor((q + 1) / 2) and the unit, i.e. half-up rounding.
    """
    b = F.col(nbytes) if isinstance(nbytes, str) else nbytes
    b = b.cast("long")
    expr = None
    for u in range(len(SIZE_UNITS), 0, -1):
        q = F.floor(b / F.lit(float(2 ** (10 * u - 1))))
        text = F.concat(F.floor((q + 1) / 2).cast("string"), F.lit(" " + SIZE_UNITS[u - 1]))
        expr = text if expr is None else F.when(q < 20479, text).otherwise(expr)
    return F.when(b < 10240, F.concat(b.cast("string"), F.lit(" bytes"))).otherwise(expr)
