"""Nearest-rank deciles, using integer arithmetic so floating-point error cannot affect binning.

Breakpoint ``k`` of ``n`` ascending values is the one at 0-based index ``(n - 1) * k / 10``, rounded
half up. A value's bin is the number of breakpoints 1 to 9 that lie strictly below it. This differs
from ``ntile``, which splits ties, and from ``percentile``, which interpolates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

DECILES = 10
BOTTOM_BIN = 0
TOP_BIN = DECILES - 1


def breakpoint_rank(k: Column | int, n: Column) -> Column:
    """Return the 1-based rank of breakpoint ``k`` among ``n`` ascending values."""
    return _integer_divide((n - 1) * k + DECILES // 2, lit(DECILES)) + 1


def count_breakpoints_before(rank: Column, n: Column) -> Column:
    """Count the breakpoints before a 1-based rank; the inverse of ``breakpoint_rank``.

    Given a value's rank (the minimum rank for ties), this is the value's bin. ``n`` must
    exceed 10.
    """
    return _integer_divide((rank - 1) * DECILES - (DECILES // 2 + 1), n - 1).cast("int")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", dividend, divisor)
