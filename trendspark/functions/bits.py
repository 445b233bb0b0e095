"""Bitsets that encode up to 63 days in one integer.

Bitsets aggregate with ``bit_or`` in a fixed-size buffer, so partial aggregation reduces a time series to one row
before the shuffle, regardless of duplicate rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BITS = 63


def block_start(date_col: str, block_days: int = MAX_BITS) -> Column:
    """Return the first day of the block containing a date. The date's bit position is its offset from that day."""
    return F.date_sub(date_col, F.pmod(F.unix_date(date_col), block_days))


def bit_mask(position: Column) -> Column:
    """Return a bitmask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def set_bit_positions(bits: Column, length: int) -> Column:
    """Return the positions of the set bits below ``length`` as an ascending array."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda position: F.bit_get(bits, position) == 1,
    )


def run_starts(bits: Column, length: int) -> Column:
    """Return a bitmask of the positions where a run of ``length`` consecutive set bits starts."""
    starts = bits
    for offset in range(1, length):
        starts = starts.bitwiseAND(F.shiftrightunsigned(bits, offset))
    return starts
