"""Sets of MTUs encoded as 64-bit bitmaps.

A block covers 64 timestamps spaced one hour apart. Minutes and seconds are preserved, so 10:15
and 10:00 belong to different blocks and the encoding is lossless for any timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmargin.functions.numbers import integer_divide
from gridmargin.functions.times import HOUR, add_microseconds, offset_in_period

BLOCK_HOURS = 64


def slot_in_block(time: Column | str) -> Column:
    """Return the timestamp's slot index within its block, from 0 to 63."""
    return integer_divide(offset_in_period(time, BLOCK_HOURS * HOUR), HOUR)


def block_start(time: Column | str) -> Column:
    """Return the block's first timestamp, which serves as its key."""
    return add_microseconds(time, slot_in_block(time) * -HOUR)


def slot_bitmap(slot: Column) -> Column:
    """Aggregate slot indexes into a bitmap."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), slot.cast("int"))
    )


def has_slot(bitmap: Column | str, slot: Column | str) -> Column:
    """Check whether the slot's bit is set in the bitmap. Return false if either is null."""
    return F.bit_get(bitmap, slot).eqNullSafe(1)
