"""Bit tables of fixed size, built by Spark from any number of hashes and handed to every task."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE = 32768  # bits in one value of bitmap_construct_agg
#: Bits that the driver receives at once.
_AT_ONCE = 1 << 25


def share_bits(slots: DataFrame, size: int) -> Broadcast:
    """A broadcast table of ``size`` bits in which every value of the column ``slot`` is set.

    The bits are gathered on the executors; the driver receives ``size / 8`` bytes at most,
    whatever the number of rows, and a part of them at a time.
    """
    pages = (
        slots.groupBy(F.expr(f"slot div {_PAGE}").alias("page"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _PAGE).alias("bits"))
        .repartition(max(1, size // _AT_ONCE))
    )
    table = np.zeros(max(size, _PAGE) // 8, np.uint8)
    for page, bits in pages.toLocalIterator():
        at = page * _PAGE // 8
        table[at : at + len(bits)] = np.frombuffer(bytes(bits), np.uint8)[: len(table) - at]
    return slots.sparkSession.sparkContext.broadcast(table)


def share_repeated(counted: DataFrame, size: int, least: int = 2) -> Broadcast:
    """A broadcast table of the slots that occur ``least`` times or more in all rows of ``counted``.

    Its rows ``(slot, n)`` are what single tasks have counted.  Summed here, they overestimate how
    often a hash occurs and never miss a repeated one.
    """
    often = counted.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return share_bits(often.select(F.col("slot").cast("long").alias("slot")), size)


def counters_for(expected: int, most: int) -> int:
    """A power of two of at least eight counters for each expected hash, within bounds."""
    return min(most, max(1 << 20, 1 << int(8 * expected).bit_length()))


def slot_of(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Slots of hashes in a table of ``size`` (a power of two) slots; ``salt`` gives another table."""
    mixed = (hashes ^ np.uint64(salt * 0x9FB21C651E98DF25 % 2**64)) * np.uint64(0xA0761D6478BD642F)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def is_set(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bits at the slots are set."""
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
