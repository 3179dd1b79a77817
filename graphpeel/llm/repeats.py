"""Find keys that may occur more than once, without moving the rows that do not.

Two passes over the keys: the first sets each key's bits in a blocked Bloom
filter and keeps the bits that were set at least twice; the second asks for
each row whether all bits of its key were.  A key that occurs twice always
passes; a key that occurs once passes by chance only.  The filter is
broadcast, so its size is bounded: beyond ``MAX_BITS`` it fills up, and more
rows take the way of the repeated ones, which changes no result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphpeel.llm.tables import keep

#: Bits of one block; the length of the bitmaps Spark's bitmap functions build.
BLOCK_BITS = 32_768
BITS_PER_KEY = 16
#: 32 MB, the most that is broadcast.
MAX_BITS = 2**28


def _positions(key_hash: Column) -> list[Column]:
    return [F.shiftrightunsigned(key_hash, by).bitwiseAND(F.lit(BLOCK_BITS - 1)) for by in (20, 40)]


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.floor(value / F.pow(F.lit(2), position % 8)) % 2 == 1


class RepeatFilter:
    """Bits that ``times`` or more rows of ``keys`` set; ``column`` names the key.

    With ``times=1`` it tells which rows of another table may have one of the keys.
    """

    def __init__(self, keys: DataFrame, column: str, rows: int, times: int = 2):
        wanted = 2 ** math.ceil(math.log2(max(rows, 1) * BITS_PER_KEY))
        self.blocks = max(1, min(MAX_BITS, wanted) // BLOCK_BITS)
        slots = keys.select(F.xxhash64(column).alias("h")).select(
            self._block(F.col("h")).alias("block"), F.explode(F.array(*_positions(F.col("h")))).alias("position")
        )
        often = slots.groupBy("block", "position").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)
        self.table = keep(
            often.groupBy("block").agg(F.bitmap_construct_agg("position").alias("bits")), "repeated-bits"
        )

    def _block(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self.blocks))

    def mark(self, df: DataFrame, column: str, flag: str) -> DataFrame:
        """``df`` with the boolean column ``flag``: the row's key may be repeated."""
        key_hash = F.xxhash64(column)
        bits = self.table.select(F.col("block").alias("__block"), F.col("bits").alias("__bits"))
        found = F.lit(True)
        for position in _positions(key_hash):
            found = found & _is_set(F.col("__bits"), position)
        return (
            df.join(F.broadcast(bits), self._block(key_hash) == F.col("__block"), "left")
            .withColumn(flag, F.coalesce(found, F.lit(False)))
            .drop("__block", "__bits")
        )
