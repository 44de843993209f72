"""Mark rows that may have a match in another table, so that all others can skip the join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap, as a power of two: 4 MB, whatever the number of hashes.
BITS = 25


def _slot(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BITS) + 1


def mark_rows(rows: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """Add the column marked: false only if the 64-bit hash of a row is not in wanted, a table of one column.

    Some other rows are marked too, more of them the fuller the bitmap is, so an exact join
    of the marked rows has to follow.
    """
    slot = _slot(F.col("hashed"))
    pieces = wanted.toDF("hashed").groupBy(F.bitmap_bucket_number(slot).alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    at = F.bitmap_bit_position(_slot(hashed))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(pieces), F.bitmap_bucket_number(_slot(hashed)) == F.col("_piece"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], found.alias("marked"))
