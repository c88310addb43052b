"""A filter of fixed size for rows whose key may be in a set, to spare the others a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, however many keys there are.
BUCKETS, BUCKET_BITS = 2048, 32768


def _place(key: str) -> tuple[F.Column, F.Column]:
    """The bucket and the bit of a key."""
    mixed = F.xxhash64(key)
    return F.pmod(F.shiftright(mixed, 15), F.lit(BUCKETS)), F.pmod(mixed, F.lit(BUCKET_BITS))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """The filter of a column: one row of 4 KB for each bucket with a key."""
    bucket, bit = _place(key)
    return keys.select(bucket.alias("filter_bucket"), bit.alias("bit")).groupBy("filter_bucket").agg(
        F.bitmap_construct_agg("bit").alias("filter_bits")).checkpoint()


def flag_listed(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: false only if the key is certainly not among those of the filter ``known``.

    Every listed key is flagged, and a few others; the fuller the filter, the more of them.
    """
    bucket, bit = _place(key)
    byte = F.conv(F.hex(F.substring("filter_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    joined = rows.join(F.broadcast(known), bucket == F.col("filter_bucket"), "left")
    return joined.withColumn("listed", F.coalesce(is_set, F.lit(False))).drop("filter_bucket", "filter_bits")
