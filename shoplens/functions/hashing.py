"""Hash columns for bitmap-based distinct counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_offset(value: Column, bits: int, method: str = "xxhash64", seed: int = 61) -> Column:
    """Bit position in ``[0, bits)`` chosen for ``value``.

    ``method="xxhash64"`` (default) uses Spark's 64-bit xxHash.
    ``method="polynomial"`` hashes the value's decimal text as
    ``h = h * seed + code(char)`` over its characters, reduced modulo
    ``bits`` at every step so it never overflows; for a power-of-two
    ``bits`` this equals 32-bit wrap-around followed by masking.  Either way
    the same value always picks the same bit, so repeats and row order never
    change a bitmap."""
    if bits <= 0:
        raise ValueError("bits must be positive")
    if method == "xxhash64":
        return F.pmod(F.xxhash64(value), F.lit(bits).cast("bigint"))
    if method == "polynomial":
        chars = F.split(value.cast("string"), "")
        return F.aggregate(chars, F.lit(0).cast("bigint"),
                           lambda h, c: F.pmod(h * seed + F.ascii(c), F.lit(bits).cast("bigint")))
    raise ValueError(f"unknown hash method {method!r}")
