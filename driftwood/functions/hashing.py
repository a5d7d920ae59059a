"""Stable 64-bit FNV-1a hashing of text, as a Catalyst expression.

Sampling and train/hold-out splits must not depend on partitioning or run, so they hash the event key
instead of drawing random numbers. The hash walks the UTF-8 bytes with ``aggregate``; the 64-bit state
is kept as two 32-bit halves in ``bigint`` so every intermediate fits and nothing overflows under ANSI
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 64-bit FNV-1a parameters: offset basis 0xcbf29ce484222325 and prime 0x100000001b3 (= 2**40 + 0x1b3).
FNV64_OFFSET = 0xCBF29CE484222325
FNV64_PRIME = 0x100000001B3

_MASK32 = 0xFFFFFFFF
_PRIME_LOW = FNV64_PRIME & ((1 << 40) - 1)  # 0x1b3; the remaining part of the prime is 2**40


def _fnv_expr(col_sql: str) -> str:
    hi0, lo0 = FNV64_OFFSET >> 32, FNV64_OFFSET & _MASK32
    hexed = f"hex(encode({col_sql}, 'UTF-8'))"
    n = f"octet_length({col_sql})"
    byte_values = (
        f"transform(filter(sequence(0, {n} - 1), i -> i >= 0 AND i < {n}), "
        f"i -> CAST(conv(substr({hexed}, 2 * i + 1, 2), 16, 10) AS BIGINT))"
    )
    x = "(acc.lo ^ b)"
    step = (
        "named_struct("
        f"'hi', (acc.hi * {_PRIME_LOW} + shiftright({x} * {_PRIME_LOW}, 32) + (shiftleft({x}, 8) & {_MASK32})) & {_MASK32}, "
        f"'lo', ({x} * {_PRIME_LOW}) & {_MASK32})"
    )
    return (
        f"CASE WHEN {col_sql} IS NULL THEN NULL ELSE aggregate({byte_values}, "
        f"named_struct('hi', CAST({hi0} AS BIGINT), 'lo', CAST({lo0} AS BIGINT)), (acc, b) -> {step}) END"
    )


def fnv1a64_parts(col_name: str) -> Column:
    """Struct ``(hi, lo)``: the high and low 32 bits of the unsigned 64-bit FNV-1a hash."""
    return F.expr(_fnv_expr(f"`{col_name}`"))


def fnv1a64_unit(col_name: str) -> Column:
    """The unsigned FNV-1a hash divided by 2**64: a double in [0, 1), stable on any cluster."""
    parts = fnv1a64_parts(col_name)
    return parts.getField("hi") / F.lit(float(1 << 32)) + parts.getField("lo") / F.lit(float(1 << 64))


def fnv1a64_python(text: str) -> int:
    """Plain-Python FNV-1a (64-bit) of the UTF-8 bytes, for checks and small driver-side use."""
    h = FNV64_OFFSET
    for byte in text.encode("utf-8"):
        h ^= byte
        h = (h * FNV64_PRIME) & 0xFFFFFFFFFFFFFFFF
    return h
