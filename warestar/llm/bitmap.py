"""Bloom filters made and tested with built-in expressions.

A filter is an array of 64-bit words of a fixed length, read as a scalar
subquery, so every task holds one copy of a size known beforehand.  A test
never misses a key that was put in; it may let others pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warestar.llm.stored import Workspace

#: One million bytes: harmless to send to every task, whatever the input.
DEFAULT_BITS = 1 << 23


def positions(key: Column, bits: int, hashes: int, salt: int) -> list[Column]:
    """The bit positions of a key; another salt gives independent positions."""
    return [F.pmod(F.xxhash64(key, F.lit(salt * 64 + k)), F.lit(bits)) for k in range(hashes)]


def bloom_filter(work: Workspace, keys: DataFrame, bits: int = DEFAULT_BITS, hashes: int = 1,
                 salt: int = 0) -> Callable[[Column], Column]:
    """Put the single column of ``keys`` into a filter and return its test.

    ``bits`` is a multiple of 64.  NULL keys hash like any other value.  An
    empty table gives a filter that nothing passes.
    """
    key = F.col(keys.columns[0])
    words = (keys.select(F.explode(F.array(*positions(key, bits, hashes, salt))).alias("at"))
             .select((F.shiftright("at", 6)).alias("word"), F.expr("shiftleft(1L, int(at & 63))").alias("set_bits"))
             .union(work.spark.range(bits // 64).select("id", F.lit(0).cast("long")))
             .groupBy("word").agg(F.bit_or("set_bits").alias("set_bits")))
    dense = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "set_bits"))),
                                  lambda x: x["set_bits"]).alias("words"))
    array = work.store(dense).scalar()

    def may_hold(value: Column) -> Column:
        tests = [F.getbit(F.get(array, F.shiftright(at, 6).cast("int")), (at.bitwiseAND(F.lit(63))).cast("int")) == 1
                 for at in positions(value, bits, hashes, salt)]
        passed = tests[0]
        for test in tests[1:]:
            passed = passed & test
        return passed

    return may_hold
