"""The anti join behind insert-only merges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched(source: DataFrame, target: DataFrame, keys: list[str] | tuple[str, ...],
              null_safe: bool = False) -> DataFrame:
    """Source rows with no target row equal on ``keys``.

    Plain equality by default, so a NULL key never matches and its rows are
    always returned.  Column order of ``source`` is kept.
    """
    tgt = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    conds = [(F.col(k).eqNullSafe(F.col(f"_t_{k}")) if null_safe
              else F.col(k) == F.col(f"_t_{k}")) for k in keys]
    cond = reduce(lambda a, b: a & b, conds)
    return source.join(tgt, cond, "left_anti").select(*source.columns)
