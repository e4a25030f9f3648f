"""RAW to CORE cleansing with quarantine.

One projection computes every cleansed value and, next to each, its fault: a required field that is NULL, money or date text that does not parse, or
a cleansed text longer than its CORE width.  Valid rows go to CORE; failing
rows go to quarantine with the first fault in RAW column order.  The functions
accept batch and streaming DataFrames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warestar.functions.text import decimal_comma_number, rule_value, short_date
from warestar.specs import Entity

INVALID_NUMBER = "invalid_number"
INVALID_DATE = "invalid_date"
TOO_LONG = "too_long"
MISSING_REQUIRED = "missing_required"


def inserts(raw: DataFrame) -> DataFrame:
    """Keep the INSERT actions of a RAW change feed; DELETE rows are skipped."""
    return raw.filter(F.col("change_action") == F.lit("INSERT"))


def _value(entity: Entity, name: str) -> Column:
    """The cleansed value of one column; NULL for money or date text that does not parse."""
    col = entity.column(name)
    if col.rule == "M":
        return decimal_comma_number(F.col(name))[0]
    if col.rule == "D":
        return short_date(F.col(name))[0]
    return rule_value(F.col(name), col.rule) if col.rule else F.col(name)


def _fault(entity: Entity, name: str) -> Column:
    """The fault of one column (a reason, or NULL), read off its value and RAW text."""
    col = entity.column(name)
    value, raw = F.col(name), F.col(_raw_col(name))
    fault = F.when(raw.isNull() if col.required else F.lit(False), F.lit(MISSING_REQUIRED))
    if col.rule in ("M", "D"):
        return fault.when(raw.isNotNull() & value.isNull(), F.lit(INVALID_NUMBER if col.rule == "M" else INVALID_DATE))
    if col.rule and col.width is not None:
        return fault.when(F.length(value) > col.width, F.lit(TOO_LONG))
    return fault


def _raw_col(name: str) -> str:
    return f"_raw_{name}"


def _fault_col(name: str) -> str:
    return f"_fault_{name}"


def with_faults(raw: DataFrame, entity: Entity, keep: list[str] | None = None,
                keep_raw: bool = False) -> DataFrame:
    """Cleansed CORE columns plus one ``_fault_<column>`` per column: the
    reason the value fails (``missing_required``, ``invalid_number``,
    ``invalid_date`` or ``too_long``) or NULL.

    ``keep`` names extra input columns carried through unchanged, such as the
    load lineage.  With ``keep_raw`` the RAW values are kept as ``_raw_<name>``
    so a quarantine row can show what arrived.

    The values pass through ``inline`` before anything looks at them.  Without it,
    Spark copies each value's expression into its fault and into the filters on
    faults, and parses every text up to four times.
    """
    values = [_value(entity, n).cast(entity.column(n).core_type).alias(n) for n in entity.column_names]
    raws = [F.col(n).alias(_raw_col(n)) for n in entity.column_names]
    extra = [F.col(c) for c in (keep or [])]
    parsed = raw.select(F.inline(F.array(F.struct(*values, *extra, *raws))))
    kept = [*entity.column_names, *(keep or []), *([_raw_col(n) for n in entity.column_names] if keep_raw else [])]
    return parsed.select(*kept, *[_fault(entity, n).alias(_fault_col(n)) for n in entity.column_names])


def is_valid(entity: Entity) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(_fault_col(n)).isNull() for n in entity.column_names])


def first_fault(entity: Entity) -> Column:
    """``struct(column_name, reason)`` of the first failing column in RAW
    column order, or NULL for a valid row."""
    return F.coalesce(*[
        F.when(F.col(_fault_col(n)).isNotNull(),
               F.struct(F.lit(n).alias("column_name"),
                        F.col(_fault_col(n)).alias("reason")))
        for n in entity.column_names
    ])


def valid_rows(faulted: DataFrame, entity: Entity,
               keep: list[str] | None = None) -> DataFrame:
    """Rows without faults, as CORE columns (plus ``keep``)."""
    return faulted.filter(is_valid(entity)).select(*entity.column_names, *(keep or []))


def quarantine_rows(faulted: DataFrame, entity: Entity) -> DataFrame:
    """Failing rows with their RAW values and lineage, and the first fault.

    Needs ``with_faults(..., keep=lineage, keep_raw=True)``.
    """
    first = first_fault(entity)
    raw_cols = [F.col(_raw_col(c)).alias(c) for c in entity.column_names]
    return (faulted.filter(~is_valid(entity))
            .select(*raw_cols, *[F.col(c) for c in entity.lineage],
                    first["column_name"].alias("column_name"),
                    first["reason"].alias("reason")))


def cleanse(raw: DataFrame, entity: Entity, keep: list[str] | None = None) -> DataFrame:
    """CORE rows of the INSERT actions of ``raw``: cleaned, typed, valid only.

    One output row per valid input row; repeated rows and keys are all kept.
    """
    return valid_rows(with_faults(inserts(raw), entity, keep=keep), entity, keep=keep)


def quarantined(raw: DataFrame, entity: Entity) -> DataFrame:
    """RAW INSERT rows that cleansing rejects, each with its first fault."""
    faulted = with_faults(inserts(raw), entity, keep=list(entity.lineage), keep_raw=True)
    return quarantine_rows(faulted, entity)


def fault_counts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Rows per (entity, column_name, reason) over the INSERT rows of ``raw``.

    A row with faults in two columns counts once under each.
    """
    faulted = with_faults(inserts(raw), entity)
    per_column = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(_fault_col(n)).alias("reason"))
        for n in entity.column_names
    ])
    return (faulted.filter(~is_valid(entity))
            .select(F.explode(per_column).alias("f"))
            .filter(F.col("f.reason").isNotNull())
            .groupBy(F.lit(entity.name).alias("entity"),
                     F.col("f.column_name").alias("column_name"),
                     F.col("f.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def enforce_contract(df: DataFrame, entity: Entity) -> DataFrame:
    """Pass CORE rows through unchanged, failing the job on the first row
    that breaks the CORE schema: a NULL required field or a text longer than
    its width.

    For writers that must stop rather than quarantine; the checks run inside
    the write's own projection, so no extra pass over the data is made.
    """
    cols = []
    for c in entity.columns:
        col = F.col(c.name)
        checked = col
        if c.required:
            checked = F.when(col.isNull(), F.raise_error(
                F.lit(f"{entity.name}.{c.name} is required"))).otherwise(checked)
        if c.width is not None:
            checked = F.when(F.length(col) > c.width, F.raise_error(
                F.concat(F.lit(f"{entity.name}.{c.name} is longer than {c.width}: "), col))
            ).otherwise(checked)
        cols.append(checked.cast(c.core_type).alias(c.name))
    return df.select(*cols)
