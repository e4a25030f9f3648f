"""Insert-only merges and the mart refresh.

A merge appends the source rows whose key finds no equal key in the target as
it stood before the merge.  It never updates, deletes or deduplicates: the
first version of a key wins, every row of a new key is appended, and a row
with a NULL key (under plain equality) is appended on every refresh.

A refresh that knows what came to CORE since the last one (``Arrivals``) compares
only that: the keys of all earlier rows are in the table already.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.concurrency import run_concurrently
from warestar.operators.joins import unmatched
from warestar.operators.mart import build_table
from warestar.sources.tables import (
    Warehouse,
    append_rows,
    join_path,
    read_table,
    row_count,
    truncate_table,
    write_batch,
    write_table,
)
from warestar.specs import MART_TABLES, MERGE_KEYS, REFRESH_MESSAGE, TABLE_SOURCES


@dataclass(frozen=True)
class Arrivals:
    """What came to CORE since the mart was last built or refreshed from it.

    ``before`` is CORE as that run read it and ``new`` all rows since.  ``fact_rows``
    is the folder with the fact rows which that run wrote; without it the fact table
    is compared as a whole.
    """
    before: dict[str, DataFrame]
    new: dict[str, DataFrame]
    fact_rows: str | None = None


def merge_insert_only(spark: SparkSession, source: DataFrame, target_path: str,
                      keys: list[str] | tuple[str, ...], null_safe: bool = False,
                      batch_name: str | None = None) -> None:
    """Append to ``target_path`` the ``source`` rows whose key is absent.

    The target's files are listed when it is read, before the append, so the
    comparison is against the target as it stood before this statement.  With
    ``batch_name`` the new rows land in their own subdirectory of the table,
    which a retry of the same merge overwrites instead of appending twice.
    """
    # The source's schema spares each merge a job that reads the target's footers.
    target = read_table(spark, target_path, source.schema)
    _add(unmatched(source, target, keys, null_safe), target_path, batch_name)


def _add(rows: DataFrame, target_path: str, batch_name: str | None) -> None:
    if batch_name is None:
        append_rows(rows, target_path)
    else:
        write_batch(rows, target_path, batch_name)


def new_dimension_rows(spark: SparkSession, name: str, core: dict[str, DataFrame], warehouse: Warehouse,
                       arrivals: Arrivals) -> DataFrame:
    """What the merge of a dimension appends: rows built from new CORE rows whose key
    the table lacks.  The table is cut to the keys that came before it is compared."""
    lead, (key,) = TABLE_SOURCES[name][0], MERGE_KEYS[name]
    source = build_table(name, core | {lead: arrivals.new[lead]})
    came = arrivals.new[lead].select(F.col(key).alias("_came")).distinct()
    target = read_table(spark, warehouse.mart(name), source.schema)
    return unmatched(source, target.join(came, F.col(key) == F.col("_came"), "left_semi"), [key])


def touched_orders(spark: SparkSession, core: dict[str, DataFrame], warehouse: Warehouse, arrivals: Arrivals) -> DataFrame:
    """Keys (``touched``) of the orders that got a line, a row of their own, a row of
    their customer, or their customer's nation.

    Keys are written, as Spark then knows how few they are and leaves large tables
    where they lie when it joins them.
    """
    folder = warehouse.path("touched", uuid.uuid4().hex)

    def written(parts: list[DataFrame], name: str) -> DataFrame:
        keys = reduce(DataFrame.union, parts).toDF(name).distinct()
        write_table(keys, join_path(folder, name))
        return read_table(spark, join_path(folder, name), keys.schema)

    new = arrivals.new
    nations = new["nation"].select("n_nationkey").subtract(arrivals.before["nation"].select("n_nationkey"))
    buyers = written([new["customer"].select("c_custkey"),
                      core["customer"].join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left_semi").select("c_custkey")], "buyer")
    return written([new["lineitem"].select("l_orderkey"), new["orders"].select("o_orderkey"),
                    core["orders"].join(buyers, F.col("o_custkey") == F.col("buyer"), "left_semi").select("o_orderkey")], "touched")


def new_fact_rows(spark: SparkSession, core: dict[str, DataFrame], warehouse: Warehouse, arrivals: Arrivals) -> DataFrame:
    """What the merge of the fact table appends: of touched orders, the rows whose key
    it lacks, and of all others the rows without a customer or nation, which every
    refresh appends again; those are copied from the last one."""
    touched = touched_orders(spark, core, warehouse, arrivals)

    def of_touched(rows: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
        return rows.join(touched, F.col(key) == F.col("touched"), how)

    source = build_table("fact", core | {"lineitem": of_touched(core["lineitem"], "l_orderkey"),
                                         "orders": of_touched(core["orders"], "o_orderkey")})
    target = read_table(spark, warehouse.mart("fact"), source.schema)
    unresolved = (read_table(spark, arrivals.fact_rows, source.schema)
                  .where(F.col("c_custkey").isNull() | F.col("n_nationkey").isNull()))
    return (unmatched(source, of_touched(target, "l_orderkey"), MERGE_KEYS["fact"])
            .unionByName(of_touched(unresolved, "l_orderkey", "left_anti")))


def build_mart(spark: SparkSession, core: dict[str, DataFrame], warehouse: Warehouse,
               tables: tuple[str, ...] = MART_TABLES, replace: bool = False) -> dict[str, int]:
    """First build of the mart tables; returns the rows written to each.

    The tables are independent, so their jobs run concurrently.  Every table
    is replaced except ``dim_nation``, which must not exist yet; the other
    tables are still built when it does, and the error is raised afterwards.
    With ``replace`` it is replaced too, as after an interrupted first build.
    """
    def build(name: str):
        def run() -> Exception | None:
            try:
                write_table(build_table(name, core), warehouse.mart(name),
                            replace=replace or name != "dim_nation")
            except Exception as exc:
                if name != "dim_nation":
                    raise
                return exc
            return None
        return run

    outcome = run_concurrently({name: build(name) for name in tables})
    failure = outcome.get("dim_nation")
    if failure is not None:
        raise failure
    return mart_row_counts(spark, warehouse, tables)


def refresh_table(spark: SparkSession, name: str, core: dict[str, DataFrame],
                  warehouse: Warehouse, batch_name: str | None = None,
                  arrivals: Arrivals | None = None) -> None:
    """Refresh one mart table from CORE by its insert-only merge."""
    if arrivals is None or (name == "fact" and arrivals.fact_rows is None):
        merge_insert_only(spark, build_table(name, core), warehouse.mart(name), MERGE_KEYS[name],
                          batch_name=batch_name)
    elif name == "fact":
        _add(new_fact_rows(spark, core, warehouse, arrivals), warehouse.mart(name), batch_name)
    else:
        _add(new_dimension_rows(spark, name, core, warehouse, arrivals), warehouse.mart(name), batch_name)


def reload_dim_part(spark: SparkSession, core: dict[str, DataFrame], warehouse: Warehouse) -> None:
    """Refill the emptied ``dim_part`` with every CORE part row."""
    path = warehouse.mart("dim_part")
    merge_insert_only(spark, build_table("dim_part", core), path, MERGE_KEYS["dim_part"])


def empty_dim_part(spark: SparkSession, warehouse: Warehouse) -> None:
    path = warehouse.mart("dim_part")
    truncate_table(spark, path, read_table(spark, path).schema)


def refresh_mart(spark: SparkSession, core: dict[str, DataFrame], warehouse: Warehouse,
                 tables: tuple[str, ...] = MART_TABLES, batch_name: str | None = None,
                 arrivals: Arrivals | None = None) -> str:
    """The mart refresh: five merges, then ``dim_part`` is emptied,
    ``dim_lineitem`` merged and ``dim_part`` reloaded.  Each table commits on
    its own; only those in ``tables`` are touched.  Returns the completion message."""
    for name in ("fact", "dim_nation", "dim_orders", "dim_customer", "dim_supplier"):
        if name in tables:
            refresh_table(spark, name, core, warehouse, batch_name, arrivals)
    if "dim_part" in tables:
        empty_dim_part(spark, warehouse)
    if "dim_lineitem" in tables:
        refresh_table(spark, "dim_lineitem", core, warehouse, batch_name, arrivals)
    if "dim_part" in tables:
        reload_dim_part(spark, core, warehouse)
    return REFRESH_MESSAGE


def mart_row_counts(spark: SparkSession, warehouse: Warehouse,
                    tables: tuple[str, ...] = MART_TABLES) -> dict[str, int]:
    """Rows of each mart table, counted concurrently from Parquet footers."""
    return run_concurrently({name: (lambda n=name: row_count(spark, warehouse.mart(n)))
                             for name in tables})
