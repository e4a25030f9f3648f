"""Jobs for changed, deleted and corrected deliveries, and reports on the newest
version of each key.

The daily merges never update or delete.  These jobs do what they leave out:
bring dimensions up to date, carry deletes through to CORE, keep the history of
customers, and follow corrected files from quarantine into CORE.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.concurrency import run_concurrently
from warestar.operators.cleanse import cleanse, inserts, is_valid, quarantined, valid_rows, with_faults
from warestar.operators.joins import unmatched
from warestar.operators.mart import build_table
from warestar.operators.versions import (
    newest_rows,
    repeated,
    sales_by_nation_and_year,
    take_back,
    update_effect,
    version_history,
)
from warestar.plans.core import core_tables, materialize_core
from warestar.sources.ledger import enter_landed, load_new_versions, new_load
from warestar.sources.raw import raw_table_path, read_all_raw, read_raw
from warestar.sources.tables import (
    Warehouse,
    join_path,
    new_run_root,
    path_exists,
    publish,
    publish_version,
    read_table,
    row_count,
    subfolders,
    write_table,
)
from warestar.specs import CUSTOMER, ENTITIES, Entity

# Dimensions whose rows change after their first delivery, with their entity.
CHANGING_DIMENSIONS = {"dim_orders": "orders", "dim_customer": "customer", "dim_supplier": "supplier"}


def sales_by_nation_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales per nation of the buying customer and order year, from the newest
    version of each order, customer and nation; every line counts once."""
    core = core_tables(spark, raw_dir, keep=["loaded_at"])
    parents = {n: newest_rows(core[n], ENTITIES[n].keys, "loaded_at") for n in ("orders", "customer", "nation")}
    return (sales_by_nation_and_year(core["lineitem"], **parents)
            .select("n_nationkey", "n_name", "order_year", "orders", "lines", "quantity", "revenue"))


def customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension with every version and the period in which it
    held, written as a mart table."""
    warehouse = Warehouse(new_run_root(spark, "customer_history"))
    raw = read_raw(spark, raw_table_path(raw_dir, CUSTOMER), CUSTOMER)
    history = version_history(cleanse(raw, CUSTOMER, keep=["loaded_at"]), "c_custkey", "loaded_at")
    write_table(history, warehouse.mart("customer_history"))
    return read_table(spark, warehouse.mart("customer_history"))


def core_without_deleted(spark: SparkSession, raw: DataFrame, entity: Entity,
                         warehouse: Warehouse) -> tuple[str, int, int, int]:
    """Write CORE of one entity as if the rows taken back by DELETE rows had
    never arrived.

    Each DELETE row takes back one INSERT row with the same values.  Returns the
    entity, its CORE rows before and after, and the DELETE rows left over.
    """
    names = entity.column_names
    counted = warehouse.path("taken_back", entity.name)
    deleted = raw.filter(F.col("change_action") == F.lit("DELETE")).select(*names)
    write_table(take_back(inserts(raw), deleted), counted)
    touched = read_table(spark, counted)
    kept = unmatched(inserts(raw).select(*names), touched, names, null_safe=True).unionByName(
        repeated(touched.withColumn("copies", F.col("inserted") - F.col("deleted")), "copies").select(*names))
    write_table(valid_rows(with_faults(kept, entity), entity), warehouse.core(entity.name))
    gone = F.least("inserted", "deleted")
    totals = with_faults(touched, entity, keep=["inserted", "deleted"]).agg(
        F.sum(F.when(is_valid(entity), gone)).alias("gone"),
        F.sum(F.col("deleted") - gone).alias("left_over")).first()
    after = row_count(spark, warehouse.core(entity.name))
    return entity.name, after + (totals.gone or 0), after, totals.left_over or 0


def apply_deletes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Carry deletes through to CORE; per entity, the CORE rows before and after
    and the DELETE rows that found nothing to take back."""
    warehouse = Warehouse(new_run_root(spark, "apply_deletes"))
    raws = read_all_raw(spark, raw_dir)
    done = run_concurrently({n: (lambda n=n: core_without_deleted(spark, raws[n], ENTITIES[n], warehouse))
                             for n in ENTITIES})
    return spark.createDataFrame(list(done.values()),
                                 "entity string, core_before long, core_after long, unmatched_deletes long")


def load_delivery(spark: SparkSession, staged: DataFrame, raw_dir: str, warehouse: Warehouse,
                  entities: list[str] | None = None, keep: list[str] | None = None) -> dict[str, DataFrame]:
    """Load a later delivery into RAW, then append its valid rows to CORE and the
    others, with the reason, to quarantine.

    Returns the RAW rows just loaded, for entities that have any.  A delivery that
    comes again loads nothing.
    """
    names = entities or list(ENTITIES)
    enter_landed(spark, raw_dir, warehouse, names)
    load = new_load("delivery")
    load_new_versions(spark, staged, warehouse, load, "redelivered", entities=names)
    cleanse_loads(spark, warehouse, names, keep)
    return {n: read_raw(spark, join_path(warehouse.raw(n), load), ENTITIES[n])
            for n in names if load in subfolders(spark, warehouse.raw(n))}


def cleanse_loads(spark: SparkSession, warehouse: Warehouse, entities: list[str], keep: list[str] | None = None) -> None:
    """Cleanse every load that CORE and quarantine lack, also one that an interrupted
    job left in RAW.  For warehouses whose RAW tables no change stream drains."""
    def cleansed(name: str, load: str, rows: DataFrame, table: str):
        return lambda: publish(spark, join_path(table, load), lambda hidden: write_table(rows, hidden))

    tasks = {}
    for name in entities:
        entity = ENTITIES[name]
        for load in (n for n in subfolders(spark, warehouse.raw(name)) if not n.startswith("landed-")):
            raw = read_raw(spark, join_path(warehouse.raw(name), load), entity)
            for table, rows in ((warehouse.core(name), cleanse(raw, entity, keep)), (warehouse.quarantine(name), quarantined(raw, entity))):
                if not path_exists(spark, join_path(table, load)):
                    tasks[f"{table} {load}"] = cleansed(name, load, rows, table)
    run_concurrently(tasks)


def redelivered(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged lines of the files delivered again, with corrections and changes."""
    return read_table(spark, join_path(raw_dir, "redelivered_lines.parquet"))


def build_dimensions(core: dict[str, DataFrame], folder: str) -> None:
    """Write the changing dimensions as tables of one folder."""
    run_concurrently({t: (lambda t=t: write_table(build_table(t, core), join_path(folder, t))) for t in CHANGING_DIMENSIONS})


def update_dimensions(spark: SparkSession, warehouse: Warehouse) -> str:
    """Publish new dimensions with the newest CORE version of each of their keys.

    CORE rows carry ``src_modified``.  Readers of the earlier version keep it, and an
    interrupted update leaves it as it was and is simply run again.
    """
    newest = {n: newest_rows(read_table(spark, warehouse.core(n)), ENTITIES[n].keys, "src_modified")
              for n in CHANGING_DIMENSIONS.values()}
    return publish_version(spark, warehouse.path("dimensions"), lambda folder: build_dimensions(newest, folder))


def dimension_changes(spark: SparkSession, before: str, after: str, table: str) -> tuple[str, int, int, int, int]:
    """Rows of a dimension in two versions, and the keys added and changed between them."""
    old, new = read_table(spark, join_path(before, table)), read_table(spark, join_path(after, table))
    effect = update_effect(old, new, ENTITIES[CHANGING_DIMENSIONS[table]].keys[0]).first()
    return table, old.count(), new.count(), effect.added_keys, effect.changed_keys


def update_changed_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load a delivery with changed orders, customers and suppliers, and bring
    their dimensions up to date; what the update did to each."""
    warehouse = Warehouse(new_run_root(spark, "update_changed_dimensions"))
    names = list(CHANGING_DIMENSIONS.values())
    raws = {n: read_raw(spark, raw_table_path(raw_dir, n), ENTITIES[n]) for n in names}
    core = materialize_core(spark, raws, warehouse, keep="src_modified")
    before = publish_version(spark, warehouse.path("dimensions"), lambda folder: build_dimensions(core, folder))
    load_delivery(spark, redelivered(spark, raw_dir), raw_dir, warehouse, names, keep=["src_modified"])
    after = update_dimensions(spark, warehouse)
    done = run_concurrently({t: (lambda t=t: dimension_changes(spark, before, after, t)) for t in CHANGING_DIMENSIONS})
    return spark.createDataFrame(
        list(done.values()),
        "table_name string, rows_before long, rows_after long, added_keys long, changed_keys long")


def _by_file_and_key(entity: Entity) -> list:
    second = F.col(entity.keys[1]) if len(entity.keys) > 1 else F.lit(None).cast("long")
    return [F.lit(entity.name).alias("entity"), F.col("src_file"),
            F.col(entity.keys[0]).alias("key_1"), second.alias("key_2")]


def quarantine_redelivery_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each quarantined key of a file, whether its redelivery reaches CORE,
    fails again, or did not come."""
    warehouse = Warehouse(new_run_root(spark, "quarantine_redelivery_check"))
    raws = read_all_raw(spark, raw_dir)
    new = load_delivery(spark, redelivered(spark, raw_dir), raw_dir, warehouse)
    key = ["entity", "src_file", "key_1", "key_2"]
    failed = reduce(DataFrame.unionByName, [
        quarantined(raw, ENTITIES[n]).select(*_by_file_and_key(ENTITIES[n])) for n, raw in raws.items()])
    failed = failed.groupBy(*key).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    if not new:
        return failed.withColumn("outcome", F.lit("not_redelivered"))
    again = reduce(DataFrame.unionByName, [
        with_faults(rows, ENTITIES[n], keep=["src_file"]).select(
            *_by_file_and_key(ENTITIES[n]), is_valid(ENTITIES[n]).alias("passes")) for n, rows in new.items()])
    again = again.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max("passes").alias("passes"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    outcome = (F.when(F.col("passes"), F.lit("reaches_core"))
               .when(~F.col("passes"), F.lit("still_fails")).otherwise(F.lit("not_redelivered")))
    return failed.join(again, same, "left").select(*key, "quarantined_rows", outcome.alias("outcome"))
