"""Jobs that take in later deliveries under one ledger: what was loaded, which file
versions count, and marts and facts brought up to date behind their readers' backs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.concurrency import run_concurrently
from warestar.operators.cleanse import cleanse, inserts, quarantined
from warestar.operators.dashboard import distinct_per_nation
from warestar.operators.fact_update import changed_fact_rows, refreshed_fact, resolved_fact, touched_orders
from warestar.operators.merge import build_mart
from warestar.plans.changes import cleanse_loads, redelivered
from warestar.plans.core import core_from_raw, materialize_core, raw_tables
from warestar.plans.daily import read_raw_tables, read_staged
from warestar.sources.ledger import LANDED, enter_landed, load_new_versions, new_load, read_ledger
from warestar.sources.tables import Warehouse, join_path, new_run_root, publish_version, read_table, write_table
from warestar.specs import ENTITIES


def load_deliveries(spark: SparkSession, raw_dir: str, warehouse: Warehouse) -> None:
    """Load both later deliveries into RAW, in the order in which they came."""
    enter_landed(spark, raw_dir, warehouse)
    for origin, staged in (("staged", read_staged(spark, raw_dir)), ("redelivered", redelivered(spark, raw_dir))):
        load_new_versions(spark, staged, warehouse, new_load(origin), origin)


def load_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load two deliveries, then both again, which adds nothing; the ledger of every
    file version in RAW, with where it came from and the rows it brought."""
    warehouse = Warehouse(new_run_root(spark, "load_ledger"))
    for _ in range(2):
        load_deliveries(spark, raw_dir, warehouse)
    return read_ledger(spark, warehouse)


def publish_mart(spark: SparkSession, core: dict[str, DataFrame], warehouse: Warehouse) -> str:
    """Build all seven mart tables anew and switch readers to them at once."""
    return publish_version(spark, warehouse.path("published"), lambda folder: build_mart(spark, core, Warehouse(folder), replace=True))


def publish_mart_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the published mart by a new build after two deliveries; buying
    customers per nation key before and after."""
    warehouse = Warehouse(new_run_root(spark, "publish_mart_version"))
    before = publish_mart(spark, materialize_core(spark, raw_tables(spark, raw_dir), warehouse, ordered=False), warehouse)
    load_deliveries(spark, raw_dir, warehouse)
    cleanse_loads(spark, warehouse, list(ENTITIES), keep=["loaded_at"])
    after = publish_mart(spark, {n: read_table(spark, warehouse.core(n)) for n in ENTITIES}, warehouse)
    counts = [distinct_per_nation(read_table(spark, Warehouse(version).mart("fact")), "c_custkey", column)
              for version, column in ((before, "customers_before"), (after, "customers_after"))]
    return (counts[0].unionByName(counts[1], allowMissingColumns=True).groupBy("n_nationkey")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers_before", "customers_after")]))


def redelivered_files(ledger: DataFrame) -> DataFrame:
    """Files that came in several versions, with the ``newest`` one's modification time.

    Landed versions of which RAW only holds deleted rows don't count.
    """
    counting = ledger.where((F.col("origin") != LANDED) | (F.col("insert_rows") > 0))
    return (counting.groupBy("entity", F.col("file_path").alias("src_file"))
            .agg(F.count("*").alias("versions"), F.max("file_modified").alias("newest")).where("versions > 1"))


def split_by_version(raw: DataFrame, files: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """RAW rows of the file versions that count, and those of the versions they replace."""
    newest = files.where(F.col("entity") == entity).select(F.col("src_file").alias("_file"), "newest")
    marked = raw.join(newest, F.col("src_file") == F.col("_file"), "left")
    replaced = F.coalesce(F.col("src_modified") < F.col("newest"), F.lit(False))
    return marked.where(~replaced).select(*raw.columns), marked.where(replaced).select(*raw.columns)


def write_current_core(spark: SparkSession, raws: dict[str, DataFrame], files: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the eight CORE tables, and their quarantine, without rows of replaced
    file versions; RAW keeps them.  CORE rows carry the version they came from."""
    def write(folder: str) -> None:
        tasks, into = {}, Warehouse(folder)
        for name, entity in ENTITIES.items():
            current, _ = split_by_version(raws[name], files, name)
            rows = cleanse(current, entity, keep=["src_file", "src_modified"])
            tasks[f"core {name}"] = lambda rows=rows, path=into.core(name): write_table(rows, path)
            tasks[f"quarantine {name}"] = lambda rows=quarantined(current, entity), path=into.quarantine(name): write_table(rows, path)
        run_concurrently(tasks)

    version = Warehouse(publish_version(spark, warehouse.path("current"), write))
    return {n: read_table(spark, version.core(n)) for n in ENTITIES}


def take_in_replacing(spark: SparkSession, raw_dir: str, warehouse: Warehouse) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Load both deliveries and write CORE with only the newest version of each file.

    Returns the files that came in several versions, all of RAW, and CORE.
    """
    load_deliveries(spark, raw_dir, warehouse)
    write_table(redelivered_files(read_ledger(spark, warehouse)), warehouse.path("redelivered_files"))
    files, raws = read_table(spark, warehouse.path("redelivered_files")), read_raw_tables(spark, raw_dir, warehouse)
    return files, raws, write_current_core(spark, raws, files, warehouse)


def replace_redelivered_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Let the rows of a file's newest version replace those of older ones in CORE;
    per file that came again, its CORE rows before and after."""
    warehouse = Warehouse(new_run_root(spark, "replace_redelivered_files"))
    files, raws, core = take_in_replacing(spark, raw_dir, warehouse)

    def counted(rows: DataFrame, name: str, kept: bool) -> DataFrame:
        return rows.groupBy(F.lit(name).alias("entity"), "src_file").agg(F.count("*").alias("rows")).withColumn("kept", F.lit(kept))

    counts = reduce(DataFrame.unionByName, [
        part for name, entity in ENTITIES.items() for part in (
            counted(core[name], name, True),
            counted(cleanse(split_by_version(raws[name], files, name)[1], entity, keep=["src_file"]), name, False))])
    return (files.join(counts, ["entity", "src_file"], "left").groupBy("entity", "src_file", "versions")
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("core_before"),
                 F.coalesce(F.sum(F.when(F.col("kept"), F.col("rows"))), F.lit(0)).alias("core_after")))


def update_changed_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bring a fact table up to date after two deliveries by resolving only the
    orders they touched; per order key, the fact rows that went and came."""
    warehouse = Warehouse(new_run_root(spark, "update_changed_fact"))
    landed = core_from_raw(raw_tables(spark, raw_dir), keep=["src_modified"])
    facts = warehouse.path("facts")
    old = read_table(spark, publish_version(spark, facts, lambda folder: write_table(resolved_fact(landed), folder)))
    files, raws, core = take_in_replacing(spark, raw_dir, warehouse)
    new = read_ledger(spark, warehouse).where(F.col("origin") != LANDED)

    def changed(name: str) -> DataFrame:
        """Rows of new versions and of those that no longer count."""
        came = new.where(F.col("entity") == name).select(F.col("file_path").alias("src_file"), F.col("file_modified").alias("src_modified"))
        return (inserts(raws[name]).join(came, ["src_file", "src_modified"], "left_semi")
                .unionByName(inserts(split_by_version(raws[name], files, name)[1])))

    touched = touched_orders({n: changed(n) for n in ("lineitem", "orders", "customer")}, core, landed["nation"])
    write_table(touched, warehouse.path("touched_orders"))
    touched = read_table(spark, warehouse.path("touched_orders"))
    updated = read_table(spark, publish_version(spark, facts, lambda folder: write_table(refreshed_fact(old, core, touched), folder)))
    of_touched = F.col("l_orderkey") == F.col("touched")
    return changed_fact_rows(old.join(touched, of_touched, "left_semi"), updated.join(touched, of_touched, "left_semi"))
