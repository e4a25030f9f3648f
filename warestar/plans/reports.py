"""Data-quality and monitoring reports over RAW, CORE and the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.operators import dashboard
from warestar.operators.cleanse import fault_counts, inserts, is_valid, valid_rows, with_faults
from warestar.operators.merge import build_mart, mart_row_counts, refresh_table
from warestar.plans.core import core_tables, materialize_core, raw_tables
from warestar.plans.marts import counts_frame
from warestar.plans.refresh import Replay
from warestar.sources.raw import utc_date
from warestar.sources.tables import Warehouse, new_run_root
from warestar.specs import ENTITIES

# Relative standard deviation of the key-count sketches (5 of them stay
# within a 5% error bound).
KEY_COUNT_RSD = 0.01

# References of the star: child entity, its key columns, parent entity, the
# parent's key columns.
REFERENCES = (
    ("lineitem.l_orderkey->orders", "lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    ("orders.o_custkey->customer", "orders", ("o_custkey",), "customer", ("c_custkey",)),
    ("customer.c_nationkey->nation", "customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    ("supplier.s_nationkey->nation", "supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    ("nation.n_regionkey->region", "nation", ("n_regionkey",), "region", ("r_regionkey",)),
    ("lineitem.l_partkey,l_suppkey->partsupp", "lineitem", ("l_partkey", "l_suppkey"),
     "partsupp", ("ps_partkey", "ps_suppkey")),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def quarantine_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """RAW INSERT rows that cleansing rejects, by entity, column and reason;
    a row with faults in two columns counts under each."""
    raws = raw_tables(spark, raw_dir)
    return _union([fault_counts(raws[n], e) for n, e in ENTITIES.items()])


def orphans(child: DataFrame, child_keys: tuple[str, ...], parent: DataFrame,
            parent_keys: tuple[str, ...]) -> DataFrame:
    """Child rows whose key has a NULL part (``null_keys``) or finds no parent
    (``missing``).  Parent keys are deduplicated first, so repeated parents do
    not multiply child rows."""
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_keys)]) \
        .distinct().withColumn("_hit", F.lit(True))
    cond = reduce(lambda a, b: a & b,
                  [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(child_keys)])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in child_keys])
    joined = child.select(*child_keys).join(keys, cond, "left")
    return joined.agg(
        F.count(F.when(any_null, F.lit(1))).alias("null_keys"),
        F.count(F.when(~any_null & F.col("_hit").isNull(), F.lit(1))).alias("missing"))


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each reference of the star, CORE child rows with a NULL key and
    with a key that finds no parent.  CORE is written once, as most tables are
    read several times."""
    core = materialize_core(spark, raw_tables(spark, raw_dir), Warehouse(new_run_root(spark, "orphan_report")))
    parts = [
        orphans(core[child], ck, core[parent], pk)
        .select(F.lit(name).alias("reference"), "null_keys", "missing")
        for name, child, ck, parent, pk in REFERENCES
    ]
    return _union(parts)


def _key_columns(entity: str) -> tuple[str, str | None]:
    keys = ENTITIES[entity].keys
    return keys[0], (keys[1] if len(keys) > 1 else None)


def duplicate_keys_of(core: DataFrame, entity: str) -> DataFrame:
    """Keys of one CORE table found in two or more rows: copies and distinct
    versions (NULLs equal).  Rows are told apart by a digest, so only keys and
    digests are shuffled, and identical rows are combined before they are."""
    k1, k2 = _key_columns(entity)
    key2 = F.col(k2) if k2 else F.lit(None).cast("long")
    present = F.col(k1).isNotNull() & (F.col(k2).isNotNull() if k2 else F.lit(True))
    # Adding zero makes -0.0 and 0.0 the same text.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in core.dtypes]
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    versions = (core.filter(present).select(F.col(k1).alias("key1"), key2.alias("key2"), digest.alias("_row"))
                .groupBy("key1", "key2", "_row").agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("key1", "key2")
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("versions"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(entity).alias("entity"), "key1", "key2", "copies", "versions"))


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every CORE key delivered more than once, with copies and versions."""
    core = core_tables(spark, raw_dir)
    return _union([duplicate_keys_of(core[n], n) for n in ENTITIES])


def load_history_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """RAW loads per entity and UTC load day: file versions, inserted rows and
    deleted rows."""
    raws = raw_tables(spark, raw_dir)
    parts = []
    for name, raw in raws.items():
        parts.append(
            raw.groupBy(utc_date(F.col("loaded_at")).alias("load_date"))
            .agg(F.count_distinct(F.col("src_file"), F.col("src_modified")).alias("files"),
                 F.count(F.when(F.col("change_action") == "INSERT", F.lit(1))).alias("inserts"),
                 F.count(F.when(F.col("change_action") == "DELETE", F.lit(1))).alias("deletes"))
            .select(F.lit(name).alias("entity"), "load_date", "files", "inserts", "deletes"))
    return _union(parts)


def layer_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of every RAW, CORE and first-built mart table."""
    raws = raw_tables(spark, raw_dir)
    warehouse = Warehouse(new_run_root(spark, "layer_row_counts"))
    core = materialize_core(spark, raws, warehouse)
    build_mart(spark, core, warehouse)
    mart = mart_row_counts(spark, warehouse)
    parts = []
    for layer, tables in (("raw", raws), ("core", core)):
        for name, df in tables.items():
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                 "rows"))
    mart_df = counts_frame(spark, mart, "table_name", "rows") \
        .select(F.lit("mart").alias("layer"), "table_name", "rows")
    return _union(parts + [mart_df])


def preview_core_lineitem(spark: SparkSession, raw_dir: str, rows: int = 100) -> DataFrame:
    """Spot check: up to ``rows`` arbitrary CORE line rows; the scan stops
    once enough valid rows are found."""
    raw = raw_tables(spark, raw_dir)["lineitem"]
    lines = with_faults(inserts(raw), ENTITIES["lineitem"])
    return valid_rows(lines, ENTITIES["lineitem"]).limit(rows)


def distinct_keys_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct non-NULL keys per CORE entity (HyperLogLog++)."""
    core = core_tables(spark, raw_dir)
    parts = []
    for name, e in ENTITIES.items():
        keys = [F.col(k) for k in e.keys]
        present = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
        key = keys[0] if len(keys) == 1 else F.struct(*keys)
        parts.append(core[name].filter(present)
                     .agg(F.approx_count_distinct(key, KEY_COUNT_RSD).cast("long")
                          .alias("distinct_keys"))
                     .select(F.lit(name).alias("entity"), "distinct_keys"))
    return _union(parts)


def dashboard_during_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard as a reader sees it part-way through a refresh: the
    fact merge has committed and the dim_nation merge has not yet run.

    Each mart table commits on its own, so between those two statements new
    fact rows are visible while nations added since the first build are not:
    their rows show a NULL name until dim_nation is merged.
    """
    replay = Replay(spark, raw_dir, "dashboard_during_refresh", tables=("fact", "dim_nation"))
    replay.build(("fact", "dim_nation"))
    refresh_table(spark, "fact", replay.full, replay.warehouse)
    return dashboard.customers_by_nation(replay.table("fact"), replay.table("dim_nation"))


def file_load_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per entity and delivered file version: INSERT rows, rows that reached
    CORE and rows quarantined, to find the files worth redelivering."""
    raws = raw_tables(spark, raw_dir)
    parts = []
    for name, e in ENTITIES.items():
        faulted = with_faults(inserts(raws[name]), e, keep=["src_file", "src_modified"])
        ok = is_valid(e)
        parts.append(
            faulted.groupBy("src_file", "src_modified")
            .agg(F.count(F.lit(1)).alias("inserts"),
                 F.count(F.when(ok, F.lit(1))).alias("core_rows"),
                 F.count(F.when(~ok, F.lit(1))).alias("quarantined"))
            .select(F.lit(name).alias("entity"), "src_file", "src_modified", "inserts",
                    "core_rows", "quarantined"))
    return _union(parts)


# Dimensions whose rows come from one CORE entity: table, entity, key and the
# entity's columns the dimension carries.
STALE_CHECKS = (
    ("dim_nation", "nation", "n_nationkey", ("n_name", "n_comment", "n_regionkey")),
    ("dim_orders", "orders", "o_orderkey",
     ("o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk",
      "o_shippriority", "o_comment")),
    ("dim_customer", "customer", "c_custkey",
     ("c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_comment")),
    ("dim_supplier", "supplier", "s_suppkey",
     ("s_name", "s_address", "s_phone", "s_acctbal", "s_comment")),
)


def stale_keys(dim: DataFrame, core: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
    """Keys of ``dim`` none of whose rows equals a latest CORE version of the
    key (NULLs equal), with the distinct versions on each side.

    The latest versions are the CORE rows loaded last for their key: a
    maximum per key, then a join back on the key, so a key with many rows is
    aggregated in parts rather than gathered into one task.
    """
    latest_at = core.groupBy(F.col(key).alias("_k")).agg(F.max("loaded_at").alias("_at"))
    latest = (core.join(latest_at, (F.col(key) == F.col("_k"))
                        & (F.col("loaded_at") == F.col("_at")), "left_semi")
              .select(key, *cols).distinct())
    mart = dim.select(key, *cols).distinct()
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in (key, *cols)])
    renamed = latest.select(*[F.col(c).alias(f"_l_{c}") for c in (key, *cols)])
    current = mart.join(renamed, same, "left_semi").select(F.col(key).alias("_k")).distinct()
    mart_versions = mart.groupBy(key).agg(F.count(F.lit(1)).alias("mart_versions"))
    latest_versions = (latest.groupBy(F.col(key).alias("_k2"))
                       .agg(F.count(F.lit(1)).alias("latest_versions")))
    return (mart_versions.filter(F.col(key).isNotNull())
            .join(current, F.col(key) == F.col("_k"), "left_anti")
            .join(latest_versions, F.col(key) == F.col("_k2"), "left")
            .select(F.col(key).alias("key"), "mart_versions",
                    F.coalesce("latest_versions", F.lit(0)).cast("long")
                    .alias("latest_versions")))


def stale_dimension_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """After a refresh, dimension keys whose mart rows all differ from the
    latest CORE version of the key: changes the insert-only merges never
    applied, because the first version of a key wins."""
    tables = tuple(t for t, _, _, _ in STALE_CHECKS)
    replay = Replay(spark, raw_dir, "stale_dimension_keys", tables=tables)
    replay.build(tables)
    for t in tables:
        replay.merge(t)
    parts = [stale_keys(replay.table(t), replay.full[e], key, cols)
             .select(F.lit(t).alias("table_name"), "key", "mart_versions", "latest_versions")
             for t, e, key, cols in STALE_CHECKS]
    return _union(parts)
