"""The daily jobs: staged files to RAW, RAW to CORE by change streams,
CORE to the mart, and the dashboard.

RAW of an entity is the landed table in ``raw_dir`` (``raw_<entity>.parquet``)
together with the loads this warehouse appends under its own root.  The change
stream of each entity reads both locations, so nothing is copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warestar.operators.cleanse import inserts
from warestar.operators.dashboard import register_dashboard
from warestar.operators.merge import build_mart, mart_row_counts, refresh_mart
from warestar.sources.raw import raw_table_path, read_raw
from warestar.sources.ledger import enter_landed, load_new_versions, new_load
from warestar.sources.staged import malformed_lines
from warestar.sources.tables import (
    Warehouse,
    join_path,
    new_run_root,
    read_table,
    stream_glob,
    is_complete,
    table_exists,
)
from warestar.specs import ENTITIES, MART_TABLES
from warestar.streaming.change_stream import (
    drain,
    read_core,
    read_quarantine,
    start_cleanse,
)
from warestar.streaming.stage_watch import start_stage_watch, watch_status


def staged_lines_path(raw_dir: str) -> str:
    return join_path(raw_dir, "staged_lines.parquet")


def read_staged(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, staged_lines_path(raw_dir))


def raw_locations(raw_dir: str, warehouse: Warehouse, entity: str) -> list[str]:
    """Where the RAW rows of ``entity`` live: landed history and own loads."""
    return [raw_table_path(raw_dir, entity), warehouse.raw(entity)]


def read_raw_tables(spark: SparkSession, raw_dir: str, warehouse: Warehouse,
                    entities: list[str] | None = None) -> dict[str, DataFrame]:
    """RAW of each entity: the landed table plus this warehouse's loads, if any."""
    out = {}
    for name in (entities or list(ENTITIES)):
        paths = [p for p in raw_locations(raw_dir, warehouse, name) if table_exists(spark, p)]
        out[name] = read_raw(spark, paths, ENTITIES[name])
    return out


def load_stage(spark: SparkSession, raw_dir: str, warehouse: Warehouse,
               entities: list[str] | None = None,
               loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load every new, well-formed staged file version into RAW; returns the
    status of every version seen."""
    enter_landed(spark, raw_dir, warehouse, entities)
    return load_new_versions(spark, read_staged(spark, raw_dir), warehouse, new_load(),
                             loaded_at=loaded_at, entities=entities)


def cleanse_streams(spark: SparkSession, raw_dir: str, warehouse: Warehouse,
                    entities: list[str] | None = None) -> None:
    """Drain the change streams of the entities into CORE and quarantine."""
    names = entities or list(ENTITIES)
    drain(spark, {n: raw_locations(raw_dir, warehouse, n) for n in names}, warehouse, names)


def core_of(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: read_core(spark, warehouse, e) for name, e in ENTITIES.items()}


# ---------------------------------------------------------------------------
# Cleansing through change streams


def _cleanse_one(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    warehouse = Warehouse(new_run_root(spark, f"cleanse_{entity}"))
    query = start_cleanse(spark, [raw_table_path(raw_dir, entity)], ENTITIES[entity], warehouse)
    query.awaitTermination()
    return read_core(spark, warehouse, ENTITIES[entity])


def cleanse_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE region after its change stream consumed all of RAW region."""
    return _cleanse_one(spark, raw_dir, "region")


def cleanse_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE nation after its change stream consumed all of RAW nation."""
    return _cleanse_one(spark, raw_dir, "nation")


def cleanse_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE customer after its change stream consumed all of RAW customer."""
    return _cleanse_one(spark, raw_dir, "customer")


def cleanse_supplier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE supplier after its change stream consumed all of RAW supplier."""
    return _cleanse_one(spark, raw_dir, "supplier")


def cleanse_part(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE part after its change stream consumed all of RAW part."""
    return _cleanse_one(spark, raw_dir, "part")


def cleanse_partsupp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE partsupp after its change stream consumed all of RAW partsupp."""
    return _cleanse_one(spark, raw_dir, "partsupp")


def cleanse_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE orders after its change stream consumed all of RAW orders."""
    return _cleanse_one(spark, raw_dir, "orders")


def cleanse_lineitem(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CORE lineitem after its change stream consumed all of RAW lineitem."""
    return _cleanse_one(spark, raw_dir, "lineitem")


def stream_delivery_report(spark: SparkSession, raw_dir: str, warehouse: Warehouse) -> DataFrame:
    """Per entity: RAW INSERT rows, rows in CORE and rows in quarantine."""
    raws = read_raw_tables(spark, raw_dir, warehouse)
    parts = []
    for name, e in ENTITIES.items():
        for measure, df in (("raw_rows", inserts(raws[name])),
                            ("core_rows", read_core(spark, warehouse, e)),
                            ("quarantined", read_quarantine(spark, warehouse, e))):
            parts.append(df.select(F.lit(name).alias("entity"),
                                   F.lit(measure).alias("measure")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counts = [F.count(F.when(F.col("measure") == F.lit(m), F.lit(1))).alias(m)
              for m in ("raw_rows", "core_rows", "quarantined")]
    per_entity = tagged.groupBy("entity").agg(*counts)
    # Entities with no rows at all still get a row of zeros.
    names = spark.createDataFrame([(n,) for n in ENTITIES], "entity string")
    return (names.join(per_entity, "entity", "left")
            .select("entity", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m)
                                for m in ("raw_rows", "core_rows", "quarantined")]))


def cleanse_all_streams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drain all eight change streams in one run; what each delivered."""
    warehouse = Warehouse(new_run_root(spark, "cleanse_all_streams"))
    cleanse_streams(spark, raw_dir, warehouse)
    return stream_delivery_report(spark, raw_dir, warehouse)


def quarantined_lineitem_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The lineitem quarantine table after the stream consumed all of RAW:
    every rejected row with its first failing column and reason."""
    warehouse = Warehouse(new_run_root(spark, "quarantined_lineitem_rows"))
    query = start_cleanse(spark, [raw_table_path(raw_dir, "lineitem")], ENTITIES["lineitem"],
                          warehouse)
    query.awaitTermination()
    return read_quarantine(spark, warehouse, ENTITIES["lineitem"])


# ---------------------------------------------------------------------------
# Staged files


def validate_staged_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every malformed line of every staged file version, with the reason."""
    return malformed_lines(read_staged(spark, raw_dir))


def load_staged_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load each staged version not yet loaded; one row per version with its
    status and the rows it added."""
    warehouse = Warehouse(new_run_root(spark, "load_staged_files"))
    return load_stage(spark, raw_dir, warehouse)


def _ingest(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    warehouse = Warehouse(new_run_root(spark, f"ingest_{entity}"))
    daily_entity_job(spark, raw_dir, warehouse, entity)
    return read_core(spark, warehouse, ENTITIES[entity])


def daily_entity_job(spark: SparkSession, raw_dir: str, warehouse: Warehouse,
                     entity: str) -> DataFrame:
    """One entity's daily job: load its new staged files into RAW, then clean
    every unconsumed RAW row into CORE.  Returns the load status."""
    status = load_stage(spark, raw_dir, warehouse, [entity])
    cleanse_streams(spark, raw_dir, warehouse, [entity])
    return status


def ingest_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily region job; CORE region after one run."""
    return _ingest(spark, raw_dir, "region")


def ingest_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily nation job; CORE nation after one run."""
    return _ingest(spark, raw_dir, "nation")


def ingest_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily customer job; CORE customer after one run."""
    return _ingest(spark, raw_dir, "customer")


def ingest_supplier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily supplier job; CORE supplier after one run."""
    return _ingest(spark, raw_dir, "supplier")


def ingest_part(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily part job; CORE part after one run."""
    return _ingest(spark, raw_dir, "part")


def ingest_partsupp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily partsupp job; CORE partsupp after one run."""
    return _ingest(spark, raw_dir, "partsupp")


def ingest_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily orders job; CORE orders after one run."""
    return _ingest(spark, raw_dir, "orders")


def ingest_lineitem(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily lineitem job; CORE lineitem after one run."""
    return _ingest(spark, raw_dir, "lineitem")


# ---------------------------------------------------------------------------
# The whole cycle


def daily_cycle(spark: SparkSession, raw_dir: str, warehouse: Warehouse) -> DataFrame:
    """One daily cycle: load staged files, drain all eight cleanse streams, build
    the mart tables that are absent or were left incomplete and refresh the others,
    and register and return the dashboard view.  The mart is touched only after
    every stream has finished."""
    load_stage(spark, raw_dir, warehouse)
    cleanse_streams(spark, raw_dir, warehouse)
    core = core_of(spark, warehouse)
    missing = tuple(t for t in MART_TABLES if not is_complete(spark, warehouse.mart(t)))
    if missing:
        build_mart(spark, core, warehouse, missing, replace=True)
    refresh_mart(spark, core, warehouse, tuple(t for t in MART_TABLES if t not in missing))
    return register_dashboard(read_table(spark, warehouse.mart("fact")),
                              read_table(spark, warehouse.mart("dim_nation")))


def run_daily_cycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A first daily cycle on an empty warehouse; the dashboard it serves."""
    warehouse = Warehouse(new_run_root(spark, "run_daily_cycle"))
    return daily_cycle(spark, raw_dir, warehouse)


def rerun_daily_cycle_empty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two daily cycles with nothing new in between; mart sizes after each."""
    warehouse = Warehouse(new_run_root(spark, "rerun_daily_cycle_empty"))
    daily_cycle(spark, raw_dir, warehouse)
    first = mart_row_counts(spark, warehouse)
    daily_cycle(spark, raw_dir, warehouse)
    second = mart_row_counts(spark, warehouse)
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_first", T.LongType(), False),
        T.StructField("rows_second", T.LongType(), False),
    ])
    return spark.createDataFrame(
        [(t, int(first[t]), int(second[t])) for t in MART_TABLES], schema)


def watch_stage_and_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Watch the stage as a stream and load each new file version into RAW;
    one row per version seen with its status and rows loaded."""
    warehouse = Warehouse(new_run_root(spark, "watch_stage_and_load"))
    enter_landed(spark, raw_dir, warehouse)
    start_stage_watch(spark, stream_glob(staged_lines_path(raw_dir)), warehouse).awaitTermination()
    return watch_status(spark, warehouse)
