"""Tables stored in buckets, so that merges need not shuffle them.

Rows lie in a fixed number of buckets by the hash of their merge key.  A merge then
moves only its source to where the equal keys are: daily work grows with the day's
rows and the read of the key columns, not with a shuffle of all history.

The files are plain Parquet, so ``read_table`` reads them too.  Key columns and the
number of buckets stand beside the data, as a reader that took another number would
miss matches.  Choose a key that spreads the rows: one bucket is one task's work.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warestar.operators.joins import unmatched
from warestar.sources.tables import join_path, publish, write_table

#: Hidden from readers of the table.
LAYOUT = "_layout"


def _registered(spark: SparkSession, path: str, schema: StructType, keys: list[str], buckets: int) -> str:
    """The catalog name under which Spark knows the buckets at ``path``."""
    name = "buckets_" + hashlib.sha256(path.encode()).hexdigest()[:24]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({', '.join(f'`{k}`' for k in keys)}) INTO {buckets} BUCKETS LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return name


def create_buckets(df: DataFrame, path: str, keys: list[str] | tuple[str, ...], buckets: int) -> None:
    """Write a new table in ``buckets`` buckets by ``keys``; it appears whole or not
    at all, and an existing table is an error.

    Rows are gathered by key before the write, so a bucket is one file and not one
    per task; where a key has very many rows, several tasks share them.
    """
    spark, keys = df.sparkSession, list(keys)

    def write(hidden: str) -> None:
        name = _registered(spark, hidden, df.schema, keys, buckets)
        try:
            df.hint("rebalance", buckets, *map(F.col, keys)).write.insertInto(name, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {name}")  # the files stay
        layout = spark.createDataFrame([(df.schema.json(), keys, buckets)], "columns string, keys array<string>, buckets int")
        write_table(layout, join_path(hidden, LAYOUT))

    if not publish(spark, path, write):
        raise FileExistsError(path)


def open_buckets(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Catalog name and key columns of the table at ``path``."""
    layout = spark.read.parquet(join_path(path, LAYOUT)).first()
    schema = StructType.fromJson(json.loads(layout["columns"]))
    return _registered(spark, path, schema, layout["keys"], layout["buckets"]), layout["keys"]


def new_rows(source: DataFrame, path: str) -> DataFrame:
    """Rows of ``source`` whose key the table lacks; a NULL in the key never matches."""
    name, keys = open_buckets(source.sparkSession, path)
    return unmatched(source, source.sparkSession.table(name), keys)


def merge_into_buckets(source: DataFrame, path: str) -> None:
    """Append to the table the rows of ``source`` whose key it lacked before: the
    insert-only merge of the mart, without a shuffle of the table."""
    rows = new_rows(source, path)
    name, _ = open_buckets(source.sparkSession, path)
    rows.select(*source.sparkSession.table(name).columns).write.insertInto(name)
