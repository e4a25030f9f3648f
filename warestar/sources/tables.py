"""Parquet tables under one warehouse root.

A table is a directory of Parquet files read with its declared schema and a
recursive file lookup, so a table can hold files written by one build, by later
appends, and by per-batch subdirectories of a stream (one subdirectory per
micro-batch, overwritten when a batch is replayed, which keeps stream writes
exactly-once).

Layout under the root::

    raw/<entity>/<load>   rows loaded from staged files, with the file versions they came from
    core/<entity>         cleansed rows written by the change streams
    quarantine/<entity>   rows that cleansing rejected, with the reason
    mart/<table>          the star schema
    checkpoints/<name>    streaming checkpoints
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def join_path(base: str, *parts: str) -> str:
    """Join path segments with ``/``, keeping URI schemes such as ``hdfs://``."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable job state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  On a cluster this must name a shared file system, and a session
    without one is an error; a local session, as in tests, gets a temporary
    folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="warestar-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh warehouse root for one run of a job, under the shared folder."""
    return join_path(shared_dir(spark), "warestar", f"{name}-{uuid.uuid4().hex[:12]}")


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source accepts a glob for a single Parquet file as well as
    for a directory, while a plain file path is rejected.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a table directory or Parquet file."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_tables(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of several table locations with one schema, as one DataFrame."""
    return (spark.read.option("recursiveFileLookup", "true").schema(schema)
            .parquet(*paths))


def create_table(spark: SparkSession, path: str, schema: T.StructType,
                 replace: bool = True) -> None:
    """Create an empty table with a declared schema.

    Replaces an existing table unless ``replace`` is false, then an existing
    table is an error.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def write_table(df: DataFrame, path: str, replace: bool = True) -> None:
    """Materialise a query as a table; errors on an existing table
    unless ``replace``."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append a query result to a table without deduplication."""
    df.write.mode("append").parquet(path)


def write_batch(df: DataFrame, path: str, batch_name: str) -> None:
    """Write one micro-batch into its own subdirectory of a table.

    A replayed batch overwrites its earlier attempt, so each batch lands once.
    """
    df.write.mode("overwrite").parquet(join_path(path, batch_name))


def truncate_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Remove all rows and keep the schema."""
    create_table(spark, path, schema, replace=True)


def row_count(spark: SparkSession, path: str, schema: T.StructType | None = None) -> int:
    """Number of rows of a table; Parquet answers it from file footers."""
    return read_table(spark, path, schema).count()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been created at ``path``.

    A declared schema spares the check from reading Parquet footers; only the
    path is resolved.
    """
    try:
        spark.read.schema("_probe int").parquet(path)
    except AnalysisException:
        return False
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of a table or batch at ``path`` has finished.

    Spark leaves a marker once all files are in place; a folder that an
    interrupted write left behind has none.
    """
    return path_exists(spark, join_path(path, "_SUCCESS"))


def _located(spark: SparkSession, path: str):
    """The file system that holds a path, and the path in its terms."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders in ``path``, in order; none if it is missing."""
    files, located = _located(spark, path)
    if not files.exists(located):
        return []
    names = [s.getPath().getName() for s in files.listStatus(located) if s.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> bool:
    """Make a folder appear whole or not at all; returns whether this call did it.

    ``write`` fills a hidden folder beside ``path``, which readers and streams skip,
    and one rename makes it visible.  What an interrupted attempt left is
    overwritten by the next one.  A folder that exists is left alone.
    """
    if path_exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    hidden = join_path(parent, f"_{name}")
    write(hidden)
    files, source = _located(spark, hidden)
    if not files.rename(source, _located(spark, path)[1]):
        raise OSError(f"could not publish {path}")
    return True


def publish_version(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Publish the next version of what ``path`` holds and return its folder.

    A version may hold many tables: readers of ``newest_version`` switch to all of
    them at once, and earlier versions stay as they are.
    """
    latest = subfolders(spark, path)
    folder = join_path(path, f"v{int(latest[-1][1:]) + 1 if latest else 1:06d}")
    if not publish(spark, folder, write):
        raise FileExistsError(f"{folder} was published by another job")
    return folder


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest published version, if there is one."""
    latest = subfolders(spark, path)
    return join_path(path, latest[-1]) if latest else None


class Warehouse:
    """Paths of one warehouse root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def raw(self, entity: str) -> str:
        return join_path(self.root, "raw", entity)

    def core(self, entity: str) -> str:
        return join_path(self.root, "core", entity)

    def quarantine(self, entity: str) -> str:
        return join_path(self.root, "quarantine", entity)

    def mart(self, table: str) -> str:
        return join_path(self.root, "mart", table)

    def checkpoint(self, name: str) -> str:
        return join_path(self.root, "checkpoints", name)

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)
