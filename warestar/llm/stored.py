"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warestar.sources.tables import join_path, new_run_root


class Workspace:
    """A fresh folder for the intermediate tables of one operator's run.

    A written table cuts the lineage: work after it survives lost executors
    without repeating what came before.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self._made = spark, new_run_root(spark, name), []

    def store(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        path = join_path(self.root, f"{len(self._made):03d}")
        df.write.parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, df: DataFrame) -> DataFrame:
        """Store a result and remove the tables that led to it."""
        earlier = list(self._made)
        result = self.store(df)
        hadoop = self.spark.sparkContext._jsc.hadoopConfiguration()
        for made in earlier:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(hadoop).delete(path, True)
        return result
