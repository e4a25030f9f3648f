"""Watch a folder of delimited text files and load each new file into RAW."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from warestar.sources.ledger import load_new_versions
from warestar.sources.stage_folder import file_lines, numbered_lines
from warestar.sources.tables import Warehouse
from warestar.streaming.change_stream import MAX_FILE_AGE, MAX_FILES_PER_TRIGGER


def start_folder_watch(spark: SparkSession, folder: str, warehouse: Warehouse, available_now: bool = True,
                       files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Start a stream that loads every file dropped into ``folder`` once.

    A file comes whole in one batch, and each batch is a load of its own name under
    the shared ledger, so a replayed batch loads nothing twice.  The stream knows files
    by name: a file written over a known one is left to ``plans.stage.load_folder``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"text-{batch_id:012d}"
        load_new_versions(spark, numbered_lines(spark, batch, warehouse.path("loads", load, "read")), warehouse, load, origin="folder")

    texts = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", files_per_trigger).text(folder))
    writer = (file_lines(spark, texts, folder).writeStream.foreachBatch(write)
              .option("checkpointLocation", warehouse.checkpoint("folder_watch")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
