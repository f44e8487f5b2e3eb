"""Streaming readers over table files with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightledger.sources import schemas
from flightledger.sources.sinks import is_folder
from flightledger.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``root``.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is streamed from its parent folder with a file-name filter, since
    the file source watches folders.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
