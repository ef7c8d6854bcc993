"""Streaming sources. Both are file sources, so a stream can be stopped and
restarted from its checkpoint and replays exactly the files it has not finished.

Each micro-batch takes files up to a limit, a number of files if given or else
``BATCH_BYTES``, so that a failure repeats one batch and not the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 1 << 30


def _limited(reader: DataStreamReader, max_files: int | None, max_bytes: int) -> DataStreamReader:
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes)


def read_text_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Lines of the text files in ``folder`` as an unbounded table ``value string``."""
    reader = spark.readStream.format("text")
    return _limited(reader, max_files_per_trigger, max_bytes_per_trigger).load(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder) as a stream.

    The schema is taken from the table as it is now. A file source needs a folder
    or a pattern, so the table's own name is given as a one-name pattern.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).format("parquet")
    return _limited(reader, max_files_per_trigger, max_bytes_per_trigger).load(path)
