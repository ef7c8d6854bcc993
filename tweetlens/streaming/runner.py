"""Running streams to durable folders and reading their final result.

Two sink patterns, both exactly-once across restarts:

* ``append_to_parquet`` / ``append_to_csv``: the file sink, whose commit log makes
  replayed batches invisible.
* ``update_changelog``: for aggregates. Each micro-batch writes the groups it
  changed into a fresh attempt folder and commits it by renaming it to
  ``<output>/batch_id=<n>``; a replayed batch finds its folder committed and drops
  its own attempt, so every batch counts once and nothing earlier is deleted.
  ``latest_rows`` keeps, per group, the row of the highest batch, folding long
  changelogs into snapshots as it goes. The stream's state
  (one row per group) lives in the checkpoint, so late rows update their group
  without a watermark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlens.session import child_names, commit_folder
from tweetlens.sources.csv import HEADERLESS_OPTIONS


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, trigger: str, run_seconds: float | None) -> StreamingQuery:
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def await_end(query: StreamingQuery, run_seconds: float | None = None) -> None:
    """Wait until the input is exhausted (available-now) or ``run_seconds`` pass, then stop."""
    if run_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(run_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def append_to_parquet(stream: DataFrame, output: str, checkpoint: str,
                      trigger: str = "availableNow", run_seconds: float | None = None) -> None:
    """Append every row of ``stream`` to Parquet files in ``output``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint).option("path", output)
    await_end(_start(writer, trigger, run_seconds), None if trigger == "availableNow" else run_seconds)


def append_to_csv(stream: DataFrame, output: str, checkpoint: str,
                  trigger: str = "availableNow", run_seconds: float | None = None) -> None:
    """Append every row of ``stream`` as headerless CSV in ``output``, text not trimmed."""
    writer = stream.writeStream.format("csv").outputMode("append").options(
        **HEADERLESS_OPTIONS).option("checkpointLocation", checkpoint).option("path", output)
    await_end(_start(writer, trigger, run_seconds), None if trigger == "availableNow" else run_seconds)


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on local disk and not in the JVM's
    heap, unless the session names a state store itself. A restarted stream keeps the store
    that its checkpoint was begun with."""
    if STATE_STORE in spark.conf.getAll:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def update_changelog(aggregated: DataFrame, output: str, checkpoint: str,
                     trigger: str = "availableNow", run_seconds: float | None = None) -> None:
    """Run a streaming aggregate in update mode, logging changed groups per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{output}/_attempts/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(attempt)
        commit_folder(batch.sparkSession, attempt, f"{output}/batch_id={batch_id}")

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint)
    with state_off_heap(aggregated.sparkSession):
        query = _start(writer, trigger, run_seconds)
    await_end(query, None if trigger == "availableNow" else run_seconds)


# A changelog is folded into a snapshot once this many batches follow the last one.
FOLD_AFTER_BATCHES = 50


def _numbered(names: list[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in names
                  if n.startswith(prefix) and n[len(prefix):].isdigit())


def latest_rows(spark: SparkSession, output: str, keys: list[str], schema=None,
                fold_after: int = FOLD_AFTER_BATCHES) -> DataFrame:
    """The final aggregate: for each group, its row from the latest batch that changed it.

    Reads the newest snapshot (if any) plus the batches after it. When more than
    ``fold_after`` batches follow the snapshot, a new snapshot is written first and
    committed by rename, so reads stay bounded by the number of groups, not by the
    life of the stream; older folders are left in place. ``schema`` (of the
    aggregate) gives an empty result when nothing was written.
    """
    batches = _numbered(child_names(spark, output), "batch_id=")
    snapshots = _numbered(child_names(spark, f"{output}/_snapshots"), "upto=")
    upto = snapshots[-1] if snapshots else -1
    newer = [b for b in batches if b > upto]
    if upto < 0 and not newer:
        return spark.createDataFrame([], schema)
    if len(newer) > fold_after:
        rows = _merge(spark, output, keys, upto, bool(newer))
        attempt = f"{output}/_snapshots/_writing-{uuid.uuid4().hex}"
        rows.write.parquet(attempt)
        commit_folder(spark, attempt, f"{output}/_snapshots/upto={newer[-1]}")
        upto, newer = newer[-1], []
    return _merge(spark, output, keys, upto, bool(newer))


def _merge(spark: SparkSession, output: str, keys: list[str], upto: int, has_newer: bool) -> DataFrame:
    parts = []
    if upto >= 0:
        parts.append(spark.read.parquet(f"{output}/_snapshots/upto={upto}")
                     .withColumn("batch_id", F.lit(upto)))
    if has_newer:
        parts.append(spark.read.parquet(output).where(F.col("batch_id") > upto))
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop(
        "__rn", "batch_id")
