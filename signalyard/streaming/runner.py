"""Running streams with retry-safe outputs.

Each stateful stream writes its changed rows per micro-batch into a changelog
folder, one sub-folder per batch id, overwritten when a batch is replayed after a
failure, so retries never duplicate rows. Readers take the latest row per key
across batches; emitted values are running states and are never summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.common import latest_by_key


# A micro-batch writes many small checkpoint files. On a local disk Spark's default starts a
# process for each rename, and keeps checksums beside those that the file system has anyway.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class ChangelogSink:
    """foreachBatch target writing each micro-batch to ``path/batch_id=<n>``.

    With ``keys``, the changelog stays as small as the state it describes: after every
    ``compact_every`` batches the latest row per key is written once more, and the batches
    that it covers are removed at the next such occasion. :func:`latest_state` passes over
    covered batches, so that none is removed while it is being read. Only folders that this
    sink wrote itself are removed.
    """

    def __init__(self, path: str, keys: Sequence[str] | None = None, compact_every: int = 100):
        self.path = path.rstrip("/")
        self.keys, self.compact_every = keys, compact_every
        self.written: list[str] = []
        self.covered: list[str] = []

    def create(self, spark: SparkSession, schema) -> None:
        """An empty changelog, so that it can be read before the first batch."""
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/batch_id=-1")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.keys is not None and len(self.written) >= self.compact_every:
            self._compact(batch.sparkSession, batch_id - 1)
        folder = f"{self.path}/batch_id={batch_id}"
        # Only compacted batches need their success marked.
        batch.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
        self.written.append(folder)

    def _compact(self, spark: SparkSession, last: int) -> None:
        """Batches up to ``last`` are committed, so none of them is written again."""
        changes = current_changes(spark, self.path).where(F.col("batch_id") <= last)
        values = [c for c in changes.columns if c not in (*self.keys, "batch_id")]
        # The leading zero keeps the number and tells the folder from the batch's own.
        folder = f"{self.path}/batch_id=0{last}"
        latest_by_key(changes, self.keys, ["batch_id"], values).write.mode("overwrite").parquet(folder)
        for old in self.covered:
            remove_folder(spark, old)
        self.covered, self.written = self.written, [folder]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder, on whichever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session ``settings`` for the queries started inside; each keeps those of its start."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """How to write the files of ``checkpoint``; what the session sets itself stays."""
    files = spark._jvm.org.apache.hadoop.fs.Path(checkpoint).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        return {}
    return {key: value for key, value in LOCAL_CHECKPOINT_CONF.items() if spark.conf.get(key, None) is None}


def start(stream: DataFrame, *, checkpoint: str, sink: Callable[[DataFrame, int], None],
          output_mode: str = "update", trigger: dict | None = None,
          name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` into a foreachBatch ``sink`` with its own checkpoint.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, for
    example ``{"processingTime": "5 seconds"}`` for a long-running job or
    ``{"availableNow": True}`` to process what is there and stop.

    ``state_partitions`` is the number of shuffle and state-store partitions of
    the query's stateful operators (default: the context's parallelism). It is
    fixed by the checkpoint on the first run, so size it for the stream's volume.
    """
    spark = stream.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    settings = checkpoint_settings(spark, checkpoint) | {"spark.sql.shuffle.partitions": str(partitions)}
    with session_settings(spark, settings):
        return writer.start()


def run_available(stream: DataFrame, *, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "update", name: str | None = None,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, respecting the source's batch caps, and
    stop. Returns the finished query (its progress stays readable)."""
    query = start(stream, checkpoint=checkpoint, sink=sink, output_mode=output_mode,
                  trigger={"availableNow": True}, name=name, state_partitions=state_partitions)
    query.awaitTermination()
    return query


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All emitted rows with the batch id that emitted them."""
    return spark.read.parquet(path)


def current_changes(spark: SparkSession, path: str) -> DataFrame:
    """The emitted rows that the state needs: the last compacted ones and those of later
    batches. Batches that were compacted may be removed at any time, so they are not read."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.listStatus(root) if status.getPath().getName().startswith("batch_id=")]
    batches = {folder: folder.getName().removeprefix("batch_id=") for folder in found}
    # A compacted batch has a leading zero, and is whole once its success is marked.
    compacted = [int(number) for folder, number in batches.items() if len(number) > 1 and number.startswith("0")
                 and files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
    if not compacted:
        return read_changes(spark, path)
    last = max(compacted)
    needed = [folder.toString() for folder, number in batches.items() if number == f"0{last}" or int(number) > last]
    return spark.read.option("basePath", path).parquet(*needed)


def latest_state(spark: SparkSession, path: str, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """The newest emitted row per key: the state after the last batch."""
    return latest_by_key(current_changes(spark, path), keys, ["batch_id"], values)


class ProgressLog:
    """Per-micro-batch progress of streaming queries: batch id, input rows, input
    and processed rows per second. Filled from each query's own progress reports,
    so nothing depends on the timing of asynchronous listener events."""

    def __init__(self):
        self._rows: dict[tuple, dict] = {}

    @staticmethod
    def _field(progress, name):
        return progress[name] if isinstance(progress, dict) else getattr(progress, name)

    def record(self, progresses) -> None:
        for p in progresses or []:
            key = (str(self._field(p, "runId")), self._field(p, "batchId"))
            self._rows[key] = {
                "query": self._field(p, "name"), "run_id": key[0], "batch_id": key[1],
                "input_rows": self._field(p, "numInputRows"),
                "input_rows_per_second": float(self._field(p, "inputRowsPerSecond") or 0.0),
                "processed_rows_per_second":
                    float(self._field(p, "processedRowsPerSecond") or 0.0),
            }

    @property
    def batches(self) -> list[dict]:
        return [self._rows[k] for k in sorted(self._rows, key=lambda k: (k[0], k[1]))]

    def numbered(self) -> ProgressLog:
        """The same reports with the micro-batches of all queries numbered from 0."""
        out = ProgressLog()
        rows = sorted(self.batches, key=lambda row: (row["batch_id"], row["run_id"]))
        out._rows = {("", i): row | {"batch_id": i} for i, row in enumerate(rows)}
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = ("query string, run_id string, batch_id long, input_rows long, "
                  "input_rows_per_second double, processed_rows_per_second double")
        rows = self.batches
        return spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)


def await_all(queries: Sequence[StreamingQuery], log: ProgressLog | None = None, *,
              poll_seconds: float = 5.0) -> None:
    """Wait until all ``queries``, which run side by side, have ended, and record every
    micro-batch's progress in ``log``. A query keeps its last 100 reports, so polling now
    and then catches them all. If one query fails, the others are stopped."""
    try:
        while active := [query for query in queries if query.isActive]:
            active[0].awaitTermination(poll_seconds)
            for query in queries:
                if query.exception():
                    query.awaitTermination()
                if log:
                    log.record(query.recentProgress)
        for query in queries:
            query.awaitTermination()
            if log:
                log.record(query.recentProgress)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
