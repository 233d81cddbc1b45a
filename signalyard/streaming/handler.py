"""Callback and transform hooks: hand each micro-batch to user code, or run user
logic between a typed input stream and an output topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from signalyard.sources.topics import keyed_json
from signalyard.streaming.runner import start


def start_handler(messages: DataFrame, callback: Callable[[DataFrame, int], None], *,
                  checkpoint: str, trigger: dict | None = None, name: str | None = None):
    """Pass every micro-batch with its batch number to ``callback``.

    A batch that is replayed after a failure or restart keeps its number, so a
    callback that overwrites its output per batch number sees each message once.
    """
    return start(messages, checkpoint=checkpoint, sink=callback, output_mode="append",
                 trigger=trigger, name=name)


class BatchAppender:
    """Callback that stores each batch under its batch number (overwriting a
    replayed batch), tagged with that number."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def transform_to_topic(records: DataFrame, logic: Callable[[DataFrame], DataFrame],
                       key: Column, fields: list[str]) -> DataFrame:
    """Apply ``logic`` to typed records and shape the result as keyed JSON
    messages. Works on a stream; ``logic`` should use column expressions and
    reach for ``mapInPandas`` only for what columns cannot express."""
    out = records.transform(logic)
    return keyed_json(out, key, fields).select("key", "value")

