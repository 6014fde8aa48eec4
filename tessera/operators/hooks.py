"""Hooks for user code: pandas maps and per-task writers for tables and streams.

Prefer column functions (``Column -> Column``): they stay in the JVM and inside
whole-stage code generation. Opaque Python goes through Arrow-batched pandas UDFs,
never row-at-a-time UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage

from tessera.session import ship_python_code


def map_pandas(df: DataFrame, source: str, fn: Callable[[pd.Series], pd.Series], target: str,
               return_type: str = "string") -> DataFrame:
    """Add ``target`` computed by opaque pandas code, one Arrow batch at a time."""
    ship_python_code()
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(target, udf(F.col(source)))


def write_partitions(df: DataFrame, open_writer: Callable[[int], object]) -> None:
    """Write every partition through one writer per task, for stores without a connector.

    ``open_writer(partition_id)`` returns an object with ``write(row)`` and ``close()``;
    it is opened once per task (one connection per task), fed the task's rows and
    closed even when a row fails. Writes must be idempotent, since a failed task is
    retried from the start.
    """
    def run(rows):
        writer = open_writer(TaskContext.get().partitionId())
        try:
            for row in rows:
                writer.write(row)
        finally:
            writer.close()

    df.foreachPartition(run)


class Store(Protocol):
    """What ``writer_format`` needs of a store without a connector of its own."""

    def open(self, task: int) -> Any:
        """A task's writer: ``write(row)`` takes a row, ``close()`` returns a receipt for what was written."""

    def commit(self, receipts: list, batch: int) -> None:
        """Make a micro-batch's writes count. A batch can come again after a restart, so this must be repeatable."""

    def abort(self, receipts: list, batch: int) -> None:
        """Discard what the finished tasks of a failed micro-batch wrote."""


@dataclass
class Receipt(WriterCommitMessage):
    """What a task's writer returned when it was closed."""

    of: Any


class StoreWriter(DataSourceStreamWriter):
    """Opens one writer per task and hands their receipts to the store."""

    def __init__(self, store: Store):
        self.store = store

    def write(self, iterator: Iterator[Row]) -> Receipt:
        writer = self.store.open(TaskContext.get().partitionId())
        try:
            for row in iterator:
                writer.write(row)
        finally:
            receipt = writer.close()
        return Receipt(receipt)

    def commit(self, messages: list, batchId: int) -> None:
        self.store.commit([m.of for m in messages if m], batchId)

    def abort(self, messages: list, batchId: int) -> None:
        self.store.abort([m.of for m in messages if m], batchId)


def writer_format(name: str, store: Store) -> type[DataSource]:
    """An output format for streams that writes to ``store``; register it with ``spark.dataSource.register``."""
    ship_python_code()

    class StoreFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def streamWriter(self, schema, overwrite: bool) -> StoreWriter:
            return StoreWriter(store)

    return StoreFormat
