"""Processing-time windows: records grouped by when the job sees them.

Each record gets the micro-batch's processing time and falls into the sliding windows
covering it. Windows are the grouping keys of a ``transformWithStateInPandas``
operator: a window's messages accumulate in list state, joined to one text per micro-batch,
and a processing-time timer at the window's end emits the fold and clears the state. Timers
fire on the clock, so an idle stream still closes its windows. Different windows are different
keys and run in parallel; one window holds what arrived during its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tessera.functions.fold import FOLD_PREFIX
from tessera.functions.text import utf8_text
from tessera.session import ship_python_code
from tessera.streaming.runner import append

PART_SCHEMA = "seen_ms bigint, n bigint, text string"
OUTPUT_SCHEMA = "window_start timestamp, window_end timestamp, n bigint, folded string"


class WindowFolder(StatefulProcessor):
    """Collects a window's messages and emits their prefixed fold when its timer fires."""

    def __init__(self, length_ms: int, prefix: str = FOLD_PREFIX):
        self.length_ms = length_ms
        self.prefix = prefix

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.parts = handle.getListState("parts", PART_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        start_ms = int(key[0])
        # A micro-batch sees all its messages at one time, so they stand together in the fold.
        messages = pd.concat(rows).sort_values(["partition", "offset", "m"])
        self.parts.appendValue((int(messages["seen_ms"].iloc[0]), len(messages), "".join(messages["m"])))
        self.handle.registerTimer(start_ms + self.length_ms)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start_ms = int(key[0])
        parts = sorted(self.parts.get())
        self.parts.clear()
        if parts:
            n = sum(count for _, count, _ in parts)
            folded = self.prefix * (n - 1) + "".join(text for _, _, text in parts)
            yield pd.DataFrame({"window_start": [pd.Timestamp(start_ms, unit="ms")],
                                "window_end": [pd.Timestamp(start_ms + self.length_ms, unit="ms")],
                                "n": [n], "folded": [folded]})

    def close(self) -> None:
        pass


def fold_by_clock(records_stream: DataFrame, out: str, checkpoint: str, topic: str | None = None,
                  length_s: int = 10, slide_s: int = 5, **run) -> StreamingQuery:
    """Fold messages in processing-time windows of ``length_s`` every ``slide_s`` seconds."""
    ship_python_code()
    r = records_stream if topic is None else records_stream.where(F.col("topic") == topic)
    seen = F.current_timestamp()
    msgs = r.select(F.unix_millis(seen).alias("seen_ms"), "partition", "offset",
                    F.coalesce(utf8_text("value"), F.lit("")).alias("m"),
                    F.window(seen, f"{length_s} seconds", f"{slide_s} seconds").alias("w"))
    keyed = msgs.select(F.unix_millis("w.start").alias("start_ms"), "seen_ms", "partition", "offset", "m")
    folded = keyed.groupBy("start_ms").transformWithStateInPandas(
        WindowFolder(length_s * 1000), OUTPUT_SCHEMA, "Append", "ProcessingTime")
    return append(folded, out, checkpoint, **run)


def clock_fold_output(spark: SparkSession, out: str) -> DataFrame:
    """Every window emitted so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out)
