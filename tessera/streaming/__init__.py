"""Structured Streaming jobs.

Every job writes through ``foreachBatch`` into append-only logs (see
``tessera.sinks.tables``), keeps its progress in a checkpoint folder and can be stopped
and restarted at any micro-batch: a replayed batch writes a second identical attempt,
and readers keep one attempt per batch. The default trigger fires every 500 ms, which
is also how often progress is checkpointed; ``available_now=True`` processes what is
there and stops, for back-fills and tests.

Event-time windows close when the watermark passes their end. A replay of a finite
dump never moves the watermark past its last windows, so window jobs accept a
*control topic*: records on it only advance event time (like the final watermark of a
bounded source) and are never counted or emitted.
"""
