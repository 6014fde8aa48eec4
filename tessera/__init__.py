"""tessera: batch and streaming data jobs for a learning platform, built on PySpark.

The package turns raw platform inputs -- text files, a clickstream, a database change
feed read from a message topic, delimited city files and a wide-column score table --
into tables, using only DataFrame, SQL and Structured Streaming operators so that every
job runs unchanged from a laptop to a large cluster.

Layout:
    functions/  column expressions (tokenizing, UTF-8 text, JSON envelopes, folds)
    sources/    readers: parquet tables, text files, record streams
    sinks/      idempotent writers: per-batch logs, latest-wins views
    operators/  DataFrame -> DataFrame transformations, one module per domain
    streaming/  Structured Streaming jobs with checkpoints and restart safety
    plans/      runnable jobs: read named tables from a folder, return results
"""

__version__ = "0.1.0"
