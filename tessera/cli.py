"""Run one job from the command line, e.g. with spark-submit.

    spark-submit --py-files tessera.zip tessera/cli.py word_count_nonempty /data/tables /data/out/words
    python -m tessera top_words /data/tables --show 20

The job reads its tables from the folder, and its result is written as parquet to the
output path (which must not exist yet). ``--show N`` prints N rows instead of writing.
"""

from __future__ import annotations

import argparse

from tessera.plans import cells, changes, cities, records, streams, visits, windows, words
from tessera.session import build_session

MODULES = (words, cities, cells, changes, records, visits, windows, streams)


def jobs() -> dict:
    """Every ``job(spark, folder)`` in the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[:fn.__code__.co_argcount])
                if params == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tessera job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="parquet path for the result")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    spark = build_session(f"tessera-{args.job}")
    result = jobs()[args.job](spark, args.folder)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
