"""Ordered window folds.

A fold combines a window's messages in order with a binary reducer. The standard
reducer joins a running text and the next message behind a fixed prefix, so for
messages m1..mn the result is the prefix repeated n-1 times followed by m1..mn.

``prefixed_concat`` computes that closed form with a native ordered string aggregate;
``fold_sorted`` applies any (Column, Column) -> Column reducer to a sorted array with the
higher-order ``aggregate`` function, for user-supplied reducers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the standard reducer puts in front of every combination of two messages.
FOLD_PREFIX = "Reduce =====> "


def prefixed_concat(message: str, order_by: list[str], prefix: str = FOLD_PREFIX) -> tuple[Column, Column]:
    """(n, folded) aggregate columns for the prefixed concatenation fold."""
    order_sql = ", ".join(f"`{c}`" for c in order_by)
    joined = F.expr(f"listagg(`{message}`, '') WITHIN GROUP (ORDER BY {order_sql})")
    n = F.count(F.lit(1))
    return n.alias("n"), F.concat(F.repeat(F.lit(prefix), (n - 1).cast("int")), joined).alias("folded")


def prefixed_reducer(prefix: str = FOLD_PREFIX) -> Callable[[Column, Column], Column]:
    """The standard reducer ``(a, b) -> prefix + a + b`` as a column function."""
    return lambda acc, nxt: F.concat(F.lit(prefix), acc, nxt)


def fold_sorted(items: Column, reducer: Callable[[Column, Column], Column]) -> Column:
    """Left fold of a non-empty array with ``reducer``; the first element seeds it."""
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))),
                       F.element_at(items, 1), reducer)
