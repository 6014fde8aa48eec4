"""Text column expressions: UTF-8 decoding, whitespace tokens, delimited fields.

Tokenizing follows the classic JVM rule ``line.split("\\s")``: the separators are the six
ASCII characters space, tab, line feed, vertical tab, form feed and carriage return; a
trailing run of separators is dropped; every other single separator splits, so leading
or doubled separators yield empty-string tokens; an empty line is one empty token and a
blank-only line has none. Other blanks (U+00A0, U+3000, ...) are word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters of the JVM regex class \s, as a Java regex class.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def tokens(line: Column | str, drop_empty: bool = False) -> Column:
    """Array of the line's tokens under the JVM ``split("\\s")`` rule (see module doc)."""
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(c, SEPARATOR_CLASS + "+\\z", "")
    arr = (F.when(c == "", F.array(F.lit("")))
           .when(trimmed == "", F.array().cast("array<string>"))
           .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1)))
    if drop_empty:
        arr = F.filter(arr, lambda t: t != "")
    return arr


def delimited_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields of a delimited line: split at every separator, trailing empty fields dropped.

    Quotes mean nothing. An empty line gives the single field ''.
    """
    c = F.col(line) if isinstance(line, str) else line
    quoted = "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep
    trimmed = F.regexp_replace(c, quoted + "+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted, -1)))


def field(arr: Column, i: int) -> Column:
    """Zero-based element of an array, NULL when out of range (no ANSI error)."""
    return F.get(arr, i)
