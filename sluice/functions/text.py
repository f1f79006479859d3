"""Word tokens of a line: single U+0020 spaces separate, nothing else does.

Trailing spaces are removed first, so an all-space line has no token while an
empty line has one empty token, and two spaces in a row leave an empty token
between them. Case, punctuation, tabs and Unicode form stay inside tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(value: Column) -> Column:
    """Array of the line's tokens, empty ones included."""
    stripped = F.rtrim(value)
    return (F.when((stripped == "") & (value != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
