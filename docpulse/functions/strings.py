"""Text cleaning that matches the app's rules for ids and types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of ids, types and file texts: every
# Unicode White_Space character plus the four ASCII separators U+001C..U+001F
# (the same set Python's str.strip removes, so ids trimmed by Python clients
# and by these plans agree).
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_space(col: Column) -> Column:
    """Remove white space from both ends of a string column."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_text(col: Column) -> Column:
    """Strip white space at both ends; an empty result becomes null."""
    stripped = strip_space(col)
    return F.when(stripped != "", stripped)
