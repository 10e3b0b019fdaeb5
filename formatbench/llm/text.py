"""Column expressions over raw text that the operators share.

Words are runs of anything but the six ASCII white-space characters. Only the
letters A to Z are folded to lower case, so folding never depends on a locale
and never changes the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fold_case(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    split = F.split(trimmed, r"[\x20\x09-\x0D]+")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(split)


def without_spaces(text: Column) -> Column:
    return reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), SPACES, text)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in ``characters``, the inside of a regular expression's ``[...]``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcasting if it has at most ``rows`` rows; else Spark joins it by shuffling."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
