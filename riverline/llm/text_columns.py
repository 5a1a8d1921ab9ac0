"""Column expressions over the words of a text, for operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once for each row even where
    ``body`` uses it inside the function of a transform or filter."""
    return F.element_at(F.transform(F.array(value), body), 1)


def pieces(text: Column, separators: str) -> Column:
    """The non-empty pieces between runs of separators (a character class); none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def places(count: Column) -> Column:
    """The whole numbers from 0 below ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def window_hashes(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, by the place of its first one."""
    return let(words, lambda w: F.transform(places(F.size(w) - (size - 1)), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(size)])))
