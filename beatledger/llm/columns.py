"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, so array lambdas do not recompute it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
