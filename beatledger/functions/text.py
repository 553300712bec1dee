"""String normalisation helpers. Everywhere else, values are compared verbatim."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def trim(text: Column) -> Column:
    """Strip U+0000 to U+0020 from both ends. Spark's built-in ``trim`` would keep tabs."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def is_blank(text: Column) -> Column:
    """Check whether the text is null or empty after trimming."""
    # The comparison short-circuits on the first byte for nearly every value, avoiding the regex.
    return text.isNull() | ((text < "!") & ~text.rlike(r"[^\x00-\x20]"))


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates longer text."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def percent_decode(text: Column) -> Column:
    """Decode percent escapes such as ``%20``. Unlike ``url_decode``, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
