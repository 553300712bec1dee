"""The offence-code list, and the lookup that gives each incident its category and index flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.formats import split_csv_line, unquote
from beatledger.functions.text import trim, zero_pad
from beatledger.operators.execution import broadcast_if_small

# Default category for unmatched codes, flag value for index crimes, and minimum width of a numeric code.
UNKNOWN_CATEGORY = "UNKNOWN"
INDEX_FLAG = "I"
CODE_WIDTH = 4
CODE_COLUMNS = ("iucr", "primary_description", "secondary_description", "index_code")


def split_code_lines(lines: DataFrame, honour_quotes: bool = True) -> DataFrame:
    """Split the data lines of a code file into four columns by position.

    If ``honour_quotes`` is false, every comma is a delimiter, so a quoted comma shifts the index flag out of its
    column. Use this only to reproduce figures that were computed that way.
    """
    text = F.col("line_text")
    fields = (
        F.transform(split_csv_line(text), unquote)
        if honour_quotes
        else F.split(text, ",")
    )
    parsed_df = lines.select("line_no", fields.alias("cells"))
    return parsed_df.select(
        "line_no",
        *(
            F.get("cells", position).alias(name)
            for position, name in enumerate(CODE_COLUMNS)
        )
    )


def normalise_code(code: Column) -> Column:
    """Normalise numeric codes by zero-padding their value to four digits: ``127`` and ``00127`` become ``0127``."""
    padded_code = zero_pad(F.regexp_replace(code, "^0+", ""), CODE_WIDTH)
    return F.when(code.rlike(r"\A[0-9]+\z"), padded_code).otherwise(code)


def clean_codes(raw_codes: DataFrame) -> DataFrame:
    """Drop incomplete rows, deduplicate by normalised code keeping the last line, and add ``is_index``."""
    details = F.struct(*(trim(F.col(name)).alias(name) for name in CODE_COLUMNS[1:]))
    return (
        raw_codes.dropna(subset=list(CODE_COLUMNS))
        .filter(F.col("index_code") != "")
        .groupBy(normalise_code(trim(F.col("iucr"))).alias("iucr"))
        .agg(F.max_by(details, "line_no").alias("details"))
        .select("iucr", "details.*")
        .withColumn("is_index", F.col("index_code") == INDEX_FLAG)
    )


def enrich(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join the cleaned code table to add the category, description and ``is_index``.

    The join key is matched exactly, without normalisation. Unmatched records get the category ``UNKNOWN`` and are not
    index crimes. ``records`` may be a streaming DataFrame.
    """
    lookup = codes.select(
        "iucr", "primary_description", "secondary_description", "is_index"
    )
    return records.join(broadcast_if_small(lookup), "iucr", "left").fillna(
        {"primary_description": UNKNOWN_CATEGORY, "is_index": False}
    )
