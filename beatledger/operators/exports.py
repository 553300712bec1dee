"""CSV exports: file selection, per-file column mapping from headers, and line validation."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.formats import split_csv_line, unquote
from beatledger.functions.measures import percentage
from beatledger.operators.execution import (
    broadcast_if_small,
    create_literal_df,
    materialize,
    with_column_once,
)
from beatledger.operators.ordering import with_preceding_sum
from beatledger.operators.records import (
    OK,
    loader_status,
    status_or_malformed,
    with_typed_fields,
)
from beatledger.schemas import RECORD_COLUMNS, RECORD_FIELDS, RecordField

# Export file names start with the prefix; names containing the marker are offence code lists.
EXPORT_PREFIX = "part-"
CODE_LIST_MARKER = "iucr"

AUDIT_TOTAL = "TOTAL"


def is_export(file_name: Column) -> Column:
    """Check whether a file is an incident export rather than a marker file, checksum, copy or code list."""
    return file_name.startswith(EXPORT_PREFIX) & ~F.lower(file_name).contains(
        CODE_LIST_MARKER
    )


def line_order() -> Column:
    """Return the sort key for load order: file name, then line number."""
    return F.struct("file_name", "line_no")


def parse_header_names(header: Column) -> Column:
    return F.transform(split_csv_line(header), unquote)


def parse_header_layout(header: Column) -> Column:
    """Return a header's column count and each field's index. Duplicate names resolve to the last occurrence."""
    header_names = parse_header_names(header)

    def get_field_index(field: RecordField) -> Column:
        position_from_end = F.array_position(F.reverse(header_names), field.wire_name)
        return (
            F.when(
                position_from_end > 0, F.array_size(header_names) - position_from_end
            )
            .cast("int")
            .alias(field.column)
        )

    return F.struct(
        F.array_size(header_names).alias("width"), *map(get_field_index, RECORD_FIELDS)
    )


def summarise_files(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per file, with its header and data line count."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
        (F.count("*") - 1).alias("data_lines"),
    )


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """List every file with its selection flag, read order and header layout (standard, reordered or other)."""
    expected_names = F.lit([field.wire_name for field in RECORD_FIELDS])
    header_names = parse_header_names(F.col("header"))
    layout = (
        F.when(header_names == expected_names, "standard")
        .when(F.sort_array(header_names) == F.sort_array(expected_names), "reordered")
        .otherwise("other")
    )
    files = summarise_files(lines).select(
        "file_name",
        is_export(F.col("file_name")).alias("selected"),
        "data_lines",
        layout.alias("layout"),
    )
    return with_preceding_sum(
        files, "read_before", F.col("selected").cast("int"), "file_name"
    ).select(
        "file_name",
        "selected",
        F.when(F.col("selected"), F.col("read_before") + 1).alias("read_order"),
        "data_lines",
        "layout",
    )


@dataclass(frozen=True)
class Exports:
    """A set of export files, read from a folder or from a table of lines.

    ``files`` has ``file_name`` and ``data_lines`` for every file, including header-only files. ``lines`` has one row
    per data line, with ``file_name``, ``line_no``, ``line_text`` and the ``layout`` from ``parse_header_layout``.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Self:
        """Extract the export files from a table of ``file_name``, ``line_no`` and ``line_text``."""
        export_lines = lines.filter(is_export(F.col("file_name")))
        files = materialize(
            summarise_files(export_lines)
            .withColumn("layout", parse_header_layout(F.col("header")))
            .drop("header")
        )
        data_lines = export_lines.join(broadcast_if_small(files), "file_name").filter(
            F.col("line_no") > F.col("header_no")
        )
        return cls(
            files.select("file_name", "data_lines"),
            data_lines.select("file_name", "line_no", "line_text", "layout"),
        )

    @cached_property
    def judged(self) -> DataFrame:
        """Every data line with its typed fields and a ``verdict``: ``ok`` or the loader's rejection reason."""
        cells = F.col("cells")
        typed_records = with_typed_fields(
            with_column_once(self.lines, "cells", split_csv_line(F.col("line_text"))),
            text_of=lambda field: unquote(F.get(cells, F.col("layout")[field.column])),
            intact=F.coalesce(
                F.array_size(cells) <= F.col("layout.width"), F.lit(False)
            ),
        )
        status = status_or_malformed(loader_status()).alias("verdict")
        return typed_records.select(
            "file_name", "line_no", "line_text", *RECORD_COLUMNS, "well_formed", status
        )

    def well_formed(self) -> DataFrame:
        """Return a typed record for every parseable line, whether or not it passes validation."""
        return self.judged.filter("well_formed").select(
            "file_name", "line_no", *RECORD_COLUMNS
        )

    def accepted(self) -> DataFrame:
        """Return the records that pass the loader's validation rules."""
        return self.judged.filter(F.col("verdict") == OK).select(
            "file_name", "line_no", *RECORD_COLUMNS
        )

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their file name, line number and rejection reason."""
        rejected_lines = self.judged.filter(F.col("verdict") != OK)
        return rejected_lines.select(
            "file_name", "line_no", F.col("verdict").alias("reason"), "line_text"
        )

    def audit(self, accepted: DataFrame) -> DataFrame:
        """Count sent and skipped lines per file and in total, with the success rate as a percentage.

        ``accepted`` has the ``file_name`` of each sent line. It is passed in so that a job that has already stored
        those lines can avoid reparsing the exports.
        """
        total_row = create_literal_df(
            self.files.sparkSession, [(AUDIT_TOTAL,)], "file_name string"
        )
        sent_count = F.zeroifnull(F.sum("count"))
        line_count = F.zeroifnull(F.sum("data_lines"))
        return (
            accepted.groupBy("file_name")
            .count()
            .unionByName(self.files, allowMissingColumns=True)
            .withColumn(
                "file_name", F.explode(F.array("file_name", F.lit(AUDIT_TOTAL)))
            )
            .unionByName(total_row, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                sent_count.alias("sent"),
                (line_count - sent_count).alias("skipped"),
                percentage(sent_count, line_count)
                .cast("decimal(5,2)")
                .alias("success_rate"),
            )
        )
