"""Restore stored lines to their original named files so that they can be read back losslessly.

Spark skips or decompresses files based on their suffix, and strips a leading byte-order mark (BOM). To prevent this,
file names are percent-encoded and lines that start with a BOM are escaped with a backslash.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.storage import StoragePath, new_staging_name, for_each_concurrently

_BYTE_ORDER_MARK = "\ufeff"


def write_text_files(lines: DataFrame, output_dir: str, tasks: int) -> None:
    """Write ``line_text`` in ``line_no`` order for each ``file_name``, committing each output atomically.

    Lines are range-partitioned evenly across tasks regardless of file size. A file that spans several partitions
    is written as a directory of part files.
    """
    target = StoragePath(lines.sparkSession, output_dir)
    staging_dir = target / new_staging_name()
    ordered = lines.repartitionByRange(
        tasks, "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    escaped = _replace_before_bom(F.col("line_text"), "", r"\\")
    ordered.select("file_name", escaped).write.partitionBy("file_name").text(
        str(staging_dir)
    )

    def commit_partition(partition: str) -> None:
        file_name = unquote(partition.removeprefix("file_name="))
        if "/" in file_name:
            raise ValueError(f"A file name cannot hold a slash: {file_name!r}")
        partition_dir = staging_dir / partition
        part_files = partition_dir.names()
        encoded_name = re.sub(
            r"[%:]|\.(?!csv\Z)", lambda match: f"%{ord(match[0]):02X}", file_name
        )
        (
            partition_dir / part_files[0] if len(part_files) == 1 else partition_dir
        ).rename(target / encoded_name)

    for_each_concurrently(staging_dir.names(), commit_partition)
    staging_dir.remove()


def unescape_line(escaped_line: Column) -> Column:
    return _replace_before_bom(escaped_line, r"\\", "")


def _replace_before_bom(line: Column, pattern: str, replacement: str) -> Column:
    replaced = F.regexp_replace(
        line, rf"\A{pattern}(?=\\*{_BYTE_ORDER_MARK})", replacement
    )
    return F.when(line.contains(_BYTE_ORDER_MARK), replaced).otherwise(line)
