"""Batch and streaming reader for a directory of CSV exports.

Exports are scanned as splittable text because each file's header defines its column order, whereas Spark's CSV reader
maps columns by position. The scan is materialized once so that its input splits cannot change between reads. Line
numbers are derived from one summary row per file block, which avoids shuffling the lines.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from beatledger.functions.text import percent_decode
from beatledger.operators.execution import (
    broadcast_if_small,
    create_literal_df,
    materialize,
)
from beatledger.operators.exports import (
    EXPORT_PREFIX,
    Exports,
    parse_header_layout,
    is_export,
)
from beatledger.operators.ordering import preceding_frame
from beatledger.sinks.text_files import unescape_line
from beatledger.storage import UNLIMITED_FILE_AGE_OPTIONS, StoragePath

logger = logging.getLogger(__name__)

_BLOCK_KEY = ["path", "block_start"]
# Suffix that Hadoop adds to in-progress uploads. Spark excludes these files from its listings.
_IN_PROGRESS_SUFFIX = "._COPYING_"


@dataclass(frozen=True)
class ExportFolder:
    """Path and read options for a directory of CSV exports.

    Only top-level files are read. A missing directory raises an error, as does an unreadable file unless
    ``skip_unreadable`` is set. Line endings may be LF, CR or CRLF. Set ``restored`` for a directory written by
    ``write_text_files``, to handle its escaping and part-file layout.
    """

    path: str
    skip_unreadable: bool = False
    restored: bool = False

    def read(self, spark: SparkSession) -> Exports:
        """Read the exports eagerly. Empty files are listed with zero lines, and in-progress uploads log a warning."""
        exports = self.bind_headers(self._scan(spark, spark.read))
        folder = StoragePath(spark, self.path)
        empty_files = create_literal_df(
            spark,
            ((name, 0) for name in folder.empty_files()),
            "file_name string, data_lines long",
        )
        return replace(
            exports,
            files=exports.files.unionByName(
                empty_files.filter(is_export(F.col("file_name")))
            ),
        )

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream raw lines from export files as they arrive. Pass each micro-batch to ``bind_headers``."""
        return self._scan(spark, spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS))

    def bind_headers(self, raw_lines: DataFrame) -> Exports:
        """Add 1-based line numbers and attach each file's header layout to its data lines.

        The input must come directly from a scan of complete files.
        """
        scanned = materialize(
            raw_lines.withColumn("scan_id", F.monotonically_increasing_id())
        )
        file_name = percent_decode(self._name(raw_lines.sparkSession))
        file_window = Window.partitionBy("file_name").orderBy(
            F.length("path"), *_BLOCK_KEY
        )
        first_line_no = (
            F.zeroifnull(F.sum("line_count").over(preceding_frame(file_window))) + 1
        )
        blocks = materialize(
            scanned.groupBy(*_BLOCK_KEY)
            .agg(
                F.min("scan_id").alias("first_id"),
                F.min_by("line_text", "scan_id").alias("first_line"),
                F.count("*").alias("line_count"),
            )
            .withColumn(
                "file_name", percent_decode(file_name) if self.restored else file_name
            )
            .withColumns(
                {
                    "id_shift": first_line_no - F.col("first_id"),
                    "header": F.first("first_line").over(file_window),
                }
            )
            .select(
                *_BLOCK_KEY,
                "file_name",
                "line_count",
                "id_shift",
                parse_header_layout(F.col("header")).alias("layout"),
            )
        )
        line_no = (F.col("scan_id") + F.col("id_shift")).alias("line_no")
        lines = scanned.join(broadcast_if_small(blocks), _BLOCK_KEY).select(
            "file_name", line_no, "line_text", "layout"
        )
        return Exports(
            files=blocks.groupBy("file_name").agg(
                (F.sum("line_count") - 1).alias("data_lines")
            ),
            lines=lines.filter(F.col("line_no") > 1),
        )

    def _scan(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        folder = StoragePath(spark, self.path)
        if not folder.is_folder():
            raise FileNotFoundError(f"No export folder at {self.path}")
        if in_progress := folder.names(f"{EXPORT_PREFIX}*{_IN_PROGRESS_SUFFIX}"):
            logger.warning(
                "Skipping %d unfinished uploads in %s, such as %s",
                len(in_progress),
                folder,
                in_progress[0],
            )
        raw_lines = reader.option("ignoreCorruptFiles", self.skip_unreadable).text(
            self.path,
            lineSep="\n" if self.restored else None,
            pathGlobFilter=f"{EXPORT_PREFIX}*",
            # Disables partition discovery on subdirectories. The filter below prunes their files without reading them.
            recursiveFileLookup=True,
        )
        max_depth = self._depth(spark) + self.restored
        return raw_lines.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            (unescape_line(F.col("value")) if self.restored else F.col("value")).alias(
                "line_text"
            ),
        ).filter(
            is_export(self._name(spark))
            & (F.substring_index("path", "/", max_depth) == F.col("path"))
        )

    def _depth(self, spark: SparkSession) -> int:
        """Return the number of slash-separated segments in the path of a top-level file."""
        return StoragePath(spark, self.path).full_name().rstrip("/").count("/") + 2

    def _name(self, spark: SparkSession) -> Column:
        """Extract the ``path`` segment directly under this directory. The result is still URI-encoded."""
        return F.substring_index(
            F.substring_index("path", "/", self._depth(spark)), "/", -1
        )
