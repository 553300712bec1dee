"""The offence-code CSV file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.codes import clean_codes, split_code_lines
from beatledger.operators.execution import materialize
from beatledger.storage import StoragePath

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CodeFile:
    """Path and parsing options for the offence-code file. See ``split_code_lines`` for ``honour_quotes``."""

    path: str
    honour_quotes: bool = True
    allow_empty: bool = False

    def load(self, spark: SparkSession) -> DataFrame:
        """Load, clean and materialize the codes so that later edits to the file do not affect the result.

        Raises if the file is missing or unreadable. Also raises if it has no codes, unless ``allow_empty`` is set,
        because every incident would silently be classified as ``UNKNOWN`` and no alert would ever fire.
        """
        if not StoragePath(spark, self.path).is_file():
            raise FileNotFoundError(f"No offence-code file at {self.path}")
        raw_df = spark.read.schema("content string").text(self.path, wholetext=True)
        lines = raw_df.select(
            F.posexplode(F.split("content", r"\r?\n")).alias("line_no", "line_text")
        )
        codes = materialize(
            clean_codes(
                split_code_lines(lines.filter(F.col("line_no") > 0), self.honour_quotes)
            )
        )
        count = codes.count()
        if not count and not self.allow_empty:
            raise ValueError(f"No offence codes in {self.path}")
        logger.info("Loaded %d offence codes from %s", count, self.path)
        return codes
