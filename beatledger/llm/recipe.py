"""Standard settings for a corpus in a data directory, shared by the predefined queries and the pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm.mixing import mix_sources
from beatledger.llm.packing import build_document_examples, pack_examples
from beatledger.llm.quality_model import QualityModel, fit_quality
from beatledger.llm.toxicity import ToxicityModel, fit_toxicity
from beatledger.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
MAX_SOURCES = 1_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        documents,
        _read_training_labels(
            documents.sparkSession, data_dir, "toxic", is_toxicity_holdout()
        ),
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    return fit_quality(
        documents,
        _read_training_labels(
            documents.sparkSession, data_dir, "quality", is_quality_holdout()
        ),
    )


def apply_standard_mix(documents: DataFrame) -> DataFrame:
    """Resample to the original corpus size, with source weights cycling through 1, 2, 3 in name order (nulls last)."""
    sources = (
        documents.select("source")
        .distinct()
        .limit(MAX_SOURCES + 1)
        .toArrow()["source"]
        .to_pylist()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix can weigh at most {MAX_SOURCES:,} sources.")
    return mix_sources(
        documents,
        dict(
            zip(
                sorted(sources, key=lambda name: (name is None, name)), cycle((1, 2, 3))
            )
        ),
    )


def apply_standard_packing(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, splitting a document to fill any gap of 16 or more tokens."""
    pieces = pack_examples(build_document_examples(documents), fill_gaps_from=16)
    return pieces.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )
