"""Convert raw documents to packed training sequences in five stages, each checkpointed to Parquet.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` table.
Every stage except the last preserves the columns of ``docs``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm import recipe
from beatledger.llm.near_dedup import drop_near_duplicates
from beatledger.llm.sentence_dedup import remove_repeated_passages
from beatledger.session import build_session, new_work_folder
from beatledger.storage import StoragePath, new_staging_name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Null and empty texts are kept; if no labels exist, nothing is dropped."""
    scored = recipe.train_toxicity_model(docs, sf_dir).apply(
        _pack_source_row(docs, "text")
    )
    return scored.filter(F.col("toxicity") < recipe.TOXICITY_THRESHOLD).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per group of exact or near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and recompute ``n_chars``. Drop a document only if this leaves it blank."""
    is_modified = F.size("removed") > 0
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = F.when(~is_modified, F.array("doc")).when(
        F.col("text").rlike(r"\S"), F.array(updated_doc)
    )
    return remove_repeated_passages(_pack_source_row(docs, "doc_id", "text")).select(
        F.inline(output_rows)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix. Each appears zero to three times and keeps its original ID."""
    mixed = recipe.apply_standard_mix(
        _pack_source_row(docs, "doc_id", "text", "source")
    )
    return mixed.select(F.inline(F.array_repeat("doc", F.col("copies"))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the pieces with their token IDs. Null text yields only EOS."""
    return (
        recipe.apply_standard_packing(docs)
        .drop("loss_tokens", "loss_mask")
        .withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table produces an empty result.

    Each stage writes its output under its own name in ``folder``, which defaults to a new directory. Stages with
    existing output are skipped, so an interrupted run can resume.
    """
    docs = recipe.read_corpus_table(spark, sf_dir)
    output_dir = StoragePath(spark, folder or new_work_folder(spark, "corpus"))
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir / new_staging_name()
            stage(spark, docs, sf_dir).write.parquet(str(staging_dir))
            staging_dir.rename(output_dir / name)
        docs = spark.read.parquet(str(output_dir / name))
    return docs


def _pack_source_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``doc`` struct, so columns an operator adds cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("doc"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "output",
        help="the folder for the results of the stages; name it again to resume",
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output)
