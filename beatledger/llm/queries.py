"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to an entire stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm import recipe
from beatledger.llm.near_dedup import group_near_duplicates
from beatledger.llm.quality_rules import BASE_RULES, apply_rules
from beatledger.llm.recipe import read_corpus_table
from beatledger.llm.search import find_nearest_embeddings
from beatledger.llm.sentence_dedup import remove_repeated_passages
from beatledger.llm.sharding import assign_shards
from beatledger.llm.token_store import TokenStore
from beatledger.session import new_work_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document, and flag those that fail either base rule."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_rules(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into 24 shards balanced by byte size.

    Changing the shard count moves every boundary, so assignments are not stable when shards are added.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), shards=24
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mixed = recipe.apply_standard_mix(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels from training."""
    documents = read_corpus_table(spark, data_dir)
    scored = recipe.train_toxicity_model(documents, data_dir).apply(documents)
    return _select_predictions(
        scored, "toxicity", recipe.TOXICITY_THRESHOLD, recipe.is_toxicity_holdout()
    )


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    return find_nearest_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % 100 == 0,
        k=10,
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return each document's new text and removed ranges."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).withColumns({"removed_bytes": removed_bytes, "changed": F.size("removed") > 0})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences, and return each piece's position and checksum."""
    pieces = recipe.apply_standard_packing(read_corpus_table(spark, data_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        _ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    documents = read_corpus_table(spark, data_dir)
    scored = recipe.train_quality_model(documents, data_dir).apply(documents)
    return _select_predictions(
        scored, "quality", recipe.QUALITY_THRESHOLD, recipe.is_quality_holdout()
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return group_near_duplicates(read_corpus_table(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read them back and return each one's offset and checksum."""
    store = TokenStore(spark, new_work_folder(spark, "tokens"))
    store.write(read_corpus_table(spark, data_dir))
    return store.documents().select("doc_id", "start", "n_tokens", _ids_checksum())


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, is_holdout: Column
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    )


def _ids_checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
