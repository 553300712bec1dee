"""Small corpora, all made up for the tests, and plain versions of what the operators compute."""

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatledger.llm.tokens import get_default_tokenizer_path
from tests.samples import make_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é\u00a0x\u3000y 😀\x00z",
    "a.\r\nb.\r\na.\r\n\n",
    "x" * 3_000,
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SYLLABLES = "ba ne ri so tu ka le mi".split()
_COMMON_WORDS = "the of and to in".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated text at any length."""
    rng, tokens = random.Random(str(seed)), []
    for position in range(1, num_words + 1):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        tokens.append(
            word
            + (
                "."
                if position == num_words
                else rng.choices([" ", ". ", ".\n"], [40, 4, 1])[0]
            )
        )
    return "".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return make_frame(
        spark,
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def labels_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_frame(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in rows],
        "doc_id bigint, label int",
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns containing their own names, plus one whose name needs quoting."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.name")))


def reference_token_ids(text: str | None, file: str | None = None) -> list[int]:
    return (
        _tokenizer(file or get_default_tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@cache
def _tokenizer(file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer
