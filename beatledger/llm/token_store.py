"""On-disk storage for a tokenized corpus, with random access, counting and search on the compressed data.

Each shard is a NumPy ``.npz`` file holding a ``WaveletMatrix`` of its tokens plus its document IDs and lengths. The
``manifest`` Parquet table lists the shards and their corpus offsets. Tasks write to unique file names and the
manifest is written last, so orphaned files from lost executors are never read.
"""

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm.hot_ids import salt_hot_ids
from beatledger.llm.text_blocks import counts_to_bounds, split_batches
from beatledger.llm.tokens import serialize_token_ids, broadcast_encoder
from beatledger.llm.wavelet import WaveletMatrix
from beatledger.operators.execution import materialize
from beatledger.operators.ordering import with_preceding_sum
from beatledger.session import parallelism
from beatledger.storage import StoragePath

_MANIFEST_SCHEMA = "file string, n_tokens long, start long"
_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class _Shard:
    matrix: WaveletMatrix
    doc_ids: pa.Array
    bounds: np.ndarray
    start: int


@dataclass(frozen=True)
class TokenStore:
    """A sharded corpus in a directory accessible to both Spark and PyArrow. Positions are global token offsets."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str | None = None,
        eos_token_id: int = 0,
        shard_tokens: int = 2**21,
    ) -> None:
        """Tokenize each ``text`` in full, append ``eos_token_id``, and write documents in ascending ``doc_id`` order.

        The directory must not exist. Shards roll over at a document boundary shortly after ``shard_tokens`` tokens.
        A null or empty text is stored as just the EOS token. Null IDs sort first, ties are broken by text hash, and
        duplicate rows are kept. Other columns are ignored, and an empty input produces an empty store.
        """
        root = StoragePath(self.spark, self.folder)
        if root.exists():
            raise FileExistsError(self.folder)
        root.make_folder()
        root_uri = root.full_name()
        get_encoder = broadcast_encoder(self.spark, tokenizer_file)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            encoded_batches = (
                (batch["doc_id"], *get_encoder().encode(batch["text"]))
                for batch in split_batches(batches)
            )
            for shard_index, (doc_ids, token_ids, lengths) in enumerate(
                _fill_shards(encoded_batches, eos_token_id, shard_tokens)
            ):
                file_name = f"shard-{partition_id:06}-{shard_index:05}-{uuid.uuid4().hex[:8]}.npz"
                _write_shard(f"{root_uri}/{file_name}", doc_ids, token_ids, lengths)
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "n_tokens": [len(token_ids)],
                        "order": [partition_id << 32 | shard_index],
                    }
                )

        written_shards = (
            salt_hot_ids(
                documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
            )
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange("doc_id", "tie", "copy")
            .sortWithinPartitions("doc_id", "tie")
            .select("doc_id", F.make_valid_utf8("text").alias("text"))
            .mapInArrow(write_shards, "file string, n_tokens long, order long")
        )
        manifest = with_preceding_sum(
            materialize(written_shards), "start", F.col("n_tokens"), "order"
        )
        manifest.select("file", "n_tokens", F.col("start").cast("long")).write.parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_documents(shard: _Shard) -> list:
            token_ids = serialize_token_ids(shard.matrix.decode(), shard.bounds)
            return [
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids,
            ]

        return self._scan(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, reading only the overlapping shards."""

        def read_tokens(shard: _Shard) -> list:
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, shard.bounds[-1])
            )
            return [
                shard.start + positions,
                shard.matrix.access(positions).astype(np.int64),
            ]

        return self._scan(read_tokens, "position long, token long", start, stop)

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int = _MAX_POSITION
    ) -> DataFrame:
        """Return the ``count`` of each ``token`` in ``[start, stop)``, or no rows if no shard overlaps the range."""
        query_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> list:
            token_counts = [
                shard.matrix.count(token, start - shard.start, stop - shard.start)
                for token in query_tokens
            ]
            return [query_tokens, np.array(token_counts, np.int64)]

        shard_counts = self._scan(count_tokens, "token long, count long", start, stop)
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Find every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""

        def locate_token(shard: _Shard) -> list:
            positions = shard.matrix.locate(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return [
                shard.start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.bounds[doc_indices],
            ]

        return self._scan(locate_token, "position long, doc_id long, offset long")

    def _scan(
        self,
        process_shard: Callable[[_Shard], list],
        schema: str,
        start: int = 0,
        stop: int = _MAX_POSITION,
    ) -> DataFrame:
        root_uri = StoragePath(self.spark, self.folder).full_name()
        column_names = [column.split()[0] for column in schema.split(",")]

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        process_shard(
                            _read_shard(f"{root_uri}/{entry['file']}", entry["start"])
                        ),
                        column_names,
                    )

        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
        overlapping_shards = manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return overlapping_shards.repartition(parallelism(self.spark)).mapInArrow(
            read_shards, schema
        )


def _fill_shards(
    encoded_batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    eos_token_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    doc_ids, token_ids, lengths = [], [], []
    for batch_doc_ids, batch_token_ids, bounds in encoded_batches:
        doc_ids += batch_doc_ids.to_pylist()
        token_ids.append(np.insert(batch_token_ids, bounds[1:], eos_token_id))
        lengths.append(np.diff(bounds) + 1)
        if sum(map(len, token_ids)) >= shard_tokens:
            yield doc_ids, np.concatenate(token_ids), np.concatenate(lengths)
            doc_ids, token_ids, lengths = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(token_ids), np.concatenate(lengths)


def _write_shard(
    uri: str, doc_ids: list[int | None], token_ids: np.ndarray, lengths: np.ndarray
) -> None:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        doc_ids=np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        no_doc_id=np.array([doc_id is None for doc_id in doc_ids]),
        doc_lengths=lengths.astype("<u4"),
        **WaveletMatrix.build(token_ids).arrays,
    )
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_output_stream(path) as stream:
        stream.write(buffer.getbuffer())


def _read_shard(uri: str, start: int) -> _Shard:
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as stream, np.load(
        io.BytesIO(stream.read())
    ) as arrays:
        doc_ids = pa.array(arrays["doc_ids"], mask=arrays["no_doc_id"])
        return _Shard(
            WaveletMatrix(arrays),
            doc_ids,
            counts_to_bounds(arrays["doc_lengths"]),
            start,
        )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path. Hadoop returns unescaped paths, but PyArrow needs percent-encoding."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))
