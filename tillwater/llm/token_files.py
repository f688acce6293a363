"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

Each shard covers an ascending ``doc_id`` range and consists of three headerless little-endian files:

- ``NAME.tokens``: the token ids of all its documents, as uint16 if the vocabulary fits, otherwise uint32.
- ``NAME.offsets``: each document's starting token offset, followed by the total token count, as uint64.
- ``NAME.doc_ids``: each document's id, as int64.

The ``manifest`` Parquet table is written last. It lists each shard with its ``base``, the total token
count of all preceding shards. Unlisted files are left over from failed tasks and are ignored.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwater.llm.arrays import chunk_by_size
from tillwater.llm.batches import ColumnBatches, map_batches, map_partitions
from tillwater.llm.documents import deduplicate_by_key, text_or_empty
from tillwater.llm.tokenizing import (
    BATCH_BYTES,
    encoder_for,
    serialize_ids,
    broadcast_tokenizer,
)
from tillwater.sources.files import Folder
from tillwater.sources.scratch import workspace

_MANIFEST_SCHEMA = (
    "name string, first_doc_id long, n_docs long, n_tokens long, token_bytes int"
)
_SHARD_FILES = ("tokens", "offsets", "doc_ids")
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a shared ``folder`` with no existing manifest.

    Null or empty text produces only ``end_id``, and empty input produces an empty manifest. Null and
    duplicate document ids are handled by ``deduplicate_by_key``. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists("manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_partition = partial(
        _write_shard, target.uri(), broadcast_tokenizer(spark, tokenizer_file), end_id
    )
    with workspace(spark) as materialize_temp:
        shards = materialize_temp(
            map_partitions(sorted_texts, write_partition, _MANIFEST_SCHEMA, BATCH_BYTES)
        )
        # An unpartitioned window is safe here because there is only one row per task.
        base = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col("n_tokens")
        shards.withColumn("base", base).write.parquet(f"{target.path}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of the token width on disk.
    """
    source = Folder(spark, folder)
    shards = spark.read.parquet(f"{source.path}/manifest")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        shards.repartition(shards.count() or 1),
        partial(_read_shards, source.uri()),
        schema,
    )


class TokenShard:
    """Reads a single shard without Spark. Local files are memory-mapped; other filesystems use range reads."""

    def __init__(self, folder: str, name: str, token_bytes: int):
        fs, path = FileSystem.from_uri(folder)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        self._tokens, offsets_file, doc_ids_file = (
            open_file(f"{path}/{name}.{suffix}") for suffix in _SHARD_FILES
        )
        self._token_bytes = token_bytes
        self.offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        self.doc_ids = np.frombuffer(doc_ids_file.read_buffer(), "<i8")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, relative to the start of the shard."""
        self._tokens.seek(start * self._token_bytes)
        data = self._tokens.read_buffer((stop - start) * self._token_bytes)
        return np.frombuffer(data, f"<u{self._token_bytes}", stop - start)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self.tokens(self.offsets[index], self.offsets[index + 1])


def _write_shard(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> ColumnBatches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = encoder_for(tokenizer.value)
    token_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    # Use a unique name per attempt so retried or speculative tasks cannot corrupt each other's files.
    name = f"{TaskContext.get().partitionId():06d}-{uuid4().hex}"
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        streams = (
            fs.open_output_stream(f"{path}/{name}.{suffix}") for suffix in _SHARD_FILES
        )
        tokens_file, offsets_file, doc_ids_file = map(stack.enter_context, streams)
        offsets_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"], end_id)
            tokens_file.write(ids.astype(f"<u{token_bytes}"))
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
    yield [name], [first_batch["doc_id"][0].as_py()], [n_docs], [n_tokens], [
        token_bytes
    ]


def _read_shards(folder: str, batch: pa.RecordBatch) -> ColumnBatches:
    for entry in batch.to_pylist():
        shard = TokenShard(folder, entry["name"], entry["token_bytes"])
        for chunk in chunk_by_size(np.diff(shard.offsets), _TOKENS_PER_BATCH):
            offsets = shard.offsets[chunk.start : chunk.stop + 1]
            ids = serialize_ids(
                shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield shard.doc_ids[chunk], entry["base"] + offsets[:-1], np.diff(
                offsets
            ), ids
