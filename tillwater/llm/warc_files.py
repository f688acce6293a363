"""Read and write ``warc`` records as ``.warc`` and ``.warc.gz`` files for interoperability with other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.batches import ColumnBatches, map_batches, map_partitions
from tillwater.llm.warc import RECORD_END
from tillwater.sources.files import Folder

_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(records: DataFrame, folder: str) -> int:
    """Write ``records`` to a new shared ``folder``, one gzip member per record, and return the record count.

    Each task writes one temporary file and renames it only once the write is complete.
    """
    target = Folder(records.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists.")
    record_counts = map_partitions(
        records.select("head", "payload"),
        partial(_write_file, target.uri()),
        "records long",
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of every record in a file, folder or glob. Malformed files raise an error.

    Files are streamed, so a task holds only a few records in memory regardless of file size.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_batches(
        files.select("_metadata.file_path"), _read_files, "head binary, payload binary"
    )


def _write_file(folder: str, batches: Iterator[pa.RecordBatch]) -> ColumnBatches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as file:
        for batch in chain([first_batch], batches):
            for row in batch.to_pylist():
                file.write(
                    gzip.compress(
                        (row["head"] or b"") + (row["payload"] or b"") + RECORD_END,
                        6,
                        mtime=0,
                    )
                )
            n_records += batch.num_rows
    fs.move(temp_path, f"{path}/{TaskContext.get().partitionId():06d}.warc.gz")
    yield ([n_records],)


def _read_files(batch: pa.RecordBatch) -> ColumnBatches:
    heads, payloads, buffered_bytes = [], [], 0
    for uri in batch["file_path"].to_pylist():
        for head, payload in _iter_records(uri):
            heads.append(head)
            payloads.append(payload)
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes > _BATCH_BYTES:
                yield heads, payloads
                heads, payloads, buffered_bytes = [], [], 0
    yield heads, payloads


def _iter_records(uri: str) -> Iterator[tuple[bytes, bytes]]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_stream(path)) as file:
        while line := file.readline():
            lines = [line]
            while lines[-1] not in (b"\r\n", b"") and line.startswith(b"WARC/"):
                lines.append(file.readline())
            header = b"".join(lines)
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            block = file.read(int(length_match[1])) if length_match else b""
            if not length_match or file.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(
                    f"{uri} holds a broken record that begins with {header[:200]!r}."
                )
            http_header, separator, payload = (
                block.partition(b"\r\n\r\n")
                if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                else (b"", b"", block)
            )
            yield header + http_header + separator, payload
