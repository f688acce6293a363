"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum repeat length. Identical windows must be co-located, so each
window is partitioned by a content-derived key: its *anchor* (minimizer), the minimum hash over its shorter
substrings. Adjacent windows usually share an anchor and are shuffled together as one *segment*.

Only segments whose anchor occurs more than once are shuffled, and identical segments are deduplicated
with a copy count. Anchors are used only for routing: the suffix arrays compare the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillwater.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_equal_runs,
    find_true_runs,
    sliding_window_min,
)
from tillwater.llm.batches import (
    ColumnBatches,
    map_batches,
    map_groups,
    prepare_workers,
)
from tillwater.llm.documents import deduplicate_by_key, text_as_utf8
from tillwater.llm.expressions import merge_spans, span
from tillwater.llm.suffix_array import build_plcp_array, build_suffix_array
from tillwater.operators.joins import lookup_join, prefilter_history
from tillwater.sources.scratch import Materializer, materialize, workspace

MIN_REPEAT_BYTES = 200
SHARD_BYTES = 1 << 20

# Maximum total number of spans for a broadcast join. Above this, the join shuffles the documents.
_MAX_BROADCAST_SPANS = 1_000_000

# Windows per chunk when computing a text's anchors, and the bits reserved for a position within a chunk.
_SLAB_WINDOWS, _POSITION_BITS = 1 << 15, 24

# Spans relative to a segment, which is identified by the digest of its bytes.
_SPAN_SCHEMA = "digest binary, start long, end long"


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains a repeated substring.

    Spans are the maximal UTF-8 byte ranges covered by ``length``-byte substrings that also occur at
    another position, in the same or a different document. Every occurrence is reported, including the first.
    Null text is treated as empty. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    if not 1 <= length <= 2**_POSITION_BITS - _SLAB_WINDOWS:
        raise ValueError(f"A repeat cannot be defined by {length} bytes.")
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as checkpoint:
        return materialize(
            _find_spans(
                docs.select(col("doc_id").cast("long"), text_as_utf8()),
                length,
                shard_bytes,
                checkpoint,
            )
        )


def split_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes as ``kept``."""
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    docs_with_spans = _with_spans(
        docs.select("doc_id", text_as_utf8()),
        find_repeated_spans(docs, length, shard_bytes),
    )
    return docs_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _bytes_outside_spans(
            docs_with_spans, col("text"), whole_characters=False
        ).alias("kept"),
    )


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, preserving all columns.

    Partially covered characters are also removed, and documents left with no text are dropped.
    ``n_chars``, if present, is recomputed where the text changed. Null and empty texts pass through unchanged.
    """
    docs = deduplicate_by_key(docs)
    docs_with_spans = _with_spans(
        docs.select("doc_id", struct("*").alias("row")),
        find_repeated_spans(docs, length),
    )
    remaining_text = _bytes_outside_spans(
        docs_with_spans, col("row.text").cast("binary"), whole_characters=True
    ).cast("string")
    updated_row = col("row").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        )
    # Drop emptied documents with a generator, since a filter would evaluate the span removal UDF a second time.
    output_rows = when(col("spans").isNull(), array("row")).when(
        remaining_text != "", array(updated_row)
    )
    return docs_with_spans.select(inline(output_rows))


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    should_broadcast = (
        spans.agg(F.sum(size("spans"))).first()[0] or 0
    ) <= _MAX_BROADCAST_SPANS
    return docs.join(broadcast(spans) if should_broadcast else spans, "doc_id", "left")


def _find_spans(
    texts: DataFrame, length: int, shard_bytes: int, checkpoint: Materializer
) -> DataFrame:
    segments = _find_candidate_segments(
        texts.filter(F.length("text") >= length), length, checkpoint
    )
    distinct_segments = segments.groupBy("digest", "anchor", "text").agg(
        F.count("*").alias("copies")
    )
    distinct_segments = checkpoint(
        distinct_segments.withColumn("bytes", F.length("text"))
    )
    anchor_loads = distinct_segments.groupBy("anchor").agg(
        (F.sum("bytes") / shard_bytes).alias("shards")
    )
    num_shards, max_load = anchor_loads.agg(
        ceil(F.sum("shards")), F.max("shards")
    ).first()

    span_dfs = []
    if num_shards and max_load > 1:
        skewed_anchors = checkpoint(anchor_loads.filter(col("shards") > 1))
        span_dfs.append(
            _search_skewed_anchors(
                lookup_join(distinct_segments, skewed_anchors, ["anchor"], "inner"),
                length,
                checkpoint,
            )
        )
        distinct_segments = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], "anti"
        )
    sharded = distinct_segments.withColumn(
        "shard", pmod(xxhash64("anchor"), num_shards or 1)
    )
    span_dfs.append(
        checkpoint(
            map_groups(
                sharded,
                "shard",
                lambda shard: [_Shard(shard, length).spans()],
                _SPAN_SCHEMA,
            )
        )
    )

    doc_spans = lookup_join(
        segments.select("doc_id", "offset", "digest"),
        reduce(DataFrame.union, span_dfs),
        ["digest"],
        "inner",
    )
    absolute_span = span(col("offset") + col("start"), col("offset") + col("end"))
    return doc_spans.groupBy("doc_id").agg(
        merge_spans(collect_list(absolute_span)).alias("spans")
    )


def _search_skewed_anchors(
    segments: DataFrame, length: int, checkpoint: Materializer
) -> DataFrame:
    """Find repeated spans for anchors too large for one shard, such as a common phrase in many different contexts.

    Segments are salted across shards, and each shard finds its local repeats. It also emits a digest of each
    distinct window, so that locally unique windows can be matched across shards.
    """
    salted = segments.withColumn(
        "shard", xxhash64("anchor", pmod(xxhash64("digest"), ceil("shards")))
    )
    shard_results = checkpoint(
        map_groups(
            salted,
            "shard",
            partial(_scan_shard_windows, length),
            f"{_SPAN_SCHEMA}, window binary",
        )
    )
    # Each shard emits a window at most once, so the list size is bounded by the number of shards.
    locally_unique = collect_list(
        when(col("digest").isNotNull(), struct("digest", "start", "end"))
    ).alias("alone")
    windows = (
        shard_results.filter(col("window").isNotNull())
        .groupBy("window")
        .agg(F.count("*").alias("shards"), locally_unique)
    )
    cross_shard_spans = checkpoint(
        windows.filter(col("shards") > 1).select(inline("alone"))
    )
    return (
        shard_results.filter(col("window").isNull())
        .drop("window")
        .union(cross_shard_spans)
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, checkpoint: Materializer
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes and digest."""
    with workspace(texts.sparkSession) as temp_checkpoint:
        schema = "doc_id long, offset int, windows int, anchor long, hits int"
        locations = temp_checkpoint(
            map_batches(texts, partial(_locate_segments, length), schema)
        )
        repeated_anchors = (
            locations.groupBy("anchor")
            .agg(F.sum("hits").alias("hits"))
            .filter(col("hits") > 1)
        )
        candidates = lookup_join(
            locations, repeated_anchors.select("anchor"), ["anchor"], "semi"
        )
        segments = collect_list(struct("offset", "windows", "anchor")).alias("segments")
        segments_by_doc = temp_checkpoint(candidates.groupBy("doc_id").agg(segments))
        candidate_docs = prefilter_history(texts, segments_by_doc, ["doc_id"]).join(
            segments_by_doc, "doc_id"
        )
        schema = "doc_id long, offset int, anchor long, text binary, digest binary"
        return checkpoint(
            map_batches(candidate_docs, partial(_extract_segments, length), schema)
        )


def _locate_segments(length: int, batch: pa.RecordBatch) -> ColumnBatches:
    segments_by_doc = [
        np.hstack(list(_iter_segments(text, length)))
        for text in batch["text"].to_pylist()
    ]
    yield batch["doc_id"].take(
        lengths_to_segment_ids(
            np.array([segments.shape[1] for segments in segments_by_doc])
        )
    ), *np.hstack(segments_by_doc)


def _iter_segments(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield one array per chunk with each segment's offset, window count, anchor and number of anchor occurrences."""
    anchor_length = math.ceil(length / 3)
    for chunk_start in range(0, len(text) - length + 1, _SLAB_WINDOWS):
        hashes = hash_ngrams(
            np.frombuffer(
                text[chunk_start : chunk_start + _SLAB_WINDOWS + length - 1], np.uint8
            ),
            anchor_length,
        )
        hashes_with_pos = hashes << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_window_min(hashes_with_pos, length - anchor_length + 1)
        run_starts, window_counts = find_equal_runs(minimizers)
        anchors = hashes.view(np.int64)[
            minimizers[run_starts] & (2**_POSITION_BITS - 1)
        ]
        first_runs, hits = find_equal_runs(anchors)
        yield np.array(
            [
                chunk_start + run_starts[first_runs],
                np.add.reduceat(window_counts, first_runs),
                anchors[first_runs],
                hits,
            ]
        )


def _extract_segments(length: int, batch: pa.RecordBatch) -> ColumnBatches:
    texts = batch["text"].to_pylist()
    row_indices = lengths_to_segment_ids(
        pc.list_value_length(batch["segments"]).to_numpy()
    )
    offsets, window_counts, anchors = (
        field.to_numpy() for field in batch["segments"].flatten().flatten()
    )
    for chunk_start in range(0, len(row_indices), _SLAB_WINDOWS):
        chunk = slice(chunk_start, chunk_start + _SLAB_WINDOWS)
        locations = zip(
            row_indices[chunk].tolist(),
            offsets[chunk].tolist(),
            window_counts[chunk].tolist(),
            strict=True,
        )
        segment_texts = [
            texts[row][offset : offset + count + length - 1]
            for row, offset, count in locations
        ]
        yield batch["doc_id"].take(row_indices[chunk]), offsets[chunk], anchors[
            chunk
        ], segment_texts, list(map(_digest, segment_texts))


def _digest(data: bytes) -> bytes:
    return sha256(data).digest()[:16]


class _Shard:
    """Concatenated distinct segments, with identical windows grouped into equivalence classes by a suffix array."""

    def __init__(self, segments: pa.Table, length: int):
        self._length = length
        self._digests = segments["digest"].combine_chunks()
        self._data = b"".join(segments["text"].to_pylist())
        sizes = pc.binary_length(segments["text"]).to_numpy()
        self._offsets = lengths_to_offsets(sizes)[:-1]
        self._windows = sizes - length + 1
        # Exclude start positions whose window would cross into the next segment.
        self._starts = concat_ranges(self._offsets, self._windows)

        suffix_array = build_suffix_array(self._data)
        class_ids = np.empty(len(suffix_array), np.int32)
        class_ids[suffix_array] = np.cumsum(
            (build_plcp_array(self._data, suffix_array) < length)[suffix_array]
        )
        self._classes = class_ids[self._starts]
        occurrences = np.bincount(
            self._classes, np.repeat(segments["copies"].to_numpy(), self._windows)
        )
        self._is_repeated = (occurrences > 1)[self._classes]

    def spans(self) -> tuple:
        """Return ``_SPAN_SCHEMA`` columns for the spans of windows repeated in this shard, counting segment copies."""
        # Insert a separator after each segment's windows so that runs cannot cross segment boundaries.
        run_starts, run_ends = find_true_runs(
            np.insert(self._is_repeated, np.cumsum(self._windows), False)
        )
        base_offsets = lengths_to_offsets(self._windows + 1)
        row_indices = np.searchsorted(base_offsets, run_starts, "right") - 1
        return (
            self._digests.take(row_indices),
            run_starts - base_offsets[row_indices],
            run_ends - base_offsets[row_indices] + self._length - 1,
        )

    def distinct_windows(self) -> tuple:
        """Return one window per class, as ``_SPAN_SCHEMA`` columns plus the window's own digest.

        The segment digest is null for windows that repeat within this shard.
        """
        _, first_indices = np.unique(self._classes, return_index=True)
        starts = self._starts[first_indices]
        row_indices = np.searchsorted(self._offsets, starts, "right") - 1
        segment_digests = self._digests.take(
            pa.array(row_indices, mask=self._is_repeated[first_indices])
        )
        relative_starts = starts - self._offsets[row_indices]
        window_digests = [
            _digest(self._data[start : start + self._length])
            for start in starts.tolist()
        ]
        return (
            segment_digests,
            relative_starts,
            relative_starts + self._length,
            window_digests,
        )


def _scan_shard_windows(length: int, segments: pa.Table) -> ColumnBatches:
    shard = _Shard(segments, length)
    spans = shard.spans()
    return [(*spans, [None] * len(spans[0])), shard.distinct_windows()]


def _bytes_outside_spans(
    docs_with_spans: DataFrame, text: Column, whole_characters: bool
) -> Column:
    """Return the bytes of ``text`` not covered by the ``spans`` column of ``docs_with_spans``."""
    prepare_workers(docs_with_spans.sparkSession)

    def remove_spans(data: bytes | None, spans: list[dict] | None) -> bytes | None:
        if not spans:
            return data
        starts = [0, *(s["end"] for s in spans)]
        ends = [*(s["start"] for s in spans), len(data)]
        pieces = (data[start:end] for start, end in zip(starts, ends, strict=True))
        return b"".join(
            piece.decode(errors="ignore").encode() if whole_characters else piece
            for piece in pieces
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(remove_spans, texts.to_pylist(), spans.to_pylist())), pa.binary()
        )

    return remove_spans_udf(text, docs_with_spans["spans"])
