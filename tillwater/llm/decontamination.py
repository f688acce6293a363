"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of the shorter k-grams it contains. Identical
windows have identical fingerprints, so there are no false negatives, and adjacent windows usually share
a fingerprint, which keeps the join small. Each candidate match is then expanded into its windows, which
are compared word for word and merged into maximal spans.
"""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
)

from tillwater.llm.arrays import (
    hash_ngrams,
    concat_texts,
    concat_ranges,
    find_equal_runs,
    mix64,
    find_true_runs,
    sliding_window_min,
)
from tillwater.llm.batches import ColumnBatches, map_batches
from tillwater.llm.documents import deduplicate_by_key, text_as_utf8, exclude_ids
from tillwater.llm.expressions import merge_spans, span
from tillwater.operators.joins import lookup_join
from tillwater.sources.scratch import materialize

WINDOW_WORDS, GRAM_WORDS = 10, 5

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()

# A fixed-size (8 MB) bitmap filters out most fingerprints absent from the benchmark before any shuffle.
_PREFILTER_BITS = 1 << 26

# A passage is a run of same-size windows that share a fingerprint; ``start`` is the position of its first word.
_PASSAGE_SCHEMA = "size int, fingerprint long, start long, words array<binary>"


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, word ``spans`` matching the benchmark, and sorted ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches
    if it is part of ``window`` consecutive words found in a benchmark item, or of a full match of a shorter
    item. ``gram`` only affects performance. Item ids are returned as distinct strings.

    Null text has no words. Items with a null id contribute spans but are not listed. Null and duplicate
    document ids are handled by ``deduplicate_by_key``, and other columns are ignored.
    """
    if min(window, gram) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    items_df = benchmark_df.select(col("item_id").cast("string"), text_as_utf8())
    item_passages_df = materialize(
        map_batches(
            items_df,
            partial(_winnow_items, window, gram),
            f"item_id string, {_PASSAGE_SCHEMA}",
        )
    )
    sizes = [row.size for row in item_passages_df.select("size").distinct().collect()]
    prefilter = docs_df.sparkSession.sparkContext.broadcast(
        _build_prefilter(item_passages_df)
    )

    texts_df = deduplicate_by_key(docs_df.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_as_utf8()
    )
    winnow = partial(_winnow_documents, sizes, gram, prefilter)
    winnowed_df = materialize(
        map_batches(
            texts_df,
            winnow,
            f"doc_id long, n_words long, passages array<struct<{_PASSAGE_SCHEMA}>>",
        )
    )
    doc_passages_df = winnowed_df.select("doc_id", inline("passages"))
    candidates_df = lookup_join(
        doc_passages_df,
        item_passages_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "semi",
    )
    matches_df = lookup_join(
        _explode_windows(candidates_df),
        _explode_windows(item_passages_df).drop("start").distinct(),
        ["fingerprint", "words"],
        "inner",
    )
    overlaps_df = matches_df.groupBy("doc_id").agg(
        merge_spans(
            collect_set(span(col("start"), col("start") + F.size("words")))
        ).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return winnowed_df.join(materialize(overlaps_df), "doc_id", "left").select(
        "doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents for which ``find_overlaps`` finds no overlap, preserving all columns."""
    docs_df = deduplicate_by_key(docs_df)
    return exclude_ids(
        docs_df,
        find_overlaps(docs_df, benchmark_df, window).filter(F.size("spans") > 0),
    )


class _TokenizedBatch:
    """A batch of binary texts, normalised and tokenised into words."""

    def __init__(self, texts: pa.Array):
        data, offsets = concat_texts(texts)
        self._data = data.translate(_NORMALIZATION_TABLE) + b" " * 8
        self._starts, self._ends = find_true_runs(
            np.frombuffer(self._data, np.uint8) != ord(" ")
        )
        self._firsts = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self._firsts)

        # Hash each word's first and last eight bytes. Collisions only add candidates that fail the exact comparison.
        uint64_view = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))
        lengths = np.minimum(self._ends - self._starts, 8)
        unused_bits = (64 - 8 * lengths).astype(np.uint64)
        prefix = uint64_view[self._starts] << unused_bits
        suffix = uint64_view[self._ends - lengths] << unused_bits
        self._hashes = mix64(prefix) + suffix

    def winnow(
        self,
        row_indices: np.ndarray,
        size: int,
        gram: int,
        sieve: np.ndarray | None = None,
    ) -> tuple:
        """Return row indices and ``_PASSAGE_SCHEMA`` columns for the given rows' passages, prefiltered by ``sieve``."""
        gram = min(gram, size)
        window_counts = np.maximum(self.counts[row_indices] - size + 1, 0)
        window_starts = concat_ranges(self._firsts[row_indices], window_counts)
        row_indices = np.repeat(row_indices, window_counts)
        fingerprints = sliding_window_min(
            hash_ngrams(self._hashes, gram), size - gram + 1
        ).view(np.int64)[window_starts]
        starts, lengths = find_equal_runs(fingerprints, row_indices)
        if sieve is not None:
            bit_indices = fingerprints[starts] & (_PREFILTER_BITS - 1)
            is_candidate = sieve[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            starts = starts[is_candidate]
            lengths = lengths[is_candidate]
        passage_starts = window_starts[starts]
        row_indices = row_indices[starts]
        byte_ranges = zip(
            self._starts[passage_starts].tolist(),
            self._ends[passage_starts + lengths + size - 2].tolist(),
            strict=True,
        )
        words = [self._data[start:end].split() for start, end in byte_ranges]
        return (
            row_indices,
            [size] * len(row_indices),
            fingerprints[starts].tolist(),
            (passage_starts - self._firsts[row_indices]).tolist(),
            words,
        )


def _winnow_items(window: int, gram: int, batch: pa.RecordBatch) -> ColumnBatches:
    tokens = _TokenizedBatch(batch["text"])
    sizes = np.minimum(tokens.counts, window)
    for size in np.unique(sizes[sizes > 0]).tolist():
        row_indices, *passage_columns = tokens.winnow(
            np.flatnonzero(sizes == size), size, gram
        )
        yield batch["item_id"].take(row_indices), *passage_columns


def _winnow_documents(
    sizes: Sequence[int], gram: int, sieve: Broadcast, batch: pa.RecordBatch
) -> ColumnBatches:
    tokens = _TokenizedBatch(batch["text"])
    passages = [[] for _ in range(batch.num_rows)]
    for size in sizes:
        for row_index, *passage in zip(
            *tokens.winnow(np.arange(batch.num_rows), size, gram, sieve.value),
            strict=True,
        ):
            passages[row_index].append(tuple(passage))
    yield batch["doc_id"], tokens.counts, passages


def _build_prefilter(passages_df: DataFrame) -> np.ndarray:
    bits_df = passages_df.select(pmod("fingerprint", _PREFILTER_BITS).alias("bit"))
    bits_by_cell = bits_df.groupBy(shiftright("bit", 6).alias("cell"))
    nonzero_cells = bits_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _explode_windows(passages_df: DataFrame) -> DataFrame:
    """Explode passages into one row per window, each with its own ``start`` and ``words``."""
    windows_df = passages_df.withColumn(
        "shift", explode(sequence(lit(0), F.size("words") - col("size")))
    )
    window_columns = {
        "start": col("start") + col("shift"),
        "words": F.slice("words", col("shift") + 1, col("size")),
    }
    return windows_df.withColumns(window_columns).drop("shift", "size")
