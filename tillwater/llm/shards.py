"""Partition trigrams by their middle word into shards of bounded size.

Almost every count that Kneser-Ney smoothing needs for ``u v w`` comes from trigrams with the same ``v``. To handle
skew, a middle word too frequent for one shard is salted by ``u``, and a context ``u v`` that is still too frequent
is salted by document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from tillwater.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    find_equal_runs,
    mix64,
)
from tillwater.llm.batches import ColumnBatches, map_batches
from tillwater.llm.vocabulary import (
    EDGE,
    STUTTER,
    encode,
    encode_with_padding,
    pad_rows,
)
from tillwater.sources.scratch import workspace

# N-gram orders. A trigram's ``split`` is the order of its longest suffix whose count is spread across shards.
WORD, PAIR, TRIGRAM = 1, 2, 3

# Target bytes of input text per shard, and the minimum number of middle-word hash slots per shard.
SHARD_BYTES, _SLOTS_A_SHARD = 6 << 20, 32

# Limits on splitting the shuffle into multiple passes, which keeps only a fraction of the trigrams on disk at a time.
_MOST_PASSES, _LEAST_SHARDS_A_PASS = 7, 3

# Shards are balanced using a sample of the texts: this fraction or this many bytes, whichever is larger.
_SAMPLE_SHARE, _SAMPLE_BYTES = 0.01, 1 << 20

# Each batch of text emits a few rows per shard. Batches are encoded in slices to keep the per-token arrays small.
_BLOCK_BYTES, _SLICE_BYTES = 4 << 20, 1 << 20

# ``u``, ``v`` and ``w`` pack one 8-byte id per trigram, because Spark copies binary to and from Python in bulk but
# arrays element by element. The arrays have one entry per run of ``length`` trigrams from the same document.
_TRIGRAM_SCHEMA = (
    "shard long, split byte, u binary, v binary, w binary, "
    "length array<int>, doc_id array<long>, fold array<byte>, learned array<boolean>, scored array<boolean>"
)


def ngram_key(prefix_keys: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Compute 64-bit keys for the n-grams formed by appending ``next_words`` to the prefixes in ``prefix_keys``."""
    return mix64(prefix_keys.view(np.uint64) + np.uint64(1)).view(np.int64) + next_words


def word_ids(words: pa.ChunkedArray) -> np.ndarray:
    """Decode the word ids in a shard's ``u``, ``v`` or ``w`` column."""
    combined = pa.concat_arrays(words.chunks)
    return np.frombuffer(
        combined.buffers()[2], np.int64, combined.total_values_length // 8
    )


@dataclass(frozen=True)
class Layout:
    """A partitioning plan: the number of shards and passes, and the shard range of each middle-word hash slot.

    Each slot spans ``pieces`` shards starting at ``first``. ``crowded`` holds the number of shards for each skewed
    context that exceeds one shard. The layout does not affect the resulting n-gram counts.
    """

    shards: int
    passes: int
    first: np.ndarray
    pieces: np.ndarray
    crowded: pd.Series

    @classmethod
    def of(cls, texts: DataFrame, total_bytes: int, shard_bytes: int) -> "Layout":
        """Plan a layout for ``texts`` of size ``total_bytes``. Collects one value per slot and per skewed context."""
        min_shards = max(math.ceil(total_bytes / shard_bytes), 1)
        num_passes = min(math.ceil(min_shards / _LEAST_SHARDS_A_PASS), _MOST_PASSES)
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_shards = num_passes * max(
            math.ceil(min_shards / num_passes), min(min_shards, parallelism)
        )
        slot_loads = np.zeros(1 << (_SLOTS_A_SHARD * num_shards).bit_length())
        sample = texts.select("text").sample(
            min(max(_SAMPLE_SHARE, _SAMPLE_BYTES / max(total_bytes, 1)), 1.0), seed=0
        )
        with workspace(texts.sparkSession) as checkpoint:
            counts = checkpoint(
                map_batches(
                    sample,
                    partial(_count_contexts, len(slot_loads)),
                    "key long, slot long, count long",
                )
            )
            for slot, count in counts.groupBy("slot").sum("count").collect():
                slot_loads[slot] = count
            target_load = max(float(slot_loads.sum()), 1) / num_shards
            contexts = counts.groupBy("key").agg(
                ceil(F.sum("count") / target_load).alias("pieces")
            )
            skewed_keys, salt_counts = contexts.where("pieces > 1").toArrow().columns
        skewed_contexts = pd.Series(
            salt_counts.to_numpy(), pd.Index(skewed_keys.to_numpy())
        )
        shard_counts = np.ceil(slot_loads / target_load).clip(1, num_shards)
        first_shards = np.rint(
            (np.cumsum(slot_loads) - slot_loads / 2) / target_load - shard_counts / 2
        ).clip(0, num_shards - shard_counts)
        return cls(
            num_shards,
            num_passes,
            first_shards.astype(np.int64),
            shard_counts.astype(np.int64),
            skewed_contexts,
        )

    def deal(
        self,
        texts: DataFrame,
        fraction: float = 1.0,
        drop_columns: tuple[str, ...] = (),
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per pass, where each row packs trigrams with the same ``shard`` and ``split``.

        ``texts`` must have ``doc_id``, ``text``, ``fold`` and ``trusted`` columns. ``fraction`` is its size
        relative to the texts the layout was planned for.
        """
        num_passes = max(math.ceil(self.passes * fraction), 1)
        for pass_index in range(num_passes):
            trigrams = map_batches(
                texts,
                partial(self._trigrams, pass_index, num_passes),
                _TRIGRAM_SCHEMA,
                _BLOCK_BYTES,
            )
            yield self.by_shard(trigrams.drop(*drop_columns))

    def by_shard(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``shard`` to match the partitioning of each pass's trigrams."""
        return df.repartition(2 * self.shards // self.passes, "shard")

    def _trigrams(
        self, pass_index: int, num_passes: int, batch: pa.RecordBatch
    ) -> ColumnBatches:
        start = self.shards * pass_index // num_passes
        end = self.shards * (pass_index + 1) // num_passes
        slot_mask = (self.first < end) & (self.first + self.pieces > start)
        # Shards score one fold at a time, which is faster when each fold's trigrams are contiguous.
        batch = batch.sort_by("fold")
        slices = chunk_by_size(pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES)
        parts = [_select_trigrams(batch[row_slice], slot_mask) for row_slice in slices]
        u, v, w, counts, doc_ids, *flags = map(np.concatenate, zip(*parts, strict=True))

        shard, split = self._route(u, v, np.repeat(doc_ids, counts))
        selected_indices = np.flatnonzero((start <= shard) & (shard < end))
        group_keys = ((shard - start) * TRIGRAM + split)[selected_indices].astype(
            np.min_scalar_type((end - start) * TRIGRAM)
        )
        order = np.argsort(group_keys, kind="stable")
        group_keys, order = group_keys[order], selected_indices[order]
        doc_indices = lengths_to_segment_ids(counts)[order]
        group_starts, group_sizes = find_equal_runs(group_keys)
        run_starts, run_lengths = find_equal_runs(group_keys, doc_indices)

        def to_list_arrays(offsets: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
            return [
                pa.ListArray.from_arrays(offsets.astype(np.int32), column)
                for column in columns
            ]

        offsets = lengths_to_offsets(group_sizes)
        run_columns = (column[doc_indices[run_starts]] for column in (doc_ids, *flags))
        yield (
            shard[order[group_starts]],
            split[order[group_starts]],
            *(_ids_to_bytes(words[order], offsets) for words in (u, v, w)),
            *to_list_arrays(
                np.searchsorted(run_starts, offsets),
                run_lengths.astype(np.int32),
                *run_columns
            ),
        )

    def _route(
        self, u: np.ndarray, v: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and ``split`` of each trigram, given its context ``u v`` and document."""
        slots = _hash_to_slots(v, len(self.first))
        shard = self.first[slots]
        shard_counts = self.pieces[slots]
        salted_indices = np.flatnonzero(shard_counts > 1)
        split = np.full(len(v), WORD, np.int8)
        context_keys = ngram_key(u[salted_indices], v[salted_indices])
        salts = context_keys >> 32
        lookup_indices = self.crowded.index.get_indexer(context_keys)
        skewed_indices = np.flatnonzero(lookup_indices >= 0)
        salt_counts = self.crowded.to_numpy()[lookup_indices[skewed_indices]]
        salts[skewed_indices] += (
            ngram_key(
                doc_ids[salted_indices[skewed_indices]], context_keys[skewed_indices]
            )
            % salt_counts
        )
        shard[salted_indices] += salts % shard_counts[salted_indices]
        split[salted_indices], split[salted_indices[skewed_indices]] = PAIR, TRIGRAM
        return shard, split


def _ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``ids`` into one binary value per pair of consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(8 * offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _select_trigrams(batch: pa.RecordBatch, slot_mask: np.ndarray) -> list[np.ndarray]:
    """Return the ``u``, ``v`` and ``w`` arrays of the trigrams whose middle word's slot is set in ``slot_mask``.

    These are followed by per-document arrays: selected trigram count, ``doc_id``, ``fold``, ``learned`` and ``scored``.
    """
    words, doc_offsets = encode_with_padding(batch["text"])
    doc_ids, folds, is_trusted = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "fold", "trusted")
    )
    has_stutter = (
        np.diff(np.searchsorted(np.flatnonzero(words == STUTTER), doc_offsets)) > 0
    )
    # STUTTER tokens are excluded from training, so trusted texts that contain them get a training copy without them.
    rows_to_copy = np.flatnonzero(is_trusted & has_stutter)
    if len(rows_to_copy):
        sizes = np.diff(doc_offsets)[rows_to_copy]
        copied_words = words[concat_ranges(doc_offsets[rows_to_copy] + 2, sizes)]
        doc_offsets = np.append(
            doc_offsets,
            doc_offsets[-1] + np.cumsum(copied_words != STUTTER)[np.cumsum(sizes) - 1],
        )
        words = np.append(words, copied_words[copied_words != STUTTER])
    row_indices = np.append(np.arange(batch.num_rows), rows_to_copy)
    is_copy = np.arange(len(row_indices)) >= batch.num_rows

    is_selected = slot_mask.take(_hash_to_slots(words[1:-1], len(slot_mask)))
    # Skip trigrams that end in two EDGE padding tokens, since they predict nothing.
    is_selected[doc_offsets[1:] - 1] = is_selected[
        doc_offsets[:-1][words[doc_offsets[:-1] + 2] == EDGE]
    ] = False
    positions = np.flatnonzero(is_selected)
    counts = np.diff(np.searchsorted(positions, doc_offsets))
    doc_columns = (
        doc_ids[row_indices],
        folds[row_indices],
        is_copy | (is_trusted & ~has_stutter)[row_indices],
        ~is_copy,
    )
    return [*(words[shift:][positions] for shift in range(3)), counts, *doc_columns]


def _hash_to_slots(words: np.ndarray, slots: int) -> np.ndarray:
    """Hash each word to a slot index. ``slots`` must be a power of two."""
    return (words.view(np.uint64) * HASH_MULTIPLIER >> 65 - slots.bit_length()).view(
        np.int64
    )


def _count_contexts(slots: int, batch: pa.RecordBatch) -> ColumnBatches:
    """Yield each distinct context key in a batch, with the slot of its last word and its count."""
    words, _, positions = pad_rows(*encode(batch["text"]))
    keys, first_indices, counts = np.unique(
        ngram_key(words[positions], words[positions + 1]),
        return_index=True,
        return_counts=True,
    )
    yield keys, _hash_to_slots(words[positions[first_indices] + 1], slots), counts
