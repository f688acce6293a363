"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Planning needs only a histogram of piece lengths, whose size is bounded by the sequence capacity.
The plan is computed once for the whole corpus, and each piece is then assigned a position based on
its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillwater.llm.arrays import lengths_to_segment_ids, concat_ranges
from tillwater.llm.batches import ColumnBatches, map_batches
from tillwater.llm.documents import deduplicate_by_key, text_or_empty
from tillwater.llm.tokenizing import (
    BATCH_BYTES,
    encoder_for,
    serialize_ids,
    broadcast_tokenizer,
)
from tillwater.operators.ordered import SumBefore, scan_groups
from tillwater.session import settings
from tillwater.sources.scratch import LOW_DISK_SETTINGS, materialize, create_small_df

MAX_SEQUENCE_LENGTH = 2048

_SLOT_SCHEMA = "length long, first_rank long, stop_rank long, per_sequence long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout: the number of ``pieces`` of each length, and the number of ``sequences`` that use it."""

    pieces: Counter
    sequences: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only documents
    longer than ``capacity`` are split, into full pieces plus a remainder. Null or empty text yields one piece
    containing only ``end_id``. Null and duplicate document ids are handled by ``deduplicate_by_key``, and
    other columns are ignored.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    split_batch = partial(
        _cut, broadcast_tokenizer(docs.sparkSession, tokenizer_file), end_id, capacity
    )
    return map_batches(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        BATCH_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Pieces of equal length are ordered by the unique key (``doc_id``, ``piece``), so the result does
    not depend on partitioning. Other columns are preserved.
    """
    spark = pieces.sparkSession
    with settings(spark, LOW_DISK_SETTINGS):
        pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    # Each pattern at least halves the remaining count of some length, so capacity alone bounds the number of patterns.
    slots = create_small_df(
        spark,
        list(_generate_slots(plan_patterns(length_counts, capacity))),
        StructType.fromDDL(_SLOT_SCHEMA),
    )

    keys = ["doc_id", "piece"]
    ranked = scan_groups(
        pieces.select(*keys, "length"), ["length"], keys, rank=SumBefore(lit(1))
    )
    matched = ranked.join(broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < stop_rank"
    )
    assignments = matched.selectExpr(
        *keys,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the rows that carry token ids.
    return pieces.join(assignments.hint("shuffle_hash"), keys)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Greedily generate packing patterns from the number of pieces of each length.

    Each pattern starts with the longest remaining piece, since long pieces are hardest to place later
    (Fleszar and Hindi, 2002), and adds the combination that leaves the least slack. That combination
    stays optimal until its pieces run out, so the pattern is repeated as often as possible.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pieces = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(pieces, num_sequences)


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Select the pieces with the largest total length up to ``target``, preferring earlier keys of ``length_counts``.

    Uses bitset dynamic programming: bit ``s`` is set if the sum ``s`` is reachable. Each count is split
    into groups of 1, 2, 4 and so on (binary decomposition), so any number of pieces can be selected.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in length_counts.items():
        if length > target:
            continue
        remaining = min(count, target // length)
        group_size = 1
        while remaining:
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> target:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _generate_slots(patterns: Iterator[PackingPattern]) -> Iterator[tuple]:
    """Yield one row per pattern and length, with the rank range it covers and the position of its first piece."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in sorted(pattern.pieces.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ], count, sequence_id, offset
            offset += length * count
        sequence_id += pattern.sequences


def _cut(
    tokenizer: Broadcast, end_id: int, capacity: int, batch: pa.RecordBatch
) -> ColumnBatches:
    ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    row_indices = lengths_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    bounds = np.append(offsets[row_indices] + piece_indices * capacity, len(ids))
    yield batch["doc_id"].take(
        row_indices
    ), piece_indices, piece_indices * capacity, np.diff(bounds), serialize_ids(
        ids, bounds
    )
