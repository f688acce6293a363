"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced Hamming distance.

Fingerprints within Hamming distance ``radius`` match in at least two of ``radius + 2`` blocks, so only
those that share a pair of blocks are compared (Manku, Jain and Das Sarma, 2007). They are stored as bit
planes: each machine word holds the same bit of 64 fingerprints, so 64 distances are computed in parallel.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from tillwater.llm.arrays import chunk_by_size, concat_ranges
from tillwater.llm.batches import ColumnBatches, map_batches
from tillwater.llm.documents import deduplicate_by_key, text_as_utf8, exclude_ids
from tillwater.operators.graph import connected_components
from tillwater.operators.joins import lookup_join
from tillwater.sources.scratch import materialize, workspace

SHINGLE_WORDS, RADIUS, SEED = 3, 2, 42

# Buckets above this size are split into tiles of up to about twice this many fingerprints.
PART_SIZE = 2048

_MAX_REFINED_MASKS = 128
_SHINGLE_BATCH_SIZE = 2**16 - 1
_WORD_BATCH_SIZE = 1 << 15
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and its SimHash as a signed 64-bit ``fingerprint``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null text or text with no words hashes to zero.
    """
    texts = docs.select(col("doc_id").cast("long"), text_as_utf8())
    return map_batches(
        texts,
        partial(_fingerprint_batch, shingle_words),
        "doc_id long, fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (see ``cluster_fingerprints``).

    Texts with no words form one group. Null and duplicate ids are handled by ``deduplicate_by_key``.
    Other columns are ignored.
    """
    return cluster_fingerprints(
        fingerprints(deduplicate_by_key(docs.select("doc_id", "text")), shingle_words),
        radius,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_key(docs)
    groups = group_near_duplicates(docs, shingle_words, radius)
    return exclude_ids(
        docs,
        materialize(
            groups.filter(col("doc_id") != col("component_id")).select("doc_id")
        ),
    )


def cluster_fingerprints(
    fingerprint_df: DataFrame, radius: int = RADIUS, part_size: int = PART_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. They are deduplicated
    before comparison, and each task emits a spanning forest instead of all its edges.
    """
    if not 0 <= radius <= 62:
        raise ValueError("The radius must lie between 0 and 62 bits.")
    fingerprint_df = materialize(fingerprint_df)
    with workspace(fingerprint_df.sparkSession) as materialize_temp:
        nodes = materialize_temp(
            fingerprint_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        tiles = build_candidate_tiles(nodes, radius, part_size)
        components = connected_components(
            materialize_temp(
                map_batches(
                    tiles,
                    partial(_find_local_components, radius),
                    "node long, link long",
                )
            )
        )
        component_id = coalesce("component", "node").alias("component_id")
        labels = materialize(
            nodes.join(components, "node", "left").select("fingerprint", component_id)
        )
    return lookup_join(fingerprint_df, labels, ["fingerprint"], "inner")


def build_candidate_tiles(
    nodes: DataFrame, radius: int = RADIUS, part_size: int = PART_SIZE
) -> DataFrame:
    """Build size-bounded ``members`` lists such that any two distinct fingerprints within ``radius`` share one.

    A large bucket is hash-partitioned into parts, with one tile per pair of parts. It is split on its
    remaining bits instead when that needs less replication. With the defaults, a fingerprint is therefore
    replicated at most 15 times per bucket, regardless of skew. For a radius of 4 or more, only hash
    partitioning is used, and its cost is quadratic.
    """
    masks = _build_masks(0, radius + 2, radius).tolist()
    entries = nodes.select(
        "*",
        posexplode(array(*(_bucket_key(lit(mask)) for mask in masks))).alias(
            "mask", "bucket"
        ),
    )
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)

    n_parts = ceil(col("count") / part_size)
    part_id = pmod(xxhash64("fingerprint"), n_parts)
    tile_keys = transform(
        sequence(lit(0), n_parts - 1),
        lambda other_id: least(part_id, other_id) * n_parts
        + greatest(part_id, other_id),
    )
    if refined_masks := _refine_masks(masks, radius, part_size):
        refined_keys = transform(
            array(*map(lit, refined_masks))[col("mask")], _bucket_key
        )
        tile_keys = when(n_parts > len(refined_masks[0]), refined_keys).otherwise(
            tile_keys
        )
    tile_entries = lookup_join(entries, bucket_sizes, ["bucket"], "inner").withColumn(
        "tile", explode(tile_keys)
    )
    tiles = tile_entries.groupBy("bucket", "tile").agg(
        collect_list(struct("node", "fingerprint")).alias("members")
    )
    return tiles.filter(size("members") > 1).select("members")


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> ColumnBatches:
    digests = b"".join(
        _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
    )
    yield batch["doc_id"], np.frombuffer(digests, ">i8").astype(np.int64)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    digests = map(
        xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk) // 8
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_masks(fixed_mask: int, n_blocks: int, radius: int) -> np.ndarray:
    """Split the bits outside ``fixed_mask`` into blocks and return every mask that clears ``radius`` blocks."""
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    block_masks = [
        sum(1 << bit for bit in free_bits[block::n_blocks]) for block in range(n_blocks)
    ]
    return ~np.array(
        [sum(ignored) for ignored in combinations(block_masks, radius)], np.uint64
    ).view(np.int64)


def _refine_masks(masks: list[int], radius: int, part_size: int) -> list[np.ndarray]:
    """Refine each mask into masks that clear few enough bits for all matching values to fit in one tile.

    Return an empty list if this would require too many masks.
    """
    block_bits = radius and part_size.bit_length() // radius
    if not block_bits:
        return []
    n_free_bits = max((~mask % 2**64).bit_count() for mask in masks)
    n_blocks = max(math.ceil(n_free_bits / block_bits), radius + 1)
    return (
        [_build_masks(mask, n_blocks, radius) for mask in masks]
        if math.comb(n_blocks, radius) <= _MAX_REFINED_MASKS
        else []
    )


def _bucket_key(mask: Column) -> Column:
    return xxhash64(mask, col("fingerprint").bitwiseAND(mask))


def _find_local_components(radius: int, batch: pa.RecordBatch) -> ColumnBatches:
    """Yield each non-isolated node with the smallest node of its connected component within a batch of tiles."""
    members, hashes = (
        field.to_numpy() for field in batch["members"].flatten().flatten()
    )
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(
        hashes, pc.list_value_length(batch["members"]).to_numpy(), radius
    ):
        roots = _union_components(roots, node_indices[left], node_indices[right])
    is_linked = np.bincount(roots, minlength=len(roots))[roots] > 1
    yield nodes[is_linked], nodes[roots[is_linked]]


def _find_close_pairs(
    hashes: np.ndarray, tile_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-tile fingerprints within ``radius``. Tiles are stored consecutively in ``hashes``."""
    planes = _to_bit_planes(hashes)
    indices = np.arange(len(hashes))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    # Compare each fingerprint only with the bit-plane words that hold later members of its tile.
    first_words = (indices + 1) // 64
    word_counts = (tile_ends + 63) // 64 - first_words
    for chunk in chunk_by_size(word_counts, _WORD_BATCH_SIZE):
        queries = np.repeat(indices[chunk], word_counts[chunk])
        word_indices = concat_ranges(first_words[chunk], word_counts[chunk])
        skip_low = np.maximum(queries + 1 - 64 * word_indices, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (word_indices + 1) - tile_ends[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        blocks, lane_masks = _within_radius(
            planes, hashes[queries], word_indices, lane_masks, radius
        )
        matches, lanes = np.nonzero(_bits(lane_masks))
        yield queries[blocks[matches]], 64 * word_indices[blocks[matches]] + lanes


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    word_indices: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of blocks with a match within ``radius``, and the masks of their matching lanes.

    Each block compares one query fingerprint with the selected lanes of one bit-plane word.
    """
    # The counters are also bit-sliced, one array per binary digit, and biased to overflow when the radius is exceeded.
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(word_indices), _ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(n_digits)
    ]
    blocks = np.arange(len(word_indices))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[plane][word_indices] ^ (queries << 63 - plane >> 63).view(np.uint64)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder processes two planes at once, leaving a single carry to propagate.
        partial_sum = low_diff ^ high_diff
        counters[0], carry = counters[0] ^ partial_sum, (low_diff & high_diff) | (
            counters[0] & partial_sum
        )
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        # Prune blocks whose lanes have all overflowed, once there are enough to justify the copy.
        active = np.flatnonzero(lane_masks)
        if 2 * len(active) <= len(lane_masks):
            blocks, queries, word_indices, lane_masks = (
                blocks[active],
                queries[active],
                word_indices[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return blocks[lane_masks != 0], lane_masks[lane_masks != 0]


def _bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _to_bit_planes(hashes: np.ndarray) -> np.ndarray:
    """Transpose into 64 bit planes: lane ``l`` of word ``w`` in plane ``b`` is bit ``b`` of ``hashes[64 * w + l]``."""
    columns = np.ascontiguousarray(_bits(np.pad(hashes, (0, -len(hashes) % 64))).T)
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the edges from ``left`` to ``right`` and return each node's root, the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
