"""Tokenization for the n-gram language model: case-sensitive words and single punctuation marks."""

import numpy as np
import pyarrow as pa

from tillwater.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_equal_runs,
    mix64,
)

# Special token ids: EDGE marks a document boundary, and STUTTER replaces the third and later consecutive copies of a token.
# STUTTER is excluded from training, so repetition scores poorly even for common words.
EDGE, STUTTER = range(2)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the binary ``texts`` and return each token's id and row index.

    An id is the token's raw bytes, or a 64-bit hash for tokens longer than eight bytes. This keeps ids
    consistent across tasks without a shared vocabulary.
    """
    ids, boundaries = encode_with_padding(texts)
    return ids[ids != EDGE], lengths_to_segment_ids(np.diff(boundaries) - 2)


def encode_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``encode`` ids with an ``EDGE`` pair before each row and after the last, and each pair's offset."""
    row_bytes = texts.to_numpy(zero_copy_only=False)
    # Two periods act as placeholders for the boundary tokens, which avoids shifting ids to insert them.
    data = b"..".join([b"", *row_bytes, b" "])
    starts, lengths = _find_token_spans(data)
    ids = _ids(data, starts, lengths)
    boundaries = np.searchsorted(
        starts, lengths_to_offsets(np.array([len(text) + 2 for text in row_bytes]))
    )
    ids[boundaries] = ids[boundaries + 1] = EDGE
    is_repeat = ids[1:] == ids[:-1]
    excess_repeats = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 2
    ids[excess_repeats[ids[excess_repeats] != EDGE]] = STUTTER
    return ids, boundaries


def pad_rows(
    ids: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad the ids so each row has two ``EDGE`` tokens on either side.

    Return the padded ids, each trigram's row index, and the indices of the trigrams that predict a token.
    A row's last trigram ends in two ``EDGE`` tokens and predicts nothing; it only supplies the start-of-document context.
    """
    starts, lengths = find_equal_runs(row_indices)
    padded = np.insert(ids, np.repeat(np.append(starts, len(ids)), 2), EDGE)
    prediction_indices = np.flatnonzero((padded[1:-1] != EDGE) | (padded[2:] != EDGE))
    return padded, np.repeat(row_indices[starts], lengths + 2), prediction_indices


def _find_token_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each token."""
    codes = np.frombuffer(data, np.uint8)
    # uint8 subtraction wraps around, so the range checks for letters (either case) and digits each take one comparison.
    is_word_char = (
        ((codes | 32) - ord("a") < 26) | (codes - ord("0") < 10) | (codes > ord("~"))
    )
    is_token = codes > ord(" ")
    is_continuation = is_word_char & np.roll(is_word_char, 1)
    starts = np.flatnonzero(is_token ^ is_continuation)
    return starts, np.flatnonzero(np.roll(is_token, 1) ^ is_continuation) - starts


def _ids(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    byte_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def hash_chunks(token_indices: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        chunks = byte_windows[
            starts[token_indices] + byte_offsets
        ] & _PREFIX_MASKS.take(lengths[token_indices] - byte_offsets, mode="clip")
        return mix64(chunks + byte_offsets.view(np.uint64) * HASH_MULTIPLIER)

    ids = byte_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    long_tokens = np.flatnonzero(lengths > 8)
    ids[long_tokens] += hash_chunks(long_tokens, np.array([8]))
    # Few tokens span more than two 8-byte chunks, and only those need an explicit list of chunk offsets.
    extra_long_tokens = long_tokens[lengths[long_tokens] > 16]
    extra_chunk_counts = (lengths[extra_long_tokens] - 9) >> 3
    token_indices = np.repeat(extra_long_tokens, extra_chunk_counts)
    np.add.at(
        ids,
        token_indices,
        hash_chunks(
            token_indices,
            concat_ranges(np.full_like(extra_long_tokens, 2), extra_chunk_counts) << 3,
        ),
    )
    return ids.view(np.int64)
