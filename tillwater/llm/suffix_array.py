"""Suffix array and longest common prefix (LCP) construction for a single shard of text.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, 2009). The permuted LCP array is
computed from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from tillwater.llm.arrays import lengths_to_offsets, concat_ranges, find_equal_runs

_PENDING = -1

# Below this many suffixes, inducing in a scalar loop is faster than using vectorized operations.
_SHORT_RUN_LENGTH = 96


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offset of every suffix of ``data``, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def build_plcp_array(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length in bytes of its suffix and the previous suffix in ``order``."""
    size = len(data)
    prev_suffix = np.full(size, size)
    prev_suffix[order[1:]] = order[:-1]
    # If both suffixes are preceded by the same byte, the value is reducible: PLCP[i] = PLCP[i - 1] - 1.
    prev_bytes = np.append(np.int16(-1), np.frombuffer(data, np.uint8))
    irreducible = np.flatnonzero(
        (prev_bytes[:-1] != prev_bytes[prev_suffix]) & (prev_suffix < size)
    )

    byte_windows = np.ndarray(size + 1, "<u8", data + bytes(8), strides=(1,))
    match_ends = np.arange(size)
    left = irreducible
    right = prev_suffix[irreducible]
    while len(irreducible):
        differences = byte_windows[left] ^ byte_windows[right]
        equal_bytes = np.bitwise_count(~differences & (differences - 1)) // 8
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[irreducible] = left + step
        active = np.flatnonzero(step == 8)
        irreducible = irreducible[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must end with a unique zero sentinel."""
    if len(text) == text.max() + 1 == np.count_nonzero(np.bincount(text)):
        order = np.empty(len(text), np.int64)
        order[text] = np.arange(len(text))
        return order
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    reduced_text = _rank_lms_substrings(
        text, lms_positions, _induced_sort(text, is_s_type, lms_positions)
    )
    return _induced_sort(text, is_s_type, lms_positions[_sort_suffixes(reduced_text)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols is classified by the symbol after it."""
    starts, lengths = find_equal_runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive leftmost S-type (LMS) positions."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[order]
    lms_indices = lms_indices[lms_indices >= 0]
    starts = lms_positions[lms_indices]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1

    is_new = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~is_new)
    sizes = lengths[same_length]
    differs = (
        text[concat_ranges(starts[same_length], sizes)]
        != text[concat_ranges(starts[same_length + 1], sizes)]
    )
    is_new[same_length] = np.logical_or.reduceat(
        differs, lengths_to_offsets(sizes)[:-1]
    )
    ranks = lengths_to_offsets(is_new)
    reduced_text = np.empty(
        len(lms_positions), np.int16 if ranks[-1] < np.iinfo(np.int16).max else np.int32
    )
    reduced_text[lms_indices] = ranks
    return reduced_text


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes in their buckets, then induce the L-type suffixes followed by the S-type ones."""
    # Within each symbol's bucket, L-type suffixes come before S-type suffixes.
    sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bounds = lengths_to_offsets(sizes)
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    prev_symbols = np.roll(text, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    order = np.where(is_s_slot, 0, _PENDING)
    _append_to_buckets(order, bounds[1::2].copy(), lms_positions, text[lms_positions])
    _induce_pass(order, bounds[:-1:2].copy(), prev_symbols * ~prev_is_s_type)
    order[1:][is_s_slot[1:]] = _PENDING
    reversed_order = order[::-1].copy()
    _induce_pass(
        reversed_order, len(text) - bounds[2::2], prev_symbols * prev_is_s_type
    )
    return reversed_order[::-1]


def _induce_pass(
    order: np.ndarray, next_free: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``order`` and append each suffix's predecessor to the bucket given by ``prev_symbols``, skipping zeros.

    All slots before the next pending one are final, so their suffixes are induced as a batch.
    """
    order_view = memoryview(order)
    next_free_view = memoryview(next_free)
    prev_symbols_view = memoryview(prev_symbols)
    position = n_ready = 0
    while position < len(order):
        lookahead = order[position : position + 4 * max(n_ready, _SHORT_RUN_LENGTH)]
        min_index = int(lookahead.argmin())
        n_ready = min_index if lookahead[min_index] == _PENDING else len(lookahead)
        if n_ready < _SHORT_RUN_LENGTH:
            n_ready = _SHORT_RUN_LENGTH
            for suffix in order_view[position : position + n_ready]:
                if symbol := prev_symbols_view[suffix]:
                    order_view[next_free_view[symbol]] = suffix - 1
                    next_free_view[symbol] += 1
        else:
            symbols = prev_symbols[lookahead[:n_ready]]
            inducing = symbols.nonzero()[0]
            _append_to_buckets(
                order, next_free, lookahead[inducing] - 1, symbols[inducing]
            )
        position += n_ready


def _append_to_buckets(
    order: np.ndarray, next_free: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Append ``suffixes`` to the buckets of their first ``symbols``, preserving input order."""
    sort_indices = symbols.argsort(kind="stable")
    symbols = symbols[sort_indices]
    starts, lengths = find_equal_runs(symbols)
    buckets = symbols[starts]
    order[(next_free[buckets] - starts).repeat(lengths) + np.arange(len(symbols))] = (
        suffixes[sort_indices]
    )
    next_free[buckets] += lengths
