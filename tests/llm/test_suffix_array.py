"""Test suffix array construction (induced sorting) and PLCP arrays against a naive sort."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose
from tillwater.llm.suffix_array import build_plcp_array, build_suffix_array


def check(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    plcp = build_plcp_array(data, suffix_array)
    adjacent_pairs = zip([len(data), *expected], expected, strict=False)
    assert plcp[suffix_array].tolist() == [
        len(os.path.commonprefix([data[a:], data[b:]])) for a, b in adjacent_pairs
    ]


def fibonacci_word(steps):
    previous, current = b"a", b"ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.one_of(
        st.binary(max_size=60),
        st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes),
    )
)
def test_matches_naive_sort_on_short_strings(data):
    check(data)


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"\0" * 900,
        b"ab" * 700,
        bytes(range(255, -1, -1)) * 3,
        fibonacci_word(14),
        prose(1, 3000).encode(),
    ],
    ids=["empty", "one byte", "periodic", "falling", "deep recursion", "prose"],
)
def test_matches_naive_sort_on_edge_cases(data):
    check(data)


def test_handles_lms_substring_names_exceeding_16_bits():
    data = random.Random(0).randbytes(150_000)
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start : start + 32]
    )
