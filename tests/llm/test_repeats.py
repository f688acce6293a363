"""Test exact substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    load_sample_texts,
)
from tillwater.llm.queries import repeated_passages
from tillwater.llm.repeats import split_repeats, remove_repeats


def brute_force_dedup(texts, length):
    """Return the removed spans and the remaining bytes for each document id."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    texts = dict(enumerate(texts))
    actual = collect_by_id(split_repeats(documents(spark, texts), length, **options))
    assert {
        doc_id: ([*map(tuple, row.spans)], row.kept) for doc_id, row in actual.items()
    } == brute_force_dedup(texts, length)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    actual = collect_by_id(repeated_passages(spark, sample_dir))
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force_dedup(texts, 200).items()
    }


def test_handles_boundaries_overlaps_and_long_texts(spark):
    exact, short, split, self_repeat = (
        prose(seed, 100)[:size] for seed, size in enumerate([200, 199, 300, 250])
    )
    long_text = prose("long", 20_000)
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
        split[:150],
        split[150:],
        split,
        f"{self_repeat}|{self_repeat}",
    ]
    periodic = ["x" * 200, "y" * 201, "#" + "abcdefg" * 30, "#" + "hijklmn" * 29]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_TEXTS, *texts, *periodic, long_text, long_text[32_600:33_100]],
        200,
    )


@pytest.mark.parametrize("length", [1, 12])
def test_handles_binary_alphabet_with_small_shards(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(
        spark, [*texts, *texts[:3], "z"], length, shard_bytes=150
    )


def test_handles_common_phrase_in_distinct_contexts(spark):
    phrase = prose("phrase", 60)[:198]
    texts = [f"{prose(seed, 40)}{phrase}{prose(-seed, 40)}" for seed in range(1, 80)]
    assert_matches_brute_force(spark, [*texts, *[texts[0]] * 40], 200, shard_bytes=4000)


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared_passage = prose(1, 80)
    duplicate = prose(2, 80)
    # On each side of the passage, the two documents' characters differ in only one of their two UTF-8 bytes.
    docs = documents(
        spark,
        [
            f"first é{shared_passage}é end",
            f"second ĩ{shared_passage}è",
            duplicate,
            duplicate,
            "clean",
            None,
            "",
        ],
    )
    cleaned_df = remove_repeats(docs)
    assert (
        cleaned_df._jdf.queryExecution().executedPlan().toString().count("outside(")
        == 1
    )
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_id(cleaned_df).items()
    } == {
        0: ("first  end", 10),
        1: ("second ", 7),
        4: ("clean", 5),
        5: (None, 0),
        6: ("", 0),
    }
