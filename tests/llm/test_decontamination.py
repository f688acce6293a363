"""Tests for benchmark overlap detection, using handwritten cases and a brute-force n-gram reference."""

import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table
from tillwater.llm.decontamination import drop_contaminated, find_overlaps

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlaps(text, items):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions |= {*range(i, i + ngram_size)}
                item_ids |= {str(item_id)} - {"None"}
    return len(words), matched_positions, sorted(item_ids)


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_overlaps_match_brute_force_reference(spark, gram):
    rng = random.Random(gram)
    # The last two words have a hash collision, so only an exact word comparison distinguishes them.
    vocab = ["a", "B", "samehead1sametail", "samehead2sametail"]
    items = [
        (size % 12, " ".join(rng.choices(vocab, k=size)))
        for size in [*range(4, 14), 300, 400]
    ]
    items += [
        (None, "two WORDS"),
        (50, None),
        (51, "?!"),
        (52, "東京"),
        (53, "école"),
        items[-1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(rng.choices(vocab, k=rng.randrange(400))) for _ in range(80)),
    ]
    texts.append(f"{prose(1, 30_000)} {items[-1][1]}")

    rows_by_id = collect_by_id(
        find_overlaps(
            documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA), gram=gram
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        matched_positions = {i for span in row.spans for i in range(*span)}
        assert (row.n_words, matched_positions, row.item_ids) == brute_force_overlaps(
            text, items
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:], strict=False)
        )


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    item_text = "one two three four five six seven eight nine ten eleven"
    docs = documents(
        spark,
        [
            "Count: TWO, three; four-five six seven\neight nine ten eleven!",
            "three four five six seven eight nine ten eleven",
            "one two three four five",
            "six seven eight nine ten",
            None,
        ],
    )
    assert sorted(
        collect_by_id(
            drop_contaminated(docs, table(spark, [(1, item_text)], BENCHMARK_SCHEMA))
        )
    ) == [1, 2, 3, 4]
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == 5
