"""Tests for paragraph multiset fingerprints: reference values, algebraic properties and similarity estimates."""

from hashlib import sha512

import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table
from tillwater.llm.multiset_hash import (
    aggregate_fingerprints,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    tanimoto_similarity,
    with_fingerprints,
)


def plain_fingerprint(text):
    digests = [
        sha512(paragraph.encode()).digest()
        for paragraph in (text or "").split("\n")
        if paragraph
    ]
    return "".join(
        f"{sum(2 * digest[lane] - 255 for digest in digests) % 2**32:08x}"
        for lane in range(64)
    )


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000), "again\n" * 5000]
    result_df = with_fingerprints(documents(spark, texts).repartition(2))
    assert [
        row.fingerprint for _, row in sorted(collect_by_id(result_df).items())
    ] == list(map(plain_fingerprint, texts))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    rows_by_id = collect_by_id(
        with_fingerprints(
            documents(spark, ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb"])
        )
    )
    assert (
        rows_by_id[0].fingerprint == rows_by_id[1].fingerprint
        and len({row.fingerprint for row in rows_by_id.values()}) == 3
    )


def test_adds_and_removes_paragraphs_without_original_text(spark):
    df = table(
        spark,
        [(plain_fingerprint("a\nb\nb"), "c\nd", "b\na")],
        "known string, added string, removed string",
    )
    updated_fingerprint = remove_paragraphs(
        add_paragraphs(col("known"), col("added")), col("removed")
    )
    assert df.select(updated_fingerprint).first()[0] == plain_fingerprint("d\nb\nc")


def test_aggregate_fingerprint_covers_all_paragraphs_in_group(spark):
    df = table(
        spark,
        [("x", "a\nb"), ("x", "c"), ("x", "c"), (None, "d"), (None, None)],
        "lane string, text string",
    )
    aggregated_df = aggregate_fingerprints(with_fingerprints(df), ["lane"])
    assert dict(aggregated_df.collect()) == {
        "x": plain_fingerprint("c\nb\na\nc"),
        None: plain_fingerprint("d"),
    }


def test_tanimoto_similarity_approximates_paragraph_jaccard_index(spark):
    shifts = [0, 10, 30, 50, 75, 100]
    pairs = [
        (make_paragraphs(range(100)), make_paragraphs(range(shift, shift + 100)))
        for shift in shifts
    ]
    df = table(spark, [*pairs, (None, ""), ("", "text")], "one string, other string")
    scores = [
        row[0]
        for row in df.select(
            tanimoto_similarity(fingerprint(col("one")), fingerprint(col("other")))
        ).collect()
    ]
    assert scores[:6] == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts], abs=0.2
    )
    assert (scores[0], scores[6], scores[7]) == (1, 1, 0) and all(
        0 <= score < 1 for score in scores[1:6]
    )
